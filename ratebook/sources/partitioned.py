"""Tables partitioned by range or time period, so that readers benefit from partition pruning."""

from collections.abc import Iterable
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook.functions.times import timestamp_literal, format_year_month
from ratebook.sources.journal import Journal
from ratebook.tables import empty_table
from ratebook.toolkit import files

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def range_upper_bound(column: str, first_bound: int, width: int) -> Column:
    """Return the exclusive upper bound of a value's range: `first_bound`, then steps of `width`."""
    offset = f"(bigint(`{column}`) - {first_bound})"
    return F.expr(
        f"{first_bound} + if({offset} < 0, 0, {offset} div {width} + 1) * {width}"
    )


def period_name(column: str, high_bound: datetime) -> Column:
    """Return a timestamp's year and month, 'later' from `high_bound` onward, or 'undated' for null."""
    period = F.when(F.isnull(column), "undated").when(
        F.col(column) >= timestamp_literal(high_bound), "later"
    )
    return period.otherwise(format_year_month(column))


class PartitionedTable:
    """A Parquet table under `root`, partitioned by `column`."""

    def __init__(self, spark: SparkSession, root: str, column: str):
        self.spark = spark
        self.column = column
        self._journal = Journal(spark, root)

    def write(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self._journal.commit(
            {"schema": df.schema.jsonValue(), "partitions": self._fill(df)}
        )

    def replace_partitions(
        self, values: Iterable[str | int | None], df: DataFrame
    ) -> None:
        """Atomically overwrite the partitions in `values` with `df`, leaving the others unchanged.

        A target partition with no rows in `df` is emptied. Rows outside the targets raise ValueError.
        """
        targets = {
            f"{self.column}={_NULL_PARTITION if value in (None, '') else value}"
            for value in values
        }
        written = self._fill(df)
        existing = self._journal.state.get("partitions", {})
        if unexpected := set(map(unquote, written)) - targets:
            raise ValueError(f"Some rows belong to {', '.join(sorted(unexpected))}.")
        unchanged = {
            name: folder
            for name, folder in existing.items()
            if unquote(name) not in targets
        }
        self._journal.commit(
            {"schema": df.schema.jsonValue(), "partitions": unchanged | written}
        )

    def _fill(self, df: DataFrame) -> dict[str, str]:
        """Write `df` to a new folder and return a mapping from each partition name to that folder.

        Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        """
        folder = self._journal.new_folder("data")
        path = self._journal.path(folder)
        df.hint("rebalance", self.column).write.partitionBy(self.column).parquet(path)
        return {
            name: folder for name in files.list_names(self.spark, path) if "=" in name
        }

    def read(self) -> DataFrame:
        """Read the whole table. Filtering on the partition column prunes the other partitions."""
        state = self._journal.state
        schema = StructType.fromJson(state["schema"])
        folders = [f"{folder}/{name}" for name, folder in state["partitions"].items()]
        paths = [self._journal.path(folder) for folder in folders]
        if not paths:
            return empty_table(self.spark, schema)
        columns = schema.fieldNames()
        reader = self.spark.read.schema(schema.add("write_id", "string"))
        return (
            reader.option("basePath", self._journal.path("data"))
            .parquet(*paths)
            .select(columns)
        )
