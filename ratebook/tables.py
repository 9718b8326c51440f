"""Access to the staging and catalog tables by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook.schemas import SCHEMAS
from ratebook.toolkit.combine import union_all


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` (a file or directory) with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).limit(0)


class Tables:
    """Lazily loaded access to the declared tables as attributes, such as `tables.price_lines`."""

    price_inbox: DataFrame
    price_batches: DataFrame
    price_lines: DataFrame
    price_history: DataFrame
    price_mapping: DataFrame
    catalog_codes: DataFrame
    model_versions: DataFrame
    plan_links: DataFrame
    card_versions: DataFrame
    card_zones: DataFrame
    card_entries: DataFrame
    card_elements: DataFrame
    card_params: DataFrame
    publications: DataFrame
    card_traces: DataFrame

    def __init__(
        self,
        read_fn: Callable[[str], DataFrame],
        highest: dict[str, dict] | None = None,
    ):
        """`highest` caches each table's ID upper bounds and is updated as new ones are computed."""
        self._read, self._highest = read_fn, highest or {}
        self._opened: dict[str, DataFrame] = {}

    def highest(self, column: str, *names: str) -> int:
        """Return a non-negative upper bound for an ID column across the named tables."""
        max_ids = {name: self._highest.setdefault(name, {}) for name in names}
        if uncached := [name for name in names if column not in max_ids[name]]:
            ids_df = union_all(
                self[name].select(F.col(column).alias(name)) for name in uncached
            )
            for name, max_id in zip(
                uncached, ids_df.agg(*map(F.max, uncached)).first()
            ):
                max_ids[name][column] = max(max_id or 0, 0)
        return max(table_max_ids[column] for table_max_ids in max_ids.values())

    def replacing(self, **overrides: DataFrame) -> "Tables":
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]
