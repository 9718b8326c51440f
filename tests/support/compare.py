"""Helpers to convert and compare small tables across Python, Parquet, Spark and DuckDB."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratebook.schemas import INPUT_SCHEMAS

# Cap memory and disable spilling so that a bad query plan fails instead of filling the disk.
_DUCKDB_LIMITS = {"memory_limit": "4GB", "temp_directory": ""}


def read_folder(data_dir: Path | str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }


def write_folder(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame, using Arrow to avoid starting Python workers in each test."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"unexpected: {extra[:5]}\nmissing: {missing[:5]}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` matches DuckDB's result for `query`, which must be non-empty."""
    with duckdb.connect(config=_DUCKDB_LIMITS) as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        sql_result = conn.sql(query)
        assert sorted(sql_result.columns) == sorted(df.columns)
        expected = conn.sql(f"SELECT {', '.join(df.columns)} FROM ({query})").fetchall()
    assert expected, "two empty results would prove nothing"
    assert_same_rows(df, expected)
