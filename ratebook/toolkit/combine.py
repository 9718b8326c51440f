"""Generic join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup table is broadcast if its size as JSON is at most BROADCAST_BYTES. If the planner's
# estimate is at most EVIDENTLY_SMALL_BYTES, it is broadcast without being measured.
BROADCAST_BYTES = 16 * 2**20
EVIDENTLY_SMALL_BYTES = 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate (the file size, for a table scan) without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup filtered from a larger table, if it is small enough.

    The planner assumes such a lookup is as large as its source table. It would shuffle the other
    side of the join on a low-cardinality key, leaving the next stage with only a few tasks.
    """
    if estimate_size_bytes(lookup_df) <= EVIDENTLY_SMALL_BYTES:
        return F.broadcast(lookup_df)
    size_bytes = (
        lookup_df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    return F.broadcast(lookup_df) if size_bytes <= BROADCAST_BYTES else lookup_df


def shuffle_unless_small(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless `rows` is small, to avoid broadcasting an unbounded join side.

    The planner estimates from file size, but repeated names take about 100 times more space in a
    hash table, and every task would hold all of them.
    """
    return (
        rows
        if estimate_size_bytes(rows) <= EVIDENTLY_SMALL_BYTES
        else rows.hint("merge")
    )


def _opaque_identity_expr(name: str) -> str:
    """Return an identity expression that stops the planner propagating the column's partitioning."""
    return f"greatest(`{name}`, NULL)"


def hot_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Perform an inner, left, semi or anti join on a potentially skewed key.

    Adaptive query execution broadcasts a side that turns out to be small, and otherwise splits
    skewed partitions. It only splits them if both sides come directly from a shuffle and the next
    operator does not rely on the join's partitioning, so an aggregation on the same key before or
    after the join would leave the hot key in a single task. Wrapping the key in an identity
    expression prevents both cases.

    Only inner joins are split on both sides; other join types need `right` to have few rows per
    key. `also` is an additional SQL join condition. The output key columns come from `left`.
    """
    key_cols = [on] if isinstance(on, str) else list(on)
    key_aliases = {name: f"right_{name}" for name in key_cols}
    right = right.selectExpr(
        [
            (
                f"{_opaque_identity_expr(c)} AS `{key_aliases[c]}`"
                if c in key_aliases
                else f"`{c}`"
            )
            for c in right.columns
        ]
    )
    key_condition = " AND ".join(
        f"`{name}` = `{alias}`" for name, alias in key_aliases.items()
    )
    joined_df = left.join(right, F.expr(f"{key_condition} AND ({also})"), how)
    if how not in ("semi", "anti"):
        joined_df = joined_df.drop(*key_aliases.values())
    return joined_df.withColumn(key_cols[0], F.expr(_opaque_identity_expr(key_cols[0])))


def semi_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other_df`."""
    return hot_join(rows, other_df.select(*key).distinct(), key, "semi")


def anti_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other_df`."""
    return hot_join(rows, other_df.select(*key).distinct(), key, "anti")


def flag_matches(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` that is true if the key is in `other_df`. Never duplicates rows."""
    keys_df = other_df.select(*key).distinct().withColumn(name, F.lit(True))
    return hot_join(rows, keys_df, key, "left").withColumn(
        name, F.expr(f"`{name}` IS NOT NULL")
    )


def with_counts(
    rows: DataFrame, counts_df: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Left join `counts_df`, which must have one row per key, and fill missing counts with 0."""
    key = [key] if isinstance(key, str) else list(key)
    count_cols = [name for name in counts_df.columns if name not in key]
    return rows.join(counts_df, key, "left").fillna(0, count_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append `rows` to `table` by column name, filling omitted columns with null."""
    if unknown_cols := set(rows.columns) - set(table.columns):
        raise ValueError(f"The table has no column {', '.join(sorted(unknown_cols))}.")
    return union_all([table, rows])


def upsert_rows(table: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `rows` into `table`, replacing all existing rows with the same key."""
    return append_rows(anti_join(table, rows, key), rows)


def highest(name: str, *tables: DataFrame) -> int:
    """Return the maximum of an integer column across the tables, with a lower bound of 0."""
    max_value = (
        union_all(table.select(name) for table in tables).agg(F.max(name)).first()[0]
    )
    return max(max_value or 0, 0)
