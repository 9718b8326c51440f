"""Row numbering and running aggregates that never send a whole table or hot key to one task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.toolkit.combine import hot_join
from ratebook.toolkit.scratch import materialize, materialize_with_metrics

# Maximum rows per key that a window function processes in a single task.
SEGMENT_ROWS = 250_000

# New ids are allocated from this many interleaved buckets. The number is fixed so that ids do not
# depend on cluster size or configuration.
NUM_ID_BUCKETS = 16_384

# One level of id assignment: (key columns, new id column, last id in use).
IdLevelSpec = tuple[Sequence[str], str, int]

# Running aggregates keyed by output column name: ("min" | "max" | "sum", SQL expression).
AggregateSpecs = dict[str, tuple[str, str]]

# SQL templates that merge two partial aggregates, either of which may be null.
_MERGE_TEMPLATES = {
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
    "sum": "coalesce({0} + {1}, {0}, {1})",
}


class NumberedRows(NamedTuple):
    rows: DataFrame
    n_rows: int


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, after: int = 0
) -> NumberedRows:
    """Number rows consecutively from `after` + 1, using a range-partitioned sort on `order_by`.

    Only one count per partition is collected to the driver. The numbering is deterministic as long
    as `order_by` has no ties.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The low 33 bits of monotonically_increasing_id() hold the row index within the partition.
    local_row_number = f"(monotonically_increasing_id() & {2**33 - 1}) + 1"
    numbered_df = sorted_df.selectExpr(
        "*", "spark_partition_id() AS part", f"{local_row_number} AS {name}"
    )
    numbered_df = materialize(numbered_df, name)
    counts = dict(numbered_df.groupBy("part").count().collect())
    ordered_counts = (
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    )
    offsets = ",".join(map(str, accumulate(ordered_counts, initial=after)))
    row_number = F.expr(
        f"CAST(split('{offsets}', ',') AS array<bigint>)[part] + {name}"
    )
    return NumberedRows(
        numbered_df.withColumn(name, row_number).drop("part"), sum(counts.values())
    )


def _preceding_window_clause(key: Sequence[str], order_by: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by} {frame})"


def assign_ids(
    rows: DataFrame, key: Sequence[str], name: str, after: int, count: str = "1"
) -> DataFrame:
    """Assign each row a new id greater than `after`, deterministically across retries.

    `key` identifies a row and determines its hash bucket. Buckets are numbered independently, so
    the ids have gaps but need only one shuffle. If `count` names a column, each row reserves that
    many ids: `name` holds the first, and the rest follow at intervals of `NUM_ID_BUCKETS`.
    """
    key_cols = ", ".join(key)
    bucketed_df = rows.withColumn(
        "lane", F.expr(f"pmod(hash({key_cols}), {NUM_ID_BUCKETS})")
    )
    offset = f"coalesce(sum({count}) {_preceding_window_clause(['lane'], key_cols)}, 0)"
    new_id = F.expr(f"{offset} * {NUM_ID_BUCKETS} + lane + {after + 1}")
    return bucketed_df.withColumn(name, new_id).drop("lane")


def assign_nested_ids(
    rows: DataFrame,
    lane_key: Sequence[str],
    parent: IdLevelSpec,
    child: IdLevelSpec,
    count: str = "1",
) -> DataFrame:
    """Assign parent and child ids in a single shuffle, using the same scheme as `assign_ids`.

    Each row is a child and includes its parent's key. The bucketing key `lane_key` must be
    functionally dependent on the parent's key. `is_first` flags one child per parent.
    """
    (parent_key, parent_id, last_parent_id), (child_key, child_id, last_child_id) = (
        parent,
        child,
    )
    order_by = ", ".join([*parent_key, *child_key])
    parent_struct = f"struct({', '.join(parent_key)})"
    window = _preceding_window_clause(["lane"], order_by)
    is_first = f"NOT {parent_struct} <=> lag({parent_struct}) OVER (PARTITION BY lane ORDER BY {order_by})"
    parent_offset = f"coalesce(sum(if(is_first, {count}, 0)) {window}, 0) - if(is_first, 0, {count})"
    child_offset = f"coalesce(sum({count}) {window}, 0)"
    return (
        rows.withColumn(
            "lane", F.expr(f"pmod(hash({', '.join(lane_key)}), {NUM_ID_BUCKETS})")
        )
        .repartition("lane")
        .withColumn("is_first", F.expr(is_first))
        .selectExpr(
            "* EXCEPT (lane)",
            f"({parent_offset}) * {NUM_ID_BUCKETS} + lane + {last_parent_id + 1} AS {parent_id}",
            f"{child_offset} * {NUM_ID_BUCKETS} + lane + {last_child_id + 1} AS {child_id}",
        )
    )


def _add_window_aggregates(
    rows: DataFrame, key: Sequence[str], order_by: str, aggs: AggregateSpecs
) -> DataFrame:
    window = _preceding_window_clause(key, order_by)
    return rows.selectExpr(
        "*",
        *(f"{func}({expr}) {window} AS {name}" for name, (func, expr) in aggs.items()),
    )


def _aggregate_preceding_segments(
    rows: DataFrame, key: Sequence[str], direction: str, aggs: AggregateSpecs
) -> DataFrame:
    """For each key and `segment`, aggregate the preceding segments into `before_<name>` columns."""
    segment_aggs = rows.groupBy(*key, "segment").agg(
        *(F.expr(f"{func}({expr}) AS {name}") for name, (func, expr) in aggs.items())
    )
    prefix_specs = {f"before_{name}": (func, name) for name, (func, _) in aggs.items()}
    return _add_window_aggregates(
        segment_aggs, key, f"segment {direction}", prefix_specs
    ).drop(*aggs)


def add_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    position: str,
    max_position: int,
    aggs: AggregateSpecs,
    reverse: bool = False,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, or null if there are none.

    `position` is an integer column, unique within each key and at most `max_position`. Hot keys
    with too many rows for one task are split into segments. Each segment is windowed separately
    and merged with the aggregates of the preceding segments.
    """
    direction = "DESC" if reverse else "ASC"
    order_by = f"{position} {direction}"
    n_hot_keys = 0
    if max_position > SEGMENT_ROWS:
        rows = materialize(rows, "unsegmented")
        hot_keys = rows.groupBy(*key).count().where(f"count > {SEGMENT_ROWS}")
        hot_keys, n_hot_keys = materialize_with_metrics(hot_keys, "crowded", "count(*)")
    if not n_hot_keys:
        return _add_window_aggregates(rows, key, order_by, aggs)

    segmented_df = rows.withColumn("segment", F.expr(f"{position} div {SEGMENT_ROWS}"))
    hot_rows = hot_join(segmented_df, hot_keys, key, "semi")
    prefix_aggs = materialize(
        _aggregate_preceding_segments(hot_rows, key, direction, aggs), "segments"
    )
    # Keys that are not hot get a null `share`, so each stays in a single window partition.
    joined_df = segmented_df.join(
        prefix_aggs.withColumn("share", F.col("segment")), [*key, "segment"], "left"
    )
    merge_exprs = [
        f"{_MERGE_TEMPLATES[func].format(name, f'before_{name}')} AS {name}"
        for name, (func, _) in aggs.items()
    ]
    return _add_window_aggregates(
        joined_df, [*key, "share"], order_by, aggs
    ).selectExpr(*rows.columns, *merge_exprs)
