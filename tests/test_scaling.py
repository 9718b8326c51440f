"""Tests for scalability on large, skewed tables."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from ratebook import open_tables
from ratebook.operators.routing import find_unmapped_lines
from ratebook.queries import catalog, history, mapping, pending, publishing
from ratebook.toolkit import combine, ordering
from ratebook.toolkit.combine import broadcast_if_small, hot_join
from ratebook.toolkit.ordering import (
    NUM_ID_BUCKETS,
    assign_ids,
    number_rows,
    add_running_aggregates,
)
from tests.support.compare import assert_same_rows, frame
from tests.support.settings import NO_BROADCAST, get_query_plan, settings

SKEW_JOIN_CONF = NO_BROADCAST | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_hot_join_matches_standard_join(spark, how):
    left = frame(spark, "k int, a int", [(1, 1), (1, 1), (2, 2), (None, 3), (4, 4)])
    right = frame(spark, "k int, b int", [(1, 5), (1, 6), (None, 7), (3, 8), (4, None)])
    assert_same_rows(hot_join(left, right, "k", how), left.join(right, "k", how))


def test_hot_join_splits_skewed_partition_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id AS v"
    )
    counts_df = skewed_df.groupBy("k").count()

    def uses_skew_join(joined_df):
        totals_df = (
            joined_df.groupBy("k").agg(F.expr("sum(v * count) AS n")).agg(F.max("n"))
        )
        totals_df.collect()
        return "skew=true" in get_query_plan(totals_df)

    with settings(spark, SKEW_JOIN_CONF):
        assert uses_skew_join(hot_join(skewed_df, counts_df, "k"))
        assert not uses_skew_join(
            skewed_df.join(counts_df, "k")
        ), "Spark now splits this; hot_join can go"


def test_broadcast_if_small_respects_size_threshold(spark, monkeypatch):
    def get_join_plan():
        return get_query_plan(
            spark.range(10).join(broadcast_if_small(spark.range(100)), "id")
        )

    with settings(spark, NO_BROADCAST):
        assert "Broadcast" in get_join_plan()
        monkeypatch.setattr(combine, "EVIDENTLY_SMALL_BYTES", 0)
        assert "Broadcast" in get_join_plan()
        monkeypatch.setattr(combine, "BROADCAST_BYTES", 100)
        assert "Broadcast" not in get_join_plan()


def test_large_mapping_keys_are_not_broadcast(spark, folder, monkeypatch):
    tables = open_tables(spark, folder)
    broadcast_df = find_unmapped_lines(tables.price_lines, tables.price_mapping)
    monkeypatch.setattr(combine, "EVIDENTLY_SMALL_BYTES", 0)
    shuffled_df = find_unmapped_lines(tables.price_lines, tables.price_mapping)
    assert "Broadcast" in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = Random(1).sample(range(-500, 500), 300)
    df = frame(spark, "v int", [(value,) for value in [*values, None]])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, n_rows = number_rows(df, [F.asc_nulls_last("v")], "n", after=10)
    assert n_rows == 301 and len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df, [(v, n) for n, v in enumerate([*sorted(values), None], start=11)]
    )
    assert number_rows(df.limit(0), ["v"], "n").n_rows == 0


def test_reserved_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(40_000).selectExpr("id AS k", "int(id % 3 + 1) AS wanted")
    original_rows, repartitioned_rows = (
        assign_ids(input_df, ["k"], "fresh", 2**40, "wanted").collect()
        for input_df in (df, df.repartition(3).orderBy(F.desc("k")))
    )
    assert_same_rows(original_rows, repartitioned_rows)
    ids = [
        row.fresh + step * NUM_ID_BUCKETS
        for row in original_rows
        for step in range(row.wanted)
    ]
    assert len(set(ids)) == len(ids) and min(ids) > 2**40


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("segment_rows", [7, 1000])
def test_running_aggregates_are_independent_of_segment_size(
    spark, monkeypatch, segment_rows, reverse
):
    monkeypatch.setattr(ordering, "SEGMENT_ROWS", segment_rows)
    rng = Random(2)
    rows = [
        (key, position, rng.choice([None, None, *range(-3, 4)]))
        for key, size in {"hot": 60, "cold": 4, "single": 1, None: 3}.items()
        for position in sorted(rng.sample(range(-1, 100), size), reverse=reverse)
    ]
    expected = []
    for _, group in groupby(rows, lambda row: row[0]):
        preceding = []
        for row in group:
            expected.append(
                (
                    *row,
                    *(agg(preceding) if preceding else None for agg in (min, max, sum)),
                )
            )
            preceding += [] if row[2] is None else [row[2]]
    aggregates = {
        f"{agg_name}_before": (agg_name, "v") for agg_name in ("min", "max", "sum")
    }
    df = frame(spark, "k string, position int, v int", rows)
    assert_same_rows(
        add_running_aggregates(df, ["k"], "position", 100, aggregates, reverse),
        expected,
    )


@pytest.mark.parametrize(
    "query",
    [
        catalog.current_price_list,
        mapping.target_cells,
        mapping.dead_mapping_rows,
        pending.conflicting_cells,
        pending.largest_price_changes,
        history.prices_as_of,
        history.price_intervals,
        publishing.publish_params,
    ],
)
def test_plans_avoid_non_equi_joins_single_partitions_and_python_udfs(
    spark, folder, query
):
    with settings(spark, NO_BROADCAST):
        plan = get_query_plan(query(spark, folder))
    for forbidden in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "EvalPython",
    ):
        assert forbidden not in plan


def test_largest_table_scan_uses_column_pruning_and_predicate_pushdown(spark, folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(history.draft_drift(spark, folder))
    (scan,) = (line for line in plan.splitlines() if "card_params" in line)
    assert "In(slot, [1,4])" in scan and "card_id" not in scan
