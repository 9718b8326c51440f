"""Graph algorithms that need few Spark jobs, even on graphs with very long paths."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.toolkit.combine import hot_join
from ratebook.toolkit.ordering import add_running_aggregates
from ratebook.toolkit.scratch import materialize, materialize_with_metrics

# Iterations after which the dependency chains are deep enough for pointer jumping to pay off.
PLAIN_SWEEPS = 6


def _run_star_contraction_step(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to its smallest neighbour.

    Edges point from `high` to `low`. `has_moved` flags edges changed by either phase (large-star
    or small-star).
    """
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    large_star = hot_join(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS has_moved"
    )
    min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("smallest"))
    small_star = hot_join(large_star, min_neighbours, "high").selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "has_moved OR low != smallest AS has_moved",
    )
    return small_star.groupBy("high", "low").agg(
        F.bool_or("has_moved").alias("has_moved")
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack(batch.columns) for batch in batches]
        if not edge_arrays:
            return
        nodes, pairs = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        root = np.arange(len(nodes))
        pairs = pairs.reshape(-1, 2)
        while len(pairs):
            np.minimum.at(root, pairs.max(axis=1), pairs.min(axis=1))
            while (root != root[root]).any():
                root = root[root]
            pairs = root[pairs]
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        is_leaf = nodes != nodes[root]
        yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[root][is_leaf]})

    return edges.mapInArrow(contract_partition, "high long, low long")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has two columns of node ids. Edges are first contracted within each partition. The
    result is merged with the alternating algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which roughly halves every path length per iteration.
    """
    directed_edges = edges.toDF("a", "b").selectExpr(
        "bigint(greatest(a, b)) AS high", "bigint(least(a, b)) AS low"
    )
    stars = _contract_partitions(directed_edges.where("high != low").distinct())
    stars, n_active = materialize_with_metrics(stars, "edges", "count(*)")
    while n_active:
        stars = _run_star_contraction_step(stars.select("high", "low"))
        stars, n_active = materialize_with_metrics(
            stars, "stars", "count_if(has_moved)"
        )
    return stars.selectExpr("high AS node", "low AS root")


def _compute_chain_depths(blockers: DataFrame) -> DataFrame:
    """Compute each job's depth along `blocker` links only, using pointer jumping."""
    links = blockers.selectExpr("turn", "blocker", "coalesce(distance, 1) AS depth")
    n_active = 1
    while n_active:
        parent_links = links.selectExpr(
            "turn AS blocker", "blocker AS further", "depth AS more"
        )
        next_links = hot_join(links, parent_links, "blocker", "left").selectExpr(
            "turn", "further AS blocker", "depth + coalesce(more, 0) AS depth"
        )
        links, n_active = materialize_with_metrics(
            next_links, "jumps", "count(blocker)"
        )
    return links.select("turn", "depth")


def compute_dependency_depths(
    job_resources: DataFrame, resource_col: str, max_turn: int
) -> DataFrame:
    """Compute each job's `depth`: 1 plus the maximum depth of earlier jobs that share a resource.

    `job_resources` has one row per job and resource, with jobs identified by `turn`. Each iteration
    propagates depths through every resource's entire queue, so a heavily contended resource needs
    no extra iterations. Chains that span many resources are shortened by pointer jumping.
    """
    queues = add_running_aggregates(
        job_resources, [resource_col], "turn", max_turn, {"place": ("sum", "1")}
    )
    queues = queues.selectExpr("turn", resource_col, "coalesce(place, 0) AS place")
    queues = materialize(queues, "line")
    depths = queues.groupBy("turn").agg(F.expr("max(place) + 1 AS depth"))
    max_delay_spec = {"ahead": ("max", "struct(depth - place AS delay, turn, place)")}
    required_depth = "coalesce(ahead.delay + place, 1)"
    blocker_link = "struct(ahead.turn AS blocker, place - ahead.place AS distance)"
    for iteration in count(1):
        with_depths = hot_join(queues, depths, "turn")
        updates = (
            add_running_aggregates(
                with_depths, [resource_col], "turn", max_turn, max_delay_spec
            )
            .groupBy("turn")
            .agg(
                F.expr(f"max({required_depth}) > max(depth) AS has_grown"),
                F.expr(f"max_by({blocker_link}, {required_depth}) AS link"),
                F.expr(f"max({required_depth}) AS depth"),
            )
        )
        updates, n_changed = materialize_with_metrics(
            updates, "depths", "count_if(has_grown)"
        )
        depths = updates.select("turn", "depth")
        if not n_changed:
            return depths
        if iteration >= PLAIN_SWEEPS:
            depths = _compute_chain_depths(updates.select("turn", "link.*"))
