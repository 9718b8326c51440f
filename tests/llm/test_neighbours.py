"""Tests for LSH forest nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from ratebook.llm.forest import LSHForest, compute_hyperplane_hashes
from ratebook.llm.neighbours import (
    ForestOptions,
    VectorIndex,
    build_index,
    search,
    plan_task_grid,
    tune_search_effort,
)
from tests.llm.support import make_df
from tests.support.compare import assert_same_rows


def make_vectors_df(spark, rows):
    return make_df(spark, "vec_id long, embedding array<float>", rows)


def generate_points(kind):
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((3000, 32))
    if kind == "clustered":
        points = (
            rng.standard_normal((60, 32))[rng.integers(60, size=3000)] + 0.15 * noise
        )
        return points / np.linalg.norm(points, axis=1, keepdims=True)
    noise[::3] = noise[0]
    return noise * rng.choice([0.5, 1, 1.5], (3000, 1))


@pytest.mark.parametrize(
    "kind", ["clustered", "spread out, of any length, a third alike"]
)
def test_search_meets_target_recall_with_exact_scores(spark, kind):
    points = generate_points(kind).astype(np.float32).astype(np.float64)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(
        vectors_df, ForestOptions(n_trees=16, shard_rows=1500, block_rows=64)
    )
    queries_df = vectors_df.where("vec_id % 20 = 0")
    tuning = tune_search_effort(index, queries_df, n_probes=60)
    results = np.array(
        sorted(search(index, queries_df, tuning.effort).collect())
    ).reshape(150, 20, 4)

    scores = points[::20] @ points.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    neighbour_scores = np.take_along_axis(scores, results[:, :, 2].astype(int), axis=1)
    assert np.allclose(results[:, :, 3], neighbour_scores, rtol=1e-12)
    assert (np.diff(results[:, :, 3]) <= 0).all()
    recall = np.mean(neighbour_scores >= np.sort(scores)[:, [-20]] - 1e-9)
    assert recall >= 0.9 and tuning.recall >= 0.95


def test_ascend_finds_row_at_exact_effort_and_prunes_other_clusters():
    points = generate_points("clustered")
    hashes = compute_hyperplane_hashes(points, n_trees=16, seed=1)
    forest = LSHForest(hashes)
    nearest = np.argsort(-points @ points[0])[:20]
    ((starts, ends),) = forest.descend(hashes[:1])
    efforts = forest.efforts(hashes[0], (ends - starts).sum(axis=1), nearest)
    for row, effort in zip(nearest, efforts):
        assert row in forest.ascend(starts, ends, effort)
        assert effort == 1 or row not in forest.ascend(starts, ends, effort - 1)
    assert len(forest.ascend(starts, ends, efforts.max())) < len(points) / 20


def test_every_query_in_large_block_finds_its_own_row():
    hashes = compute_hyperplane_hashes(generate_points("clustered"), n_trees=4, seed=1)
    forest = LSHForest(hashes)
    self_matches = [
        row in forest.ascend(*ranges, 1)
        for row, ranges in enumerate(forest.descend(hashes))
    ]
    assert self_matches == [True] * len(hashes)


def test_task_grid_shrinks_blocks_only_to_avoid_idle_partitions(spark):
    empty_df = make_vectors_df(spark, [])
    options = ForestOptions(shard_rows=10_000, block_rows=10_000)
    assert plan_task_grid(VectorIndex(empty_df, 10**8, options), 5 * 10**6) == (
        10_000,
        500,
    )
    assert plan_task_grid(VectorIndex(empty_df, 10_000, options), 3_000) == (1, 3)
    assert plan_task_grid(VectorIndex(empty_df, 0, options), 0) == (1, 1)


def test_search_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (5, [2, 1]),
        (3, [2, -1]),
        (4, [-1, 0]),
        (6, [1, 0, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9, 9])]
    )
    result_df = search(
        build_index(vectors_df), vectors_df.where("vec_id = 0 OR vec_id > 5"), effort=1
    )
    assert_same_rows(result_df, [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)])


def test_empty_input_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    index = build_index(empty_df)
    assert search(index, empty_df, tune_search_effort(index, empty_df).effort).isEmpty()
