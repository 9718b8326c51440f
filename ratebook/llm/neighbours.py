"""Approximate nearest neighbour search by inner product, using sharded LSH forests.

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors cause no skew.
Each query block searches every shard's forest and scores the candidates exactly, then Spark merges
the top results. Search effort is tuned against brute force because it depends on the data: only a
small fraction of a shard must be searched for clustered vectors, and a large one for uniform ones.

Maximum inner product search is reduced to angular search by adding one coordinate that gives all
indexed vectors the same norm (Neyshabur and Srebro, 2015).
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.forest import QUERY_BATCH_SIZE, LSHForest, compute_hyperplane_hashes
from ratebook.toolkit.scratch import materialize, materialize_with_metrics

_TASK_KEY = ["size", "shard", "block"]
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "effort": pa.int64(),
    }
)


class ForestOptions(NamedTuple):
    """Options for the sharded LSH forest.

    `shard_rows` and `block_rows` are approximate limits on indexed rows and queries per task.
    Shards are replicated per block and blocks per shard, so equal sizes minimise the shuffle.
    """

    n_trees: int = 64
    shard_rows: int = 16_384
    block_rows: int = 16_384
    seed: int = 2005


class VectorIndex(NamedTuple):
    """Hashed vectors. `rows` has columns `vec_id`, `vector` and `hashes` (one hash per tree)."""

    rows: DataFrame
    n_rows: int
    options: ForestOptions


class TuningResult(NamedTuple):
    """The search effort (forest entries retrieved per shard) and its measured recall."""

    effort: int
    recall: float


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    valid = valid.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return valid.groupBy("vec_id").agg(F.max("embedding").alias("vector"))


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _hashes(options: ForestOptions, max_norm: float | None) -> Column:
    """Hash vectors augmented to norm `max_norm`. Pass None to hash queries unchanged."""

    def hash_batch(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        hashes = np.zeros((len(vectors), options.n_trees), np.uint32)
        for dim in np.unique(dims):
            points = _to_matrix(vectors.filter(dims == dim)).astype(np.float64) / (
                max_norm or 1
            )
            extra_coord = np.sqrt(
                (1 - np.square(points).sum(axis=1)).clip(min=0)
            ) * bool(max_norm)
            augmented = np.column_stack([points, extra_coord])
            hashes[dims == dim] = compute_hyperplane_hashes(
                augmented, options.n_trees, options.seed
            )
        offsets = np.arange(len(vectors) + 1) * options.n_trees
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int32).ravel())

    return F.arrow_udf(hash_batch, "array<int>")("vector")


def _hash_vectors(
    vectors: DataFrame, options: ForestOptions, max_norm: float | None = None
) -> VectorIndex:
    hashed = vectors.withColumn("hashes", _hashes(options, max_norm))
    return VectorIndex(*materialize_with_metrics(hashed, "hashed", "count(*)"), options)


def build_index(
    vectors: DataFrame, options: ForestOptions = ForestOptions()
) -> VectorIndex:
    """Build an index of the `embedding` column, keyed by `vec_id`.

    Rows are dropped if the id is null or the vector is null, zero or has a null or non-finite
    component. Duplicate ids keep the lexicographically greatest vector. Vectors of different
    dimensions are never compared in a search. Other columns are ignored.
    """
    valid = materialize(_clean_vectors(vectors), "vectors")
    max_norm_df = valid.selectExpr(
        "max(aggregate(vector, 0D, (length, x) -> hypot(length, x)))"
    )
    return _hash_vectors(valid, options, max_norm_df.first()[0])


class _Scorer:
    """Scores and ranks a query's candidates within one shard."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        scaled = vectors / np.abs(vectors).max()
        self._coarse = (scaled / np.linalg.norm(scaled, axis=1).max()).astype(
            np.float32
        )
        self._gathered = np.empty_like(self._coarse)

    def best(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k rows and their float64 scores, breaking ties by input order.

        A float32 pass first prunes rows that miss the top k by more than the rounding error bound.
        """
        if len(rows) > k:
            scaled_query = (query / np.abs(query).max()).astype(np.float32)
            approx_scores = (
                self._coarse.take(rows, 0, self._gathered[: len(rows)], "clip")
                @ scaled_query
            )
            error_bound = (
                (len(query) + 4)
                * np.finfo(np.float32).eps
                * np.linalg.norm(scaled_query)
            )
            rows = rows[
                approx_scores >= np.partition(approx_scores, -k)[-k] - 2 * error_bound
            ]
        scores = (self._vectors[rows].astype(np.float64) * query).sum(axis=1)
        order = np.argsort(-scores, kind="stable")[:k]
        return rows[order], scores[order]


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, effort: int | None
) -> pa.Table:
    """Return each query's top k in a shard. Brute force also reports the effort to find them."""
    if not len(shard) or not len(block):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    shard, results = shard.sort_by("vec_id"), []
    ids = shard["vec_id"].to_numpy()
    scorer = _Scorer(_to_matrix(shard["vector"]))
    forest = LSHForest(_to_matrix(shard["hashes"]).view(np.uint32))
    hashes = _to_matrix(block["hashes"]).view(np.uint32)
    query_inputs = (
        block["vec_id"].to_numpy(),
        _to_matrix(block["vector"]),
        hashes,
        forest.descend(hashes),
    )
    for query_id, query, query_hashes, (starts, ends) in zip(*query_inputs):
        rows = forest.ascend(starts, ends, effort) if effort else np.arange(len(ids))
        rows, scores = scorer.best(query, rows, k + 1)
        non_self = np.flatnonzero(ids[rows] != query_id)[:k]
        required_effort = effort or forest.efforts(
            query_hashes, (ends - starts).sum(axis=1), rows[non_self]
        )
        results.append(
            np.broadcast_arrays(
                query_id, ids[rows[non_self]], scores[non_self], required_effort
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], _SEARCH_RESULT_SCHEMA
    )


def plan_task_grid(index: VectorIndex, n_queries: int) -> tuple[int, int]:
    """Return the shard and query block counts. Blocks shrink only to avoid idle partitions."""
    n_shards = max(ceil(index.n_rows / index.options.shard_rows), 1)
    n_partitions = int(index.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_blocks = min(n_partitions / n_shards, n_queries / QUERY_BATCH_SIZE)
    return n_shards, ceil(max(n_queries / index.options.block_rows, min_blocks, 1))


def _search_top_k(
    index: VectorIndex, queries: VectorIndex, k: int, effort: int | None
) -> DataFrame:
    """Return the top k neighbours per query at `effort`, or by brute force if it is None."""
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    n_shards, n_blocks = plan_task_grid(index, queries.n_rows)

    def group_by_task(df: DataFrame, shard_expr: str, block_expr: str):
        tasks = df.selectExpr(
            "*", "size(vector) AS size", f"{shard_expr} shard", f"{block_expr} block"
        )
        return tasks.groupBy(_TASK_KEY)

    shards = group_by_task(
        index.rows,
        f"pmod(hash(vec_id), {n_shards})",
        f"explode(sequence(0, {n_blocks - 1}))",
    )
    blocks = group_by_task(
        queries.rows,
        f"explode(sequence(0, {n_shards - 1}))",
        f"pmod(hash(vec_id), {n_blocks})",
    )
    candidates = shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, effort),
        "query_id long, vec_id long, score double, effort long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "effort"
    )
    return ranked.where(F.col("rank") <= k)


def tune_search_effort(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    n_probes: int = 256,
) -> TuningResult:
    """Find the minimum effort to reach `recall` against brute force on up to `n_probes` queries."""
    probes = _clean_vectors(queries).orderBy(F.xxhash64("vec_id")).limit(n_probes)
    exact = _search_top_k(index, _hash_vectors(probes, index.options), k, effort=None)
    efforts = exact.select("effort").toArrow()["effort"].to_numpy()
    if not len(efforts):
        return TuningResult(1, 1.0)
    effort = int(np.quantile(efforts, recall, method="higher"))
    return TuningResult(effort, float(np.mean(efforts <= effort)))


def search(
    index: VectorIndex, queries: DataFrame, effort: int, k: int = 20
) -> DataFrame:
    """Return approximate k nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    The score is the double-precision inner product, with ties broken by smaller id. Results exclude
    the query's own id and include all other rows if there are fewer than k. Queries use the same
    input columns and are filtered and deduplicated in the same way as in `build_index`.
    """
    min_effort = index.options.n_trees * (k + 1)
    hashed = _hash_vectors(_clean_vectors(queries), index.options)
    return _search_top_k(index, hashed, k, max(effort, min_effort)).drop("effort")
