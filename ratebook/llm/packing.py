"""Build training batches using length buckets chosen to minimise padding."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.texts import document_key
from ratebook.llm.tokens import Tokenizer
from ratebook.toolkit.combine import hot_join
from ratebook.toolkit.ordering import number_rows
from ratebook.toolkit.scratch import materialize


class PackingOptions(NamedTuple):
    """max_length: maximum tokens per sequence. Longer documents are split into several sequences.
    n_buckets: maximum number of length buckets.
    batch_tokens: maximum tokens per batch, including padding.
    """

    max_length: int = 2_048
    n_buckets: int = 16
    batch_tokens: int = 65_536


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return at most `n_buckets` padded lengths that minimise total padding.

    `lengths` (distinct, ascending) and `counts` form a histogram. The optimal start of the last
    bucket never decreases as lengths are added, so each dynamic programming layer is solved by
    divide and conquer.
    """
    n = len(lengths)
    cum_counts = np.append(0, np.cumsum(counts))
    costs = cum_counts * np.append(0, lengths)
    backpointers = [np.zeros(n + 1, int)]
    for _ in range(min(n_buckets, n) - 1):
        prev_costs = costs
        costs = costs.copy()
        starts = np.zeros(n + 1, int)
        stack = [(1, n, 0, n - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                totals = (
                    prev_costs[candidates]
                    + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
                )
                costs[end], starts[end] = totals.min(), min_start + totals.argmin()
                stack += [
                    (low, end - 1, min_start, starts[end]),
                    (end + 1, high, starts[end], max_start),
                ]
        backpointers.append(starts)
    ends = [n]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return lengths[[end - 1 for end in reversed(ends) if end]]


def _assign_length_buckets(histogram: pa.Table, options: PackingOptions) -> pa.Table:
    """Map each `length` to its bucket, along with the bucket's row and batch offsets."""
    lengths = histogram["length"].to_numpy()
    counts = histogram["count"].to_numpy()
    boundaries = find_optimal_boundaries(lengths, counts, options.n_buckets)
    buckets = np.searchsorted(boundaries, lengths)
    bucket_sizes = np.diff(
        np.cumsum(counts)[np.searchsorted(lengths, boundaries)], prepend=0
    )
    batch_size = options.batch_tokens // boundaries.clip(min=1)
    n_batches = -(-bucket_sizes // batch_size)
    per_bucket = {
        "padded_length": boundaries,
        "batch_size": batch_size,
        "earlier_rows": np.cumsum(bucket_sizes) - bucket_sizes,
        "earlier_batches": np.cumsum(n_batches) - n_batches,
    }
    per_length = {name: values[buckets] for name, values in per_bucket.items()}
    return pa.table({"length": lengths, "bucket": buckets, **per_length})


def plan_batches(
    docs: DataFrame, tokenizer: Tokenizer, options: PackingOptions = PackingOptions()
) -> DataFrame:
    """Assign every token of every row to exactly one batch. Return one row per sequence:

    doc_id, digest: the source document's id and text hash.
    start, length: the sequence's token range within the document.
    bucket, padded_length: the zero-based bucket index and the length that the bucket pads to.
    batch_id, slot: zero-based batch and row indices. Only a bucket's last batch may be partial.

    Sequences in a bucket are shuffled deterministically by hash. A null or empty text produces
    one sequence of length 0. Duplicate rows and rows with null ids are packed like any other.
    Columns other than `doc_id` and `text` are ignored.
    """
    max_length = options.max_length
    if not 1 <= max_length <= options.batch_tokens or options.n_buckets < 1:
        raise ValueError(
            "A batch must hold one longest sequence, and there must be a bucket."
        )
    token_counts = docs.select(
        document_key().alias("document"), tokenizer.count("text").alias("n")
    )
    starts_expr = f"explode(sequence(0, greatest(n - 1, 0), {max_length})) AS start"
    chunks = token_counts.selectExpr("document.*", "n", starts_expr)
    sequences = chunks.withColumn(
        "length", F.expr(f"least(n - start, {max_length})")
    ).drop("n")
    sequences = materialize(sequences, "sequences")

    # Safe to collect and broadcast: the histogram and bucket table have <= max_length + 1 rows.
    histogram = sequences.groupBy("length").count().toArrow().sort_by("length")
    buckets = docs.sparkSession.createDataFrame(
        _assign_length_buckets(histogram, options)
    )
    bucketed = sequences.join(F.broadcast(buckets), "length")
    sort_keys = [
        "bucket",
        F.xxhash64("doc_id", "digest", "start"),
        "doc_id",
        "digest",
        "start",
    ]
    numbered = number_rows(bucketed, sort_keys, "place", after=-1).rows
    return numbered.selectExpr(
        *sequences.columns,
        "bucket",
        "padded_length",
        "earlier_batches + (place - earlier_rows) div batch_size AS batch_id",
        "(place - earlier_rows) % batch_size AS slot",
    )


def build_padded_batches(
    plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer, pad_id: int
) -> DataFrame:
    """Return the padded `input_ids` matrix and unpadded `lengths` for each `batch_id` in a plan."""
    unique_docs = docs.select(document_key().alias("document"), "text").dropDuplicates(
        ["document"]
    )
    token_ranges = plan.groupBy(F.struct("doc_id", "digest").alias("document")).agg(
        F.expr("collect_set((start, length)) AS cuts")
    )
    encoded = unique_docs.join(token_ranges, "document").withColumn(
        "ids", tokenizer.ids("text")
    )
    sequences = encoded.selectExpr(
        "inline(transform(cuts, cut -> (struct(document.doc_id, document.digest, cut.start)"
        " AS sequence, slice(ids, int(cut.start) + 1, int(cut.length)) AS ids)))"
    )
    keyed_plan = plan.withColumn("sequence", F.struct("doc_id", "digest", "start"))
    padded_expr = f"ids || array_repeat({pad_id}, int(padded_length - length))"
    return (
        hot_join(keyed_plan, sequences, "sequence")
        .groupBy("batch_id")
        .agg(
            F.expr(
                f"sort_array(collect_list((slot, length, {padded_expr} AS ids))) AS members"
            )
        )
        .selectExpr("batch_id", "members.ids AS input_ids", "members.length AS lengths")
    )
