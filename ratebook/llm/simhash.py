"""Near-duplicate detection using SimHash with pigeonhole blocking.

Two fingerprints within Hamming distance k differ in at most k blocks. Each choice of k blocks to
exclude defines a table, so near duplicates share a bucket in at least one table (Manku, Jain and
Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).

Identical fingerprints are deduplicated before any join. Oversized buckets are split before joining,
by subdividing the bits on which their members may still differ into new blocks.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratebook.llm.texts import document_key, map_texts
from ratebook.toolkit.combine import broadcast_if_small, hot_join, union_all
from ratebook.toolkit.graphs import connected_components
from ratebook.toolkit.scratch import materialize, materialize_with_metrics

HASH_SEED = 42


class SimHashOptions(NamedTuple):
    """shingle_words: number of words per shingle.
    max_distance: maximum Hamming distance between near-duplicate fingerprints.
    bucket_size: maximum fingerprints in a bucket before it is split. Does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_size: int = 256


class _Table(NamedTuple):
    """A table that buckets the fingerprints of table `parent` by all bits except the `free` ones.

    A near-duplicate pair can collide in several tables. To avoid duplicates, a table only emits
    pairs that differ in every one of its `telling` blocks.
    """

    parent: int
    free: list[int]
    telling: list[list[int]]


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, counting duplicates. A text with too few words forms a
    single shingle; a null text or one without words has fingerprint 0.
    """

    def compute_simhash(text: str) -> int:
        words = text.encode().lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        is_set = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
        return np.packbits(is_set).view(np.int64).item()

    return map_texts(text, compute_simhash, pa.int64())


def _bit_mask(bits: list[int]) -> int:
    return sum(-(2**63) if bit == 63 else 2**bit for bit in bits)


def _refine_tables(tables: list[_Table], max_distance: int) -> Iterator[_Table]:
    """Split each table's free bits into blocks and yield child tables that leave a third free."""
    n_blocks = 3 * max_distance
    for parent_id, table in enumerate(tables):
        blocks = [
            table.free[offset::n_blocks]
            for offset in range(min(n_blocks, len(table.free)))
        ]
        for free_blocks in combinations(range(len(blocks)), max_distance):
            free_bits = sorted(bit for block in free_blocks for bit in blocks[block])
            must_differ = [
                blocks[block] for i, block in enumerate(free_blocks) if block != i
            ]
            yield _Table(parent_id, free_bits, table.telling + must_differ)


def _assign_buckets(members: DataFrame, tables: list[_Table]) -> DataFrame:
    """Bucket each `fingerprint` in the child tables of its `parent`, dropping singleton buckets."""
    layouts = pa.table(
        {
            "table": pa.array(range(len(tables)), pa.int32()),
            "parent": pa.array([table.parent for table in tables], pa.int32()),
            "free": pa.array([_bit_mask(table.free) for table in tables], pa.int64()),
            "telling": pa.array(
                [[*map(_bit_mask, t.telling)] for t in tables], pa.list_(pa.int64())
            ),
        }
    )
    layouts = broadcast_if_small(members.sparkSession.createDataFrame(layouts))
    bucketed = members.join(layouts, "parent").selectExpr(
        "table", "fingerprint & ~free AS key", "fingerprint"
    )
    sizes = (
        bucketed.groupBy("table", "key")
        .agg(F.count("*").alias("size"))
        .where("size > 1")
    )
    candidates = hot_join(bucketed, sizes, ["table", "key"])
    return candidates.join(layouts.select("table", "telling"), "table")


def _verified_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    others = members.selectExpr("table", "key", "fingerprint AS other")
    is_match = (
        f"fingerprint < other AND bit_count(fingerprint ^ other) <= {max_distance} "
        "AND forall(telling, block -> ((fingerprint ^ other) & block) != 0)"
    )
    return hot_join(members, others, ["table", "key"], also=is_match).select(
        "fingerprint", "other"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Return each pair `fingerprint` < `other` within the distance once. Input must be distinct."""
    distance = options.max_distance
    if not 0 <= distance <= 6:
        raise ValueError("Pigeonhole blocks of 64 bits serve distances from 0 to 6.")
    # A bucket with b free bits has at most 2**b members, so splitting always terminates.
    limit = max(options.bucket_size, 2**distance)
    tables = [_Table(0, list(range(64)), [])]
    pairs = []
    oversized = fingerprints.selectExpr("fingerprint", "0 AS parent")
    n_oversized = 1
    while n_oversized:
        tables = list(_refine_tables(tables, distance))
        members, n_oversized = materialize_with_metrics(
            _assign_buckets(materialize(oversized, "crowded"), tables),
            "buckets",
            f"count_if(size > {limit})",
        )
        pairs.append(_verified_pairs(members.where(f"size <= {limit}"), distance))
        oversized = members.where(f"size > {limit}").selectExpr(
            "fingerprint", "table AS parent"
        )
    return union_all(pairs)


def _cluster_documents(docs: DataFrame, options: SimHashOptions) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and its cluster's smallest key as `first`."""
    fingerprints = docs.select(
        document_key().alias("document"),
        fingerprint("text", options.shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    min_key = F.expr(
        "min(struct(document.doc_id IS NULL AS lacks_id, document)) AS least"
    )
    nodes = materialize(fingerprints.groupBy("fingerprint").agg(min_key), "nodes")
    roots = connected_components(find_near_duplicate_pairs(nodes, options))
    nodes = nodes.join(roots, F.expr("node = fingerprint"), "left").selectExpr(
        "fingerprint", "least", "coalesce(root, fingerprint) AS root"
    )
    canonical_keys = nodes.groupBy("root").agg(
        F.min("least")["document"].alias("first")
    )
    canonical_keys = hot_join(nodes, canonical_keys, "root").select(
        "fingerprint", "first"
    )
    return hot_join(fingerprints, canonical_keys, "fingerprint")


def assign_simhash_groups(
    docs: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits) and `component_id`.

    `component_id` is the smallest id in the row's connected component, including its own. Null and
    empty texts are matched like any other, and duplicate rows are preserved. Rows with a null id
    are also clustered; `component_id` is null only if no member has an id. Columns other than
    `doc_id` and `text` are ignored.
    """
    return _cluster_documents(docs, options).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "first.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    decisions = (
        _cluster_documents(docs, options)
        .groupBy("document", F.expr("document = first AS stays"))
        .count()
    )
    duplicates = decisions.where("NOT stays OR count > 1")
    duplicates, n_repeated = materialize_with_metrics(
        duplicates, "duplicates", "count_if(stays)"
    )
    keys_to_drop = broadcast_if_small(duplicates.where("NOT stays").select("document"))
    rows = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    retained = hot_join(rows, keys_to_drop, "document", "anti")
    return (retained.dropDuplicates(["document"]) if n_repeated else retained).select(
        "row.*"
    )
