"""Detect benchmark contamination, including reordered or edited items, with greedy string tiling.

A seed is a word n-gram of the minimum tile length, so every tile consists of seeds shared by the
document and the item. The corpus is scanned once and reduced to excerpts: the words covered by
seeds that pass a fixed-size Bloom filter of the benchmark. Excerpts are joined to items on seed,
and only pairs that could reach the coverage threshold are tiled. None of these pruning steps
introduces false negatives.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.texts import document_key, map_text_batches
from ratebook.llm.tiling import find_greedy_tiles
from ratebook.llm.words import (
    covered,
    normalize_texts,
    compute_list_offsets,
    rolling_hashes,
    split_words,
)
from ratebook.toolkit.combine import broadcast_if_small, hot_join
from ratebook.toolkit.scratch import materialize

# The Bloom filter is 16 MiB regardless of benchmark size. Its false positive rate stays below 2%
# up to ten million seeds; exceeding that only makes the join more expensive.
_FILTER_BITS = 27
_PROBE_SHIFTS = (64 - _FILTER_BITS, 64 - 2 * _FILTER_BITS)

# Seeds shared by more items than this count as template text, e.g. "which of the following".
_TEMPLATE_ITEMS = 16

_EXCERPT = pa.struct(
    {
        "places": pa.list_(pa.int64()),
        "tokens": pa.list_(pa.int64()),
        "seeds": pa.list_(pa.int64()),
    }
)


class TilingOptions(NamedTuple):
    """Thresholds for greedy string tiling.

    min_match: minimum tile length in words.
    min_coverage: fraction of an item's words that tiles must cover, in (0, 1].
    """

    min_match: int = 4
    min_coverage: float = 0.5


def _filter_seeds(min_match: int, bloom=None) -> Column:
    """Extract each text's seeds along with the positions and hashes of the words they cover.

    If a broadcast Bloom filter is given, only seeds that pass it are kept.
    """

    def extract_excerpts(texts: pa.Array) -> pa.Array:
        words = split_words(normalize_texts(texts))
        tokens = words.hashes()
        starts = words.window_starts(min_match)
        seeds = rolling_hashes(tokens, min_match)
        for shift in _PROBE_SHIFTS if bloom else ():
            bits = (seeds[starts] >> shift) % 2**_FILTER_BITS
            starts = starts[bloom.value[bits // 64] >> (bits % 64) & 1 == 1]
        covered_idx = np.flatnonzero(covered(starts, min_match, len(tokens)))

        def group_by_text(values: np.ndarray, word_idx: np.ndarray) -> pa.Array:
            offsets = compute_list_offsets(words.owners[word_idx], words.n_texts)
            return pa.ListArray.from_arrays(offsets, values.view(np.int64))

        positions = covered_idx - words.offsets()[words.owners[covered_idx]]
        arrays = [
            group_by_text(positions, covered_idx),
            group_by_text(tokens[covered_idx], covered_idx),
            group_by_text(seeds[starts], starts),
        ]
        return pa.StructArray.from_arrays(arrays, _EXCERPT.names)

    return map_text_batches("text", extract_excerpts, _EXCERPT)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    probes = ", ".join(
        f"shiftrightunsigned(seed, {n}) % {2**_FILTER_BITS}" for n in _PROBE_SHIFTS
    )
    bitmasks = (
        seeds.selectExpr(f"explode(array({probes})) AS bit")
        .groupBy(F.expr("bit div 64 AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(2**_FILTER_BITS // 64, np.uint64)
    bloom[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy().view(np.uint64)
    return bloom


def _covered_word_count_sql(starts_sql: str, min_match: int) -> str:
    """Build SQL that counts the words covered by seeds at the start positions in `starts_sql`."""
    positions_sql = (
        f"transform({starts_sql}, start -> sequence(start, start + {min_match - 1}))"
    )
    return f"size(array_distinct(flatten({positions_sql})))"


def _with_template_starts(items: DataFrame, min_match: int) -> DataFrame:
    """Add `assumed`: start positions of seeds that are assumed to match and skipped in the join.

    These are the item's most frequent template seeds, taken while their combined coverage stays
    below `needed` words. A document containing only template text is therefore not paired with
    the items that use that template.
    """
    seeds = items.selectExpr("item", "posexplode(seeds) AS (start, seed)")
    seed_counts = seeds.groupBy("seed").agg(F.count("*").alias("n_items"))
    starts_by_frequency = (
        "sort_array(collect_list(struct(-n_items, start))).start AS starts"
    )
    templates = hot_join(
        seeds, seed_counts.where(f"n_items > {_TEMPLATE_ITEMS}"), "seed"
    )
    templates = templates.groupBy("item").agg(F.expr(starts_by_frequency))
    below_threshold = (
        f"{_covered_word_count_sql('slice(starts, 1, n + 1)', min_match)} < needed"
    )
    assumed_starts = F.expr(
        f"coalesce(filter(starts, (one, n) -> {below_threshold}), array())"
    )
    return (
        items.join(templates, "item", "left")
        .withColumn("assumed", assumed_starts)
        .drop("starts")
    )


def _prepare_benchmark_items(benchmark: DataFrame, options: TilingOptions) -> DataFrame:
    deduplicated = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    item_key = F.struct("item_id", F.xxhash64("text").alias("digest"))
    items = deduplicated.select(
        item_key.alias("item"), _filter_seeds(options.min_match).alias("words")
    )
    threshold_sql = f"ceil(size(words.tokens) * {options.min_coverage}) AS needed"
    items = materialize(
        items.selectExpr("item", "words.tokens", "words.seeds", threshold_sql), "items"
    )
    return materialize(_with_template_starts(items, options.min_match), "seeded")


def _compute_tiles(min_match: int) -> Column:
    def tile_excerpt(
        pattern: np.ndarray, tokens: np.ndarray, positions: np.ndarray
    ) -> list[tuple]:
        # Insert a sentinel token at each gap in the excerpt so that no tile can span it.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        text, positions = np.insert(tokens, gaps, 0), np.insert(positions, gaps, -1)
        tiles = find_greedy_tiles(
            pattern.view(np.uint64), text.view(np.uint64), min_match
        )
        return [(p, positions[t], length) for p, t, length in tiles]

    fields = dict.fromkeys(["item_start", "doc_start", "length"], pa.int64())

    def tile_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            results = [
                tile_excerpt(*(cell.values.to_numpy() for cell in row))
                for row in zip(*batch)
            ]
            yield pa.array(results, pa.list_(pa.struct(fields)))

    return_type = "array<struct<item_start: long, doc_start: long, length: long>>"
    return F.arrow_udf(tile_batches, return_type)("pattern", "tokens", "places")


def _match_documents(
    docs: DataFrame, benchmark: DataFrame, options: TilingOptions
) -> DataFrame:
    """Return the `document` key, `item_id`, `coverage` and `tiles` of each document-item match."""
    min_match = options.min_match
    if min_match < 1 or not 0 < options.min_coverage <= 1:
        raise ValueError(
            "A tile has at least one word, and coverage is above 0 and at most 1."
        )
    items = _prepare_benchmark_items(benchmark, options)
    seeds = items.selectExpr("item", "assumed", "posexplode(seeds) AS (start, seed)")
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(seeds))
    excerpts = docs.select(
        document_key().alias("document"), _filter_seeds(min_match, bloom).alias("e")
    )
    excerpts = excerpts.selectExpr(
        "document", "inline(filter(array(e), e -> size(e.seeds) > 0))"
    )
    excerpts = materialize(excerpts.distinct(), "excerpts")

    item_seeds = seeds.where("NOT array_contains(assumed, start)").drop("assumed")
    doc_seeds = excerpts.selectExpr(
        "document", "explode(array_distinct(seeds)) AS seed"
    )
    seed_matches = hot_join(doc_seeds, item_seeds, "seed").groupBy("document", "item")
    seed_matches = seed_matches.agg(F.collect_set("start").alias("starts"))
    can_reach_threshold = (
        f"{_covered_word_count_sql('starts || assumed', min_match)} >= needed"
    )
    patterns = items.selectExpr("item", "assumed", "needed", "tokens AS pattern")
    candidates = hot_join(seed_matches, patterns, "item", also=can_reach_threshold)
    tiled = hot_join(candidates, excerpts, "document").withColumn(
        "tiles", _compute_tiles(min_match)
    )
    n_covered = "aggregate(tiles.length, 0L, (total, length) -> total + length)"
    tiled = tiled.selectExpr(
        "document",
        "item.item_id",
        f"{n_covered} / size(pattern) AS coverage",
        "tiles",
        f"{n_covered} >= needed AS suffices",
    )
    return materialize(tiled, "tiled").where("suffices").drop("suffices")


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, options: TilingOptions = TilingOptions()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `coverage` and `tiles` for pairs meeting the coverage threshold.

    Words are lowercased alphanumeric runs, and tile positions are zero-based word offsets. Items
    are deduplicated by text, keeping the lowest ID, and duplicate documents are reported once.
    Null texts and texts shorter than `min_match` words never match. Null IDs are preserved.
    """
    matches = _match_documents(docs, benchmark, options)
    return matches.select("document.doc_id", "item_id", "coverage", "tiles")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: TilingOptions = TilingOptions()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag and matched item count (`n_items`).

    `coverage` and `item_id` describe the highest-coverage match, with ties broken by lowest ID.
    They are 0 and null for clean rows. See `find_benchmark_matches` for edge case handling.
    """
    best_matches = _match_documents(docs, benchmark, options).groupBy("document")
    best_matches = best_matches.agg(
        F.expr("count(*) AS n"), F.expr("min((-coverage AS negated, item_id)) AS top")
    )
    doc_keys = docs.select(document_key().alias("document"))
    return hot_join(doc_keys, best_matches, "document", "left").selectExpr(
        "document.doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "coalesce(-top.negated, 0) AS coverage",
        "top.item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: TilingOptions = TilingOptions()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        _match_documents(docs, benchmark, options).select("document")
    )
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    return hot_join(keyed_docs, contaminated_keys, "document", "anti").select("row.*")
