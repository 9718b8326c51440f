"""Extract the main text of web pages, detecting boilerplate by per-host repetition and markup.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings
shared by distinct pages. Blocks covered by those substrings are boilerplate; unique text is kept.

Large hosts are sharded without missing repeats: a substring found in a given fraction of a host's
pages reaches that fraction in at least one shard (Savasere, Omiecinski and Navathe, 1995). Each
shard's suffix array therefore generates candidates, which are then counted across all shards.

Repetition alone would miss ads that change on every page and remove sentences quoted by two
articles. Markup resolves these cases: elements marked as boilerplate are dropped, and text inside
an `<article>` is dropped only if it repeats on nearly all of the host's pages.
"""

from collections import Counter
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ratebook.llm.markup import ARTICLE, PLAIN, visible_blocks
from ratebook.llm.suffixes import find_shared_substrings
from ratebook.llm.texts import map_texts
from ratebook.llm.words import covered, rolling_hashes, split_words
from ratebook.toolkit.combine import broadcast_if_small, hot_join
from ratebook.toolkit.scratch import materialize_with_metrics

_HOST = r"lower(regexp_extract(coalesce(url, ''), '//(?:[^/?#@]*@)?([^/?#:]*)', 1))"
_SHARD_KEY = ["host", "n_shards", "shard"]
_BLOCKS = pa.list_(
    pa.struct({"text": pa.string(), "zone": pa.int8(), "family": pa.int32()})
)

# Minimum word coverage for a block to count as repeated. Allows for variable text such as dates.
_COVERED_SHARE = 0.8
# Minimum word count for text duplicated across a host to be treated as an article.
_ARTICLE_WORDS = 30


class ExtractionOptions(NamedTuple):
    """Options for boilerplate detection and sharding.

    min_words: minimum length of a repeated substring, in words.
    recurring_share: fraction of a host's pages (at least two pages) needed to count as recurring.
    template_share, template_pages: fraction and number of pages needed to count as template text.
    shard_bytes: target maximum HTML size per suffix array. Does not affect results.
    """

    min_words: int = 8
    recurring_share: float = 0.05
    template_share: float = 0.8
    template_pages: int = 5
    shard_bytes: int = 4 * 2**20


class _ClassifiedBlock(NamedTuple):
    text: str
    zone: int
    family: int
    n_words: int
    recurs: bool
    is_template: bool


class _TokenStream:
    """The concatenated words of a shard's pages, with a rolling hash at each start position."""

    def __init__(self, shard: pa.Table, length: int):
        self.pages = shard["blocks"].combine_chunks()
        self.blocks = self.pages.flatten()
        self.length = length
        self.by_block = split_words(self.blocks.field("text"))
        block_to_page = pc.list_parent_indices(self.pages).to_numpy()
        self.by_page = self.by_block._replace(
            owners=block_to_page[self.by_block.owners]
        )
        self.hashes = rolling_hashes(self.by_page.hashes(), length).view(np.int64)
        self.starts = self.by_page.window_starts(length)

    def find(self, substrings: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and the index into `substrings` of every hash match."""
        substring_idx = (
            pc.index_in(self.hashes[self.starts], substrings).fill_null(-1).to_numpy()
        )
        return self.starts[substring_idx >= 0], substring_idx[
            substring_idx >= 0
        ].astype(np.int64)

    def blocks_under(self, starts: np.ndarray) -> list[bool]:
        """Return, per block, whether the substrings at `starts` meet the coverage threshold."""
        words = self.by_block
        is_covered = covered(starts, self.length, len(words.codes))
        n_covered = np.bincount(words.owners[is_covered], minlength=words.n_texts)
        return (n_covered >= _COVERED_SHARE * words.counts()).tolist()


def _build_host_table(shard: pa.Table, **columns: np.ndarray) -> pa.Table:
    first_row_idx = np.zeros(len(columns["substring"]), np.int64)
    return pa.table(
        {name: shard[name].take(first_row_idx) for name in ("host", "n_shards")}
        | columns
    )


def _find_repeat_candidates(shard: pa.Table, options: ExtractionOptions) -> pa.Table:
    stream = _TokenStream(shard, options.min_words)
    lower_bound = 2 if shard["n_shards"][0].as_py() == 1 else 1
    min_pages = max(ceil(options.recurring_share * len(shard) - 1e-9), lower_bound)
    words = stream.by_page
    starts = find_shared_substrings(
        words.codes, words.owners, options.min_words, min_pages
    )
    return _build_host_table(shard, substring=stream.hashes[starts])


def _count_candidate_pages(
    shard: pa.Table, candidates: pa.Table, options: ExtractionOptions
) -> pa.Table:
    """Count the shard's pages containing each candidate. An empty shard produces no rows."""
    substrings = candidates["substring"] if len(shard) else candidates["substring"][:0]
    stream = _TokenStream(shard, options.min_words)
    starts, substring_idx = stream.find(substrings)
    deduplicated_idx = (
        np.unique(substring_idx << 32 | stream.by_page.owners[starts]) >> 32
    )
    return _build_host_table(
        shard,
        substring=substrings,
        n_having=np.bincount(deduplicated_idx, minlength=len(substrings)),
        n_pages=np.full(len(substrings), len(shard)),
    )


def _count_words(blocks: list[_ClassifiedBlock]) -> int:
    return sum(block.n_words for block in blocks)


def _largest_family(blocks: list[_ClassifiedBlock]) -> int | None:
    word_counts = Counter()
    for block in blocks:
        word_counts[block.family] += block.n_words
    return max(word_counts, key=word_counts.get, default=None)


def _select_main_blocks(blocks: list[_ClassifiedBlock]) -> list[_ClassifiedBlock]:
    """Select a page's main content blocks. Duplicate pages retain their article text."""
    best_zone = max([PLAIN, *(block.zone for block in blocks)])
    body = [block for block in blocks if block.zone == best_zone]
    content = [block for block in body if not block.is_template]
    if best_zone == ARTICLE:
        return (
            content
            if 2 * _count_words(content) >= min(_count_words(body), 2 * _ARTICLE_WORDS)
            else body
        )
    family = _largest_family(content or body)
    article = [block for block in content or body if block.family == family]
    if _count_words(article) < _ARTICLE_WORDS:
        family = None
    return [
        block for block in content or body if not block.recurs or block.family == family
    ]


def _extract_shard(
    shard: pa.Table, repeats: pa.Table, options: ExtractionOptions
) -> pa.Table:
    stream = _TokenStream(shard, options.min_words)
    starts, substring_idx = stream.find(repeats["substring"])
    blocks = map(
        _ClassifiedBlock,
        *(field.to_pylist() for field in stream.blocks.flatten()),
        stream.by_block.counts().tolist(),
        stream.blocks_under(starts),
        stream.blocks_under(starts[repeats["is_template"].to_numpy()[substring_idx]]),
    )
    texts, n_repeats = [], []
    for n_blocks in stream.pages.value_lengths().to_pylist():
        page_blocks = [next(blocks) for _ in range(n_blocks)]
        main_blocks = _select_main_blocks(page_blocks)
        texts.append("\n\n".join(block.text for block in main_blocks))
        n_repeats.append(
            sum(block.recurs for block in page_blocks)
            - sum(block.recurs for block in main_blocks)
        )
    extracted = shard.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
    return extracted.append_column("n_repeats", pa.array(n_repeats, pa.int64()))


def _parse_and_shard_pages(pages: DataFrame, options: ExtractionOptions) -> DataFrame:
    """Parse pages into blocks and hash-partition each host's pages into shards.

    Shards are capped at the average shuffle partition size to keep a large cluster utilized,
    provided each has enough pages for the frequency threshold to be meaningful.
    """
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "html", f"{_HOST} AS host"
    )
    host_stats = pages.groupBy("host").agg(
        F.expr("sum(coalesce(octet_length(html), 0) + 256) AS n_bytes"),
        F.count("*").alias("n"),
    )
    host_stats, total_bytes = materialize_with_metrics(
        host_stats, "hosts", "sum(n_bytes)"
    )
    partition_bytes = (
        total_bytes // int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        + 1
    )
    shards_by_size = f"ceil(n_bytes / {min(options.shard_bytes, partition_bytes)})"
    max_shards = f"floor(n * {options.recurring_share} / 5)"
    shard_counts = host_stats.selectExpr(
        "host", f"int(least({shards_by_size}, {max_shards})) AS n_shards"
    )
    shard_counts = broadcast_if_small(shard_counts.where("n_shards > 1"))
    pages = hot_join(pages, shard_counts, "host", "left").fillna(1, ["n_shards"])
    return pages.select(
        "host",
        "n_shards",
        F.expr("pmod(hash(page_id, url), n_shards) AS shard"),
        "page_id",
        "url",
        map_texts("html", visible_blocks, _BLOCKS).alias("blocks"),
    )


def _replicate_to_shards(host_df: DataFrame) -> GroupedData:
    return host_df.selectExpr(
        "*", "explode(sequence(0, n_shards - 1)) AS shard"
    ).groupBy(_SHARD_KEY)


def extract_text(
    pages: DataFrame, options: ExtractionOptions = ExtractionOptions()
) -> DataFrame:
    """Return each page's `page_id`, `url` and main `text`, with blocks separated by a blank line.

    `n_repeats` counts the dropped blocks that recur on the host. Null HTML and pages with no main
    content produce an empty string. Pages whose URL is null or has no host are classified by markup
    only. Every row counts as a page, including duplicates and rows with a null ID. Other columns
    are ignored. Pages are shuffled once, and all three passes reuse that shuffle.
    """
    if options.min_words < 1 or options.recurring_share <= 0:
        raise ValueError("A repeat has at least one word and a share above 0.")
    shards = _parse_and_shard_pages(pages, options).groupBy(_SHARD_KEY)
    candidate_schema = "host string, n_shards int, substring long"
    candidates = shards.applyInArrow(
        lambda shard: _find_repeat_candidates(shard, options), candidate_schema
    )
    candidates = candidates.where("host != ''").distinct()
    page_counts = shards.cogroup(_replicate_to_shards(candidates)).applyInArrow(
        lambda shard, candidates: _count_candidate_pages(shard, candidates, options),
        f"{candidate_schema}, n_having long, n_pages long",
    )
    is_template = f"n >= {options.template_pages} AND share >= {options.template_share}"
    repeats = (
        page_counts.groupBy("host", "n_shards", "substring")
        .agg(
            F.expr("sum(n_having) AS n"),
            F.expr("sum(n_having) / sum(n_pages) AS share"),
        )
        .where(f"n >= 2 AND share >= {options.recurring_share}")
        .selectExpr("host", "n_shards", "substring", f"{is_template} AS is_template")
    )
    return shards.cogroup(_replicate_to_shards(repeats)).applyInArrow(
        lambda shard, repeats: _extract_shard(shard, repeats, options),
        "page_id long, url string, text string, n_repeats long",
    )
