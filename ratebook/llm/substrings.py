"""Remove passages that occur in an earlier document, doubling the window length at each level.

A window can repeat only if all shorter windows inside it do. The first level therefore scans every
short window, and each later level scans only the remaining runs, at twice the length. The step that
would skip past `min_words` is capped at it, since that level determines what is removed. Doubling
then continues until no candidates remain, which gives each repeat's approximate length.

Identical passages left after the first level are deduplicated, keeping the earliest. The others are
copies at every length, so fully duplicated documents are not reprocessed at every level.
"""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ratebook.llm.repeats import find_repeated_runs
from ratebook.toolkit.combine import hot_join, union_all
from ratebook.toolkit.scratch import (
    freeing_shuffles,
    materialize,
    materialize_with_metrics,
)

_DOCUMENT_KEY = ["doc_id", "variant"]
_PASSAGES = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "text": pa.string()})
)
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_CLEANED = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS,
    }
)

# Used to size the first level's shards. Texts of one-letter words give 2.5 times the target size.
_BYTES_PER_WORD = 5

# After this many levels, a window is longer than any text that Spark can hold.
_MAX_LEVELS = 34


def window_lengths(initial_words: int, min_words: int) -> Iterator[int]:
    """Yield the window length for each level indefinitely, e.g. 7, 13, 26, 52."""
    length = min(initial_words, min_words)
    while True:
        yield length
        length = min_words if length < min_words < 2 * length else 2 * length


def _apply_with_runs(func, return_type: pa.DataType, column: str) -> Column:
    """Apply `func` to each row's `column` and `runs` values using an Arrow UDF."""

    def apply_batch(values: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array(
            [func(a.as_py(), b.as_py()) for a, b in zip(values, runs)], return_type
        )

    return F.arrow_udf(apply_batch, from_arrow_type(return_type))(column, "runs")


def _extract_runs(passages: list[dict], runs: list[dict]) -> list[tuple]:
    starts = [passage["start"] for passage in passages]
    words = [passage["text"].encode().split() for passage in passages]
    extracted = []
    for run in runs:
        passage_idx = bisect_right(starts, run["start"]) - 1
        word_slice = slice(
            run["start"] - starts[passage_idx], run["end"] - starts[passage_idx]
        )
        extracted.append(
            (run["start"], run["end"], b" ".join(words[passage_idx][word_slice]))
        )
    return extracted


def _remove_runs(text: str | None, runs: list[dict] | None) -> tuple:
    words = (text or "").encode().split()
    retained = []
    removed = []
    cursor = 0
    for run in runs or []:
        retained += words[cursor : run["start"]]
        start = removed.pop()[0] if removed and run["start"] <= cursor else run["start"]
        cursor = run["end"]
        removed.append((start, cursor))
    retained += words[cursor:]
    return b" ".join(retained), len(words), len(words) - len(retained), removed


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", "hash(text) AS variant", "text")


def _narrow_passages(candidates: DataFrame, runs: DataFrame) -> DataFrame:
    """Trim each document's `passages` to its runs."""
    doc_runs = runs.groupBy(_DOCUMENT_KEY).agg(
        F.expr("sort_array(collect_list((start, end))) AS runs")
    )
    passages = _apply_with_runs(_extract_runs, _PASSAGES, "passages")
    return hot_join(candidates, doc_runs, _DOCUMENT_KEY).select(
        *_DOCUMENT_KEY, passages.alias("passages")
    )


def _separate_duplicate_passages(candidates: DataFrame) -> tuple[DataFrame, int]:
    """Move `passages` that exactly match a passage with a smaller id to their document's `copies`.

    Returns the documents and the total word count of their remaining passages.
    """
    passages = candidates.selectExpr(*_DOCUMENT_KEY, "inline(passages)")
    passages = passages.withColumn("digest", F.unhex(F.sha2("text", 256)))
    first_ids = passages.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    documents = hot_join(passages, first_ids, "digest").groupBy(_DOCUMENT_KEY)
    documents = documents.agg(
        F.expr(
            "sort_array(collect_set(if(doc_id = first_id, (start, end, text), NULL))) passages"
        ),
        F.expr("collect_set(if(doc_id > first_id, (start, end), NULL)) copies"),
    )
    n_words = (
        "sum(aggregate(passages, 0L, (n, passage) -> n + passage.end - passage.start))"
    )
    return materialize_with_metrics(documents, "originals", n_words)


def find_duplicate_spans(
    docs: DataFrame, min_words: int = 13, initial_words: int = 7
) -> DataFrame:
    """Find spans duplicated from an earlier document, for each window `length` >= `min_words`.

    Every window of that length within a document's word range [`start`, `end`) also occurs in a
    document with a smaller `doc_id`. `variant` is the hash of the document's text.
    """
    if min(min_words, initial_words) < 1:
        raise ValueError("A window has at least one word.")
    docs = _with_document_key(docs).where("doc_id IS NOT NULL AND text IS NOT NULL")
    n_words = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    candidates = docs.selectExpr(
        *_DOCUMENT_KEY, "array(struct(0L AS start, text)) AS passages"
    )
    lengths = list(islice(window_lengths(initial_words, min_words), _MAX_LEVELS))
    spans = []
    with freeing_shuffles(docs.sparkSession):
        for length, next_length in pairwise(lengths):
            passages = candidates.selectExpr(*_DOCUMENT_KEY, "inline(passages)")
            is_candidate = f"NOT is_copy AND end - start >= {next_length}"
            runs, n_words = materialize_with_metrics(
                find_repeated_runs(
                    passages, length, n_words, may_overreport=length < min_words
                ),
                "runs",
                f"sum(if({is_candidate}, end - start, 0))",
            )
            spans.append(
                runs.where("is_copy")
                .drop("is_copy")
                .withColumn("length", F.lit(length))
            )
            if not n_words:
                break
            candidates = materialize(
                _narrow_passages(candidates, runs.where(is_candidate)), "candidates"
            )
            if length == lengths[0]:
                candidates, n_words = _separate_duplicate_passages(candidates)
                lengths_expr = (
                    f"explode(array({', '.join(map(str, lengths[1:]))})) AS length"
                )
                spans.append(
                    candidates.selectExpr(
                        *_DOCUMENT_KEY, "inline(copies)", lengths_expr
                    )
                )
    return union_all(spans).where(f"length BETWEEN {min_words} AND end - start")


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 13, initial_words: int = 7
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and must match exactly. Matching uses the original input.
    `initial_words` is the first level's window length and does not affect results. Output per row:

    doc_id, text: the id, and the remaining words joined by single spaces.
    n_words, n_removed: the original word count, and the number of words removed.
    removed: the removed ranges of word offsets, end-exclusive.
    longest_repeat: the largest duplicated window length, or 0. The true length is under twice that.

    A null text has no words. Rows with the same id are never matched against each other, so
    duplicate rows get the same result. Rows with a null id keep all their words and do not affect
    other rows. Columns other than `doc_id` and `text` are ignored.
    """
    removal_span = f"if(length = {min_words}, (start, end), NULL)"
    duplicates = (
        find_duplicate_spans(docs, min_words, initial_words)
        .groupBy(_DOCUMENT_KEY)
        .agg(
            F.expr(f"sort_array(collect_list({removal_span})) AS runs"),
            F.expr("max(length) AS most"),
        )
    )
    cleaned = hot_join(
        _with_document_key(docs), duplicates, _DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        "most",
        _apply_with_runs(_remove_runs, _CLEANED, "text").alias("cleaned"),
    )
    return cleaned.selectExpr(
        "doc_id", "cleaned.*", "bigint(coalesce(most, 0)) AS longest_repeat"
    )
