"""Tests for optimal bucket boundaries, token counting and lossless batch packing."""

from base64 import b64encode
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook.llm.packing import (
    PackingOptions,
    build_padded_batches,
    find_optimal_boundaries,
    plan_batches,
)
from ratebook.llm.tokens import Tokenizer
from tests.llm.support import make_documents_df, make_edge_case_rows, prose

VOCAB_TOKENS = [bytes([byte]) for byte in range(256)] + [
    b"  ",
    b" a",
    b"a ",
    b" \n",
    b" \xc2",
    b"ba",
]
PAD_ID = -1


@pytest.fixture(scope="module")
def tokenizer(spark, tmp_path_factory):
    """Return a tokenizer with a custom vocabulary whose merges expose incorrect text splits."""
    vocab_path = tmp_path_factory.mktemp("vocabulary") / "pieces.tiktoken"
    vocab_path.write_bytes(
        b"".join(
            b"%s %d\n" % (b64encode(token), rank)
            for rank, token in enumerate(VOCAB_TOKENS)
        )
    )
    return Tokenizer(spark, vocab_path)


@pytest.mark.parametrize("n_buckets", [1, 2, 4, 20])
def test_bucket_boundaries_minimize_padding(n_buckets):
    rng = np.random.default_rng(n_buckets)
    for _ in range(40):
        lengths = np.unique(rng.integers(0, 60, size=rng.integers(1, 12)))
        counts = rng.integers(1, 50, size=len(lengths))
        inner_boundaries = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
        boundaries = find_optimal_boundaries(lengths, counts, n_buckets)
        candidates = [
            boundaries,
            *(np.array([*inner, lengths[-1]]) for inner in inner_boundaries),
        ]
        padded_totals = [
            bounds[np.searchsorted(bounds, lengths)] @ counts for bounds in candidates
        ]
        assert padded_totals[0] == min(padded_totals) and len(boundaries) <= n_buckets


def test_per_word_token_counts_match_full_text_encoding(spark, tokenizer):
    rng = Random(11)
    texts = ["".join(rng.choices("   aab\n'sé .1", k=n % 14)) for n in range(3000)]
    docs_df = make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows(5000)])
    assert docs_df.where(
        tokenizer.count("text") != F.size(tokenizer.ids("text"))
    ).isEmpty()
    null_text_df = make_documents_df(spark, [(1, None)])
    assert null_text_df.select(tokenizer.count("text")).first()[0] == 0


def test_token_count_cache_distinguishes_words_with_common_prefix(spark):
    rng, tokenizer = Random(13), Tokenizer(spark)
    texts = [letter * n for letter in "a\0é" for n in range(20)]
    texts += [
        f"international{suffix}" for suffix in ("ise", "ised", "isation", "isxqzkj")
    ]
    texts += [
        "".join(rng.choices("  aZ\n\t'srelé.1\0@[`{", k=n % 30)) for n in range(3000)
    ]
    docs_df = make_documents_df(spark, enumerate(texts)).coalesce(1)
    for _ in ("encoded", "remembered"):
        assert docs_df.where(
            tokenizer.count("text") != F.size(tokenizer.ids("text"))
        ).isEmpty()


def test_batches_respect_token_budget_and_round_trip_all_texts(spark, tokenizer):
    rng = Random(12)
    rows = [(n, prose(rng, rng.choice([3, 3, 3, 20, 45, 200]))) for n in range(300)]
    rows += make_edge_case_rows(1000)
    docs_df = make_documents_df(spark, rows)
    plan_df = plan_batches(
        docs_df, tokenizer, PackingOptions(512, n_buckets=4, batch_tokens=1500)
    )
    batches = {
        row.batch_id: row
        for row in build_padded_batches(plan_df, docs_df, tokenizer, PAD_ID).collect()
    }
    assert sorted(batches) == list(range(len(batches)))

    shapes = [np.array(batch.input_ids).shape for batch in batches.values()]
    assert len({seq_len for _, seq_len in shapes}) == 4
    assert all(batch_size * seq_len <= 1500 for batch_size, seq_len in shapes)
    assert sum(batch_size < 1500 // seq_len for batch_size, seq_len in shapes) <= 4

    chunks_by_doc = defaultdict(dict)
    row_counts = Counter()
    for chunk in plan_df.collect():
        ids = batches[chunk.batch_id].input_ids[chunk.slot]
        assert ids[chunk.length :] == [PAD_ID] * (chunk.padded_length - chunk.length)
        chunks_by_doc[chunk.doc_id, chunk.digest][chunk.start] = b"".join(
            VOCAB_TOKENS[n] for n in ids[: chunk.length]
        )
        row_counts[chunk.doc_id, chunk.digest] += chunk.start == 0
    restored = {
        (
            key[0],
            b"".join(chunks[start] for start in sorted(chunks)).decode(),
        ): row_counts[key]
        for key, chunks in chunks_by_doc.items()
    }
    assert restored == Counter((doc_id, text or "") for doc_id, text in rows)


def test_plan_accepts_empty_input_and_rejects_budget_below_sequence_length(
    spark, tokenizer
):
    assert plan_batches(make_documents_df(spark, []), tokenizer).isEmpty()
    with pytest.raises(ValueError):
        plan_batches(
            make_documents_df(spark, []),
            tokenizer,
            PackingOptions(512, batch_tokens=100),
        )
