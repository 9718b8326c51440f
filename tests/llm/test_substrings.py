"""Tests for substring deduplication against a brute-force sliding-window reference."""

from itertools import islice
from random import Random

import numpy as np
import pytest

from ratebook.llm import repeats, texts
from ratebook.llm.substrings import remove_duplicate_substrings, window_lengths
from ratebook.llm.words import HASH_BASE, rolling_hashes
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_words
from tests.support.compare import assert_same_rows


def find_duplicate_word_positions(rows, length):
    """Return each row's word positions covered by a window that also occurs under a lower doc_id."""
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    windows_by_row = [
        (
            []
            if doc_id is None
            else list(zip(*(words[offset:] for offset in range(length))))
        )
        for doc_id, words in tokenized
    ]
    min_doc_ids = {}
    for (doc_id, _), windows in zip(tokenized, windows_by_row):
        min_doc_ids |= {
            window: min(min_doc_ids.get(window, doc_id), doc_id) for window in windows
        }
    return [
        {
            start + n
            for start, window in enumerate(windows)
            if min_doc_ids[window] < doc_id
            for n in range(length)
        }
        for (doc_id, _), windows in zip(tokenized, windows_by_row)
    ]


def brute_force(rows, length):
    duplicates_by_length = {
        length << n: find_duplicate_word_positions(rows, length << n) for n in range(5)
    }
    for i, (doc_id, text) in enumerate(rows):
        words, removed_positions = (text or "").encode().split(), duplicates_by_length[
            length
        ][i]
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        ).decode()
        longest_match = max(
            (size for size, positions in duplicates_by_length.items() if positions[i]),
            default=0,
        )
        yield doc_id, deduped_text, len(words), len(removed_positions), longest_match


def generate_overlapping_documents(n_documents):
    """Generate documents from shared passages, short repeating patterns and random words."""
    rng = Random(3)
    passages = [generate_words(rng, 60) for _ in range(5)] + [
        ["a"] * 40,
        ["a", "b", "B"] * 15,
    ]

    def sample_fragment():
        passage = rng.choice([*passages, generate_words(rng, 60)])
        start = rng.randrange(25)
        return " ".join(passage[start : start + rng.choice([3, 12, 13, 14, 30, 60])])

    ids = rng.sample(range(-500, 500), n_documents)
    return [
        (doc_id, "\n ".join(sample_fragment() for _ in range(rng.randint(1, 3))))
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    ("min_words", "first_words", "cut_up"), [(13, 7, False), (9, 2, True)]
)
def test_deduplication_matches_brute_force(
    spark, monkeypatch, min_words, first_words, cut_up
):
    if cut_up:
        monkeypatch.setattr(texts, "SLICE_BYTES", 700)
        monkeypatch.setattr(repeats, "SHARD_WINDOWS", 2_000)
    rows = generate_overlapping_documents(120) + make_edge_case_rows(2**62)
    rows += [rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1])]
    deduped_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), min_words, first_words
    )
    assert_same_rows(deduped_df.drop("removed"), brute_force(rows, min_words))


def test_overlapping_duplicates_merge_into_one_span(spark):
    rows = [(1, "a b c"), (2, "c d e"), (3, "x a b c d e y a b c")]
    result = (
        remove_duplicate_substrings(make_documents_df(spark, rows), min_words=3)
        .where("doc_id = 3")
        .first()
    )
    assert (result.text, result.removed) == ("x y", [(1, 6), (7, 10)])


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()


def test_window_lengths_double_without_skipping_min_words():
    assert list(islice(window_lengths(4, 13), 5)) == [4, 8, 13, 26, 52]


@pytest.mark.parametrize("length", [1, 2, 7, 12, 20, 21])
def test_rolling_hashes_match_polynomial_hash_of_each_window(length):
    values = [Random(n).getrandbits(64) for n in range(20)]
    expected = [
        sum(
            value * HASH_BASE**power
            for power, value in enumerate(values[i : i + length][::-1])
        )
        for i in range(len(values) - length + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint64), length)
    assert hashes.tolist() == [value % 2**64 for value in expected]
