"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from ratebook.llm.simhash import (
    SimHashOptions,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    assign_simhash_groups,
)
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_words
from tests.support.compare import assert_same_rows, frame


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min({rows[member][0] for member in group} - {None}, default=None),
        )
        for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return texts mutated one word at a time, so that groups depend on transitive matches."""
    rng = Random(4)
    texts = ["One", "oNE", "two Words", "TWO\twords", "É", "é"]
    for _ in range(3):
        words = generate_words(rng, 500)
        for _ in range(30):
            words[rng.randrange(500)] = "changed"
            texts.append(" ".join(words))
    return list(
        zip(rng.sample(range(-99, 999), len(texts)), texts)
    ) + make_edge_case_rows(1000)


def test_groups_match_brute_force(spark, rows):
    expected = brute_force(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(assign_simhash_groups(make_documents_df(spark, rows)), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark, rows):
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {
        row
        for row, (doc_id, _, canonical_id) in zip(rows, brute_force(rows))
        if doc_id == canonical_id
    }
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_oversized_buckets_are_split_without_missing_or_duplicate_pairs(
    spark, distance
):
    rng = Random(distance)
    base_hash = rng.getrandbits(64)
    bits = [*rng.sample(range(63), 9), 63]
    unsigned = {
        base_hash ^ sum(1 << bit for bit in rng.sample(bits, n % 4)) for n in range(90)
    }
    fingerprints = sorted(value - (value >> 63 << 64) for value in unsigned)
    pairs = combinations(fingerprints, 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    fingerprints_df = frame(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    assert_same_rows(
        find_near_duplicate_pairs(
            fingerprints_df, SimHashOptions(3, distance, bucket_size=1)
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_simhash_groups(make_documents_df(spark, [])).isEmpty()
