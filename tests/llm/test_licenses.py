"""Test license notice matching against brute-force edit distance over every word span."""

from random import Random

import pytest

from ratebook.llm.licenses import Notice, scan_licenses
from tests.llm.support import make_documents_df, make_edge_case_rows, prose


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def add_random_edits(rng, text, n_edits):
    """Apply up to `n_edits` random character insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", "x", " ", "é"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def test_error_count_matches_brute_force_minimum_edit_distance(spark):
    rng = Random(9)
    notice = Notice("gpl", "general public license", 3)
    texts = [
        f"{prose(rng, n % 3)} {add_random_edits(rng, notice.phrase, n % 7)} {prose(rng, n % 2)}"
        for n in range(250)
    ]
    seen_distances = set()
    for doc_id, _, matches in scan_licenses(
        make_documents_df(spark, enumerate(texts)), [notice]
    ).collect():
        words = texts[doc_id].lower().replace(".", " ").split()
        spans = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        min_distance = min(min(edit_distance(span, notice.phrase) for span in spans), 4)
        assert [match.errors for match in matches] == [min_distance] * (
            min_distance < 4
        ), texts[doc_id]
        seen_distances.add(min_distance)
    assert seen_distances == {0, 1, 2, 3, 4}


def test_match_offsets_refer_to_original_text(spark):
    text = "𝔸 (c) ALL  Rights\nresrved!! Under CC-BY; acc by cc bye."
    (scan,) = scan_licenses(make_documents_df(spark, [(1, text)])).collect()
    actual = [
        (match.label, match.first_word, text[match.start : match.end])
        for match in scan.matches
    ]
    assert actual == [("reserved", 2, "ALL  Rights\nresrved"), ("cc-by", 6, "CC-BY")]
    assert [match.score for match in scan.matches] == [
        1 - 1 / 19,
        1,
    ] and scan.n_words == 12


def test_handles_edge_case_rows_and_matches_at_end_of_long_text(spark):
    rows = [*make_edge_case_rows(10), (1, prose(Random(1), 30_000) + " cc by cc by")]
    scans = scan_licenses(make_documents_df(spark, rows)).collect()
    assert len(scans) == len(rows)
    assert [match.first_word for scan in scans for match in scan.matches] == [
        30_000,
        30_002,
    ]
    assert {scan.n_words for scan in scans if scan.doc_id in (10, 11, 12)} == {0}
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_rejects_notice_that_would_match_any_text(spark):
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [Notice("mit", "MIT", 2)])
