"""Test greedy tiling against a naive reference, and the seed filters against all-pairs tiling."""

import re
from random import Random

import numpy as np
import pytest

from ratebook.llm import decontamination
from ratebook.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from ratebook.llm.tiling import find_greedy_tiles
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    make_df,
    generate_words,
)
from tests.support.compare import assert_same_rows


def reference_greedy_tiling(pattern, text, min_match):
    """Repeatedly find and mark the longest match by comparing every pair of positions."""
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        best = (0, 0, 0)
        for p, token in enumerate(pattern):
            for t in (t for t, text_token in enumerate(text) if text_token == token):
                pairs = zip(
                    [*pattern[p:], "end of pattern"],
                    [*text[t : t + len(pattern)], "end"],
                )
                length = next(n for n, (a, b) in enumerate(pairs) if a != b)
                best = max(best, (p, t, length), key=lambda tile: tile[2])
        p, t, length = best
        if length < min_match:
            return tiles
        pattern[p : p + length], text[t : t + length] = ["p marked"] * length, [
            "t marked"
        ] * length
        tiles.append(best)


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", items)


@pytest.mark.parametrize("min_match", [1, 3, 5])
def test_greedy_tiling_matches_reference_implementation(min_match):
    rng = Random(min_match)
    for _ in range(60):
        alphabet = [rng.getrandbits(64) for _ in range(rng.randint(1, 3))]
        pattern = rng.choices(alphabet, k=rng.randrange(50))
        text = rng.choices(alphabet, k=rng.randrange(30)) + pattern[rng.randrange(50) :]
        tiles = find_greedy_tiles(
            np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
        )
        assert tiles == reference_greedy_tiling(pattern, text, min_match)


def test_benchmark_matches_agree_with_all_pairs_tiling(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_TEMPLATE_ITEMS", 3)
    rng = Random(5)
    template = "which of the following is true of".split()
    items = [template + generate_words(rng, rng.randint(2, 25)) for _ in range(10)]

    def generate_overlapping_text():
        item = rng.choice(items)
        starts = rng.choices(range(len(item)), k=rng.randint(1, 4))
        spans = [item[start : start + rng.randint(2, 12)] for start in starts]
        return [
            word
            for span in spans
            for word in span + generate_words(rng, rng.randrange(3))
        ]

    texts = [template, *(generate_overlapping_text() for _ in range(80))]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = reference_greedy_tiling(item, text, 4)
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
                expected.append((doc_id, item_id, coverage, *tiles))
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    actual = find_benchmark_matches(
        docs, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    ).collect()
    assert 10 < len(expected) < 200
    assert_same_rows([(*row[:3], *row.tiles) for row in actual], expected)


def test_drops_reordered_and_reformatted_passages_and_keeps_edge_case_rows(spark):
    rng = Random(6)
    item = prose(rng, 40)
    sentences = re.findall(r"[^.]+\.", item)
    reformatted = "“" + item.upper().replace(".", "!”\n")
    contaminated = [
        (1, item),
        (1, item),
        (2, " filler ".join(sentences[::-1])),
        (None, reformatted),
    ]
    contaminated.append((3, f"{prose(rng, 20_000)} {item}"))
    clean = [(4, sentences[0]), *make_edge_case_rows(100)]
    items = make_benchmark_df(
        spark, [(8, item), (7, item), (7, item), (9, None), (10, ""), (None, "the")]
    )
    docs = make_documents_df(spark, contaminated + clean)
    expected_flags = [(doc_id, True, 1, 1.0, 7) for doc_id, _ in contaminated]
    expected_flags += [(doc_id, False, 0, 0.0, None) for doc_id, _ in clean]
    assert_same_rows(flag_contaminated(docs, items), expected_flags)
    assert_same_rows(drop_contaminated(docs, items), make_documents_df(spark, clean))


def test_handles_empty_tables(spark):
    rows = [(1, "one two three four")]
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()
