"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

from ratebook.llm.words import rolling_hashes

_FIRST_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    """A match of `length` tokens, with its start offsets in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def _hash_unmarked_windows(
    tokens: np.ndarray, is_unmarked: np.ndarray, length: int
) -> tuple:
    """Return the start offsets and hashes of windows that contain no marked tokens."""
    n_unmarked = np.concatenate([[0], np.cumsum(is_unmarked)])
    starts = np.flatnonzero(n_unmarked[length:] - n_unmarked[:-length] == length)
    return starts, rolling_hashes(tokens, length)[starts]


def _find_true_runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and length of each run of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False)).tolist()
    return ((start, end - start) for start, end in zip(edges[::2], edges[1::2]))


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, down to `min_match` tokens.

    Tokens are 64-bit hashes. Ties are broken by earliest position in the pattern, then in the text.
    Tiles never overlap on either side and may appear in any order, as in a reordered passage.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)

    def compare_tokens(p: int, t: int, length: int) -> np.ndarray:
        p_span = slice(p, p + length)
        t_span = slice(t, t + length)
        return (
            (pattern[p_span] == text[t_span])
            & pattern_unmarked[p_span]
            & text_unmarked[t_span]
        )

    def find_maximal_matches(search_length: int) -> Iterator[tuple[int, int, int]]:
        starts, hashes = _hash_unmarked_windows(
            pattern, pattern_unmarked, search_length
        )
        starts_by_hash = defaultdict(list)
        for p, key in zip(starts.tolist(), hashes.tolist()):
            starts_by_hash[key].append(p)
        starts, hashes = _hash_unmarked_windows(text, text_unmarked, search_length)
        for t, key in zip(starts.tolist(), hashes.tolist()):
            for p in starts_by_hash.get(key, ()):
                if not (p and t and compare_tokens(p - 1, t - 1, 1)[0]):
                    is_match = compare_tokens(
                        p, t, min(len(pattern) - p, len(text) - t)
                    )
                    yield -int(np.append(is_match, False).argmin()), p, t

    tiles, search_length = [], max(_FIRST_SEARCH_LENGTH, min_match)
    while pattern_unmarked.sum() >= min_match:
        heap = [
            match
            for match in find_maximal_matches(search_length)
            if -match[0] >= search_length
        ]
        heapify(heap)
        while heap:
            neg_length, p, t = heappop(heap)
            is_match = compare_tokens(p, t, -neg_length)
            if is_match.all():
                pattern_unmarked[p : p - neg_length] = text_unmarked[
                    t : t - neg_length
                ] = False
                tiles.append(Tile(p, t, -neg_length))
                continue
            for offset, length in _find_true_runs(is_match):
                if length >= search_length:
                    heappush(heap, (-length, p + offset, t + offset))
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return tiles
