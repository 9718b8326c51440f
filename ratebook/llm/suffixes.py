"""Find substrings shared across pages using a suffix array over their token streams."""

import numpy as np

from ratebook.llm.words import mark_group_starts


def build_suffix_array(stream: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of an integer stream by their first `depth` tokens, using prefix doubling.

    Returns the start offsets in sorted order, and a mask of the suffixes whose common prefix with
    the previous suffix is shorter than `depth`.
    """
    ranks = stream.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        suffixes = np.argsort(keys)
        is_group_start = mark_group_starts(keys[suffixes])
        prefix_length += step
        if prefix_length == depth:
            return suffixes, is_group_start
        ranks[suffixes] = np.cumsum(is_group_start)


def find_shared_substrings(
    tokens: np.ndarray, pages: np.ndarray, length: int, min_pages: int
) -> np.ndarray:
    """Return one offset in `tokens` per substring of `length` found on at least `min_pages` pages.

    `pages` holds each token's page, in ascending order. Longer repeats are chains of these matches.
    """
    if not len(tokens):
        return np.zeros(0, np.int64)
    # End each page with a unique sentinel token so that matches cannot cross page boundaries.
    n_pages = int(pages[-1]) + 1
    ends = np.searchsorted(pages, np.arange(n_pages), side="right")
    stream = np.insert(tokens + n_pages, ends, np.arange(n_pages))
    positions = np.insert(np.arange(len(tokens)), ends, -1)

    suffixes, is_group_start = build_suffix_array(stream, length)
    starts = positions[suffixes]
    intervals = np.cumsum(is_group_start) - 1
    is_candidate = (np.bincount(intervals)[intervals] >= min_pages) & (starts >= 0)
    starts = starts[is_candidate]
    intervals = intervals[is_candidate]
    page_intervals = np.unique(intervals * n_pages + pages[starts]) // n_pages
    is_shared = np.bincount(page_intervals)[intervals] >= min_pages
    return starts[
        is_shared
        & mark_group_starts(intervals)
        & (starts + length <= ends[pages[starts]])
    ]
