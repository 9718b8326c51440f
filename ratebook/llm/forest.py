"""A forest of hash-prefix trees (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree is stored as a sorted array of hashes, so rows that share a prefix are contiguous.
"""

from collections.abc import Iterator

import numpy as np

HASH_BITS = 32

# Number of queries looked up per batch. Each query uses about 1 KiB per tree.
QUERY_BATCH_SIZE = 1_024

# Bitmask of the suffix for each prefix length from 0 to HASH_BITS.
_SUFFIX_MASKS = ((2**HASH_BITS - 1) >> np.arange(HASH_BITS + 1)).astype(np.uint32)


def compute_hyperplane_hashes(
    vectors: np.ndarray, n_trees: int, seed: int
) -> np.ndarray:
    """Compute one hash per vector and tree from the signs of `HASH_BITS` random projections."""
    planes = np.random.RandomState(seed).standard_normal(
        (n_trees, vectors.shape[1], HASH_BITS)
    )
    sign_bits = [
        np.packbits(vectors @ tree_planes > 0, axis=1) for tree_planes in planes
    ]
    return np.hstack(sign_bits).view(np.uint32)


class LSHForest:
    """An LSH Forest index built from a hash matrix of shape (n_rows, n_trees)."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._rows = np.argsort(hashes.T, axis=1)
        self._trees = np.take_along_axis(hashes.T, self._rows, axis=1)

    def descend(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's matching ranges as `(starts, ends)`, by prefix length and tree."""
        for offset in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries[offset : offset + QUERY_BATCH_SIZE]
            starts = []
            ends = []
            for tree, query_hashes in zip(self._trees, batch.T[:, :, None]):
                starts.append(np.searchsorted(tree, query_hashes & ~_SUFFIX_MASKS))
                ends.append(
                    np.searchsorted(tree, query_hashes | _SUFFIX_MASKS, side="right")
                )
            yield from zip(np.stack(starts, axis=2), np.stack(ends, axis=2))

    def ascend(self, starts: np.ndarray, ends: np.ndarray, effort: int) -> np.ndarray:
        """Return the candidate row indices for one query, in ascending order.

        Starting from the longest match, the prefix is shortened across all trees in lockstep until
        they match at least `effort` entries in total or reach the root.
        """
        depth = np.flatnonzero((ends - starts).sum(axis=1) >= effort).max(initial=0)
        is_candidate = np.zeros(len(self._hashes), bool)
        ranges = zip(self._rows, starts[depth].tolist(), ends[depth].tolist())
        is_candidate[
            np.concatenate([rows[start:end] for rows, start, end in ranges])
        ] = True
        return np.flatnonzero(is_candidate)

    def efforts(
        self, query: np.ndarray, n_entries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the minimum search effort at which `ascend` retrieves each of `rows`.

        `n_entries` holds the number of matching entries across all trees for each prefix length.
        """
        min_xor = (self._hashes[rows] ^ query).min(axis=1)
        n_shared_prefixes = (min_xor[:, None] <= _SUFFIX_MASKS).sum(axis=1)
        return np.append(n_entries, 0)[n_shared_prefixes] + 1
