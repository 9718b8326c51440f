"""Tokenize batches of texts into flat word arrays and compute rolling hashes over them."""

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Any odd number can be the base of a polynomial hash modulo 2**64. This is 2**64 divided by the
# golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


class WordBatch(NamedTuple):
    """The flattened, dictionary-encoded words of `n_texts` texts.

    codes: for each word, its index in `vocabulary`.
    owners: for each word, the index of its source text.
    """

    codes: np.ndarray
    owners: np.ndarray
    vocabulary: pa.Array
    n_texts: int

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets())

    def offsets(self) -> np.ndarray:
        """Return the start offset of each text, followed by the end offset of the last."""
        return compute_list_offsets(self.owners, self.n_texts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start indices of `length`-word windows that lie within a single text."""
        end_text_indices = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(word_lists.flatten())
    codes = encoded.indices.to_numpy()
    text_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().fill_null(0).to_numpy()
    )
    if (empty_code := pc.index(encoded.dictionary, "").as_py()) >= 0:
        codes, text_indices = (
            codes[codes != empty_code],
            text_indices[codes != empty_code],
        )
    return WordBatch(codes, text_indices, encoded.dictionary, len(texts))


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace everything except letters, marks and digits with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+ ?", " ")


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    hashes = map(
        xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False), repeat(seed)
    )
    return np.fromiter(hashes, np.uint64, len(strings))


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every `length` consecutive hashes by recursive doubling."""
    if length == 1 or length > len(hashes):
        return hashes[length - 1 :]
    suffix_length = 1 if length % 2 else length // 2
    prefix_hashes = rolling_hashes(hashes, length - suffix_length)
    combined = prefix_hashes[:-suffix_length] * np.uint64(
        pow(HASH_BASE, suffix_length, 2**64)
    )
    combined += hashes[length - 1 :] if length % 2 else prefix_hashes[suffix_length:]
    return combined


def compute_list_offsets(parent_indices: np.ndarray, n_lists: int) -> np.ndarray:
    """Compute list offsets from sorted `parent_indices`, each of which is below `n_lists`."""
    return np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of which of `size` positions lie in a window. `starts` must be distinct."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:-1]) > 0
