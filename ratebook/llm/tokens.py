"""Token counts and ids from a byte-level BPE vocabulary in tiktoken's rank format."""

import os
from base64 import b64decode
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from ratebook.llm.texts import map_text_batches, map_texts
from ratebook.llm.words import HASH_BASE

# The pre-tokenization pattern used to train GPT-2 style vocabularies.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each worker caches token counts for words of up to 16 bytes in a 17 MiB hash table.
_SLOT_BITS = 20
_SLOT = np.dtype([("head", "<u8"), ("tail", "<u8"), ("count", "u1")])

# Masks that pad 0 to 8 bytes of a word to eight bytes with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array([2**64 - 256**n_bytes for n_bytes in range(9)], np.uint64)


def default_vocabulary_path() -> Path:
    """Return the path of the 50k byte-level vocabulary under TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _find_word_boundaries(data: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Return the text boundaries and offsets where splitting cannot change the tokenization.

    The pattern always splits before a space with a visible character on either side, and between
    an ASCII letter and a following ASCII non-letter.
    """
    is_visible = (data > 32) & (data < 127)
    is_letter = (data | 32) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 32) & (is_visible[:-2] | is_visible[2:])
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_boundary[(text_ends - 1).clip(min=0)] = False
    is_boundary[0] = is_boundary[text_ends] = True
    return np.flatnonzero(is_boundary)


class _Encoder:
    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.encode = encoding.encode_ordinary
        self._remembered = np.zeros(2**_SLOT_BITS, _SLOT)

    def count(self, texts: pa.Array) -> pa.Array:
        """Count each text's tokens word by word, encoding only cache misses."""
        data = b"".join(texts.cast(pa.binary()).to_pylist())
        text_ends = np.cumsum(pc.binary_length(texts).to_numpy())
        offsets = _find_word_boundaries(np.frombuffer(data, np.uint8), text_ends)
        totals = np.append(0, self._word_counts(data, offsets).cumsum())
        return pa.array(np.diff(totals[np.searchsorted(offsets, text_ends)], prepend=0))

    def _word_counts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Count tokens per word. Slots store the full word, so collisions only cause evictions."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        uint64_view = np.ndarray(len(data) + 8, "<u8", data + bytes(16), strides=1)
        heads = uint64_view[starts] | _PADDING_MASKS.take(sizes, mode="clip")
        tails = uint64_view[starts + 8] | _PADDING_MASKS.take(sizes - 8, mode="clip")
        slots = ((heads * HASH_BASE ^ tails) * HASH_BASE >> 64 - _SLOT_BITS).view(
            np.int64
        )
        cached = self._remembered.take(slots)
        is_cacheable = sizes <= 16
        is_hit = is_cacheable & (cached["head"] == heads) & (cached["tail"] == tails)
        counts = cached["count"].astype(np.int64) * is_hit

        misses = np.flatnonzero(counts == 0)
        words = pa.LargeStringArray.from_buffers(
            len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)
        )
        words = pc.dictionary_encode(words.take(misses))
        encoded = map(self.encode, words.dictionary.to_numpy(False))
        counts[misses] = np.fromiter(map(len, encoded), np.int64)[
            words.indices.to_numpy()
        ]
        to_cache = misses[is_cacheable[misses]]
        entries = np.rec.fromarrays(
            [heads[to_cache], tails[to_cache], counts[to_cache]], _SLOT
        )
        self._remembered.put(slots[to_cache], entries)
        return counts


def _get_encoder(broadcast: Broadcast) -> _Encoder:
    """Return the worker's encoder, cached on the broadcast value for reuse across tasks."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = _Encoder(broadcast.value["rank_file"])
    return broadcast.value["encoder"]


class Tokenizer:
    """Tokenizer that reads and broadcasts its vocabulary once. Null and empty texts have no tokens."""

    def __init__(self, spark: SparkSession, vocabulary_path: str | Path | None = None):
        rank_file = Path(vocabulary_path or default_vocabulary_path()).read_bytes()
        self._shared = spark.sparkContext.broadcast({"rank_file": rank_file})

    def count(self, text: Column | str) -> Column:
        broadcast = self._shared
        return map_text_batches(
            text, lambda texts: _get_encoder(broadcast).count(texts), pa.int64()
        )

    def ids(self, text: Column | str) -> Column:
        broadcast = self._shared
        return map_texts(
            text,
            lambda text: _get_encoder(broadcast).encode(text),
            pa.list_(pa.int32()),
        )
