"""Find fixed-length word windows that occur in multiple documents.

One row per window would be several times the size of the corpus, so windows are packed into
messages (rows whose columns are packed arrays) and sent through two shuffles:

1. Each input slice resolves its local duplicates and emits one request per distinct window,
   however frequent that window is.
2. The shard that owns a window's hash responds to the requests for repeated windows.
3. The shard that owns a document merges its responses into runs.

One hash selects the shard and an independent hash is compared within it. The collision probability
per window is therefore about 10**-13, regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratebook.llm.texts import slice_by_size
from ratebook.llm.words import HASH_BASE, mark_group_starts, rolling_hashes, split_words

# Target number of windows per shard.
SHARD_WINDOWS = 1_000_000

# Verdict codes: the window also occurs in an earlier document (_COPY) or a later one (_ORIGINAL).
# A verdict >= 0 is the position of an identical window in the same document, whose verdict applies.
_COPY, _ORIGINAL = -1, -2

_MESSAGE_SCHEMA = "shard long, is_question boolean, doc_id binary, variant binary, place binary, value binary"
_RUN_SCHEMA = "doc_id long, variant int, start long, end long, is_copy boolean"


class _Windows(NamedTuple):
    """Windows keyed by document and word offset. `value` is a hash in requests, else a verdict."""

    doc_id: np.ndarray
    variant: np.ndarray
    place: np.ndarray
    value: np.ndarray

    @classmethod
    def unpack(cls, messages: pa.Table, value_type: type) -> "_Windows":
        dtypes = np.int64, np.int32, np.int32, value_type
        packed = (b"".join(messages[name].to_pylist()) for name in cls._fields)
        return cls(*map(np.frombuffer, packed, dtypes))

    def pick(self, selection: np.ndarray, values: np.ndarray) -> "_Windows":
        return _Windows(
            self.doc_id[selection],
            self.variant[selection],
            self.place[selection],
            values,
        )

    def pack(
        self, shard_hashes: np.ndarray, n_shards: int, is_question: bool
    ) -> pa.RecordBatch:
        """Partition the windows by their 64-bit `shard_hashes` into one message per shard."""
        shards = ((shard_hashes >> 24) % n_shards).astype(np.min_scalar_type(n_shards))
        order = np.argsort(shards, kind="stable")
        group_starts = np.flatnonzero(mark_group_starts(shards[order]))
        messages = {
            "shard": shards[order[group_starts]].astype(np.int64),
            "is_question": np.full(len(group_starts), is_question),
        }
        for name, column in self._asdict().items():
            offsets = (np.append(group_starts, len(order)) * column.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(column[order])]
            messages[name] = pa.Array.from_buffers(
                pa.binary(), len(group_starts), buffers
            )
        return pa.record_batch(messages)

    def pack_verdicts(self, n_shards: int) -> pa.RecordBatch:
        """Pack the verdicts into messages partitioned by document."""
        shard_hashes = (self.doc_id ^ self.variant).view(np.uint64) * np.uint64(
            HASH_BASE
        )
        return self.pack(shard_hashes, n_shards, is_question=False)


def _min_max_by_duplicate_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of rows with duplicate keys, each with its key's min and max value."""
    order = np.argsort(keys)
    is_first = mark_group_starts(keys[order])
    is_duplicate = ~(is_first & np.roll(is_first, -1))
    order, is_first = order[is_duplicate], is_first[is_duplicate]
    groups = np.full(len(keys), -1, np.int32)
    groups[order] = np.cumsum(is_first) - 1
    rows = np.flatnonzero(groups >= 0)
    group_starts = np.flatnonzero(is_first)
    mins, maxes = (
        op.reduceat(values[order], group_starts) for op in (np.minimum, np.maximum)
    )
    return rows, mins[groups[rows]], maxes[groups[rows]]


def _hash_windows(passages: pa.RecordBatch, length: int) -> tuple[_Windows, np.ndarray]:
    """Return every window with its hash, plus a second hash used for sharding."""
    words = split_words(passages["text"])
    starts = words.window_starts(length)
    hashes = words.hashes()
    n_windows = (words.counts() - length + 1).clip(min=0)
    shifts = passages["start"].to_numpy() - words.offsets()[:-1]
    windows = _Windows(
        passages["doc_id"].to_numpy().repeat(n_windows),
        passages["variant"].to_numpy().repeat(n_windows),
        (starts + shifts.repeat(n_windows)).astype(np.int32),
        rolling_hashes(hashes, length)[starts],
    )
    return windows, rolling_hashes(hashes.byteswap(), length)[starts]


def _settle(windows: _Windows) -> tuple[_Windows, np.ndarray]:
    """Return local verdicts and a mask of windows needing a request. Input must be sorted by id."""
    doc_id, variant, position, keys = windows
    rows, first, last = _min_max_by_duplicate_key(keys, np.arange(len(keys)))
    is_copy = doc_id[rows] > doc_id[first]
    needs_request = np.ones(len(keys), bool)
    needs_request[rows] = ~is_copy & (
        (first == rows) | (variant[rows] != variant[first])
    )
    verdicts = np.select(
        [is_copy, needs_request[rows]], [_COPY, _ORIGINAL], position[first]
    )
    is_known = ~needs_request[rows] | (doc_id[rows] < doc_id[last])
    return (
        windows.pick(rows[is_known], verdicts[is_known].astype(np.int32)),
        needs_request,
    )


def _emit_window_requests(
    batches: Iterator[pa.RecordBatch], length: int, key_type: type, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(pc.binary_length(batch["text"]).to_numpy()):
            windows, shard_hashes = _hash_windows(
                batch[chunk].sort_by("doc_id"), length
            )
            local_verdicts, needs_request = _settle(windows)
            yield local_verdicts.pack_verdicts(n_shards)
            keys = windows.value[needs_request] >> (64 - np.iinfo(key_type).bits)
            requests = windows.pick(needs_request, keys.astype(key_type))
            yield requests.pack(shard_hashes[needs_request], n_shards, is_question=True)


def _resolve_window_requests(
    messages: pa.Table, key_type: type, n_shards: int
) -> pa.Table:
    requests = _Windows.unpack(messages.filter(messages["is_question"]), key_type)
    rows, min_id, max_id = _min_max_by_duplicate_key(requests.value, requests.doc_id)
    verdicts = np.where(requests.doc_id[rows] > min_id, _COPY, _ORIGINAL).astype(
        np.int32
    )
    repeated = requests.pick(rows[min_id < max_id], verdicts[min_id < max_id])
    responses = pa.table(repeated.pack_verdicts(n_shards))
    local_verdicts = messages.filter(pc.invert(messages["is_question"]))
    return pa.concat_tables([responses, local_verdicts.cast(responses.schema)])


def _merge_into_runs(messages: pa.Table, length: int) -> pa.Table:
    doc_id, variant, position, verdict = _Windows.unpack(messages, np.int32)
    ids = pc.dictionary_encode(doc_id)
    variants = pc.dictionary_encode(variant)
    doc_keys = (
        ids.indices.to_numpy().astype(np.int64) << 32 | variants.indices.to_numpy()
    )
    doc_codes = pc.dictionary_encode(doc_keys).indices.to_numpy().astype(np.int64)
    row_by_doc = np.empty(len(doc_codes), np.int64)
    row_by_doc[doc_codes] = np.arange(len(doc_codes))
    keys = doc_codes << 32 | position
    is_ref = verdict >= 0
    ref_targets = doc_codes[is_ref] << 32 | verdict[is_ref]

    def build_runs(is_marked: np.ndarray, is_copy: bool) -> pa.Table:
        marked_refs = keys[is_ref][
            pc.is_in(ref_targets, pa.array(keys[is_marked])).to_numpy(False)
        ]
        marked = np.sort(np.concatenate([keys[is_marked], marked_refs]))
        first_keys = marked[np.diff(marked, prepend=-2) > 1]
        last_keys = marked[np.diff(marked, append=2**63 - 1) > 1]
        rows = row_by_doc[first_keys >> 32]
        starts = first_keys & (2**32 - 1)
        return pa.table(
            {
                "doc_id": doc_id[rows],
                "variant": variant[rows],
                "start": starts,
                "end": starts + last_keys - first_keys + length,
                "is_copy": np.full(len(rows), is_copy),
            }
        )

    return pa.concat_tables(
        [build_runs(~is_ref, False), build_runs(verdict == _COPY, True)]
    )


def find_repeated_runs(
    passages: DataFrame, length: int, n_words: int, may_overreport: bool = False
) -> DataFrame:
    """Find maximal runs of consecutive `length`-word windows that also occur in another document.

    `passages` contains about `n_words` words. Each row holds the `text` starting at word offset
    `start` of a document, identified by `doc_id` and a `variant` that distinguishes texts with the
    same id. A run covers the words in [`start`, `end`). Additional rows flagged `is_copy` hold the
    runs of windows that also occur in a document with a smaller id.

    With `may_overreport`, hashes are half as wide, and about one in 4,000 unique windows is a
    false positive. There are no false negatives.
    """
    n_shards = n_words // SHARD_WINDOWS + 1
    key_type = np.uint32 if may_overreport else np.uint64
    emit = partial(
        _emit_window_requests, length=length, key_type=key_type, n_shards=n_shards
    )
    requests = passages.select("doc_id", "variant", "start", "text").mapInArrow(
        emit, _MESSAGE_SCHEMA
    )
    responses = requests.groupBy("shard").applyInArrow(
        lambda messages: _resolve_window_requests(messages, key_type, n_shards),
        _MESSAGE_SCHEMA,
    )
    return responses.groupBy("shard").applyInArrow(
        lambda messages: _merge_into_runs(messages, length), _RUN_SCHEMA
    )
