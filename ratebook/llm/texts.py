"""Apply vectorized functions to a text column in slices small enough to fit in task memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Vectorized code uses tens of bytes of memory per byte of text. Larger texts are not split.
SLICE_BYTES = 2 * 2**20


def slice_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Split rows with the given byte sizes into consecutive slices of about `SLICE_BYTES`."""
    groups = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    group_starts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*group_starts, len(sizes)]))


def map_text_batches(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply `func` to slices of a text column. Nulls are treated as empty strings."""

    def apply_batch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        results = [
            func(texts[chunk])
            for chunk in slice_by_size(pc.binary_length(texts).to_numpy())
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    return F.arrow_udf(apply_batch, from_arrow_type(return_type))(text)


def map_texts(
    text: Column | str, func: Callable[[str], object], return_type: pa.DataType
) -> Column:
    """Apply `func` to each value of a text column. Nulls are treated as empty strings."""
    return map_text_batches(
        text,
        lambda texts: pa.array(map(func, texts.to_pylist()), return_type),
        return_type,
    )


def document_key() -> Column:
    """Return an (id, text digest) key that identifies documents even with null or duplicate ids."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("digest"))
