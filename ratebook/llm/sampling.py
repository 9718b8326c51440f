"""Sample training texts under hard row and byte limits."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SampleLimit(NamedTuple):
    """Maximum number of rows and bytes of text used to fit a model."""

    rows: int
    text_bytes: int


def sample_texts(docs: DataFrame, limit: SampleLimit) -> pa.Array:
    """Sample as many distinct texts as the limit allows.

    Texts are selected in hash order, so the sample is independent of ids and partitioning. Nulls
    are treated as empty strings. Texts larger than an eighth of the byte limit are excluded.
    """
    texts = docs.selectExpr("coalesce(text, '') AS text")
    texts = texts.selectExpr(
        "text", "xxhash64(text) AS draw", "octet_length(text) AS size"
    )
    texts = texts.where(F.col("size") <= limit.text_bytes // 8)
    candidates = (
        texts.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(limit.rows)
        .toArrow()
    )
    hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= limit.text_bytes
    ]
    sampled = texts.where(F.col("draw") <= int(hashes.max(initial=-(2**63))))
    return sampled.distinct().toArrow().sort_by("draw")["text"].combine_chunks()
