"""Prefilter a large table by the join keys of another, without shuffling the large table.

A join shuffles every row of both sides, even if few of them match. This module first packs the keys
into a bitmap of bounded size, which is broadcast and probed while scanning the large table.

Sufficiently dense integer ids get one bit each, so the bitmap is exact. Other keys are hashed to a
bit position. This filters out most rows, and a join then removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ratebook.toolkit.combine import hot_join, estimate_size_bytes
from ratebook.toolkit.scratch import materialize_with_metrics

# Up to this size, shuffling a table is cheaper than running the jobs that build a bitmap.
CHEAP_TO_JOIN_BYTES = 4 * 2**20

# Maximum sizes of the broadcast bitmaps.
ID_BITMAP_BYTES = 64 * 2**20
DIGEST_BITMAP_BYTES = 16 * 2**20

# A bitmap has one row per non-empty block. Each block holds 64 words of 64 bits.
_BLOCK_BYTES = 512


@dataclass(frozen=True)
class PrefilterResult:
    """A table split into possible matches and definite non-matches.

    candidates: all rows that match `keys`, plus possible false positives unless `is_exact`.
    ruled_out: the remaining rows, or None if the table was too small to be worth prefiltering.
    """

    keys: DataFrame
    candidates: DataFrame
    ruled_out: DataFrame | None = None
    is_exact: bool = False

    @property
    def matched(self) -> DataFrame:
        """The result of a semi join with the keys."""
        return self.candidates if self.is_exact else self._decided("semi")

    @property
    def unmatched(self) -> DataFrame:
        """The result of an anti join with the keys."""
        if self.is_exact:
            return self.ruled_out
        false_positives = self._decided("anti")
        return (
            false_positives
            if self.ruled_out is None
            else false_positives.unionByName(self.ruled_out)
        )

    def _decided(self, how: str) -> DataFrame:
        return hot_join(self.candidates, self.keys, self.keys.columns, how)


def is_cheap_to_shuffle(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= CHEAP_TO_JOIN_BYTES


def _build_bitmap(keys: DataFrame, position: Column) -> tuple[DataFrame, int]:
    """Build a bitmap with each key's `position` bit set. Return its blocks and size in bytes."""
    positions = keys.select(position.alias("position")).dropna()
    words = positions.groupBy(F.expr("shiftright(position, 6) AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(position & 63))) AS bits")
    )
    blocks = words.groupBy(F.expr("shiftright(word, 6) AS bitmap_block")).agg(
        F.expr("map_from_entries(collect_list(struct(int(word & 63), bits))) AS words")
    )
    blocks, n_blocks = materialize_with_metrics(blocks, "bitmap", "count(*)")
    dense_words = (
        "transform(sequence(0, 63), n -> coalesce(try_element_at(words, n), 0L))"
    )
    return (
        blocks.selectExpr("bitmap_block", f"{dense_words} AS bitmap_words"),
        n_blocks * _BLOCK_BYTES,
    )


def _split_by_bitmap(
    rows: DataFrame, position: Column, bitmap: DataFrame
) -> list[DataFrame]:
    """Split `rows` into those whose bit is set in the bitmap and the rest."""
    word = F.get("bitmap_words", F.shiftright(position, 6).bitwiseAND(63).cast("int"))
    is_set = F.getbit(word, position.bitwiseAND(63).cast("int")) == 1
    in_block = F.shiftright(position, 12) == F.col("bitmap_block")
    return [
        rows.join(F.broadcast(bitmap), in_block & is_set, how)
        for how in ("semi", "anti")
    ]


def sieve(
    rows: DataFrame,
    other_df: DataFrame,
    on: str | Sequence[str],
    size: int | None = None,
) -> PrefilterResult:
    """Prefilter `rows` by the join keys of `other_df`.

    `other_df` is read eagerly and should be cheap to read. If `rows` is the output of a join, pass
    its `size` in bytes, because the planner overestimates join sizes.
    """
    key = [on] if isinstance(on, str) else list(on)
    keys = other_df.select(*key)
    size = size or estimate_size_bytes(rows)
    if size <= CHEAP_TO_JOIN_BYTES:
        return PrefilterResult(keys, rows)
    key_types = [df.schema[name].dataType for df in (rows, keys) for name in key]
    if len(key) == 1 and all(isinstance(dtype, IntegralType) for dtype in key_types):
        position = F.col(key[0]).cast("long")
        bitmap, bitmap_bytes = _build_bitmap(keys, position)
        if bitmap_bytes <= min(size, ID_BITMAP_BYTES):
            return PrefilterResult(
                keys, *_split_by_bitmap(rows, position, bitmap), is_exact=True
            )
    # Cast both sides to the same type, since equal values of different types can hash differently.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(dtype) for name, dtype in zip(key, key_types))
    )
    position = F.pmod(key_hash, F.lit(min(size, 8 * DIGEST_BITMAP_BYTES)))
    bitmap, _ = _build_bitmap(keys, position)
    return PrefilterResult(keys, *_split_by_bitmap(rows, position, bitmap))


def prefiltered_anti_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti join on `key`, prefiltering on its first column to reduce hash collisions."""
    first_pass = sieve(rows, other_df, key[0])
    if len(key) == 1:
        return first_pass.unmatched
    unmatched_df = sieve(first_pass.candidates, other_df, key).unmatched
    return (
        unmatched_df
        if first_pass.ruled_out is None
        else unmatched_df.unionByName(first_pass.ruled_out)
    )


def join_children(children: DataFrame, parents: DataFrame, parent_id: str) -> DataFrame:
    """Inner join `children` to `parents`, prefiltering unmatched children before the shuffle."""
    return sieve(children, parents, parent_id).candidates.join(parents, parent_id)
