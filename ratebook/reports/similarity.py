"""Duplicate file detection and card similarity search, without collecting any set into one row."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.text import clean_line
from ratebook.toolkit.combine import hot_join, union_all
from ratebook.toolkit.ordering import number_rows
from ratebook.toolkit.scratch import materialize

_ITEM_COLUMNS = ["zone_id", "band_id", "rate_type_id", "rate"]


def _hash_set_member(*cols: Column | str) -> Column:
    """Return a 128-bit hash of a set member as a struct of two 64-bit halves."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *cols).alias(half) for half in ("high", "low"))
    )


def _set_fingerprint_agg() -> Column:
    """Aggregate `digest` values, which must be distinct, into an order-independent fingerprint."""
    return F.struct(
        F.count("digest").alias("size"),
        F.bit_xor("digest.high").alias("high"),
        F.bit_xor("digest.low").alias("low"),
    ).alias("fingerprint")


def find_duplicate_files(inbox: DataFrame) -> DataFrame:
    """Return files with identical sets of data lines, each with the name of the first to arrive."""
    lines = inbox.withColumn("text", F.when(F.col("line_no") > 1, clean_line()))
    digest = F.when(F.col("text").isNotNull(), _hash_set_member("text")).alias("digest")
    first_arrival = F.min("arrived_at").alias("arrived_at")
    distinct_lines = lines.groupBy("file_name", digest).agg(first_arrival)
    files = distinct_lines.groupBy("file_name").agg(
        first_arrival, _set_fingerprint_agg()
    )
    files = materialize(files.where("fingerprint.size > 0"), "files")
    file_groups = files.groupBy("fingerprint").agg(
        F.expr("min(struct(arrived_at, file_name)).file_name AS original_name"),
        F.count("*").alias("n_files"),
    )
    return hot_join(files, file_groups.where("n_files > 1"), "fingerprint").selectExpr(
        "file_name", "original_name", "n_files", "fingerprint.size AS n_lines"
    )


def _generate_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Use prefix filtering to find all card pairs that could meet the similarity threshold.

    With each card's items sorted by ascending frequency, the first item that two similar cards share
    falls in the prefix of both. Frequent items sort last and are rarely used as join keys. The bounds
    come from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    item_counts = (
        items.groupBy(_ITEM_COLUMNS)
        .agg(F.count("*").alias("n_holders"))
        .where("n_holders > 1")
    )
    sort_columns = ["card_id", "n_holders", *_ITEM_COLUMNS]
    ranked = number_rows(
        hot_join(items, item_counts, _ITEM_COLUMNS), sort_columns, "position"
    ).rows
    last_positions = ranked.groupBy("card_id").agg(F.max("position").alias("last"))
    ranked = hot_join(ranked, last_positions, "card_id").withColumn(
        "n_left", F.expr("last - position + 1")
    )
    numerator = threshold.numerator
    denominator = threshold.denominator

    def select_prefix(side: str, prefix_filter: str) -> DataFrame:
        aliases = [
            f"card_id AS card_{side}",
            f"size AS size_{side}",
            f"n_left AS left_{side}",
        ]
        return ranked.where(prefix_filter).selectExpr(*_ITEM_COLUMNS, *aliases)

    smaller = select_prefix(
        "a", f"n_left * {numerator + denominator} >= size * {2 * numerator}"
    )
    larger = select_prefix("b", f"n_left * {denominator} >= size * {numerator}")
    can_meet_threshold = (
        "(size_a < size_b OR size_a = size_b AND card_a < card_b)"
        f" AND least(left_a, left_b) * {numerator + denominator} >= (size_a + size_b) * {numerator}"
    )
    pairs = hot_join(smaller, larger, _ITEM_COLUMNS, also=can_meet_threshold)
    return pairs.select("card_a", "card_b", "size_a", "size_b").distinct()


def _count_overlaps(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Count the items in the intersection (`n_shared`) and union (`n_all`) of each card pair."""
    card_a_items = hot_join(
        candidates, items.withColumnRenamed("card_id", "card_a"), "card_a"
    )
    shared = card_a_items.join(
        items.withColumnRenamed("card_id", "card_b"), ["card_b", *_ITEM_COLUMNS], "semi"
    )
    overlaps = shared.groupBy(candidates.columns).agg(F.count("*").alias("n_shared"))
    return overlaps.selectExpr(
        "card_a", "card_b", "n_shared", "size_a + size_b - n_shared AS n_all"
    )


def find_similar_cards(
    live_rates: DataFrame, threshold: Fraction = Fraction(3, 5), min_items: int = 3
) -> DataFrame:
    """Return card pairs whose sets of positive rates have a Jaccard similarity >= `threshold`.

    The result is exact. Cards with identical sets are deduplicated to one representative for the
    search, then expanded back into individual pairs.
    """
    items = materialize(
        live_rates.where("rate > 0").select("card_id", *_ITEM_COLUMNS).distinct(),
        "items",
    )
    cards = (
        items.withColumn("digest", _hash_set_member(*_ITEM_COLUMNS))
        .groupBy("card_id")
        .agg(_set_fingerprint_agg())
    )
    cards = cards.where(F.col("fingerprint.size") >= min_items)
    representatives = cards.groupBy("fingerprint").agg(F.min("card_id").alias("model"))
    cards = hot_join(cards, representatives, "fingerprint").select(
        "card_id", "model", "fingerprint.size"
    )
    cards = materialize(cards, "cards")
    representatives = cards.where("card_id = model").drop("model")

    candidates = _generate_candidate_pairs(
        hot_join(items, representatives, "card_id"), threshold
    )
    is_similar = f"n_shared * {threshold.denominator} >= n_all * {threshold.numerator}"
    self_pairs = representatives.selectExpr(
        "card_id AS card_a", "card_id AS card_b", "size AS n_shared", "size AS n_all"
    )
    pairs = union_all(
        [_count_overlaps(candidates, items).where(is_similar), self_pairs]
    )
    for side in "ab":
        members = cards.selectExpr(f"model AS card_{side}", f"card_id AS member_{side}")
        pairs = hot_join(pairs, members, f"card_{side}")
    return pairs.where("card_a != card_b OR member_a < member_b").selectExpr(
        "least(member_a, member_b) AS card_a",
        "greatest(member_a, member_b) AS card_b",
        "n_shared",
        "n_shared / n_all AS similarity",
    )
