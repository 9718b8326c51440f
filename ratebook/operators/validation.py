"""Checks that need only the mapping: every line is mapped and no target has conflicting prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.operators.batches import flag_lines, flagged_status
from ratebook.operators.routing import (
    expand_lines,
    filter_mapping_by_lines,
    find_unmapped_lines,
)
from ratebook.schemas import LINE_KEY, SOURCE_KEY, TARGET_KEY
from ratebook.status import Status
from ratebook.toolkit.combine import hot_join, flag_matches, union_all
from ratebook.toolkit.scratch import materialize
from ratebook.toolkit.sieves import sieve


def price_spread_aggs() -> list[Column]:
    """Return aggregates for the distinct count, minimum and maximum of a group's prices."""
    return [
        F.count_distinct("price").alias("n_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def price_range_merge_aggs() -> list[Column]:
    """Return aggregates that merge a group's `min_price` and `max_price` into one range."""
    return [
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def aggregate_price_requests(lines: DataFrame) -> DataFrame:
    """Aggregate lines by batch and source key into `n_lines` and the requested price range.

    The range is enough to detect conflicts, so duplicate lines never fan out in the mapping join.
    """
    return lines.groupBy(LINE_KEY).agg(
        F.count("*").alias("n_lines"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def priced_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct (batch, source key, price) rows with a non-null price."""
    return lines.where("price IS NOT NULL").select(*LINE_KEY, "price").distinct()


def as_faults(keys: DataFrame, status: Status) -> DataFrame:
    return keys.selectExpr(*LINE_KEY, f"{status} AS status")


def _find_conflict_candidates(mapping: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the few mapping rows that could give a target conflicting prices.

    Either another row has the same target, or a batch requests different prices for the row's own
    key. The hash is only a prefilter: targets are compared in full afterwards.
    """
    hashed = mapping.withColumn("digest", F.xxhash64(*TARGET_KEY))
    duplicate_hashes = materialize(
        hashed.groupBy("digest").count().where("count > 1"), "repeated"
    )
    shared_targets = sieve(hashed, duplicate_hashes, "digest").matched.drop("digest")
    conflicts = requests.where("min_price < max_price")
    return shared_targets.union(
        filter_mapping_by_lines(
            sieve(mapping, conflicts, SOURCE_KEY).candidates, conflicts
        )
    )


def find_conflicting_targets(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Find targets, compared by their raw codes, with more than one price in a batch."""
    target_prices = expand_lines(priced_lines(lines), mapping)
    return (
        target_prices.groupBy("batch_id", *TARGET_KEY)
        .agg(*price_spread_aggs())
        .where("n_prices > 1")
    )


def _find_multi_price_targets(mapped_requests: DataFrame) -> DataFrame:
    price_ranges = mapped_requests.groupBy("batch_id", *TARGET_KEY).agg(
        *price_range_merge_aggs()
    )
    return price_ranges.where("min_price < max_price").select("batch_id", *TARGET_KEY)


def _find_conflicting_pairs(requests: DataFrame, mapping: DataFrame) -> DataFrame:
    """Pair each request with its distinct targets that have conflicting prices in the batch."""
    candidate_mapping = _find_conflict_candidates(mapping, requests)
    candidate_requests = sieve(requests, candidate_mapping, SOURCE_KEY).candidates
    mapped_requests = materialize(
        expand_lines(candidate_requests, candidate_mapping), "contested"
    )
    return hot_join(
        mapped_requests,
        _find_multi_price_targets(mapped_requests),
        ["batch_id", *TARGET_KEY],
        "semi",
    )


def find_conflicting_lines(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Find lines, priced or not, that map to a target with conflicting prices in their batch."""
    pairs = _find_conflicting_pairs(aggregate_price_requests(lines), mapping)
    keys = pairs.groupBy(LINE_KEY).agg(F.count("*").alias("n_targets"))
    return hot_join(lines, keys, LINE_KEY)


def validate_mapping(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return all lines, flagging the unmapped ones and adding `batch_is_valid` for their batch."""
    unmapped = find_unmapped_lines(lines.select(LINE_KEY), mapping)
    flagged = flag_lines(lines, unmapped, Status.UNMAPPED)
    with_batch_flag = flag_matches(flagged, unmapped, ["batch_id"], "has_unmapped")
    return with_batch_flag.selectExpr(
        *lines.columns, "NOT has_unmapped AS batch_is_valid"
    )


def validate_unique_prices(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the conflicting lines, flagged unless they already have a status."""
    return find_conflicting_lines(lines, mapping).withColumn(
        "status", flagged_status(Status.TWO_PRICES)
    )


def find_mapping_errors(
    requests: DataFrame, mapping: DataFrame, unrouted: DataFrame | None = None
) -> DataFrame:
    """Find the keys of each batch that fail either check, with their error `status`.

    `unrouted`, if given, holds the requests that resolved to no card. Only these can be unmapped.
    """
    if unrouted is None:
        unmapped = find_unmapped_lines(requests, mapping)
    else:
        unmapped = find_unmapped_lines(
            unrouted, sieve(mapping, unrouted, SOURCE_KEY).candidates
        )
    conflicting = _find_conflicting_pairs(requests, mapping).select(LINE_KEY).distinct()
    return as_faults(unmapped, Status.UNMAPPED).union(
        as_faults(conflicting, Status.TWO_PRICES)
    )


def batch_verdicts(requests: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each batch's `status` and its counts of lines, unmapped lines and conflicting targets.

    A source key may appear in several requests, such as one per streaming micro-batch.
    """
    unmapped = find_unmapped_lines(requests, mapping).selectExpr(
        "batch_id", "n_lines AS n_unmapped"
    )
    conflicts = _find_multi_price_targets(expand_lines(requests, mapping)).withColumn(
        "n_conflicts", F.lit(1)
    )
    count_columns = ("n_lines", "n_unmapped", "n_conflicts")
    sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns]
    status = f"""CASE
        WHEN n_unmapped > 0 THEN {Status.UNMAPPED}
        WHEN n_conflicts > 0 THEN {Status.TWO_PRICES}
        ELSE {Status.VALIDATED} END AS status"""
    batch_counts = (
        union_all([requests, unmapped, conflicts]).groupBy("batch_id").agg(*sums)
    )
    return batch_counts.selectExpr("*", status)
