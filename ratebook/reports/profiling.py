"""Data profiling reports: price distributions, card sizes and price outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.prices import is_finite
from ratebook.schemas import ADDRESS_KEY
from ratebook.toolkit.combine import hot_join
from ratebook.toolkit.ordering import number_rows

# Limits the rank error to 0.1% of the number of prices.
QUANTILE_ACCURACY = 1000

# 2^14 registers give a standard error of about 0.8%. Small sets are counted almost exactly.
SKETCH_BITS = 14


def estimate_price_quantiles(lines: DataFrame) -> DataFrame:
    """Return the price count and approximate 50th, 90th and 99th percentiles per destination."""
    quantiles = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
        "q"
    )
    by_destination = lines.where("price IS NOT NULL").groupBy("destination")
    return by_destination.agg(F.count("*").alias("n_prices"), quantiles).selectExpr(
        "destination", "n_prices", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def _estimate_distinct_count(column: str) -> Column:
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))


def profile_cards(params: DataFrame) -> DataFrame:
    """Count params and estimate distinct elements and values, grouped by their stored card_id."""
    return params.groupBy("card_id").agg(
        F.count("*").alias("n_params"),
        _estimate_distinct_count("element_id").alias("approx_elements"),
        _estimate_distinct_count("param_value").alias("approx_values"),
    )


def find_price_outliers(
    live_rates: DataFrame, factor: float = 20, min_peers: int = 5
) -> DataFrame:
    """Find rates more than `factor` times off the exact median for their card, band and rate type.

    A single range-partitioned sort assigns global row numbers, and each median is taken from its
    group's middle rows. No task has to hold an entire card.
    """
    group_keys = ["card_id", "band_id", "rate_type_id"]
    valid_rates = live_rates.where((F.col("rate") > 0) & is_finite(F.col("rate")))
    ranked = number_rows(
        valid_rates, [*group_keys, "rate", "zone_id", "tier"], "position"
    ).rows
    median_positions_expr = (
        "sequence(first + (n_peers - 1) div 2, first + n_peers div 2)"
    )
    median_positions = (
        ranked.groupBy(group_keys)
        .agg(F.min("position").alias("first"), F.count("*").alias("n_peers"))
        .where(F.col("n_peers") >= min_peers)
        .selectExpr("n_peers", f"explode({median_positions_expr}) AS position")
    )
    medians = ranked.join(median_positions, "position").groupBy(*group_keys, "n_peers")
    medians = medians.agg(F.avg("rate").alias("median_rate"))
    is_outlier = f"rate > median_rate * {factor} OR rate * {factor} < median_rate"
    outliers = hot_join(ranked, medians, group_keys, also=is_outlier)
    return outliers.select(*ADDRESS_KEY, "rate", "median_rate", "n_peers")
