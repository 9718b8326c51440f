"""Price history reports: point-in-time prices, version diffs and version history anomalies."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.times import timestamp_literal
from ratebook.operators.cells import (
    live_and_draft_cells,
    aggregate_rates,
    version_cells,
)
from ratebook.operators.versions import get_published_cards, filter_published_headers
from ratebook.schemas import ADDRESS_KEY, VERSION_KEY
from ratebook.tables import Tables
from ratebook.toolkit.combine import highest, hot_join, union_all
from ratebook.toolkit.ordering import add_running_aggregates


def _build_version_chain(card_versions: DataFrame, max_version: int) -> DataFrame:
    """Return published headers with their `previous` and `next` headers and a gapless `position`.

    `latest_earlier_date` is the maximum `valid_from` across the card's earlier versions.
    """
    headers = filter_published_headers(card_versions).select(*VERSION_KEY, "valid_from")
    header_struct = "struct(card_version, valid_from)"
    preceding_aggs = {
        "previous": ("max", header_struct),
        "latest_earlier_date": ("max", "valid_from"),
        "position": ("sum", "1"),
    }
    chain = add_running_aggregates(
        headers, ["card_id"], "card_version", max_version, preceding_aggs
    )
    following_aggs = {"next": ("min", header_struct)}
    chain = add_running_aggregates(
        chain, ["card_id"], "card_version", max_version, following_aggs, reverse=True
    )
    return chain.fillna(0, ["position"])


def _classify_change(old_column: str, new_column: str) -> Column:
    change_kind = f"if({old_column} IS NULL, 'added', if({new_column} IS NULL, 'removed', 'changed'))"
    return F.expr(change_kind).alias("change_kind")


def get_prices_as_of(tables: Tables, timestamps: Iterable[datetime]) -> DataFrame:
    """Return the rate of every address in the version effective at each timestamp.

    A version that is effective at multiple timestamps is read only once.
    """
    as_of = F.explode(
        F.array([timestamp_literal(ts) for ts in sorted(set(timestamps))])
    )
    candidate_versions = filter_published_headers(tables.card_versions).withColumn(
        "as_of", as_of
    )
    effective_versions = candidate_versions.where("valid_from <= as_of").groupBy(
        "card_id", "as_of"
    )
    effective_versions = effective_versions.agg(
        F.max("card_version").alias("card_version")
    )
    versions = effective_versions.select(VERSION_KEY).distinct()
    rates = hot_join(
        aggregate_rates(version_cells(versions, tables), "card_version"),
        effective_versions,
        VERSION_KEY,
    )
    return rates.select("as_of", *ADDRESS_KEY, "card_version", "rate")


def diff_version_prices(tables: Tables) -> DataFrame:
    """Return the rates added, removed or changed between consecutive published versions.

    Each cell is emitted as the new value for its own version and the old value for the next, so a
    single aggregation replaces a self-join.
    """
    chain = _build_version_chain(
        tables.card_versions, highest("card_version", tables.card_versions)
    )
    versions = chain.selectExpr(
        *VERSION_KEY, "previous.card_version AS lower", "next.card_version AS higher"
    )
    stack_expr = "stack(2, card_version, lower, true, higher, card_version, false)"
    stacked_cells = version_cells(versions, tables).selectExpr(
        *ADDRESS_KEY,
        "param_value",
        f"{stack_expr} AS (card_version, previous_version, is_new)",
    )
    version_columns = ["card_version", "previous_version"]
    rate_pairs = (
        stacked_cells.where("card_version IS NOT NULL AND previous_version IS NOT NULL")
        .groupBy(*ADDRESS_KEY, *version_columns)
        .agg(
            F.expr("max(if(is_new, NULL, param_value)) AS old_rate"),
            F.expr("max(if(is_new, param_value, NULL)) AS new_rate"),
        )
    )
    return rate_pairs.where("NOT old_rate <=> new_rate").select(
        *ADDRESS_KEY,
        *version_columns,
        _classify_change("old_rate", "new_rate"),
        "old_rate",
        "new_rate",
    )


def build_price_intervals(tables: Tables) -> DataFrame:
    """Collapse consecutive versions with the same rate into validity intervals per address."""
    max_version = highest("card_version", tables.card_versions)
    versions = _build_version_chain(tables.card_versions, max_version).selectExpr(
        *VERSION_KEY,
        "position",
        "valid_from",
        "next.valid_from AS valid_to",
        "next IS NULL AS is_latest",
    )
    history = aggregate_rates(version_cells(versions, tables), *versions.columns[1:])
    rate_key = [*ADDRESS_KEY, "rate"]
    history = add_running_aggregates(
        history, rate_key, "position", max_version, {"seen": ("sum", "1")}
    )
    # Gaps and islands: the number of earlier versions without this rate identifies each interval.
    intervals = history.groupBy(
        *rate_key, F.expr("position - coalesce(seen, 0) AS run")
    ).agg(
        F.min("card_version").alias("first_version"),
        F.max("card_version").alias("last_version"),
        F.min_by("valid_from", "card_version").alias("valid_from"),
        F.max_by("valid_to", "card_version").alias("valid_to"),
        F.bool_or("is_latest").alias("is_latest"),
    )
    return intervals.select(
        *ADDRESS_KEY,
        "first_version",
        "last_version",
        "rate",
        "valid_from",
        "valid_to",
        "is_latest",
    )


def detect_draft_drift(tables: Tables) -> DataFrame:
    """Find addresses of published cards whose draft rate differs from the live rate."""
    cells = live_and_draft_cells(tables).where("latest_version IS NOT NULL")
    rate_pairs = cells.groupBy(ADDRESS_KEY).agg(
        F.expr("max(if(card_version > 0, param_value, NULL)) AS live_rate"),
        F.expr("max(if(card_version = 0, param_value, NULL)) AS draft_rate"),
    )
    return rate_pairs.where("NOT live_rate <=> draft_rate").select(
        *ADDRESS_KEY,
        _classify_change("live_rate", "draft_rate"),
        "live_rate",
        "draft_rate",
    )


def _explode_anomalies(df: DataFrame, checks: dict[str, str]) -> DataFrame:
    anomaly_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    exploded = df.selectExpr(
        *VERSION_KEY, f"explode(array({anomaly_exprs})) AS anomaly"
    )
    return exploded.where("anomaly IS NOT NULL")


def find_version_anomalies(card_versions: DataFrame) -> DataFrame:
    """Find unpublishable cards and headers whose version or date would break date validation."""
    header_checks = {
        "gap": "card_version - coalesce(previous.card_version, 0) > 1",
        "undated": "valid_from IS NULL",
        "same_date": "valid_from = previous.valid_from",
        "out_of_order": "valid_from < latest_earlier_date",
    }
    card_checks = {"no_draft": "lowest > 0", "never_published": "card_version = 0"}
    chain = _build_version_chain(card_versions, highest("card_version", card_versions))
    cards = (
        card_versions.where("card_version >= 0")
        .groupBy("card_id")
        .agg(
            F.min("card_version").alias("lowest"),
            F.max("card_version").alias("card_version"),
        )
    )
    return _explode_anomalies(chain, header_checks).union(
        _explode_anomalies(cards, card_checks)
    )


def find_headerless_versions(tables: Tables) -> DataFrame:
    """Find version numbers above 0 that have zones or entries but no header.

    A load that publishes such a version silently includes these orphan rows. `publishes_until` is
    the number of publishes until the card reaches that version, or null if it is unreachable.
    """
    tagged_rows = union_all(
        [
            tables.card_versions.selectExpr(*VERSION_KEY, "true AS is_header"),
            tables.card_zones.selectExpr(*VERSION_KEY, "true AS is_zone"),
            tables.card_entries.selectExpr(*VERSION_KEY, "true AS is_entry"),
        ]
    )
    version_counts = (
        tagged_rows.where("card_id IS NOT NULL AND card_version > 0")
        .groupBy(VERSION_KEY)
        .agg(
            F.count("is_header").alias("n_headers"),
            F.count("is_zone").alias("n_zones"),
            F.count("is_entry").alias("n_entries"),
        )
    )
    latest_versions = get_published_cards(tables.card_versions).selectExpr(
        "card_id", "card_version AS latest"
    )
    return hot_join(
        version_counts.where("n_headers = 0"), latest_versions, "card_id", "left"
    ).selectExpr(
        *VERSION_KEY,
        "n_zones",
        "n_entries",
        "if(card_version > latest, card_version - latest, NULL) AS publishes_until",
    )
