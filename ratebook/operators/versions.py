"""Resolve card, plan and model versions. The highest number takes precedence, regardless of date."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions import times
from ratebook.toolkit.combine import broadcast_if_small, hot_join, union_all
from ratebook.toolkit.ordering import number_rows, add_running_aggregates

# Whether a card's latest version starts after a batch takes effect. False if either time is null.
IS_LATER_DATED = "coalesce(valid_from > effective_at, false)"


def filter_published_headers(card_versions: DataFrame) -> DataFrame:
    return card_versions.where("card_version > 0")


def filter_drafts(card_table: DataFrame) -> DataFrame:
    """Return the draft (version 0) rows of headers, zones, entries or any derived DataFrame."""
    return card_table.where("card_version = 0")


def get_latest_card_versions(card_versions: DataFrame) -> DataFrame:
    """Return the full header row of each card's highest published version."""
    header = F.max_by(F.struct("*"), "card_version").alias("header")
    return (
        filter_published_headers(card_versions)
        .groupBy("card_id")
        .agg(header)
        .select("header.*")
    )


def get_published_cards(card_versions: DataFrame) -> DataFrame:
    """Return each published card's latest `card_version` and `valid_from`, with `has_draft`."""
    cards = card_versions.groupBy("card_id").agg(
        F.max_by("valid_from", "card_version").alias("valid_from"),
        F.expr("bool_or(card_version = 0) AS has_draft"),
        F.max("card_version").alias("card_version"),
    )
    return filter_published_headers(cards)


def get_effective_versions(card_versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each card's highest published version starting at or before `as_of`, as `in_force`."""
    effective = filter_published_headers(card_versions).where(
        F.col("valid_from") <= times.timestamp_literal(as_of)
    )
    return effective.groupBy("card_id").agg(F.max("card_version").alias("in_force"))


def get_next_versions(card_versions: DataFrame) -> DataFrame:
    """Return the next `card_version` of each published card that has a draft header to publish."""
    publishable = get_published_cards(card_versions).where("has_draft")
    return publishable.selectExpr(
        "card_id", "card_version + 1 AS card_version", "1 AS n_versions"
    )


def classify_cards(cards: DataFrame) -> DataFrame:
    """Add `card_action`: ERR if the change would be backdated, otherwise ADD."""
    return cards.withColumn(
        "card_action", F.expr(f"if({IS_LATER_DATED}, 'ERR', 'ADD')")
    )


def _get_latest_model_versions(model_versions: DataFrame, kind: str) -> DataFrame:
    versions = model_versions.where(F.col("kind") == kind)
    return versions.groupBy(F.col("model_id").alias(f"{kind}_id")).agg(
        F.max("model_version").alias(f"newest_{kind}")
    )


def get_current_plan_links(
    plan_links: DataFrame, model_versions: DataFrame
) -> DataFrame:
    """Return the distinct links of each plan's highest version in `model_versions`."""
    is_latest = "plan_version = newest_plan"
    latest_versions = _get_latest_model_versions(model_versions, "plan")
    return hot_join(
        plan_links, latest_versions, "plan_id", "semi", also=is_latest
    ).distinct()


def flag_current_entries(entries: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Add `is_current`: whether an entry uses the latest versions of its zone and time models."""
    for kind in ("zone_model", "time_model"):
        latest_versions = broadcast_if_small(
            _get_latest_model_versions(model_versions, kind)
        )
        entries = hot_join(entries, latest_versions, f"{kind}_id", "left")
    is_current = "zone_model_version = newest_zone_model AND time_model_version = newest_time_model"
    return entries.withColumn(
        "is_current", F.expr(f"coalesce({is_current}, false)")
    ).drop("newest_zone_model", "newest_time_model")


def filter_current_entries(entries: DataFrame, model_versions: DataFrame) -> DataFrame:
    return (
        flag_current_entries(entries, model_versions)
        .where("is_current")
        .drop("is_current")
    )


def join_versions_as_of(
    requests: DataFrame, card_versions: DataFrame, time_column: str
) -> DataFrame:
    """Add the `card_version` and `valid_from` in effect for each request's card as of `time_column`.

    Uses the highest published version starting at or before that time; both are null if there is
    none. Headers and requests are unioned into one sorted timeline per card to avoid a range join.
    """
    version_starts = filter_published_headers(card_versions).where(
        "valid_from IS NOT NULL"
    )
    version_starts = version_starts.selectExpr(
        "card_id",
        f"valid_from AS {time_column}",
        "struct(card_version, valid_from) AS header",
    )
    timeline = union_all([requests, version_starts])
    sort_keys = [
        "card_id",
        time_column,
        F.isnull("header"),
        F.xxhash64(*requests.columns),
    ]
    timeline, n_rows = number_rows(timeline, sort_keys, "position")
    timeline = add_running_aggregates(
        timeline, ["card_id"], "position", n_rows, {"in_force": ("max", "header")}
    )
    return timeline.where("header IS NULL").select(*requests.columns, "in_force.*")
