"""Queries on historical versions, prices and batches."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import routing, versions
from ratebook.reports import approvals, history, profiling
from ratebook.sources.store import open_tables

AUDIT_TIMESTAMPS = (datetime(2024, 1, 1), datetime(2024, 7, 1), datetime(2025, 1, 1))


def versions_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version of each card linked to a batch, as of the batch's effective time."""
    tables = open_tables(spark, folder)
    linked_cards = routing.find_linked_cards(tables.price_batches, tables)
    requests = linked_cards.select("batch_id", "card_id", "effective_at")
    return versions.join_versions_as_of(requests, tables.card_versions, "effective_at")


def prices_as_of(
    spark: SparkSession, folder: str, timestamps: Iterable[datetime] = AUDIT_TIMESTAMPS
) -> DataFrame:
    """Return a snapshot of the full price list as of each timestamp."""
    return history.get_prices_as_of(open_tables(spark, folder), timestamps)


def version_price_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prices added, removed or changed by each published version."""
    return history.diff_version_prices(open_tables(spark, folder))


def price_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return one validity interval per address and period of unchanged price."""
    return history.build_price_intervals(open_tables(spark, folder))


def draft_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find unpublished draft edits that the next load could silently publish."""
    return history.detect_draft_drift(open_tables(spark, folder))


def version_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find version histories that would make the backdating check wrong or block publishing."""
    return history.find_version_anomalies(open_tables(spark, folder).card_versions)


def headerless_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Find zones and entries without a header, and how soon a load would reuse their version."""
    return history.find_headerless_versions(open_tables(spark, folder))


def published_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the prices of published batches with the versions effective on their dates."""
    return approvals.audit_published_batches(open_tables(spark, folder))


def batch_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize batches and their lines by load month and outcome."""
    tables = open_tables(spark, folder)
    return approvals.build_batch_status_report(tables.price_batches, tables.price_lines)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of all requested prices per destination."""
    return profiling.estimate_price_quantiles(open_tables(spark, folder).price_lines)
