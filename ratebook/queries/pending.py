"""Queries that preview each pending batch in isolation against the stored catalog."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import repricing, routing
from ratebook.operators.batches import (
    filter_lines_by_batch,
    pending_batches,
    pending_lines,
    filter_by_status,
)
from ratebook.operators.cells import filter_price_params
from ratebook.operators.excerpt import prune_for_batches, prune_to_drafts
from ratebook.operators.validation import priced_lines
from ratebook.plans import staging
from ratebook.queries.trial import create_sandbox_store
from ratebook.reports import approvals, dependencies
from ratebook.reports.price_model import PriceModel
from ratebook.schemas import PARAM_KEY, VERSION_KEY
from ratebook.sources.store import open_tables
from ratebook.status import Status
from ratebook.tables import Tables


def _read_pending_batches(spark: SparkSession, folder: str) -> tuple[DataFrame, Tables]:
    tables = open_tables(spark, folder)
    return pending_batches(tables.price_batches), tables


def _read_pending_subset(spark: SparkSession, folder: str) -> tuple[DataFrame, Tables]:
    batches, tables = _read_pending_batches(spark, folder)
    return batches, prune_for_batches(batches, tables)


def affected_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's affected cards, whether it may update them, and their next version."""
    return routing.find_affected_cards(*_read_pending_batches(spark, folder))


def backdated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines that target a card whose latest version starts after their batch takes effect."""
    return routing.find_backdated_lines(*_read_pending_batches(spark, folder))


def resolve_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prices each batch sets and the published values it carries forward."""
    return repricing.resolve_prices(*_read_pending_subset(spark, folder))


def conflicting_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses where a batch's prices conflict due to shared cards or overlapping tiers."""
    return repricing.find_conflicting_cells(*_read_pending_subset(spark, folder))


def update_draft_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the draft cells each batch would write, with their old and new values."""
    batches, tables = _read_pending_subset(spark, folder)
    updates = repricing.draft_cells_to_update(
        repricing.resolve_prices(batches, tables), tables
    )
    params = filter_price_params(prune_to_drafts(tables).card_params)
    merged = repricing.update_draft_prices(params, updates)
    return merged.where("batch_id IS NOT NULL").selectExpr(
        "batch_id",
        *PARAM_KEY,
        "entry_card_id AS card_id",
        "old_value",
        "param_value AS new_value",
        "carried",
    )


def stamp_draft_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all card headers, with each draft's date taken from its card's next due batch."""
    batches, tables = _read_pending_batches(spark, folder)
    next_batches = repricing.first_due_batches(
        routing.find_linked_cards(batches, tables)
    )
    updated_headers = repricing.update_draft_dates(tables.card_versions, next_batches)
    return updated_headers.select(*VERSION_KEY, "valid_from", "batch_id")


def draft_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return draft values that would still differ from a batch after repricing, with messages."""
    mismatches = repricing.find_draft_mismatches(*_read_pending_subset(spark, folder))
    return repricing.with_mismatch_message(mismatches)


def reconcile_draft(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and count each waiting batch's lines that are not reflected in the stored drafts."""
    return staging.reconcile_draft(create_sandbox_store(spark, folder))


def unapplied_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines that pass validation but would not change any price."""
    return approvals.find_unapplied_lines(*_read_pending_subset(spark, folder))


def plan_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rate plans each batch would change, including services that only share a card."""
    return approvals.compute_plan_impact(*_read_pending_batches(spark, folder))


def largest_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest relative price changes per batch."""
    return approvals.get_largest_price_changes(*_read_pending_subset(spark, folder))


def batch_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule batches into the fewest waves that preserve the order of batches sharing a card."""
    return dependencies.assign_batch_waves(*_read_pending_batches(spark, folder))


def expected_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score pending prices with a model trained on published batches and flag likely typos."""
    tables = open_tables(spark, folder)
    published = filter_by_status(tables.price_batches, Status.PUBLISHED)
    model = PriceModel.fit(filter_lines_by_batch(tables.price_lines, published))
    return model.predict(priced_lines(pending_lines(tables)).where("price > 0"))
