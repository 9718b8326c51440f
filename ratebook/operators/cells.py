"""Price cells: the params that hold prices, denormalized with their element and entry."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.codes import all_not_null
from ratebook.functions.prices import SPECIAL_SLOT, USUAL_SLOT, price_slot
from ratebook.operators.lookups import get_code_lookup
from ratebook.operators.versions import (
    filter_current_entries,
    flag_current_entries,
    get_published_cards,
)
from ratebook.schemas import ADDRESS_KEY, CODE_COLUMNS, ENTRY_ADDRESS_KEY, VERSION_KEY
from ratebook.tables import Tables
from ratebook.toolkit.combine import hot_join
from ratebook.toolkit.scratch import run_concurrently
from ratebook.toolkit.sieves import PrefilterResult, sieve


def has_full_address() -> Column:
    """Check that an entry has the card, zone, band and rate type required to hold price cells."""
    return all_not_null(ENTRY_ADDRESS_KEY)


def price_slots(entries: DataFrame, elements: DataFrame) -> DataFrame:
    """Join fully addressed entries to the `element_id` and price `slot` of their elements."""
    slots = elements.select("entry_id", "element_id", price_slot().alias("slot"))
    return entries.where(has_full_address()).join(slots, "entry_id")


def filter_price_params(params: DataFrame) -> DataFrame:
    """Keep params that can hold a price for some module. The filter is pushed down to the scan."""
    return params.where(f"slot IN ({SPECIAL_SLOT}, {USUAL_SLOT})")


def split_params_by_slot(params: DataFrame, slots: DataFrame) -> list[PrefilterResult]:
    """Return the params of each price slot, prefiltered by the elements that use that `slot`."""
    prefilter_tasks = (
        partial(
            sieve, params.where(slot_filter), slots.where(slot_filter), "element_id"
        )
        for slot_filter in (f"slot = {SPECIAL_SLOT}", f"slot = {USUAL_SLOT}")
    )
    return run_concurrently(params.sparkSession, *prefilter_tasks)


def price_cells(entries: DataFrame, tables: Tables) -> DataFrame:
    """Return each cell's entry columns plus `element_id`, `slot`, `tier` and `param_value`."""
    params = filter_price_params(tables.card_params).drop("card_id")
    return price_slots(entries, tables.card_elements).join(
        params, ["element_id", "slot"]
    )


def current_cells(entries: DataFrame, tables: Tables) -> DataFrame:
    """Return the price cells of entries that use the latest zone and time models."""
    return price_cells(filter_current_entries(entries, tables.model_versions), tables)


def version_cells(versions: DataFrame, tables: Tables) -> DataFrame:
    """Return the current cells of the given distinct card `versions`, keeping their columns."""
    return current_cells(hot_join(tables.card_entries, versions, VERSION_KEY), tables)


def live_cells(tables: Tables) -> DataFrame:
    """Return the current cells of every card's latest published version."""
    return version_cells(
        get_published_cards(tables.card_versions).select(VERSION_KEY), tables
    )


def live_addresses(tables: Tables) -> DataFrame:
    return live_cells(tables).select(ADDRESS_KEY).distinct()


def aggregate_rates(cells: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `rate` as the maximum cell value per address, omitting addresses with only nulls."""
    non_null_cells = cells.where("param_value IS NOT NULL")
    return non_null_cells.groupBy(*ADDRESS_KEY, *group_cols).agg(
        F.max("param_value").alias("rate")
    )


def working_entries(tables: Tables) -> DataFrame:
    """Return the entries that a price change can read or write: all draft and live entries.

    Adds `is_current`, and `latest_version`, which is null for a card that was never published.
    """
    latest = get_published_cards(tables.card_versions).selectExpr(
        "card_id", "card_version AS latest_version"
    )
    entries = hot_join(
        tables.card_entries.where("card_id IS NOT NULL"), latest, "card_id", "left"
    )
    draft_or_latest = entries.where("card_version IN (0, latest_version)")
    return flag_current_entries(draft_or_latest, tables.model_versions).where(
        "card_version = 0 OR is_current"
    )


def live_and_draft_cells(tables: Tables) -> DataFrame:
    """Return the current cells of every card's latest published version and its draft."""
    return price_cells(working_entries(tables).where("is_current"), tables)


def price_list(tables: Tables) -> DataFrame:
    """Return live and draft cells with their zone, band and rate type names."""
    entries = working_entries(tables).where("is_current")
    kinds = ["zone", "band", "rate_type"]
    for kind in kinds:
        entries = entries.join(
            get_code_lookup(tables.catalog_codes, kind), f"{kind}_id", "left"
        )
    return price_cells(entries, tables).select(
        "element_id",
        *ADDRESS_KEY,
        "card_version",
        *(CODE_COLUMNS[kind] for kind in kinds),
        F.col("param_value").alias("price"),
    )
