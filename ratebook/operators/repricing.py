"""Preview the effect of each batch, in isolation, on the stored drafts.

These operators provide a dry run of a batch. The load applies the same rules to a whole queue,
where each batch sees the changes made by earlier batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.prices import format_four_decimals
from ratebook.operators.batches import join_effective_dates, filter_lines_by_batch
from ratebook.operators.cells import (
    current_cells,
    live_addresses,
    live_and_draft_cells,
    live_cells,
    price_slots,
)
from ratebook.operators.excerpt import prune_to_entries, prune_to_drafts
from ratebook.operators.routing import (
    join_routes_and_cells,
    filter_mapping_by_lines,
    select_repricing_mapping,
    resolve_routes,
)
from ratebook.operators.validation import aggregate_price_requests, price_spread_aggs
from ratebook.operators.versions import (
    IS_LATER_DATED,
    filter_drafts,
    get_published_cards,
)
from ratebook.schemas import (
    ADDRESS_KEY,
    ENTRY_ADDRESS_KEY,
    LINE_KEY,
    PARAM_KEY,
    SOURCE_KEY,
    TARGET_KEY,
)
from ratebook.tables import Tables
from ratebook.toolkit.combine import hot_join, union_all
from ratebook.toolkit.scratch import materialize, materialize_all, run_concurrently

_BATCH_ADDRESS = ["batch_id", *ADDRESS_KEY]
_IS_OPEN = f"NOT {IS_LATER_DATED}"


def _distinct_lines(batches: DataFrame, tables: Tables) -> DataFrame:
    """Return the batches' deduplicated lines with their `effective_at`."""
    return join_effective_dates(tables.price_lines.drop("status"), batches).distinct()


def _routes_with_valid_from(
    tables: Tables, keep: list[str] = SOURCE_KEY, how: str = "inner"
) -> DataFrame:
    """Join routes to published cards, adding the `valid_from` of each card's latest version.

    Dates are added to lines and routes before the two are joined, avoiding another join on the
    larger result.
    """
    cards = get_published_cards(tables.card_versions)
    cards = cards.selectExpr("card_id", "valid_from", "true AS is_published")
    return hot_join(
        resolve_routes(tables.price_mapping, tables, keep), cards, "card_id", how
    )


def resolve_prices(batches: DataFrame, tables: Tables) -> DataFrame:
    """Return the distinct prices that each batch sets or carries forward at live addresses.

    A published value is `carried` when a line has no price, or when an idle mapping row covers
    a card that the batch already changes.
    """
    repricing_mapping = select_repricing_mapping(
        filter_lines_by_batch(tables.price_lines, batches), tables
    )
    pruned_tables = tables.replacing(price_mapping=repricing_mapping)
    published_tables = prune_to_entries(
        tables.card_entries.where("card_version > 0"), tables
    )
    routes, lines, live_values = run_concurrently(
        batches.sparkSession,
        lambda: materialize(
            _routes_with_valid_from(pruned_tables, [*SOURCE_KEY, "is_idle"]), "routes"
        ),
        lambda: materialize(_distinct_lines(batches, tables), "lines"),
        lambda: live_cells(published_tables)
        .select(*ADDRESS_KEY, "param_value")
        .distinct(),
    )
    routed_lines = hot_join(lines, routes, SOURCE_KEY, also=_IS_OPEN)
    idle_routes = (
        routes.where("is_idle").select(*ENTRY_ADDRESS_KEY, "mapped_tier").distinct()
    )
    carried_routes = hot_join(
        routed_lines.select("batch_id", "card_id").distinct(), idle_routes, "card_id"
    )
    return (
        join_routes_and_cells(union_all([routed_lines, carried_routes]), live_values)
        .selectExpr(
            *_BATCH_ADDRESS,
            "coalesce(double(price), param_value) AS price",
            "price IS NULL AS carried",
        )
        .distinct()
    )


def find_conflicting_cells(batches: DataFrame, tables: Tables) -> DataFrame:
    """Find live addresses on open cards that one batch would set to more than one price."""
    lines = _distinct_lines(batches, tables).where("price IS NOT NULL")
    routed_lines = hot_join(
        lines, _routes_with_valid_from(tables), SOURCE_KEY, also=_IS_OPEN
    )
    cell_prices = join_routes_and_cells(routed_lines, live_addresses(tables))
    n_keys = F.count_distinct(*SOURCE_KEY).alias("n_keys")
    return (
        cell_prices.groupBy(_BATCH_ADDRESS)
        .agg(*price_spread_aggs(), n_keys)
        .where("n_prices > 1")
    )


def reconcile_prices(prices: DataFrame) -> DataFrame:
    """Return one `new_value` per batch and address, dropping those with conflicting values.

    New prices take precedence over carried values, and a carried null counts as a value.
    """
    price_ranges = prices.groupBy(_BATCH_ADDRESS).agg(
        F.expr("min(if(carried, NULL, price)) AS new_low"),
        F.expr("max(if(carried, NULL, price)) AS new_high"),
        F.expr("max(price) AS high"),
        F.expr(
            "min(price) <=> max(price) AND min(price IS NULL) = max(price IS NULL) AS agrees"
        ),
    )
    return price_ranges.where("coalesce(new_low = new_high, agrees)").selectExpr(
        *_BATCH_ADDRESS,
        "coalesce(new_high, high) AS new_value",
        "new_high IS NULL AS carried",
    )


def draft_cells_to_update(prices: DataFrame, tables: Tables) -> DataFrame:
    """Join resolved prices to every draft element at their address, on any model version."""
    draft_tables = prune_to_drafts(tables)
    slots = price_slots(draft_tables.card_entries, draft_tables.card_elements)
    return hot_join(reconcile_prices(prices), slots, ENTRY_ADDRESS_KEY).select(
        "batch_id",
        *PARAM_KEY,
        F.col("card_id").alias("entry_card_id"),
        "new_value",
        "carried",
    )


def update_draft_prices(params: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge `updates` into the params, keeping the stored value as `old_value`.

    A batch's updates never insert or delete rows. Matched rows get its `batch_id`; with several
    batches, a param appears once per batch that updates it.
    """
    merged = hot_join(params, updates, PARAM_KEY, "left")
    return merged.withColumns(
        {
            "old_value": F.col("param_value"),
            "param_value": F.expr("if(batch_id IS NULL, param_value, new_value)"),
        }
    ).drop("new_value")


def first_due_batches(cards: DataFrame) -> DataFrame:
    """For each linked card, return the first batch in queue order that is not backdated for it."""
    first_batch = F.expr(
        "min(struct(effective_at IS NULL, effective_at, batch_id)) AS due"
    )
    due_batches = cards.where(_IS_OPEN).groupBy("card_id").agg(first_batch)
    return due_batches.select("card_id", "due.batch_id", "due.effective_at")


def update_draft_dates(card_versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Set `valid_from` and `batch_id` on draft headers.

    `updates` has the columns (card_id, batch_id, effective_at).
    """
    updates = updates.withColumn("card_version", F.lit(0))
    merged = card_versions.join(updates, ["card_id", "card_version"], "left")
    valid_from = F.expr("if(batch_id IS NULL, valid_from, effective_at)")
    return merged.withColumn("valid_from", valid_from).drop("effective_at")


def find_unapplied_keys(lines: DataFrame, tables: Tables) -> DataFrame:
    """Find (batch, source key) pairs with a price that differs from a draft cell they cover."""
    draft_tables = prune_to_drafts(tables)
    routes, draft_values = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            resolve_routes(
                filter_mapping_by_lines(tables.price_mapping, lines), tables
            ),
            "routes",
        ),
        lambda: current_cells(draft_tables.card_entries, draft_tables).groupBy(
            ADDRESS_KEY
        ),
    )
    draft_values = draft_values.agg(
        F.min("param_value").alias("low"), F.max("param_value").alias("high")
    )
    ranges_by_key = join_routes_and_cells(routes, draft_values).groupBy(SOURCE_KEY)
    ranges_by_key = ranges_by_key.agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    is_mismatch = "double(min_price) != high OR double(max_price) != low"
    keys = hot_join(
        aggregate_price_requests(lines),
        ranges_by_key,
        SOURCE_KEY,
        "semi",
        also=is_mismatch,
    )
    return keys.select(LINE_KEY)


def find_draft_mismatches(batches: DataFrame, tables: Tables) -> DataFrame:
    """Find each line, target and `draft_value` that would still differ after its batch's repricing.

    Repricing applies a line's price if and only if the address is live, the card is open and
    the batch has no conflicting price. Otherwise the draft keeps its stored value.
    """
    lines = _distinct_lines(batches, tables).where("price IS NOT NULL")
    code_columns = [name for name in TARGET_KEY if name != "tier"]
    routed_lines = hot_join(
        lines,
        _routes_with_valid_from(tables, SOURCE_KEY + code_columns, "left"),
        SOURCE_KEY,
    )
    cells = (
        live_and_draft_cells(tables)
        .select(*ADDRESS_KEY, "card_version", "param_value")
        .distinct()
    )
    routed_lines, cells = materialize_all(asked=routed_lines, cells=cells)
    live_keys = cells.where("card_version > 0").select(ADDRESS_KEY).distinct()
    by_address = join_routes_and_cells(
        routed_lines.where(f"is_published AND {_IS_OPEN}"), live_keys
    ).groupBy(_BATCH_ADDRESS)
    repriced = by_address.agg(F.expr("min(price) = max(price) AS is_settled")).where(
        "is_settled"
    )
    mismatches = join_routes_and_cells(routed_lines, filter_drafts(cells)).where(
        "double(price) != param_value"
    )
    return (
        hot_join(mismatches, repriced, _BATCH_ADDRESS, "anti")
        .selectExpr(
            *LINE_KEY,
            *code_columns,
            "mapped_tier AS tier",
            "price",
            "param_value AS draft_value",
        )
        .distinct()
    )


def with_mismatch_message(mismatches: DataFrame) -> DataFrame:
    """Add a pipe-delimited `message` of source key, target and both values, with nulls as empty."""
    parts = [F.col(name).cast("string") for name in SOURCE_KEY + TARGET_KEY]
    parts += [
        format_four_decimals(F.col("price")),
        format_four_decimals(F.col("draft_value")),
    ]
    return mismatches.withColumn("message", F.array_join(F.array(parts), "|", ""))
