"""Reports for batch approvers: impact analysis before publishing and audits afterwards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.codes import fill_nulls, status_label
from ratebook.functions.prices import MATCHES_TIER, is_finite
from ratebook.functions.times import format_year_month
from ratebook.operators.batches import (
    join_effective_dates,
    filter_lines_by_batch,
    filter_by_status,
)
from ratebook.operators.cells import (
    live_cells,
    price_cells,
    aggregate_rates,
    version_cells,
    working_entries,
)
from ratebook.operators.routing import (
    join_routes_and_cells,
    deduplicate_mapping,
    resolve_use_ids,
    resolve_routes,
)
from ratebook.operators.validation import priced_lines
from ratebook.operators.versions import (
    get_current_plan_links,
    get_published_cards,
    join_versions_as_of,
)
from ratebook.schemas import (
    ADDRESS_KEY,
    ENTRY_ADDRESS_KEY,
    LINE_KEY,
    SOURCE_KEY,
    USAGE_KEY,
    VERSION_KEY,
)
from ratebook.status import Status
from ratebook.tables import Tables
from ratebook.toolkit.combine import hot_join, union_all, with_counts
from ratebook.toolkit.scratch import materialize, materialize_all


def build_batch_status_report(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Count batches, lines and flagged lines by load month and status."""
    line_counts = lines.groupBy("batch_id").agg(
        F.count("*").alias("n_lines"),
        F.expr(f"count_if(status != {Status.VALIDATED}) AS n_flagged"),
    )
    labelled_batches = with_counts(batches, line_counts, "batch_id").withColumns(
        {
            "load_month": format_year_month("loaded_at"),
            "status_label": status_label(F.col("status")),
        }
    )
    return (
        fill_nulls(labelled_batches, {"load_month": "unknown"})
        .groupBy("load_month", "status_label")
        .agg(
            F.count("*").alias("n_batches"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_flagged").alias("n_flagged"),
        )
    )


def _get_stored_values(versions: DataFrame, tables: Tables) -> DataFrame:
    """Return the maximum `value` per address and version, and whether all its cells equal it."""
    has_single_value = (
        "count(param_value) = count(*) AND min(param_value) = max(param_value)"
    )
    return (
        version_cells(versions.select(VERSION_KEY).distinct(), tables)
        .groupBy(*ADDRESS_KEY, "card_version")
        .agg(
            F.expr(f"{has_single_value} AS agrees"), F.max("param_value").alias("value")
        )
    )


def audit_published_batches(tables: Tables) -> DataFrame:
    """Count matching, differing and missing prices per published batch as of its effective date."""
    published_batches = filter_by_status(tables.price_batches, Status.PUBLISHED)
    lines = join_effective_dates(
        tables.price_lines.where("price IS NOT NULL").drop("status"), published_batches
    )
    routed_lines = hot_join(
        lines.distinct(), resolve_routes(tables.price_mapping, tables), SOURCE_KEY
    )
    routed_lines = materialize(routed_lines.where("effective_at IS NOT NULL"), "asked")
    card_dates = routed_lines.select("card_id", "effective_at").distinct()
    effective_versions = join_versions_as_of(
        card_dates, tables.card_versions, "effective_at"
    ).drop("valid_from")
    lines_with_values = hot_join(
        hot_join(routed_lines, effective_versions, ["card_id", "effective_at"]),
        _get_stored_values(effective_versions, tables),
        [*ENTRY_ADDRESS_KEY, "card_version"],
        also=MATCHES_TIER,
    )
    counts = (
        union_all([lines, lines_with_values])
        .groupBy(*LINE_KEY, "price")
        .agg(F.expr("bool_and(agrees AND value = double(price)) AS stands"))
        .groupBy("batch_id")
        .agg(
            F.expr("count_if(stands) AS n_matching"),
            F.expr("count_if(NOT stands) AS n_differing"),
            F.expr("count_if(stands IS NULL) AS n_missing"),
        )
    )
    return with_counts(published_batches.select("batch_id"), counts, "batch_id")


def find_unapplied_lines(batches: DataFrame, tables: Tables) -> DataFrame:
    """Find mapped lines that cannot update a price, with the first failed lookup as `reason`."""
    addresses = (
        price_cells(working_entries(tables), tables)
        .groupBy(ADDRESS_KEY)
        .agg(
            F.expr("bool_or(card_version > 0) AS is_live"),
            F.expr("bool_or(card_version = 0) AS in_draft"),
        )
        .where("is_live")
    )
    cards = get_published_cards(tables.card_versions).selectExpr(
        "card_id", "true AS reaches"
    )
    published_routes = hot_join(
        resolve_routes(tables.price_mapping, tables), cards, "card_id"
    )
    route_matches = join_routes_and_cells(published_routes, addresses, "left")
    targets = deduplicate_mapping(tables.price_mapping).selectExpr(
        *SOURCE_KEY, "true AS is_target"
    )
    reason = """CASE
        WHEN count(reaches) = 0 THEN 'no_card'
        WHEN count(is_live) = 0 THEN 'no_live_cell'
        WHEN count_if(in_draft) = 0 THEN 'no_draft_cell' END AS reason"""
    unapplied_keys = (
        union_all([route_matches, targets])
        .groupBy(SOURCE_KEY)
        .agg(F.expr(reason), F.count("is_target").alias("n_targets"))
        .where("reason IS NOT NULL")
    )
    lines = filter_lines_by_batch(tables.price_lines, batches).select(LINE_KEY)
    return hot_join(lines, unapplied_keys, SOURCE_KEY).distinct()


def compute_plan_impact(batches: DataFrame, tables: Tables) -> DataFrame:
    """Count affected cards, their uses, and uses that no line requested, per batch and plan.

    Uses are pre-aggregated by plan and card before the join to batches. Only uses that a plan links
    to multiple cards stay as separate rows, to avoid double counting.
    """
    cards = get_published_cards(tables.card_versions).select("card_id")
    links = get_current_plan_links(tables.plan_links, tables.model_versions)
    usage_key = F.struct(*USAGE_KEY).alias("use")
    links = hot_join(links, cards, "card_id", "semi").select(
        "plan_id", "card_id", usage_key
    )
    mapped_uses = resolve_use_ids(tables.price_mapping, tables.catalog_codes).select(
        *SOURCE_KEY, usage_key
    )
    requested_uses = hot_join(
        filter_lines_by_batch(tables.price_lines, batches), mapped_uses, SOURCE_KEY
    )
    links, requested_uses = materialize_all(
        links=links, asked=requested_uses.select("batch_id", "use").distinct()
    )
    plan_uses = links.groupBy("plan_id", "use").agg(F.expr("count(*) > 1 AS is_shared"))
    card_use_counts = (
        hot_join(links, plan_uses, ["plan_id", "use"])
        .groupBy("plan_id", "card_id", F.expr("if(is_shared, use, NULL) AS shared_use"))
        .agg(F.expr("count_if(NOT is_shared) AS n_sole_uses"))
    )
    affected_cards = hot_join(
        requested_uses, links.select("use", "card_id").distinct(), "use"
    )
    affected_uses = hot_join(
        affected_cards.select("batch_id", "card_id").distinct(),
        card_use_counts,
        "card_id",
    )
    group_keys = ["batch_id", "plan_id"]
    impact = affected_uses.groupBy(group_keys).agg(
        F.count_distinct("card_id").alias("n_cards"),
        F.expr("sum(n_sole_uses) + count(DISTINCT shared_use) AS n_uses"),
    )
    requested_counts = (
        hot_join(requested_uses, plan_uses, "use")
        .groupBy(group_keys)
        .agg(F.count("*").alias("n_asked"))
    )
    return with_counts(impact, requested_counts, group_keys).selectExpr(
        *group_keys, "n_cards", "n_uses", "n_uses - n_asked AS n_side_uses"
    )


def get_largest_price_changes(
    batches: DataFrame, tables: Tables, top_n: int = 5
) -> DataFrame:
    """Return each batch's `top_n` largest price changes relative to the live rates.

    Spark also applies the rank limit before the shuffle, so even a large batch shuffles few rows.
    """
    live_rates = aggregate_rates(live_cells(tables)).where(
        (F.col("rate") > 0) & is_finite(F.col("rate"))
    )
    lines = priced_lines(filter_lines_by_batch(tables.price_lines, batches))
    lines_with_rates = join_routes_and_cells(
        hot_join(lines, resolve_routes(tables.price_mapping, tables), SOURCE_KEY),
        live_rates,
    )
    changes = lines_with_rates.where("double(price) != rate").selectExpr(
        "batch_id",
        *ADDRESS_KEY,
        "rate AS old_rate",
        "price AS new_price",
        "(double(price) - rate) / rate AS change_ratio",
    )
    sort_order = [F.abs("change_ratio").desc(), *ADDRESS_KEY, "new_price"]
    rank = F.row_number().over(Window.partitionBy("batch_id").orderBy(sort_order))
    ranked = changes.distinct().select(
        "batch_id", rank.alias("move_rank"), *changes.columns[1:]
    )
    return ranked.where(F.col("move_rank") <= top_n)
