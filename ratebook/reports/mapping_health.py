"""Reports for mapping maintainers: dead rows, coverage gaps and collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.prices import MATCHES_TIER, to_price
from ratebook.operators.cells import live_addresses, live_cells
from ratebook.operators.lookups import resolve_codes
from ratebook.operators.routing import (
    card_uses,
    join_routes_and_cells,
    deduplicate_mapping,
    resolve_routes,
    find_unmapped_lines,
)
from ratebook.operators.versions import get_published_cards
from ratebook.schemas import (
    ADDRESS_KEY,
    CODE_COLUMNS,
    ENTRY_ADDRESS_KEY,
    SOURCE_KEY,
    USAGE_KEY,
)
from ratebook.tables import Tables
from ratebook.toolkit.combine import hot_join, union_all, with_counts
from ratebook.toolkit.scratch import materialize_all


def _filter_matchable_mappings(mapping: DataFrame) -> DataFrame:
    """Drop mapping rows with a null join key, since no line can match them."""
    return mapping.where("service IS NOT NULL AND destination IS NOT NULL")


def find_dead_mapping_rows(tables: Tables) -> DataFrame:
    """Find distinct mapping rows with no live cell, with the first failed lookup as `reason`."""
    mapping = deduplicate_mapping(tables.price_mapping).withColumnRenamed(
        "tier", "mapped_tier"
    )
    cards = get_published_cards(tables.card_versions).select("card_id", "card_version")
    resolved, uses, addresses = materialize_all(
        resolved=resolve_codes(mapping, tables.catalog_codes, how="left"),
        uses=hot_join(card_uses(tables), cards, "card_id", "left"),
        addresses=live_addresses(tables),
    )
    # A use may link to many cards. Fan out only in inner joins, where Spark can split partitions.
    links = uses.groupBy(USAGE_KEY).agg(
        F.expr("count(card_version) > 0 AS is_published")
    )
    cells = hot_join(hot_join(resolved, uses, USAGE_KEY), addresses, ENTRY_ADDRESS_KEY)
    lookup_results = union_all([hot_join(resolved, links, USAGE_KEY, "left"), cells])
    id_columns = ", ".join(f"{kind}_id" for kind in CODE_COLUMNS)
    reason = f"""CASE
        WHEN count({id_columns}) = 0 THEN 'unknown_code'
        WHEN count(is_published) = 0 THEN 'no_link'
        WHEN count_if(is_published) = 0 THEN 'unpublished'
        WHEN count(tier) = 0 THEN 'no_cell'
        WHEN count_if(tier IS NOT NULL AND {MATCHES_TIER}) = 0 THEN 'no_tier' END AS reason"""
    classified = lookup_results.groupBy(mapping.columns).agg(F.expr(reason))
    return classified.where("reason IS NOT NULL").withColumnRenamed(
        "mapped_tier", "tier"
    )


def compute_mapping_coverage(tables: Tables) -> DataFrame:
    """Count each published card's live addresses and how many of them a price file can update."""
    routes = resolve_routes(
        _filter_matchable_mappings(tables.price_mapping), tables, keep=[]
    )
    cells_with_routes = join_routes_and_cells(live_cells(tables), routes, "left")
    counts = (
        cells_with_routes.groupBy(ADDRESS_KEY)
        .agg(F.expr("count(mapped_tier) > 0 AS is_covered"))
        .groupBy("card_id")
        .agg(
            F.count("*").alias("n_addresses"),
            F.count_if("is_covered").alias("n_covered"),
        )
    )
    cards = with_counts(
        get_published_cards(tables.card_versions).select("card_id"), counts, "card_id"
    )
    return cards.withColumn("covered_share", F.try_divide("n_covered", "n_addresses"))


def find_mapping_collisions(tables: Tables) -> DataFrame:
    """Find live addresses mapped from multiple source keys, with the minimum and maximum key."""
    mapped_addresses = join_routes_and_cells(
        resolve_routes(_filter_matchable_mappings(tables.price_mapping), tables),
        live_addresses(tables),
    )
    address_sources = mapped_addresses.select(
        *ADDRESS_KEY, F.struct(*SOURCE_KEY).alias("key")
    ).distinct()
    key_stats = address_sources.groupBy(ADDRESS_KEY).agg(
        F.count("*").alias("n_keys"),
        F.min("key").alias("first"),
        F.max("key").alias("last"),
    )
    key_exprs = [
        f"{bound}.{name} AS {bound}_{name}"
        for bound in ("first", "last")
        for name in SOURCE_KEY
    ]
    return key_stats.where("n_keys > 1").selectExpr(*ADDRESS_KEY, "n_keys", *key_exprs)


def get_current_source_prices(tables: Tables) -> DataFrame:
    """Return the live price per source key, or null if its `n_cells` cells differ in value."""
    non_null_cells = live_cells(tables).where("param_value IS NOT NULL")
    value_counts = non_null_cells.groupBy(*ADDRESS_KEY, "param_value").agg(
        F.count("*").alias("n_cells")
    )
    mapped_values = join_routes_and_cells(
        resolve_routes(_filter_matchable_mappings(tables.price_mapping), tables),
        value_counts,
    ).drop("mapped_tier")
    source_stats = (
        mapped_values.distinct()
        .groupBy(SOURCE_KEY)
        .agg(
            F.min("param_value").alias("value"),
            F.sum("n_cells").alias("n_cells"),
            F.count_distinct("param_value").alias("n_values"),
        )
    )
    price = F.when(F.col("n_values") == 1, to_price(F.col("value"))).alias("price")
    return source_stats.select(*SOURCE_KEY, price, "n_cells", "n_values")


def find_frequent_unmapped_destinations(
    lines: DataFrame, mapping: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Find destinations that account for at least `min_percent` of all unmapped lines.

    Pre-aggregating by source key before the join makes exact counts as cheap as a sketch.
    """
    key_counts = lines.groupBy(SOURCE_KEY).agg(F.count("*").alias("n_lines"))
    destinations = find_unmapped_lines(key_counts, mapping).groupBy("destination")
    destinations = destinations.agg(F.sum("n_lines").alias("approx_lines"))
    total_unmapped = destinations.agg(F.sum("approx_lines")).scalar()
    return destinations.where(
        F.col("approx_lines") * 100 >= total_unmapped * min_percent
    )
