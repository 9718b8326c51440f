"""Queries on the current state of the catalog."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import cells, constraints, versions
from ratebook.reports import dependencies, profiling, similarity
from ratebook.schemas import ADDRESS_KEY
from ratebook.sources.store import open_tables


def _load_live_rates(spark: SparkSession, folder: str) -> DataFrame:
    return cells.aggregate_rates(cells.live_cells(open_tables(spark, folder)))


def latest_card_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header of each card's highest published version."""
    return versions.get_latest_card_versions(open_tables(spark, folder).card_versions)


def current_plan_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cards linked to the latest version of each rate plan."""
    tables = open_tables(spark, folder)
    return versions.get_current_plan_links(tables.plan_links, tables.model_versions)


def current_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries that use the latest zone and time models, across all card versions."""
    tables = open_tables(spark, folder)
    return versions.filter_current_entries(tables.card_entries, tables.model_versions)


def price_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return every catalog price with its address, across all card and model versions."""
    tables = open_tables(spark, folder)
    return cells.price_cells(tables.card_entries, tables).selectExpr(
        "element_id", "slot", *ADDRESS_KEY, "card_version", "param_value AS price"
    )


def current_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """Build a human-readable price list for each card's latest version and draft."""
    return cells.price_list(open_tables(spark, folder))


def catalog_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan rows across all foreign key relationships."""
    return constraints.check_referential_integrity(open_tables(spark, folder))


def card_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group cards connected by price files. Each group can be loaded independently."""
    return dependencies.group_connected_cards(open_tables(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers among each card's published prices, such as misplaced decimal points."""
    return profiling.find_price_outliers(_load_live_rates(spark, folder))


def similar_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of cards with nearly identical prices, as candidates for merging."""
    return similarity.find_similar_cards(_load_live_rates(spark, folder))


def approx_card_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's param count and approximate distinct counts of elements and values."""
    return profiling.profile_cards(open_tables(spark, folder).card_params)
