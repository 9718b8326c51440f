"""Queries on price mapping resolution, errors and coverage."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import lookups, routing
from ratebook.operators.batches import pending_lines
from ratebook.reports import mapping_health, spelling
from ratebook.schemas import CODE_COLUMNS
from ratebook.sources.store import open_tables


def resolve_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the six codes and names of each mapping row to catalog ids."""
    tables = open_tables(spark, folder)
    mapping = routing.deduplicate_mapping(tables.price_mapping)
    resolved = lookups.resolve_codes(mapping, tables.catalog_codes)
    return resolved.select(*mapping.columns, *(f"{kind}_id" for kind in CODE_COLUMNS))


def strict_code_lookup(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Classify each mapping code as ok, unknown or ambiguous. If `strict`, fail on ambiguity."""
    tables = open_tables(spark, folder)
    return lookups.look_up_codes(tables.price_mapping, tables.catalog_codes, strict)


def target_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live and draft cells that each service and destination maps to."""
    return routing.target_cells(open_tables(spark, folder))


def dead_mapping_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find mapping rows that resolve to no published price, and the lookup step that fails."""
    return mapping_health.find_dead_mapping_rows(open_tables(spark, folder))


def mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many of each card's published prices can be updated by a price file."""
    return mapping_health.compute_mapping_coverage(open_tables(spark, folder))


def mapping_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses that multiple service and destination names map to."""
    return mapping_health.find_mapping_collisions(open_tables(spark, folder))


def suggest_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match each unmapped name in pending batches to the closest mapped name."""
    tables = open_tables(spark, folder)
    return spelling.suggest_mappings(pending_lines(tables), tables.price_mapping)


def frequent_unmapped_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent unmapped destination names."""
    tables = open_tables(spark, folder)
    return mapping_health.find_frequent_unmapped_destinations(
        tables.price_lines, tables.price_mapping
    )
