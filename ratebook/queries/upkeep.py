"""Maintenance queries that archive, export, partition or migrate data and read back the output."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.prices import price_sum
from ratebook.operators.batches import (
    join_effective_dates,
    pending_batches,
    filter_by_status,
)
from ratebook.operators.publishing import ROW_COUNT_COLUMNS, count_rows_per_version
from ratebook.plans import archive, latest_prices, migrate, quarantine, restore
from ratebook.queries.trial import SANDBOX_SIGNATURE, create_sandbox_store
from ratebook.reports.mapping_health import get_current_source_prices
from ratebook.schemas import PARAM_KEY, SCHEMAS, VERSION_KEY
from ratebook.sources import xml
from ratebook.sources.delimited import export_price_files
from ratebook.sources.partitioned import (
    PartitionedTable,
    period_name,
    range_upper_bound,
)
from ratebook.sources.store import open_tables
from ratebook.status import Status
from ratebook.toolkit.combine import union_all
from ratebook.toolkit.scratch import materialize, new_scratch_path

SETUP_TABLES = (
    "price_mapping",
    "price_batches",
    "catalog_codes",
    "card_versions",
    "plan_links",
)


def archive_finished_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the lines of finished batches and return all lines with their current location."""
    store = create_sandbox_store(spark, folder)
    archive.archive_finished_lines(store)
    tables_by_location = {"live": "price_lines", "history": "price_history"}
    return union_all(
        store.read(table).selectExpr(f"'{location}' AS stored_in", "*")
        for location, table in tables_by_location.items()
    )


def purge_old_versions(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Archive superseded card versions and return the archived row counts per version."""
    archived = archive.purge_old_versions(create_sandbox_store(spark, folder), cutoff)
    return count_rows_per_version(archived).select(*VERSION_KEY, *ROW_COUNT_COLUMNS)


def restore_card_versions(
    spark: SparkSession,
    folder: str,
    restore_point: datetime = datetime(2025, 1, 1),
    effective_at: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Republish every changed card as of the restore point and reset its draft."""
    store = create_sandbox_store(spark, folder)
    return restore.restore_card_versions(
        store, restore_point, effective_at, SANDBOX_SIGNATURE
    )


def quarantine_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows with no parent card version and return their keys and reasons."""
    quarantined = quarantine.quarantine_orphans(create_sandbox_store(spark, folder))
    tagged_tables = (
        df.withColumn("table_name", F.lit(name)) for name, df in quarantined.items()
    )
    keys = *VERSION_KEY, "zone_id", "entry_id", *PARAM_KEY
    return union_all(tagged_tables).select("table_name", "reason", *keys)


def upsert_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Populate the latest prices table from published batches, then upsert the pending ones."""
    store = create_sandbox_store(spark, folder)
    batches = store.read("price_batches")
    latest_prices.upsert_latest_prices(
        store, filter_by_status(batches, Status.PUBLISHED)
    )
    return latest_prices.upsert_latest_prices(store, pending_batches(batches))


def migrate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate card_params behind an alias, converting amounts to decimal and dropping card_id."""
    store = create_sandbox_store(spark, folder)
    migrate.point_alias(store, "params", "card_params")
    target_columns = migrate.build_decimal_param_columns()
    migrate.migrate_table(
        store, "params", "card_amounts", target_columns, ["card_id"], drop_unused=True
    )
    return store.read("params")


def export_current_prices(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Export the live prices by source key as price files under `root`."""
    prices = materialize(
        get_current_source_prices(open_tables(spark, folder)), "prices"
    )
    export_price_files(prices, root or new_scratch_path(spark, "export"))
    return prices


def export_xml(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    include: Iterable[str] = SETUP_TABLES,
    exclude: Iterable[str] = ("plan_links",),
) -> DataFrame:
    """Export the selected tables as XML under `root` and count their rows and non-null values."""
    root = root or new_scratch_path(spark, "export")
    export_paths = xml.export_xml(
        spark, open_tables(spark, folder), root, include, exclude
    )
    return union_all(
        xml.read_xml(spark, path, SCHEMAS[name], is_export=True).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            " + ".join(f"count({column})" for column in SCHEMAS[name].names)
            + " AS n_values",
        )
        for name, path in export_paths.items()
    )


def write_range_partitioned(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write card entries to `root`, partitioned by version range, and summarize each partition."""
    table = PartitionedTable(
        spark, root or new_scratch_path(spark, "entries"), "upper_bound"
    )
    upper_bound = range_upper_bound("card_version", first_bound=2, width=1)
    table.write(
        open_tables(spark, folder).card_entries.withColumn(table.column, upper_bound)
    )
    return (
        table.read()
        .groupBy(table.column)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("card_id").alias("n_cards"),
            F.min("entry_id").alias("min_entry_id"),
            F.max("entry_id").alias("max_entry_id"),
        )
    )


def write_date_partitioned(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    high_bound: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Write price lines to `root`, partitioned by effective month, and summarize each partition."""
    tables = open_tables(spark, folder)
    dated_lines = join_effective_dates(tables.price_lines, tables.price_batches, "left")
    table = PartitionedTable(
        spark, root or new_scratch_path(spark, "lines"), "period_name"
    )
    table.write(
        dated_lines.withColumn(table.column, period_name("effective_at", high_bound))
    )
    return (
        table.read()
        .groupBy(table.column)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("batch_id").alias("n_batches"),
            price_sum().alias("price_sum"),
        )
    )
