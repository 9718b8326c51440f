"""Queries that stage price files and validate the staged data against the mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators import batches, constraints, routing, validation
from ratebook.operators.price_files import FIELDS
from ratebook.plans import ingest, load, staging
from ratebook.queries.trial import create_sandbox_store
from ratebook.reports import similarity
from ratebook.schemas import LINE_KEY, STAGING_TABLES, TARGET_KEY
from ratebook.sources.store import Store, open_tables
from ratebook.toolkit.combine import union_all


def install_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Install the staging tables in a store that contains only batches and lines."""
    store = create_sandbox_store(spark, folder, ["price_batches", "price_lines"])
    return staging.install_staging(store, open_tables(spark, folder).price_mapping)


def strict_install(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt a strict install with the full mapping, then retry with only its valid rows."""
    store = create_sandbox_store(spark, folder, ["price_batches", "price_lines"])
    mapping = open_tables(spark, folder).price_mapping
    summaries = []
    for attempt in (1, 2):
        invalid_rows = mapping.limit(0).selectExpr("'' AS fault")
        try:
            staging.install_staging(store, mapping, strict=True)
        except staging.InvalidMappingError as error:
            invalid_rows = error.faulty_rows
            mapping = error.judged.where("fault IS NULL").drop("fault")
        summaries.append(_summarize_install_attempt(attempt, invalid_rows, store))
    return union_all(summaries)


def _summarize_install_attempt(
    attempt: int, invalid_rows: DataFrame, store: Store
) -> DataFrame:
    """Return one row of counts per fault type and per staging table (null if it is missing)."""
    fault_types = ["missing", "too_long", "duplicate"]
    existing_tables = [name for name in STAGING_TABLES if name in store]
    tagged_tables = [
        store.read(name).select(F.lit(name).alias("fault")) for name in existing_tables
    ]
    count_exprs = {
        name: f"count_if(fault = '{name}')" for name in fault_types + existing_tables
    }
    return union_all([invalid_rows.select("fault"), *tagged_tables]).selectExpr(
        f"{attempt} AS attempt",
        f"{' + '.join(count_exprs[fault] for fault in fault_types)} = 0 AS installed",
        *(
            f"{count_exprs.get(name, 'bigint(NULL)')} AS n_{name.removeprefix('price_')}"
            for name in fault_types + STAGING_TABLES
        ),
    )


def parse_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every inbox line, returning its typed fields or its quarantine reason."""
    parsed = ingest.parse_inbox(create_sandbox_store(spark, folder))
    return parsed.select("file_name", "line_no", *FIELDS, "reason")


def ingest_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Register new inbox files as pending batches and stage their valid lines."""
    return ingest.ingest_inbox(create_sandbox_store(spark, folder)).select(
        "file_name", "batch_id", "loaded_at", "effective_at", "n_staged", "n_rejected"
    )


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find price files that were resubmitted under a different name."""
    return similarity.find_duplicate_files(open_tables(spark, folder).price_inbox)


def enforce_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine staged rows with over-length or missing strings and count the violations."""
    return staging.enforce_staging_schema(create_sandbox_store(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and null keys in the price lines and the mapping."""
    return union_all(
        constraints.find_key_violations(
            open_tables(spark, folder)[name], key
        ).selectExpr(f"'{name}' AS table_name", "*")
        for name, key in {"price_lines": LINE_KEY, "price_mapping": TARGET_KEY}.items()
    )


def pending_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending batches in processing order."""
    tables = open_tables(spark, folder)
    return batches.pending_queue(tables.price_batches, tables.price_lines)


def expand_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each pending line into one row per mapped target."""
    tables = open_tables(spark, folder)
    return routing.expand_lines(
        batches.pending_lines(tables).drop("status"), tables.price_mapping
    )


def unmapped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged lines, across all batches, whose source key is not in the mapping."""
    tables = open_tables(spark, folder)
    return routing.find_unmapped_lines(tables.price_lines, tables.price_mapping)


def validate_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Validate pending batches against the mapping and save their statuses."""
    return load.validate_pending(create_sandbox_store(spark, folder))


def validate_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Return pending lines with their batch's validation status, flagging unmapped lines."""
    tables = open_tables(spark, folder)
    return validation.validate_mapping(
        batches.pending_lines(tables), tables.price_mapping
    )


def validate_unique_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Flag pending lines that map to a target with conflicting prices."""
    tables = open_tables(spark, folder)
    return validation.validate_unique_prices(
        batches.pending_lines(tables), tables.price_mapping
    )


def conflicting_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find targets that have more than one price within a pending batch."""
    tables = open_tables(spark, folder)
    return validation.find_conflicting_targets(
        batches.pending_lines(tables), tables.price_mapping
    )
