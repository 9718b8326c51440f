"""Initialize and validate the staging tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.batches import (
    flagged_status,
    filter_lines_by_batch,
    filter_by_status,
)
from ratebook.operators.constraints import (
    STAGING_RULES,
    enforce_schema,
    check_mapping_constraints,
)
from ratebook.operators.excerpt import prune_for_batches
from ratebook.operators.repricing import find_unapplied_keys
from ratebook.operators.routing import deduplicate_mapping
from ratebook.schemas import LINE_KEY, SCHEMAS, STAGING_TABLES
from ratebook.sources.changes import Changes, Upsert
from ratebook.sources.store import Store, sole_writer
from ratebook.status import WAITING_STATUSES, Status
from ratebook.tables import Tables, empty_table
from ratebook.toolkit.combine import hot_join, union_all, with_counts
from ratebook.toolkit.scratch import materialize, materialize_with_metrics


class InvalidMappingError(ValueError):
    """Raised when the mapping fails validation during a strict install.

    `judged` contains every input row with its `fault`, which is null for valid rows.
    """

    def __init__(self, validation_results: DataFrame, n_invalid: int):
        super().__init__(
            f"The mapping has {n_invalid} faulty rows, so nothing was installed."
        )
        self.judged = validation_results

    @property
    def faulty_rows(self) -> DataFrame:
        return self.judged.where("fault IS NOT NULL")


def _require_valid_mapping(mapping: DataFrame) -> DataFrame:
    validation_results, n_invalid = materialize_with_metrics(
        check_mapping_constraints(mapping), "mapping", "count(fault)"
    )
    if n_invalid:
        raise InvalidMappingError(validation_results, n_invalid)
    return validation_results.drop("fault")


def _create_empty_tables(store: Store, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: empty_table(store.spark, SCHEMAS[name]) for name in names}


@sole_writer
def ensure_tables(store: Store, names: Iterable[str] = STAGING_TABLES) -> list[str]:
    """Create any of the given tables that do not exist and return the names of those created."""
    missing = [name for name in names if name not in store]
    if missing:
        store.commit(Changes(replace=_create_empty_tables(store, missing)))
    return missing


@sole_writer
def reset_and_seed(store: Store, mapping: DataFrame) -> None:
    """Truncate the staging tables and load the mapping in a single commit."""
    seeded = _create_empty_tables(store, STAGING_TABLES) | {
        "price_mapping": deduplicate_mapping(mapping)
    }
    store.commit(Changes(replace=seeded))


def count_table_rows(
    tables: Tables, names: Iterable[str], count_column: str = "n_rows"
) -> DataFrame:
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"count(*) AS {count_column}"
        )
        for name in names
    )


@sole_writer
def install_staging(
    store: Store, mapping: DataFrame, strict: bool = False
) -> DataFrame:
    """Create, truncate and seed the staging tables. Returns their row counts before and after.

    If `strict`, a mapping that violates key or length constraints raises InvalidMappingError
    before anything is written, and empty strings are stored as null.
    """
    mapping = _require_valid_mapping(mapping) if strict else mapping
    counts_before = count_table_rows(store.tables(), STAGING_TABLES, "rows_before")
    created = F.col("table_name").isin(ensure_tables(store)).alias("created")
    reset_and_seed(store, mapping)
    counts_after = count_table_rows(store.tables(), STAGING_TABLES, "rows_after")
    row_counts = counts_before.join(counts_after, "table_name")
    return row_counts.select("table_name", created, "rows_before", "rows_after")


@sole_writer
def enforce_staging_schema(store: Store) -> DataFrame:
    """Validate the staging tables and quarantine invalid rows in `<table>_set_aside`.

    Returns the constraint violations.
    """
    results = {
        name: enforce_schema(store.read(name), SCHEMAS[name], rules)
        for name, rules in STAGING_RULES.items()
    }
    store.commit(
        Changes(
            replace={name: result.conforming for name, result in results.items()},
            append={
                f"{name}_set_aside": result.set_aside
                for name, result in results.items()
            },
        )
    )
    return union_all(
        result.violations.selectExpr(f"'{name}' AS table_name", "*")
        for name, result in results.items()
    )


@sole_writer
def reconcile_draft(store: Store) -> DataFrame:
    """Flag the lines of waiting batches that are not reflected in the stored drafts.

    Returns per-batch counts of mismatched keys (`n_keys`) and newly flagged lines (`n_flagged`).
    """
    tables = store.tables()
    waiting_batches = filter_by_status(tables.price_batches, *WAITING_STATUSES).select(
        "batch_id"
    )
    lines = filter_lines_by_batch(tables.price_lines, waiting_batches)
    unapplied_keys = find_unapplied_keys(
        lines, prune_for_batches(waiting_batches, tables)
    )
    mismatched_lines = materialize(
        hot_join(lines, unapplied_keys, LINE_KEY, "semi"), "unreflected"
    )
    flagged = mismatched_lines.withColumn(
        "status", flagged_status(Status.DRAFT_DIFFERS)
    )
    store.commit(Changes(upsert={"price_lines": Upsert(flagged, LINE_KEY)}))
    counts = (
        mismatched_lines.groupBy(LINE_KEY)
        .agg(F.expr("count_if(status IS NULL) AS n_flagged"))
        .groupBy("batch_id")
        .agg(F.count("*").alias("n_keys"), F.sum("n_flagged").alias("n_flagged"))
    )
    return with_counts(waiting_batches, counts, "batch_id")
