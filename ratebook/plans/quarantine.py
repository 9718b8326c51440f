"""Quarantine orphan catalog rows before a load can attach them to a new card version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.schemas import VERSION_KEY
from ratebook.sources.changes import Changes
from ratebook.sources.store import Store, sole_writer
from ratebook.tables import Tables
from ratebook.toolkit.combine import flag_matches
from ratebook.toolkit.scratch import materialize_with_metrics


def _flag_missing_headers(df: DataFrame, headers: DataFrame) -> DataFrame:
    is_valid = "has_header OR (card_version = 0 AND card_id IS NOT NULL)"
    flagged = flag_matches(df, headers, VERSION_KEY, "has_header")
    return flagged.selectExpr(
        *df.columns, f"if({is_valid}, NULL, 'no_header') AS reason"
    )


def _flag_invalid_parents(
    df: DataFrame, parents: DataFrame, join_key: str
) -> DataFrame:
    parent_flags = parents.select(join_key, F.isnotnull("reason").alias("has_moved"))
    reason = "CASE WHEN has_moved THEN 'parent_moved' WHEN has_moved IS NULL THEN 'no_parent' END"
    return df.join(parent_flags, join_key, "left").selectExpr(
        *df.columns, f"{reason} AS reason"
    )


def flag_orphan_rows(tables: Tables) -> dict[str, DataFrame]:
    """Return the four child tables with a quarantine `reason` column, null for valid rows."""
    entries = _flag_missing_headers(tables.card_entries, tables.card_versions)
    elements = _flag_invalid_parents(tables.card_elements, entries, "entry_id")
    return {
        "card_zones": _flag_missing_headers(tables.card_zones, tables.card_versions),
        "card_entries": entries,
        "card_elements": elements,
        "card_params": _flag_invalid_parents(
            tables.card_params, elements, "element_id"
        ),
    }


@sole_writer
def quarantine_orphans(store: Store) -> dict[str, DataFrame]:
    """Move orphan rows and their descendants to `<table>_quarantine`. Returns the moved rows.

    Zones and entries get the reason 'no_header' unless they have a header or belong to a card's
    draft. Elements and params get 'no_parent' if their parent is missing, or 'parent_moved' if it
    is quarantined. Tables with nothing to quarantine are not rewritten.
    """
    valid, quarantined = {}, {}
    for name, flagged in flag_orphan_rows(store.tables()).items():
        orphans = flagged.where("reason IS NOT NULL")
        quarantined[name], n_orphans = materialize_with_metrics(
            orphans, "orphans", "count(*)"
        )
        if n_orphans:
            valid[name] = flagged.where("reason IS NULL")
    quarantine_tables = {f"{name}_quarantine": df for name, df in quarantined.items()}
    if not valid and all(name in store for name in quarantine_tables):
        return quarantined
    committed = store.commit(Changes(replace=valid, append=quarantine_tables))
    return dict(zip(quarantined, committed.append.values()))
