"""Roll back bad loads by republishing earlier versions as new ones, preserving history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.times import timestamp_literal
from ratebook.operators.publishing import (
    ROW_COUNT_COLUMNS,
    Signature,
    count_rows_per_version,
)
from ratebook.operators.versions import (
    filter_drafts,
    get_published_cards,
    get_effective_versions,
)
from ratebook.plans.publish import last_ids
from ratebook.schemas import ENTRY_ADDRESS_KEY, PARAM_KEY, SCHEMAS, VERSION_KEY
from ratebook.sources.changes import Changes, Upsert
from ratebook.sources.store import Store, sole_writer
from ratebook.status import Status
from ratebook.tables import Tables
from ratebook.toolkit.combine import hot_join, flag_matches, with_counts
from ratebook.toolkit.ordering import NUM_ID_BUCKETS, assign_ids
from ratebook.toolkit.scratch import materialize
from ratebook.toolkit.sieves import join_children, sieve


def _find_changed_cards(
    headers: DataFrame, restore_point: datetime, effective_at: datetime
) -> DataFrame:
    """Find cards whose version at `restore_point` is superseded, with a status and new version."""
    cards = get_published_cards(headers).join(
        get_effective_versions(headers, restore_point), "card_id"
    )
    is_backdated = F.coalesce(
        F.col("valid_from") > timestamp_literal(effective_at), F.lit(False)
    )
    return cards.where("in_force != card_version").select(
        "card_id",
        F.col("in_force").alias("source_version"),
        F.when(is_backdated, Status.BACKDATED)
        .otherwise(Status.PUBLISHED)
        .alias("status"),
        F.when(~is_backdated, F.col("card_version") + 1).alias("new_version"),
    )


def _join_to_versions(df: DataFrame, versions: DataFrame) -> DataFrame:
    return hot_join(sieve(df, versions, VERSION_KEY).candidates, versions, VERSION_KEY)


def _get_source_rows(tables: Tables, cards: DataFrame) -> dict[str, DataFrame]:
    """Return the rows of the source versions, keyed by table name.

    Each entry and element reserves two ids: one for the published copy and one for the draft.
    """
    source_versions = cards.selectExpr(
        "card_id", "source_version AS card_version", "new_version"
    )
    source_rows = {
        name: _join_to_versions(tables[name], source_versions)
        for name in ("card_versions", "card_zones", "card_entries")
    }
    max_entry_id, max_element_id = last_ids(tables)
    entries = assign_ids(
        source_rows["card_entries"], ["entry_id"], "new_entry_id", max_entry_id, "2"
    )
    entries = materialize(entries, "entries")
    parents = entries.select("entry_id", "new_entry_id", "card_id", "new_version")
    elements = join_children(tables.card_elements, parents, "entry_id")
    elements = assign_ids(
        elements, ["element_id"], "new_element_id", max_element_id, "2"
    )
    elements = materialize(elements, "elements")
    parents = elements.select("element_id", "new_element_id", "card_id", "new_version")
    params = join_children(tables.card_params.drop("card_id"), parents, "element_id")
    child_rows = {
        "card_elements": elements,
        "card_params": materialize(params, "params"),
    }
    return source_rows | {"card_entries": entries} | child_rows


def _copy_source_rows(
    source_rows: dict[str, DataFrame], is_draft: bool, **overrides
) -> dict[str, DataFrame]:
    """Copy the source rows with their new ids, applying `overrides` to any matching columns."""
    overrides = overrides | {
        "card_version": F.lit(0) if is_draft else F.col("new_version"),
        "card_state": F.lit("W" if is_draft else "P"),
        "entry_id": F.col("new_entry_id") + NUM_ID_BUCKETS * is_draft,
        "element_id": F.col("new_element_id") + NUM_ID_BUCKETS * is_draft,
    }
    owner_columns = [F.col("card_id").alias("owner")] * is_draft
    return {
        name: df.select(
            *(overrides.get(c, F.col(c)).alias(c) for c in SCHEMAS[name].names),
            *owner_columns,
        )
        for name, df in source_rows.items()
    }


def _get_old_draft_keys(tables: Tables, cards: DataFrame) -> dict[str, DataFrame]:
    """Return the keys and `owner` of the given cards' existing draft rows, per card table."""
    versions = cards.selectExpr("card_id", "0 AS card_version", "card_id AS owner")
    entries = hot_join(filter_drafts(tables.card_entries), versions, VERSION_KEY)
    elements = join_children(
        tables.card_elements, entries.select("entry_id", "owner"), "entry_id"
    )
    elements = materialize(elements.select("element_id", "owner"), "card_elements")
    params = join_children(tables.card_params, elements, "element_id")
    params = materialize(params.select(*PARAM_KEY, "owner"), "card_params")
    version_keys = dict.fromkeys(
        ["card_versions", "card_zones", "card_entries"], versions
    )
    return version_keys | {"card_elements": elements, "card_params": params}


@sole_writer
def restore_card_versions(
    store: Store,
    restore_point: datetime,
    effective_at: datetime,
    signature: Signature | None = None,
) -> DataFrame:
    """Republish each changed card as of `restore_point` and reset its draft to match.

    A card whose latest version starts after `effective_at` is skipped as backdated. The new draft
    keeps the external charges of the old one. Returns one row per changed card with its
    `source_version`, `status`, new `card_version`, that version's row counts, and the number of
    params in the old draft (`n_discarded`).
    """
    tables, (modified_by, modified_at) = store.tables(), signature or Signature.now()
    cards = materialize(
        _find_changed_cards(tables.card_versions, restore_point, effective_at), "cards"
    )
    restorable = cards.where("new_version IS NOT NULL")
    source_rows = _get_source_rows(tables, restorable)
    old_draft_keys = _get_old_draft_keys(tables, restorable)
    header_overrides = {
        "valid_from": timestamp_literal(effective_at),
        "modified_by": F.lit(modified_by),
        "modified_at": timestamp_literal(modified_at),
    }
    new_versions = _copy_source_rows(source_rows, is_draft=False, **header_overrides)
    charged_entries = filter_drafts(tables.card_entries).where("has_external_charge")
    entries = flag_matches(
        source_rows["card_entries"], charged_entries, ENTRY_ADDRESS_KEY, "was_charged"
    )
    new_drafts = _copy_source_rows(
        source_rows | {"card_entries": entries},
        is_draft=True,
        has_external_charge=F.col("was_charged"),
        **header_overrides,
    )
    upserts = {
        name: Upsert(
            df, old_draft_keys[name].drop("owner").columns, removed=old_draft_keys[name]
        )
        for name, df in new_drafts.items()
    }
    appended = store.commit(Changes.publishing(new_versions, upserts)).appended

    row_counts = count_rows_per_version(appended).select("card_id", *ROW_COUNT_COLUMNS)
    discarded_by_card = old_draft_keys["card_params"].groupBy(
        F.col("owner").alias("card_id")
    )
    report = with_counts(
        cards.withColumnRenamed("new_version", "card_version"), row_counts, "card_id"
    )
    return with_counts(
        report, discarded_by_card.agg(F.count("*").alias("n_discarded")), "card_id"
    )
