"""Publish drafts as new versions across the five card tables."""

from functools import partial

from pyspark.sql import DataFrame

from ratebook.operators import publishing
from ratebook.operators.publishing import ReservedIds, Signature
from ratebook.operators.versions import get_next_versions
from ratebook.schemas import SCHEMAS, VERSION_KEY
from ratebook.sources.changes import Changes
from ratebook.sources.store import Store, sole_writer
from ratebook.tables import Tables
from ratebook.toolkit.scratch import run_concurrently


def build_child_rows(
    card_zones: DataFrame,
    params: DataFrame,
    releases: DataFrame,
    ids: ReservedIds,
    max_versions: int = 1,
) -> dict[str, DataFrame]:
    """Build the child rows of the new version headers, keyed by table name.

    `card_zones` and `params` must include the draft rows of the cards being published.
    """
    child_rows = {
        "card_zones": publishing.publish_zones(card_zones, releases, max_versions),
        "card_entries": publishing.publish_entries(ids.entries, max_versions),
        "card_elements": publishing.publish_elements(
            ids.elements, ids.entries, max_versions
        ),
        "card_params": publishing.publish_params(params, ids.elements, max_versions),
    }
    return {name: df.select(SCHEMAS[name].names) for name, df in child_rows.items()}


def join_elements_to_entries(tables: Tables) -> DataFrame:
    return tables.card_elements.join(tables.card_entries, "entry_id")


def last_ids(tables: Tables) -> list[int]:
    """Return the maximum entry id and the maximum element id in use."""
    lookups = (publishing.last_entry_id, publishing.last_element_id)
    spark = tables.card_entries.sparkSession
    return run_concurrently(spark, *(partial(lookup, tables) for lookup in lookups))


@sole_writer
def publish_drafts(store: Store, signature: Signature | None = None) -> Tables:
    """Publish every published card's stored draft as its next version. Returns the added rows."""
    tables = store.tables()
    releases = get_next_versions(tables.card_versions)
    elements = publishing.publishable_elements(
        join_elements_to_entries(tables), releases
    )
    ids = publishing.reserve_ids(elements, *last_ids(tables))
    headers = publishing.publish_headers(
        tables.card_versions, releases.select(VERSION_KEY), signature or Signature.now()
    )
    child_rows = build_child_rows(tables.card_zones, tables.card_params, releases, ids)
    return store.commit(
        Changes.publishing({"card_versions": headers} | child_rows)
    ).appended
