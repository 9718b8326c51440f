"""Archive finished rows from the working tables. The delete and the append commit atomically."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.versions import filter_published_headers, get_effective_versions
from ratebook.schemas import LINE_KEY, VERSION_KEY
from ratebook.sources.changes import Changes
from ratebook.sources.store import Store, sole_writer
from ratebook.status import WAITING_STATUSES
from ratebook.tables import Tables
from ratebook.toolkit.combine import hot_join
from ratebook.toolkit.scratch import materialize, materialize_with_metrics
from ratebook.toolkit.sieves import sieve


@sole_writer
def archive_finished_lines(store: Store) -> DataFrame:
    """Move the lines of finished batches into price_history, deduplicated by key.

    For each key, the line with the highest price is kept, with ties broken by the highest status.
    Keys already in the history are skipped. Returns the appended rows.
    """
    tables = store.tables()
    finished_batches = tables.price_batches.where(
        ~F.col("status").isin(WAITING_STATUSES) | F.isnull("status")
    )
    finished_batches = finished_batches.select("batch_id")
    finished_lines = hot_join(tables.price_lines, finished_batches, "batch_id", "semi")
    deduplicated = finished_lines.groupBy(LINE_KEY).agg(
        F.expr("max(struct(price, status)) AS kept")
    )
    new_history = deduplicated.select(*LINE_KEY, "kept.*").join(
        tables.price_history, LINE_KEY, "anti"
    )
    remaining_lines = hot_join(tables.price_lines, finished_batches, "batch_id", "anti")
    changes = Changes(
        replace={"price_lines": remaining_lines}, append={"price_history": new_history}
    )
    return store.commit(changes).appended.price_history


@sole_writer
def purge_old_versions(store: Store, cutoff: datetime) -> Tables:
    """Move the versions superseded as of `cutoff`, with all their child rows, to `<table>_archive`.

    Drafts, versions without a header and orphaned rows are retained. Returns the archived rows.
    """
    tables = store.tables()
    headers = filter_published_headers(tables.card_versions)
    effective_versions = get_effective_versions(headers, cutoff)
    superseded = hot_join(
        headers, effective_versions, "card_id", "semi", also="card_version < in_force"
    )
    versions, n_versions = materialize_with_metrics(
        superseded.select(VERSION_KEY), "versions", "count(*)"
    )
    if not n_versions:
        return Tables(lambda name: tables[name].limit(0))
    splits = {
        name: sieve(tables[name], versions, VERSION_KEY)
        for name in ("card_versions", "card_zones", "card_entries")
    }
    entry_ids = materialize(
        splits["card_entries"].matched.select("entry_id"), "entries"
    )
    splits["card_elements"] = sieve(tables.card_elements, entry_ids, "entry_id")
    element_ids = materialize(
        splits["card_elements"].matched.select("element_id"), "elements"
    )
    splits["card_params"] = sieve(tables.card_params, element_ids, "element_id")
    retained = {name: split.unmatched for name, split in splits.items()}
    archived = {f"{name}_archive": split.matched for name, split in splits.items()}
    committed = store.commit(Changes(replace=retained, append=archived))
    return Tables(lambda name: committed.append[f"{name}_archive"])


@sole_writer
def compact(store: Store, table_names: list[str]) -> None:
    """Compact tables that repeated commits have fragmented across directories."""
    store.commit(Changes(replace={name: store.read(name) for name in table_names}))
