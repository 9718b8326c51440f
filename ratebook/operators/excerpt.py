"""Prune the catalog to the cards linked to a queue of batches.

Spark starts shuffling both sides of a join before it detects that one is small. Here each level of
the catalog is pruned and materialized before its ids are used to prefilter the next, so rows of
unrelated cards are scanned but not shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.batches import filter_lines_by_batch
from ratebook.operators.routing import link_cards, filter_mapping_by_lines
from ratebook.operators.versions import filter_drafts, filter_published_headers
from ratebook.schemas import VERSION_KEY
from ratebook.tables import Tables
from ratebook.toolkit.combine import hot_join, union_all
from ratebook.toolkit.scratch import materialize
from ratebook.toolkit.sieves import sieve


def recent_entries(links: DataFrame, tables: Tables) -> DataFrame:
    """Return the entries of the linked cards, excluding superseded versions.

    Non-draft entries include their card's `latest_version`.
    """
    linked = links.selectExpr("card_id", "true AS is_linked")
    cards = (
        union_all([linked, filter_published_headers(tables.card_versions)])
        .groupBy("card_id")
        .agg(
            F.max("card_version").alias("latest_version"),
            F.max("is_linked").alias("is_linked"),
        )
        .where("is_linked")
        .drop("is_linked")
    )
    cards = materialize(cards, "cards")
    entries = sieve(tables.card_entries, cards, "card_id")
    published = entries.candidates.where("card_version > 0")
    versions = published.select(VERSION_KEY).distinct()
    recent_versions = hot_join(
        versions, cards, "card_id", also="card_version >= latest_version"
    )
    candidates = sieve(published, recent_versions, VERSION_KEY).candidates
    return union_all(
        [
            filter_drafts(entries.matched),
            hot_join(candidates, recent_versions, VERSION_KEY),
        ]
    )


def prune_to_entries(entries: DataFrame, tables: Tables) -> Tables:
    """Restrict tables to these entries. A few unrelated elements and params may remain."""

    def prune_table(name: str) -> DataFrame:
        if name == "card_elements":
            return sieve(tables[name], entries, "entry_id").candidates
        if name == "card_params":
            return sieve(tables[name], pruned.card_elements, "element_id").candidates
        return entries if name == "card_entries" else tables[name]

    pruned = Tables(prune_table)
    return pruned


def prune_to_drafts(tables: Tables) -> Tables:
    return prune_to_entries(filter_drafts(tables.card_entries), tables)


def prune_for_batches(batches: DataFrame, tables: Tables) -> Tables:
    """Prune unrelated cards and superseded versions without changing these batches' results.

    Each table is pruned lazily on first access, so that other work can run concurrently.
    """

    def prune_table(name: str) -> DataFrame:
        if name == "card_entries":
            used_mapping = filter_mapping_by_lines(
                tables.price_mapping, filter_lines_by_batch(tables.price_lines, batches)
            )
            entries = recent_entries(link_cards(used_mapping, tables), tables)
            return materialize(entries.drop("latest_version"), name)
        if name == "card_elements":
            return materialize(
                sieve(tables[name], pruned.card_entries, "entry_id").matched, name
            )
        if name == "card_params":
            return sieve(tables[name], pruned.card_elements, "element_id").matched
        return tables[name]

    pruned = Tables(prune_table)
    return pruned
