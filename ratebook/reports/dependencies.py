"""Reports on dependencies between batches and independent groups of cards in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.batches import pending_batches, queue_order
from ratebook.operators.routing import find_linked_cards
from ratebook.operators.versions import get_published_cards
from ratebook.tables import Tables
from ratebook.toolkit.combine import hot_join, with_counts
from ratebook.toolkit.graphs import connected_components, compute_dependency_depths
from ratebook.toolkit.ordering import number_rows
from ratebook.toolkit.scratch import materialize, run_concurrently


def _get_batch_card_pairs(batches: DataFrame, tables: Tables) -> DataFrame:
    return materialize(
        find_linked_cards(batches, tables).select("batch_id", "card_id"), "reach"
    )


def assign_batch_waves(batches: DataFrame, tables: Tables) -> DataFrame:
    """Assign each batch to the first `wave` after all earlier batches that share a card with it."""
    (queue, n_batches), batch_cards = run_concurrently(
        batches.sparkSession,
        lambda: number_rows(
            batches.select("batch_id", "effective_at"), queue_order(), "turn"
        ),
        lambda: _get_batch_card_pairs(batches, tables),
    )
    depths = compute_dependency_depths(
        batch_cards.join(queue, "batch_id"), "card_id", n_batches
    )
    waves = queue.join(depths, "turn", "left").selectExpr(
        "batch_id", "int(coalesce(depth, 1)) AS wave"
    )
    card_counts = batch_cards.groupBy("batch_id").agg(F.count("*").alias("n_cards"))
    return with_counts(waves, card_counts, "batch_id")


def group_connected_cards(tables: Tables) -> DataFrame:
    """Group published cards into connected components, each identified by its minimum card ID.

    Each batch links its cards to its minimum card ID, which avoids generating all pairwise edges.
    """
    batch_cards = _get_batch_card_pairs(tables.price_batches, tables)
    hubs = batch_cards.groupBy("batch_id").agg(F.min("card_id").alias("hub"))
    components = connected_components(
        hot_join(batch_cards, hubs, "batch_id").select("card_id", "hub")
    )
    pending = hubs.join(pending_batches(tables.price_batches), "batch_id", "semi")
    pending = pending.groupBy(F.col("hub").alias("card_id")).agg(
        F.count("*").alias("n_pending")
    )
    cards = with_counts(
        get_published_cards(tables.card_versions).select("card_id"), pending, "card_id"
    )
    cards = cards.join(
        components.withColumnRenamed("node", "card_id"), "card_id", "left"
    ).selectExpr("card_id", "coalesce(root, card_id) AS group_id", "n_pending")
    group_counts = cards.groupBy("group_id").agg(
        F.count("*").alias("n_cards"), F.sum("n_pending").alias("n_pending")
    )
    return hot_join(cards.drop("n_pending"), group_counts, "group_id")
