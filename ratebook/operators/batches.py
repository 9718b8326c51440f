"""Filter and order batches, and record their final status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.codes import fill_nulls, most_severe_status, rejection_reason
from ratebook.schemas import LINE_KEY
from ratebook.status import REJECTED_STATUSES, Status
from ratebook.tables import Tables
from ratebook.toolkit.combine import (
    hot_join,
    flag_matches,
    union_all,
    with_counts,
    semi_join,
)
from ratebook.toolkit.ordering import number_rows
from ratebook.toolkit.sieves import sieve

# The stored line statuses that each flag may overwrite.
_OVERWRITE_CONDITIONS = {
    Status.UNMAPPED: "true",
    Status.BACKDATED: f"status IS NULL OR status = {Status.VALIDATED}",
    Status.DRAFT_DIFFERS: "status IS NULL",
    Status.TWO_PRICES: "status IS NULL",
}


def queue_order(by: str = "effective_at") -> list[Column]:
    """Return the queue's sort order: earliest first, nulls last, ties broken by batch id."""
    return [F.asc_nulls_last(by), F.asc("batch_id")]


def filter_by_status(batches: DataFrame, *statuses: Status) -> DataFrame:
    return batches.where(F.col("status").isin(*statuses))


def pending_batches(batches: DataFrame) -> DataFrame:
    return filter_by_status(batches, Status.PENDING)


def rejected_batches(batches: DataFrame) -> DataFrame:
    """Return batches that ended without publishing, including those with a null status."""
    return batches.where(F.col("status").isin(REJECTED_STATUSES) | F.isnull("status"))


def validated_batches(
    batches: DataFrame, ids: DataFrame | Sequence[int] | None
) -> DataFrame:
    """Return the batches with the given ids, or all validated batches if `ids` is None.

    Raises ValueError if an id is unknown or its batch is not validated.
    """
    validated = filter_by_status(batches, Status.VALIDATED)
    if ids is None:
        return validated
    if not isinstance(ids, DataFrame):
        id_col = F.explode(F.lit(list(ids)).cast("array<bigint>")).alias("batch_id")
        ids = batches.sparkSession.range(1).select(id_col)
    if (
        invalid_row := ids.join(validated, "batch_id", "anti")
        .orderBy("batch_id")
        .first()
    ):
        raise ValueError(f"Batch {invalid_row.batch_id} is unknown or not validated.")
    return validated.join(ids, "batch_id", "semi")


def filter_lines_by_batch(lines: DataFrame, batches: DataFrame) -> DataFrame:
    return sieve(lines, batches, "batch_id").matched


def join_effective_dates(
    lines: DataFrame, batches: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each batch's `effective_at` onto its lines. `how="left"` keeps unmatched lines."""
    if how == "inner":
        lines = sieve(lines, batches, "batch_id").candidates
    return hot_join(lines, batches.select("batch_id", "effective_at"), "batch_id", how)


def pending_lines(tables: Tables) -> DataFrame:
    return filter_lines_by_batch(
        tables.price_lines, pending_batches(tables.price_batches)
    )


def pending_queue(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Return pending batches with their queue position and line count."""
    pending = pending_batches(batches).select("batch_id", "file_name", "effective_at")
    queue = number_rows(pending, queue_order(), "queue_position").rows
    line_counts = lines.groupBy("batch_id").agg(F.count("*").alias("n_lines"))
    return with_counts(queue, line_counts, "batch_id").select(
        "batch_id", "queue_position", "file_name", "effective_at", "n_lines"
    )


def flagged_status(flag: Status) -> Column:
    """Return an invalid line's status: `flag` if it takes precedence, else the stored status."""
    return F.expr(f"if({_OVERWRITE_CONDITIONS[flag]}, {flag}, status)")


def flag_lines(lines: DataFrame, keys: DataFrame, flag: Status) -> DataFrame:
    """Set `flag` on lines that match `keys` by batch and source key, where it takes precedence."""
    new_status = F.when(F.col("is_hit"), flagged_status(flag)).otherwise(
        F.col("status")
    )
    marked_lines = flag_matches(lines, keys, LINE_KEY, "is_hit")
    return marked_lines.withColumn("status", new_status).drop("is_hit")


def recompute_line_flags(lines: DataFrame, flags: DataFrame) -> DataFrame:
    """Replace line statuses with those in `flags`, resetting keys no longer flagged to null.

    `flags` must have one row per key. Keys with neither a stored status nor a new flag are omitted.
    """
    flagged = union_all([flags, lines.where("status IS NOT NULL")])
    affected = semi_join(sieve(lines, flagged, LINE_KEY).candidates, flagged, LINE_KEY)
    return hot_join(
        affected.drop("status"), flags.select(*LINE_KEY, "status"), LINE_KEY, "left"
    )


def set_batch_status(
    batches: DataFrame, findings: DataFrame, default_status: Status
) -> DataFrame:
    """Set each batch's status and error text from its most severe finding, or `default_status`."""
    statuses = findings.groupBy("batch_id").agg(most_severe_status().alias("status"))
    updated = batches.drop("status", "error_text").join(statuses, "batch_id", "left")
    updated = fill_nulls(updated, {"status": default_status})
    return updated.withColumn("error_text", rejection_reason(F.col("status")))


def select_deciding_faults(faults: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the line faults that determined their batch's status.

    The draft and date checks are reported together. Any other rejection short-circuits validation.
    """
    statuses = outcomes.selectExpr("batch_id", "status AS verdict")
    draft_and_date_sql = (
        f"status = {Status.BACKDATED} AND verdict = {Status.DRAFT_DIFFERS}"
    )
    return hot_join(
        faults,
        statuses,
        "batch_id",
        "semi",
        also=f"status = verdict OR {draft_and_date_sql}",
    )


def with_cards_text(batches: DataFrame, cards: DataFrame) -> DataFrame:
    """Add `cards_text`: a batch's cards as `card|action|date`, sorted by card id and joined by `;`.

    The text is one value per batch and is never truncated, so it grows with the number of cards.
    """
    date = F.coalesce(F.date_format("valid_from", "yyyy-MM-dd"), F.lit(""))
    item = F.struct(
        "card_id", F.concat_ws("|", "card_id", "card_action", date).alias("text")
    )
    summaries = cards.groupBy("batch_id").agg(
        F.array_join(F.sort_array(F.collect_list(item))["text"], ";").alias(
            "cards_text"
        )
    )
    return fill_nulls(batches.join(summaries, "batch_id", "left"), {"cards_text": ""})


def append_batch_trace(outcomes: DataFrame, cards: DataFrame) -> DataFrame:
    """Append each batch's card list to its error text."""
    error_text = F.expr("concat_ws(' ', error_text, nullif(cards_text, ''))")
    return (
        with_cards_text(outcomes, cards)
        .withColumn("error_text", error_text)
        .drop("cards_text")
    )
