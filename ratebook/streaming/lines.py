"""Streaming jobs over price lines: incremental batch validation and the latest price per name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratebook.operators.batches import filter_lines_by_batch
from ratebook.operators.validation import batch_verdicts, aggregate_price_requests
from ratebook.plans.latest_prices import get_dated_prices, build_latest_prices_upsert
from ratebook.sources.changes import Changes, Upsert
from ratebook.sources.store import Store
from ratebook.status import WAITING_STATUSES, Status
from ratebook.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    make_idempotent_writer,
    start,
)
from ratebook.toolkit.combine import union_all, semi_join, anti_join
from ratebook.toolkit.scratch import materialize


def validate_lines(
    lines: DataFrame, store: Store, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each batch's status in `batch_verdicts`, based on the lines received so far.

    State is kept in the `line_requests` table, with a line count and a price range per source key.
    Each micro-batch revalidates only the batches it adds lines to and reads only their buckets.
    Keeping state in the store lets the mapping join use adaptive query execution, which Spark
    disables for stateful queries.
    """

    def build_changes(micro_batch_df: DataFrame) -> Changes:
        new_requests_df = materialize(
            aggregate_price_requests(micro_batch_df), "requests", store.spark
        )
        existing_requests_df = semi_join(
            store.read_near("line_requests", new_requests_df),
            new_requests_df,
            ["batch_id"],
        )
        statuses_df = batch_verdicts(
            union_all([existing_requests_df, new_requests_df]),
            store.read("price_mapping"),
        )
        return Changes(
            upsert={"batch_verdicts": Upsert(statuses_df, ["batch_id"])},
            append={"line_requests": new_requests_df},
        )

    write_fn = make_idempotent_writer(store, "batch_verdicts", build_changes)
    return start(
        lines.where("batch_id IS NOT NULL"), store, "batch_verdicts", write_fn, options
    )


def keep_latest_prices(
    lines: DataFrame,
    batches: DataFrame,
    store: Store,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join the line and batch streams, in any arrival order, and upsert into `latest_prices`.

    A line is eligible once its batch has arrived, provided the batch has an effective time and is
    not rejected. A batch can arrive arbitrarily late, so a stream-stream join would keep every line
    in state forever. Instead, a line is buffered in `waiting_lines` only until its batch appears in
    `arrived_batches`. Each micro-batch accesses only the buckets for its own batches and names.
    """
    effective_at = F.when(
        F.col("status").isin(*WAITING_STATUSES, Status.PUBLISHED), F.col("effective_at")
    )
    batch_dates_df = batches.select("batch_id", effective_at.alias("effective_at"))
    priced_lines_df = lines.where("batch_id IS NOT NULL AND price IS NOT NULL").drop(
        "status"
    )

    def build_changes(micro_batch_df: DataFrame) -> Changes:
        micro_batch_df = materialize(micro_batch_df, "arrived", store.spark)
        new_batches_df = micro_batch_df.where("price IS NULL").select(
            batch_dates_df.columns
        )
        new_lines_df = micro_batch_df.where("price IS NOT NULL").select(
            priced_lines_df.columns
        )
        known_batches_df = store.read_near("arrived_batches", new_lines_df).unionByName(
            new_batches_df
        )
        ready_lines_df = filter_lines_by_batch(
            store.read_near("waiting_lines", new_batches_df), new_batches_df
        )
        dated_prices_df = get_dated_prices(
            ready_lines_df.unionByName(new_lines_df), known_batches_df.dropna()
        )
        buffer_deletes = Upsert(
            ready_lines_df.limit(0),
            ["batch_id"],
            ready_lines_df.select("batch_id").distinct(),
        )
        unmatched_lines_df = anti_join(new_lines_df, known_batches_df, ["batch_id"])
        return Changes(
            upsert={
                "latest_prices": build_latest_prices_upsert(store, dated_prices_df),
                "waiting_lines": buffer_deletes,
            },
            append={
                "arrived_batches": new_batches_df,
                "waiting_lines": unmatched_lines_df,
            },
        )

    write_fn = make_idempotent_writer(store, "latest_prices", build_changes)
    return start(
        union_all([priced_lines_df, batch_dates_df]),
        store,
        "latest_prices",
        write_fn,
        options,
    )
