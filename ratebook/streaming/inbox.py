"""Streaming jobs that stage inbox lines and monitor file completeness and arrival volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratebook.functions.text import clean_line
from ratebook.operators.price_files import (
    accepted_lines,
    extract_file_lines,
    parse_lines,
)
from ratebook.plans.ingest import get_new_rejected_lines
from ratebook.sources.changes import Changes
from ratebook.sources.store import Store
from ratebook.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    make_idempotent_writer,
    upsert_streaming_aggregate,
    start,
)
from ratebook.toolkit.scratch import materialize


def stage_lines(
    inbox: DataFrame, store: Store, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each file line exactly once to `staged_lines` or the quarantine table.

    Duplicates can arrive arbitrarily late, so lines are deduplicated against digests stored in
    `seen_lines` rather than in Spark's state store. Each micro-batch reads only the buckets for its
    own files.
    """

    def build_changes(micro_batch_df: DataFrame) -> Changes:
        lines_df = extract_file_lines(micro_batch_df).withColumn(
            "digest", F.sha2("raw_line", 256)
        )
        lines_df = materialize(lines_df, "lines", store.spark)
        seen_df = store.read_near("seen_lines", lines_df)
        parsed_df = materialize(
            parse_lines(lines_df.join(seen_df, seen_df.columns, "anti")), "parsed"
        )
        accepted_df = accepted_lines(parsed_df)
        rejected_df = get_new_rejected_lines(parsed_df, store)
        return Changes(
            append={
                "staged_lines": accepted_df,
                "price_quarantine": rejected_df,
                "seen_lines": parsed_df,
            }
        )

    write_fn = make_idempotent_writer(store, "staged_lines", build_changes)
    return start(inbox, store, "staged_lines", write_fn, options)


def track_files(
    inbox: DataFrame, store: Store, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Count the rows received per file and line number, for `get_file_completeness`.

    Counts and minimums can be merged at read time, so each micro-batch appends a partial aggregate
    without reading existing data.
    """

    def build_changes(micro_batch_df: DataFrame) -> Changes:
        counts_df = micro_batch_df.groupBy("file_name", "line_no").agg(
            F.count("*").alias("n_rows"), F.min("arrived_at").alias("first_arrival")
        )
        return Changes(append={"line_deliveries": counts_df})

    write_fn = make_idempotent_writer(store, "line_deliveries", build_changes)
    return start(
        inbox.where("line_no >= 1"), store, "line_deliveries", write_fn, options
    )


def get_file_completeness(store: Store) -> DataFrame:
    """Return completeness metrics for each file received so far.

    These are the highest line number, the missing and duplicate line counts, and the arrival times
    of the first line and the most recent new line.
    """
    return (
        store.read("line_deliveries")
        .groupBy("file_name", "line_no")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_arrival").alias("first_arrival"),
        )
        .groupBy("file_name")
        .agg(
            F.max("line_no").alias("last_line_no"),
            F.expr("max(line_no) - count(*) AS n_missing"),
            F.expr("sum(n_rows) - count(*) AS n_redelivered"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("first_arrival").alias("settled_at"),
        )
    )


def track_arrivals(
    inbox: DataFrame, store: Store, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Count rows per file in hourly tumbling windows, for `get_arrival_counts`."""
    counts_df = inbox.groupBy(F.window("arrived_at", "1 hour"), "file_name").agg(
        F.count("*").alias("n_rows"), F.count_if(clean_line().isNull()).alias("n_blank")
    )
    counts_df = counts_df.selectExpr(
        "window.start AS hour_start", "file_name", "n_rows", "n_blank"
    )
    return upsert_streaming_aggregate(
        counts_df, store, "hourly_arrivals", ["hour_start", "file_name"], options
    )


def get_arrival_counts(store: Store) -> DataFrame:
    """Return the row count, exact distinct file count and blank row count for each hour so far."""
    return (
        store.read("hourly_arrivals")
        .groupBy("hour_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_files"),
            F.sum("n_blank").alias("n_blank"),
        )
    )
