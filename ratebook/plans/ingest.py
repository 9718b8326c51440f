"""Ingest price files into the store."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.prices import price_sum
from ratebook.functions.times import timestamp_literal
from ratebook.operators.price_files import (
    accepted_lines,
    extract_file_lines,
    parse_lines,
    register_batches,
    rejected_lines,
)
from ratebook.plans.load import load_pending
from ratebook.plans.load_plan import LoadOptions
from ratebook.plans.load_reports import batch_outcomes
from ratebook.schemas import FILE_LINE_COLUMNS
from ratebook.sources.changes import Changes
from ratebook.sources.delimited import load_delimited
from ratebook.sources.store import Store, sole_writer
from ratebook.sources.text_files import read_lines
from ratebook.toolkit.combine import hot_join, union_all, with_counts
from ratebook.toolkit.scratch import materialize


@sole_writer
def receive_files(
    store: Store, input_dir: str, arrived_at: datetime | None = None
) -> DataFrame:
    """Append new lines from `input_dir` to the inbox and return them.

    Lines are keyed by file name (the path relative to `input_dir`) and line number. `arrived_at`
    defaults to each file's modification time.
    """
    lines = read_lines(store.spark, input_dir)
    if arrived_at:
        lines = lines.withColumn("arrived_at", timestamp_literal(arrived_at))
    new_lines = lines.join(store.read("price_inbox"), ["file_name", "line_no"], "anti")
    return store.commit(Changes(append={"price_inbox": new_lines})).appended.price_inbox


def get_new_rejected_lines(parsed: DataFrame, store: Store) -> DataFrame:
    """Return the rejected file lines that are not yet quarantined."""
    return rejected_lines(parsed).join(
        store.read("price_quarantine"), FILE_LINE_COLUMNS, "anti"
    )


@sole_writer
def parse_inbox(store: Store) -> DataFrame:
    """Parse every file line in the inbox and quarantine the invalid ones. Nothing is staged."""
    parsed = materialize(
        parse_lines(extract_file_lines(store.read("price_inbox"))), "parsed"
    )
    store.commit(
        Changes(append={"price_quarantine": get_new_rejected_lines(parsed, store)})
    )
    return parsed


@sole_writer
def ingest_inbox(store: Store) -> DataFrame:
    """Register each new file in the inbox as a pending batch and stage its valid lines.

    Returns the new batches with `n_staged` and `n_rejected`. Idempotent: a rerun returns no batches.
    """
    tables = store.tables()
    batches, n_new = register_batches(
        tables.price_inbox, tables.price_batches, tables.price_lines
    )
    if not n_new:
        return batches.selectExpr(
            "* EXCEPT (status, error_text)", "0L n_staged", "0L n_rejected"
        )
    new_lines = hot_join(
        tables.price_inbox, batches.select("file_name", "batch_id"), "file_name"
    )
    parsed = materialize(
        parse_lines(extract_file_lines(new_lines, "batch_id")), "parsed"
    )
    appends = {
        "price_batches": batches,
        "price_lines": accepted_lines(parsed).withColumn("status", F.expr("int(NULL)")),
        "price_quarantine": get_new_rejected_lines(parsed, store),
    }
    store.commit(Changes(append=appends))
    counts = parsed.groupBy("batch_id").agg(
        F.expr("count_if(reason IS NULL) AS n_staged"),
        F.count("reason").alias("n_rejected"),
    )
    return with_counts(batches.drop("status", "error_text"), counts, "batch_id")


@sole_writer
def files_to_catalog(store: Store, options: LoadOptions | None = None) -> DataFrame:
    """Ingest the inbox, then load all pending batches. Returns the new files' outcomes.

    The two steps commit separately. If the job stops between them, a restart resumes at the load.
    """
    new_batches = ingest_inbox(store)
    return new_batches.join(batch_outcomes(load_pending(store, options)), "batch_id")


@sole_writer
def bulk_load(store: Store, input_dir: str, table: str) -> DataFrame:
    """Load a directory of price files as `table`, writing invalid lines to `<table>_rejects`.

    Returns the totals per `outcome`, computed from the written tables.
    """
    parsed = materialize(load_delimited(store.spark, input_dir), "parsed")
    rejects_table = f"{table}_rejects"
    store.commit(
        Changes(
            replace={
                table: accepted_lines(parsed),
                rejects_table: rejected_lines(parsed),
            }
        )
    )
    loaded = store.read(table).groupBy(F.lit("loaded").alias("outcome"))
    loaded = loaded.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("service", "destination").alias("n_keys"),
        price_sum().alias("price_sum"),
    )
    rejected = store.read(rejects_table).groupBy(F.col("reason").alias("outcome"))
    return union_all([loaded, rejected.agg(F.count("*").alias("n_rows"))])
