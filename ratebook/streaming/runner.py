"""Shared streaming helpers: sources with declared schemas, checkpoints and exactly-once commits."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratebook.schemas import SCHEMAS
from ratebook.sources.changes import Changes, Upsert
from ratebook.sources.store import Store
from ratebook.toolkit.scratch import materialize, short_lived_scratch


class StreamOptions(NamedTuple):
    """Options for running a streaming query.

    every: processing-time trigger interval, such as "1 minute". By default the query processes all
        available data and stops.
    state_partitions: number of state store partitions, fixed by the first run. Defaults to the
        number of shuffle partitions.
    """

    every: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they appear under `folder`, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    # By default Spark skips files that are more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(str(folder))


def start(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    write_fn: Callable[[DataFrame, int], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_fn` with each micro-batch and its epoch ID, resuming from the store's checkpoint.

    Spark may replay the last micro-batch after a restart, so `write_fn` must be idempotent. There
    is no watermark, because late rows must never be dropped. Each micro-batch waits for the store's
    write lock, so multiple streams can share a store.
    """

    def process_micro_batch(micro_batch_df: DataFrame, epoch_id: int) -> None:
        with store.writing(wait=True), short_lived_scratch(store.spark):
            write_fn(micro_batch_df, epoch_id)

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_micro_batch)
        .trigger(**trigger)
    )
    writer = writer.option("checkpointLocation", f"{store.root}/_streams/{stream_name}")
    # A query copies the session config when it starts, so the setting can be restored immediately.
    conf = store.spark.conf
    partitions_key = "spark.sql.shuffle.partitions"
    original_partitions = conf.get(partitions_key)
    conf.set(partitions_key, options.state_partitions or original_partitions)
    try:
        return writer.start()
    finally:
        conf.set(partitions_key, original_partitions)


def make_idempotent_writer(
    store: Store, stream_name: str, build_changes: Callable[[DataFrame], Changes]
) -> Callable[[DataFrame, int], None]:
    """Return a writer that commits a micro-batch's changes with its epoch ID and skips replays."""

    def write_micro_batch(micro_batch_df: DataFrame, epoch_id: int) -> None:
        if epoch_id > store.last_epoch(stream_name):
            store.commit(build_changes(micro_batch_df), epochs={stream_name: epoch_id})
        else:
            # Spark only updates its state store when the micro-batch is consumed.
            micro_batch_df.write.format("noop").mode("append").save()

    return write_micro_batch


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    store: Store,
    table_name: str,
    key: Sequence[str],
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Each micro-batch writes only the updated groups."""

    def build_changes(updates_df: DataFrame) -> Changes:
        return Changes(
            upsert={
                table_name: Upsert(
                    materialize(updates_df, table_name, store.spark), list(key)
                )
            }
        )

    return start(
        aggregate_df,
        store,
        table_name,
        make_idempotent_writer(store, table_name, build_changes),
        options,
        "update",
    )
