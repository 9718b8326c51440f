"""Intermediate results, written to the shared folder named by `spark.checkpoint.dir`.

A written table survives the loss of any executor and cuts the plan. Unlike a cached or checkpointed
one, it also lets later steps prune columns and tells the planner its true size.
"""

import logging
import tempfile
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from pathlib import Path
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratebook.toolkit import files

_log = logging.getLogger(__name__)

# Skip the _SUCCESS marker, since nothing waits for one in these folders.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Delta encoding stores sequential ids in a few bits each, which pays off for large numeric tables.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#entry_id": "false",
    "parquet.enable.dictionary#element_id": "false",
}

_application_folder = cache(files.application_folder)
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the application or `short_lived_scratch` block exits."""
    folder = _block_folder.get() or _application_folder(
        spark, get_checkpoint_dir(spark)
    )
    return f"{folder}/{label}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized data on exit, so long-running streams do not fill storage."""
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query ends, for loops that write every iteration.

    Otherwise shuffle files from all iterations accumulate until the next garbage collection.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def materialize(
    rows: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    *,
    compact: bool = False,
) -> DataFrame:
    """Write `rows` to Parquet and read them back, so that reusing them avoids recomputation.

    Streaming micro-batches belong to a separate session. Pass `spark` to read the result in yours.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, label)
    start_time = time.monotonic()
    rows.write.options(
        **NO_SUCCESS_MARKER_OPTIONS, **(COMPACT_PARQUET_OPTIONS if compact else {})
    ).parquet(path)
    _log.info("Wrote %s in %.1f s", label, time.monotonic() - start_time)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(rows: DataFrame, label: str, *metrics: str) -> tuple:
    """Materialize `rows` and compute integer SQL aggregates in the same pass.

    Returns the materialized DataFrame followed by each metric value, with nulls replaced by 0.
    """
    observation = Observation()
    metric_cols = [
        F.expr(f"{metric} AS measure_{i}") for i, metric in enumerate(metrics)
    ]
    materialized_df = materialize(rows.observe(observation, *metric_cols), label)
    metric_values = observation.get
    return materialized_df, *(
        metric_values[f"measure_{i}"] or 0 for i in range(len(metrics))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    # Wrap each action separately, since each needs its own copy of the job's local properties.
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def materialize_all(**dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(dfs.values())).sparkSession
    return run_concurrently(
        spark, *(partial(materialize, df, label) for label, df in dfs.items())
    )
