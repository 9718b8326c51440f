"""A sandbox store for running a job without modifying its input tables."""

from datetime import datetime

from pyspark.sql import SparkSession

from ratebook.operators.publishing import Signature
from ratebook.sources.store import Store
from ratebook.toolkit.scratch import new_scratch_path

# A fixed signature keeps sandbox results deterministic across runs.
SANDBOX_SIGNATURE = Signature("loader", datetime(2025, 7, 1))


def create_sandbox_store(
    spark: SparkSession, folder: str, table_names: list[str] | None = None
) -> Store:
    """Create a store in scratch space, initialized with the tables in `folder`."""
    return Store(spark, new_scratch_path(spark, "store")).attach(folder, table_names)
