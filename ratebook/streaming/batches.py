"""Streaming load of price batches as their records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratebook.operators.batches import pending_batches
from ratebook.plans.load import load_batches
from ratebook.plans.load_plan import LoadOptions
from ratebook.sources.store import Store
from ratebook.status import Status
from ratebook.streaming.runner import AVAILABLE_NOW, StreamOptions, start
from ratebook.toolkit.scratch import materialize


def load_arriving_batches(
    batches: DataFrame,
    store: Store,
    options: StreamOptions = AVAILABLE_NOW,
    load_options: LoadOptions | None = None,
) -> StreamingQuery:
    """Apply the stream's pending batches to the store's lines and catalog, in arrival order.

    A batch that arrives after a later-dated one has been published is rejected as backdated. Each
    batch's status is committed atomically with its versions and processed batches are skipped, so
    neither a replayed micro-batch nor a duplicate record publishes twice.
    """

    def process_micro_batch(micro_batch_df: DataFrame, _epoch_id: int) -> None:
        def select_unprocessed(stored_df: DataFrame) -> DataFrame:
            processed_df = stored_df.where(f"NOT status <=> {Status.PENDING}")
            unprocessed_df = micro_batch_df.dropDuplicates(["batch_id"]).join(
                processed_df, "batch_id", "anti"
            )
            return materialize(unprocessed_df, "due", store.spark)

        load_batches(store, select_unprocessed, load_options, order_by="loaded_at")

    return start(
        pending_batches(batches), store, "batch_loads", process_micro_batch, options
    )
