"""Maintain the `latest_prices` table: the latest requested price per service and destination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.batches import join_effective_dates
from ratebook.schemas import SOURCE_KEY
from ratebook.sources.changes import Changes, Upsert
from ratebook.sources.store import Store, sole_writer
from ratebook.toolkit.scratch import materialize

# Structs compare field by field, with nulls lowest.
_PRICE_PRECEDENCE = "struct(effective_at, batch_id, price)"


def get_dated_prices(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the priced lines of the given batches, with their batch's `effective_at`."""
    return join_effective_dates(lines.where("price IS NOT NULL"), batches)


def build_latest_prices_upsert(store: Store, prices: DataFrame) -> Upsert:
    """Build an upsert of the dated prices that have a new key or supersede the stored row.

    Prices are ranked by effective time, then batch id, then amount, so merges are idempotent and
    order-independent.
    """
    latest = materialize(
        prices.groupBy(SOURCE_KEY).agg(F.expr(f"max({_PRICE_PRECEDENCE}) AS offered")),
        "best",
    )
    stored = store.read_near("latest_prices", latest).selectExpr(
        *SOURCE_KEY, f"{_PRICE_PRECEDENCE} AS stored"
    )
    updates = latest.join(stored, SOURCE_KEY, "left").where(
        "stored IS NULL OR offered > stored"
    )
    return Upsert(updates.select(*SOURCE_KEY, "offered.*"), SOURCE_KEY)


@sole_writer
def upsert_latest_prices(store: Store, batches: DataFrame) -> DataFrame:
    """Upsert the prices of the given batches and return the table with each row's `outcome`."""
    existing_keys = store.read("latest_prices").selectExpr(
        *SOURCE_KEY, "true AS was_known"
    )
    upsert = build_latest_prices_upsert(
        store, get_dated_prices(store.read("price_lines"), batches)
    )
    written = store.commit(Changes(upsert={"latest_prices": upsert})).upsert[
        "latest_prices"
    ]
    written = written.rows.selectExpr(*SOURCE_KEY, "true AS was_written")
    latest_prices = store.read("latest_prices")
    flagged = latest_prices.join(existing_keys, SOURCE_KEY, "left").join(
        written, SOURCE_KEY, "left"
    )
    outcome = "if(was_known, if(was_written, 'updated', 'kept'), 'inserted')"
    return flagged.selectExpr(*latest_prices.columns, f"{outcome} AS outcome")
