"""Migrate a table to a new schema without interrupting readers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.functions.prices import to_price
from ratebook.schemas import PARAM_KEY
from ratebook.sources.changes import Changes
from ratebook.sources.store import Store, sole_writer


@sole_writer
def point_alias(store: Store, alias: str, table: str) -> None:
    """Create or update `alias` to point to `table`."""
    if table not in store:
        raise KeyError(f"No table {table} in {store.root}")
    store.commit(Changes(), aliases={alias: table})


@sole_writer
def migrate_table(
    store: Store,
    alias: str,
    new_table: str,
    columns: Mapping[str, Column],
    unused_columns: Iterable[str] = (),
    drop_unused: bool = False,
) -> None:
    """Rewrite the table referenced by `alias` as `new_table`, then repoint the alias.

    `columns` defines the new schema. `unused_columns` are retained unless `drop_unused` is set.
    The old table is not modified, and the alias switches only once the new one is fully written.
    """
    if new_table in store:
        raise ValueError(f"The store already holds {new_table}.")
    projection = [expr.alias(name) for name, expr in columns.items()]
    migrated = store.read(alias).select(
        *projection, *([] if drop_unused else unused_columns)
    )
    store.commit(Changes(replace={new_table: migrated}), aliases={alias: new_table})


def build_decimal_param_columns() -> dict[str, Column]:
    """Build card_params columns with a decimal `amount` and `is_lossy` to flag precision loss."""
    value = F.col("param_value")
    amount = to_price(value)
    key_columns = {name: F.col(name) for name in PARAM_KEY}
    return key_columns | {
        "amount": amount,
        "is_lossy": ~amount.cast("double").eqNullSafe(value),
    }
