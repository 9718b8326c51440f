"""Bucket assignment for stored rows, so that updates rewrite little data and reads are plain scans.

A mutable row is bucketed by its *owner*, such as its batch or the card whose draft it belongs to.
A row without an owner is *settled*: it is immutable and never rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.tables import Tables
from ratebook.toolkit.scratch import materialize
from ratebook.toolkit.sieves import join_children, sieve

SETTLED_BUCKET = -1

_DRAFT_CARD_ID_EXPR = "if(card_version = 0, card_id, NULL)"

# The SQL expression that computes a row's owner, by table name.
OWNER_EXPRS = {
    **dict.fromkeys(
        ["card_versions", "card_zones", "card_entries"], _DRAFT_CARD_ID_EXPR
    ),
    **dict.fromkeys(["price_batches", "price_lines", "batch_verdicts"], "batch_id"),
    **dict.fromkeys(["line_requests", "arrived_batches", "waiting_lines"], "batch_id"),
    # Spread very large files across several buckets.
    "seen_lines": "struct(file_name, line_no div 100000)",
    "latest_prices": "struct(service, destination)",
    "hourly_arrivals": "struct(hour_start)",
}

# Tables whose rows inherit their owner from a parent row, mapped to their ancestor tables.
ANCESTOR_TABLES = {
    "card_elements": {"card_entries"},
    "card_params": {"card_entries", "card_elements"},
}
_PARENT_ID_COLUMNS = {"card_elements": "entry_id", "card_params": "element_id"}


def _get_parent_owners(table_name: str, tables: Tables) -> DataFrame:
    """Return the ID and `owner` of each draft row in the parent table of `table_name`."""
    drafts = tables.card_entries.where("card_version = 0 AND card_id IS NOT NULL")
    drafts = drafts.selectExpr("entry_id", "card_id AS owner")
    if table_name == "card_elements":
        return drafts
    elements = join_children(tables.card_elements, drafts, "entry_id")
    return materialize(elements.select("element_id", "owner"), "owners")


def with_bucket(
    table_name: str, df: DataFrame, key: list[str], tables: Tables, n_buckets: int
) -> DataFrame:
    """Add a `bucket` column by hashing each row's owner. An existing `owner` column is used as is.

    Tables in neither `OWNER_EXPRS` nor `ANCESTOR_TABLES` use their upsert `key` as the owner.
    """
    if "owner" in df.columns:
        with_owner = df
    elif table_name in ANCESTOR_TABLES:
        with_owner = df.join(
            _get_parent_owners(table_name, tables),
            _PARENT_ID_COLUMNS[table_name],
            "left",
        )
    else:
        with_owner = df.withColumn(
            "owner",
            (
                F.expr(OWNER_EXPRS[table_name])
                if table_name in OWNER_EXPRS
                else F.struct(key)
            ),
        )
    bucket_expr = f"if(owner IS NULL, {SETTLED_BUCKET}, int(pmod(xxhash64(string(owner)), {n_buckets})))"
    return with_owner.withColumn("bucket", F.expr(bucket_expr))


def split_by_ownership(
    table_name: str, df: DataFrame, key: list[str], tables: Tables, n_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Add a `bucket` column to stored rows and split them into (owned, settled) DataFrames.

    Most elements and params belong to published versions, so they can skip the join with the drafts.
    """
    if table_name not in ANCESTOR_TABLES:
        bucketed = with_bucket(table_name, df, key, tables, n_buckets)
        return bucketed.where(f"bucket != {SETTLED_BUCKET}"), bucketed.where(
            f"bucket = {SETTLED_BUCKET}"
        )
    parents = _get_parent_owners(table_name, tables)
    prefiltered = sieve(df, parents, _PARENT_ID_COLUMNS[table_name])
    owned = prefiltered.candidates.join(parents, _PARENT_ID_COLUMNS[table_name])
    settled = prefiltered.unmatched.withColumn("bucket", F.lit(SETTLED_BUCKET))
    return with_bucket(table_name, owned, key, tables, n_buckets), settled
