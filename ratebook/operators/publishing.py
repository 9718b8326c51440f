"""Publish card drafts as new card versions.

`releases` defines what to publish: one row per card, with the first new `card_version` and
`n_versions`, the number of consecutive versions. A version's `step` is its 1-based index within
its release. Each draft row reserves one id per step, so all joins run on the drafts, and rows
are exploded into versions only just before the write.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.times import timestamp_literal
from ratebook.operators.versions import filter_drafts
from ratebook.schemas import SCHEMAS, VERSION_KEY
from ratebook.tables import Tables
from ratebook.toolkit.combine import hot_join, union_all
from ratebook.toolkit.ordering import NUM_ID_BUCKETS, assign_ids, assign_nested_ids
from ratebook.toolkit.scratch import materialize

# Maximum number of copies of a draft row that a single task generates.
STEPS_PER_TASK = 16

# A card's entries for this many consecutive zone ids share a bucket during id assignment.
ZONES_PER_LANE = 256

# Draft entries are deduplicated on these columns when published.
ENTRY_CONTENT_COLUMNS = [
    name
    for name in SCHEMAS["card_entries"].names
    if name not in ("entry_id", "has_external_charge")
]

_STEP_ENTRY_ID = f"new_entry_id + (step - 1L) * {NUM_ID_BUCKETS} AS entry_id"
_STEP_ELEMENT_ID = f"new_element_id + (step - 1L) * {NUM_ID_BUCKETS} AS element_id"

ROW_COUNT_COLUMNS = ["n_zones", "n_entries", "n_elements", "n_params"]


class Signature(NamedTuple):
    """Audit fields recording who published a version, and when."""

    modified_by: str
    modified_at: datetime

    @classmethod
    def now(cls, modified_by: str = "loader") -> "Signature":
        return cls(modified_by, datetime.now())


class ReservedIds(NamedTuple):
    """Deduplicated entries with `new_entry_id`, and elements with that id and `new_element_id`."""

    entries: DataFrame
    elements: DataFrame


def last_entry_id(tables: Tables) -> int:
    """Return the highest entry id in use.

    Includes ids referenced only by orphaned elements, so a new entry never becomes their parent.
    """
    return tables.highest("entry_id", "card_entries", "card_elements")


def last_element_id(tables: Tables) -> int:
    return tables.highest("element_id", "card_elements", "card_params")


def _explode_steps(
    df: DataFrame, max_versions: int, first: str = "1", last: str = "n_versions"
) -> DataFrame:
    """Explode each row into one row per step, with that step's `card_version`.

    Long step ranges are first split into blocks and rebalanced across partitions.
    """
    if max_versions > STEPS_PER_TASK:
        blocks = F.expr(f"explode(sequence({first}, {last}, {STEPS_PER_TASK}))")
        df = df.withColumn("block", blocks).hint("rebalance")
        first = "block"
        last = f"least(block + {STEPS_PER_TASK - 1}, {last})"
    exploded = df.withColumn("step", F.expr(f"explode(sequence({first}, {last}))"))
    return exploded.withColumn("card_version", F.expr("card_version + step - 1"))


def released_drafts(card_table: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the draft rows of the released cards, with their first new version number."""
    return hot_join(filter_drafts(card_table).drop("card_version"), releases, "card_id")


def publish_headers(
    card_versions: DataFrame, versions: DataFrame, signature: Signature
) -> DataFrame:
    """Copy the draft header for each (card_id, card_version) in `versions`.

    If `versions` has a `valid_from` column, it overrides the draft's date.
    """
    override_columns = [name for name in versions.columns if name != "card_id"]
    headers = hot_join(
        versions, filter_drafts(card_versions).drop(*override_columns), "card_id"
    )
    publish_metadata = {
        "card_state": F.lit("P"),
        "modified_by": F.lit(signature.modified_by),
        "modified_at": timestamp_literal(signature.modified_at),
    }
    return headers.withColumns(publish_metadata).select(card_versions.columns)


def publish_zones(
    card_zones: DataFrame, releases: DataFrame, max_versions: int = 1
) -> DataFrame:
    """Copy every zone row of the released drafts, including duplicates, to each new version."""
    exploded = _explode_steps(released_drafts(card_zones, releases), max_versions)
    return exploded.select(card_zones.columns)


def publishable_elements(entry_elements: DataFrame, releases: DataFrame) -> DataFrame:
    """Filter joined entry-element rows to released drafts with a module or an external charge."""
    chargeable = entry_elements.where("module_code IS NOT NULL OR has_external_charge")
    return released_drafts(chargeable, releases)


def reserve_entry_ids(elements: DataFrame, last_id: int) -> DataFrame:
    """Deduplicate the parent entries of the publishable elements and assign `new_entry_id`.

    `draft_entry_id` is the smallest id in each group, and `n_sources` the group's entry count.
    """
    groups = elements.groupBy(*ENTRY_CONTENT_COLUMNS, "n_versions").agg(
        F.min("entry_id").alias("draft_entry_id"),
        F.count_distinct("entry_id").alias("n_sources"),
    )
    return assign_ids(groups, ["draft_entry_id"], "new_entry_id", last_id, "n_versions")


def reserve_element_ids(elements: DataFrame, last_id: int) -> DataFrame:
    """Assign `new_element_id` to the publishable elements."""
    return assign_ids(elements, ["element_id"], "new_element_id", last_id, "n_versions")


def _with_new_entry_ids(elements: DataFrame, entry_ids: DataFrame) -> DataFrame:
    """Add `new_entry_id`. The struct join key is null-safe, matching how entries were grouped."""
    join_key = F.struct(*ENTRY_CONTENT_COLUMNS).alias("content")
    id_lookup = entry_ids.select(join_key, "new_entry_id")
    return hot_join(elements.select("*", join_key), id_lookup, "content")


def entry_id_map(elements: DataFrame, entry_ids: DataFrame) -> DataFrame:
    """Map each published `draft_entry_id` to its `entry_id` in the first new version."""
    joined = _with_new_entry_ids(elements, entry_ids)
    return joined.selectExpr(
        "entry_id AS draft_entry_id", "new_entry_id AS entry_id"
    ).distinct()


def publish_entries(entry_ids: DataFrame, max_versions: int = 1) -> DataFrame:
    """Build the new entries, preserving any draft lineage columns in `entry_ids`."""
    exploded = _explode_steps(entry_ids, max_versions)
    return exploded.selectExpr("*", _STEP_ENTRY_ID, "false AS has_external_charge")


def publish_elements(
    element_ids: DataFrame, entry_ids: DataFrame, max_versions: int = 1
) -> DataFrame:
    """Build the new elements, each with its new `entry_id` and source `draft_element_id`."""
    if "new_entry_id" not in element_ids.columns:
        element_ids = _with_new_entry_ids(element_ids, entry_ids)
    return _explode_steps(element_ids, max_versions).selectExpr(
        "element_id AS draft_element_id",
        _STEP_ELEMENT_ID,
        _STEP_ENTRY_ID,
        *VERSION_KEY,
        *SCHEMAS["card_elements"].names[2:],
    )


def publish_params(
    params: DataFrame, element_ids: DataFrame, max_versions: int = 1
) -> DataFrame:
    """Copy every slot and tier of the elements that have a module, using their new ids.

    A param whose value changes between versions has several input rows, each with a `first_step`
    and a `last_step`. Null bounds default to the first or last step of the release.
    """
    parent_elements = element_ids.where("module_code IS NOT NULL").select(
        "element_id", "new_element_id", *VERSION_KEY, "n_versions"
    )
    step_bounds = ()
    if "first_step" in params.columns:
        step_bounds = ("coalesce(first_step, 1)", "coalesce(last_step, n_versions)")
    element_params = params.drop("card_id").join(parent_elements, "element_id")
    return _explode_steps(element_params, max_versions, *step_bounds).selectExpr(
        "element_id AS draft_element_id",
        "slot",
        "tier",
        _STEP_ELEMENT_ID,
        *VERSION_KEY,
        "param_value",
    )


def reserve_ids(
    elements: DataFrame, max_entry_id: int, max_element_id: int
) -> ReservedIds:
    """Reserve entry and element ids for the publishable elements in one scan and one shuffle.

    Adjacent entries stay co-located, so the new rows compress as well as their drafts.
    """
    with_ids = assign_nested_ids(
        elements,
        lane_key=["card_id", f"zone_id div {ZONES_PER_LANE}"],
        parent=(ENTRY_CONTENT_COLUMNS, "new_entry_id", max_entry_id),
        child=(["element_id"], "new_element_id", max_element_id),
        count="n_versions",
    )
    with_ids = materialize(with_ids.drop("entry_id"), "ids", compact=True)
    entries = with_ids.where("is_first").select(
        *ENTRY_CONTENT_COLUMNS, "n_versions", "new_entry_id"
    )
    return ReservedIds(entries, with_ids.drop("is_first"))


def count_rows_per_version(cards: Tables) -> DataFrame:
    """Count the child rows of each version header across the five card tables in `cards`.

    Counts are aggregated level by level, so only one row per parent is shuffled.
    """
    params = cards.card_params.groupBy("element_id").agg(F.count("*").alias("n_params"))
    elements = (
        cards.card_elements.join(params, "element_id", "left")
        .groupBy("entry_id")
        .agg(F.count("*").alias("n_elements"), F.sum("n_params").alias("n_params"))
    )
    entries = cards.card_entries.join(elements, "entry_id", "left")
    rows = union_all(
        [
            cards.card_versions.selectExpr(
                *VERSION_KEY, "valid_from", "1 AS n_headers"
            ),
            cards.card_zones.selectExpr(*VERSION_KEY, "1 AS n_zones"),
            entries.selectExpr(
                *VERSION_KEY, "1 AS n_entries", "n_elements", "n_params"
            ),
        ]
    )
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ["n_headers", *ROW_COUNT_COLUMNS]
    ]
    row_counts = rows.groupBy(VERSION_KEY).agg(
        F.max("valid_from").alias("valid_from"), *sums
    )
    return row_counts.where("n_headers > 0")
