"""Resolve the source keys of price lines to cards and cells.

    line -> mapping row -> catalog ids -> current plan link -> card -> price cell

Package, service and usage identify the cards. Zone, band, rate type and tier identify the cells.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.prices import MATCHES_TIER
from ratebook.operators.batches import join_effective_dates
from ratebook.operators.cells import live_and_draft_cells
from ratebook.operators.lookups import get_code_lookup, resolve_codes
from ratebook.operators.versions import (
    IS_LATER_DATED,
    classify_cards,
    get_current_plan_links,
    get_published_cards,
)
from ratebook.schemas import (
    ADDRESS_KEY,
    CODE_COLUMNS,
    ENTRY_ADDRESS_KEY,
    LINE_KEY,
    SOURCE_KEY,
    USAGE_KEY,
)
from ratebook.tables import Tables
from ratebook.toolkit.combine import (
    hot_join,
    shuffle_unless_small,
    union_all,
    semi_join,
    anti_join,
)
from ratebook.toolkit.scratch import materialize
from ratebook.toolkit.sieves import is_cheap_to_shuffle, sieve

CARD_KINDS = ["service", "package", "usage"]
CELL_KINDS = ["zone", "band", "rate_type"]
_CARD_CODES = [CODE_COLUMNS[kind] for kind in CARD_KINDS]


def deduplicate_mapping(mapping: DataFrame) -> DataFrame:
    """Remove duplicate mapping rows, treating nulls as equal."""
    return mapping.distinct()


def expand_lines(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return one row per line and target. Source keys match exactly; `*` is not a wildcard."""
    return hot_join(lines, deduplicate_mapping(mapping), SOURCE_KEY)


def find_unmapped_lines(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Find lines whose source key is missing from the mapping."""
    mapped_keys = shuffle_unless_small(mapping.select(SOURCE_KEY).distinct())
    return hot_join(lines, mapped_keys, SOURCE_KEY, "anti")


def filter_mapping_by_lines(mapping: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the mapping rows whose source key appears in `lines`."""
    return semi_join(mapping, lines, SOURCE_KEY)


def idle_mapping(mapping: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Return mapping rows that have a destination but no staged line for their service in any batch."""
    with_destination = mapping.where("destination IS NOT NULL")
    idle_services = anti_join(
        with_destination.select("service").distinct(), all_lines, ["service"]
    )
    return sieve(with_destination, idle_services, "service").matched.union(
        with_destination.where("service IS NULL")
    )


def select_repricing_mapping(
    lines: DataFrame, tables: Tables, exact: bool = True
) -> DataFrame:
    """Select the mapping rows for repricing: those matching `lines`, plus those flagged `is_idle`.

    If `exact` is false, a large mapping is filtered approximately to avoid a shuffle, so some rows
    for other source keys may be included as not idle.
    """
    mapping = tables.price_mapping
    if exact or is_cheap_to_shuffle(mapping):
        matched_rows = filter_mapping_by_lines(mapping, lines)
    else:
        matched_rows = sieve(mapping, lines, SOURCE_KEY).candidates
    matched_rows = matched_rows.withColumn("is_idle", F.lit(False))
    idle_rows = idle_mapping(tables.price_mapping, tables.price_lines).withColumn(
        "is_idle", F.lit(True)
    )
    return union_all([matched_rows, idle_rows])


def card_uses(tables: Tables) -> DataFrame:
    """Return the distinct (package, service, usage, card) rows across all current plan links."""
    links = get_current_plan_links(tables.plan_links, tables.model_versions)
    return links.where("card_id IS NOT NULL").select(*USAGE_KEY, "card_id").distinct()


def resolve_use_ids(mapping: DataFrame, codes: DataFrame) -> DataFrame:
    """Resolve each source key to the ids of every (package, service, usage) that it maps to.

    A key has one mapping row per zone, so rows are deduplicated before any join.
    """
    source_codes = mapping.select(*SOURCE_KEY, *_CARD_CODES).distinct()
    return resolve_codes(source_codes, codes, CARD_KINDS).select(
        *SOURCE_KEY, *USAGE_KEY
    )


def find_ambiguous_codes(lines: DataFrame, tables: Tables) -> DataFrame:
    """Find the package, service or usage codes of each batch that resolve to more than one id."""
    codes = tables.catalog_codes.where(F.col("kind").isin(CARD_KINDS)).groupBy(
        "kind", "code"
    )
    ambiguous_codes = codes.agg(F.expr("min(code_id) < max(code_id) AS has_two")).where(
        "has_two"
    )
    code_columns = [F.col(CODE_COLUMNS[kind]).alias(kind) for kind in CARD_KINDS]
    mapped_codes = tables.price_mapping.unpivot(
        SOURCE_KEY, code_columns, "kind", "code"
    )
    ambiguous_mapping = sieve(
        mapped_codes, ambiguous_codes, ["kind", "code"]
    ).matched.distinct()
    ambiguous_mapping = materialize(ambiguous_mapping, "doubtful", compact=True)
    lines = sieve(lines, ambiguous_mapping, SOURCE_KEY).candidates
    ambiguous_lines = hot_join(lines.select(LINE_KEY), ambiguous_mapping, SOURCE_KEY)
    return ambiguous_lines.select("batch_id", "kind", "code").distinct()


def _card_uses_with_codes(tables: Tables) -> DataFrame:
    """Return `card_uses` keyed by codes instead of ids, so the larger mapping needs one join."""
    usages = card_uses(tables)
    for kind in CARD_KINDS:
        usages = usages.join(get_code_lookup(tables.catalog_codes, kind), f"{kind}_id")
    return usages.drop(*USAGE_KEY)


def link_cards(mapping: DataFrame, tables: Tables) -> DataFrame:
    """Map each source key to its linked `card_id`s, once per (package, service, usage)."""
    source_codes = mapping.select(*SOURCE_KEY, *_CARD_CODES).distinct()
    return hot_join(source_codes, _card_uses_with_codes(tables), _CARD_CODES).drop(
        *_CARD_CODES
    )


def resolve_routes(
    mapping: DataFrame, tables: Tables, keep: Iterable[str] = SOURCE_KEY
) -> DataFrame:
    """Resolve mapping rows to distinct routes: the `keep` columns, entry address and `mapped_tier`.

    An unknown zone, band or rate type resolves to null, because the row still links to its card.
    """
    linked = hot_join(mapping, _card_uses_with_codes(tables), _CARD_CODES)
    resolved = resolve_codes(linked, tables.catalog_codes, CELL_KINDS, "left")
    return resolved.selectExpr(
        *keep, *ENTRY_ADDRESS_KEY, "tier AS mapped_tier"
    ).distinct()


def join_routes_and_cells(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    preserve_partitioning: bool = False,
) -> DataFrame:
    """Join routes with the cells or addresses that they cover, in either order.

    `preserve_partitioning` reuses and retains a partitioning by entry address, so an address is
    never split across partitions.
    """
    if preserve_partitioning:
        right_aliases = {name: f"right_{name}" for name in ENTRY_ADDRESS_KEY}
        join_condition = " AND ".join(
            [*(f"{a} = {b}" for a, b in right_aliases.items()), MATCHES_TIER]
        )
        joined = left.join(
            right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
        )
        return joined.drop(*right_aliases.values())
    return hot_join(left, right, ENTRY_ADDRESS_KEY, how, also=MATCHES_TIER)


def target_cells(tables: Tables) -> DataFrame:
    """Return one row per source key and live or draft cell that it maps to."""
    mapped_cells = join_routes_and_cells(
        resolve_routes(tables.price_mapping, tables), live_and_draft_cells(tables)
    )
    return mapped_cells.selectExpr(
        *SOURCE_KEY, "element_id", *ADDRESS_KEY, "card_version", "param_value AS price"
    ).distinct()


def _join_lines_to_cards(batches: DataFrame, tables: Tables) -> DataFrame:
    """Join the batches' lines to their linked cards, with `effective_at` and `valid_from`."""
    card_links = link_cards(tables.price_mapping, tables)
    published_links = hot_join(
        card_links, get_published_cards(tables.card_versions), "card_id"
    )
    lines = join_effective_dates(tables.price_lines.select(LINE_KEY), batches)
    return hot_join(lines, published_links, SOURCE_KEY)


def find_linked_cards(batches: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per batch and published card that its lines are linked to."""
    return _join_lines_to_cards(batches, tables).drop(*SOURCE_KEY).distinct()


def find_affected_cards(batches: DataFrame, tables: Tables) -> DataFrame:
    """Return linked cards with their `card_action` and the version the batch alone would add."""
    can_publish = "card_action = 'ADD' AND has_draft AND effective_at IS NOT NULL"
    return classify_cards(find_linked_cards(batches, tables)).selectExpr(
        "batch_id",
        "card_id",
        "card_version",
        "valid_from",
        "effective_at",
        "card_action",
        f"if({can_publish}, card_version + 1, NULL) AS next_version",
    )


def find_backdated_lines(batches: DataFrame, tables: Tables) -> DataFrame:
    """Find each batch's keys linked to later-dated cards, with the earliest allowed effective time."""
    backdated = _join_lines_to_cards(batches, tables).where(IS_LATER_DATED)
    return backdated.groupBy(LINE_KEY).agg(
        F.count_distinct("card_id").alias("n_cards"),
        F.max("valid_from").alias("earliest_allowed"),
    )
