"""Plan a load: determine each batch's status and build the changes to commit."""

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.times import timestamp_literal
from ratebook.operators.batches import (
    append_batch_trace,
    select_deciding_faults,
    filter_lines_by_batch,
    queue_order,
    recompute_line_flags,
    set_batch_status,
)
from ratebook.operators.price_spans import (
    cell_spans,
    final_draft_params,
    params_by_span,
    price_spans,
    replaced_values,
    value_changes,
)
from ratebook.operators.publishing import (
    ReservedIds,
    Signature,
    publish_headers,
    publishable_elements,
    reserve_ids,
)
from ratebook.operators.repricing import update_draft_dates
from ratebook.operators.routing import find_ambiguous_codes, select_repricing_mapping
from ratebook.operators.scope import Scope, cut_scope, offers, route_requests
from ratebook.operators.validation import find_mapping_errors, aggregate_price_requests
from ratebook.operators.verdicts import (
    Verdicts,
    catalog_faults,
    judge_queue,
    stored_cards,
)
from ratebook.operators.versions import classify_cards, filter_drafts
from ratebook.plans.publish import build_child_rows, last_ids
from ratebook.schemas import (
    AMBIGUOUS_CODES_SCHEMA,
    CARD_TABLES,
    LINE_KEY,
    PARAM_KEY,
    REPRICED_PARAMS_SCHEMA,
    SCHEMAS,
    VERSION_KEY,
)
from ratebook.sources.changes import Changes, Upsert
from ratebook.status import AMBIGUITY_REASON, Status
from ratebook.tables import Tables, empty_table
from ratebook.toolkit.combine import union_all, anti_join
from ratebook.toolkit.ordering import NumberedRows, number_rows
from ratebook.toolkit.scratch import materialize, run_concurrently
from ratebook.toolkit.sieves import sieve


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    commit: persist the result. If false, the load is a dry run.
    trace: also list each batch's cards in its error text. They are always stored in `card_traces`.
    strict: reject a valid batch, leaving it validated, if a package, service or usage code of its
        lines resolves to multiple ids. Otherwise the cards of all those ids are repriced.
    batches_per_commit: commit a long queue in chunks to limit reprocessing after a restart.
    signature: audit metadata for the headers of new versions.
    """

    commit: bool = True
    trace: bool = False
    strict: bool = False
    batches_per_commit: int | None = None
    signature: Signature = field(default_factory=Signature.now)

    def __post_init__(self) -> None:
        if self.batches_per_commit is not None and self.batches_per_commit < 1:
            raise ValueError("batches_per_commit must be at least 1.")


@dataclass(frozen=True)
class Load:
    """The result of a load.

    outcomes: the processed price_batches rows, with their new status and error text.
    ambiguous: the batches rejected in strict mode, with each ambiguous `kind` and `code`.
    repriced: each draft param that a batch changed for a version, with its old and new value.
    changes: the changes to commit to the store.
    replaced: the draft params with a net value change, as one DataFrame per pass, in order.
    """

    outcomes: DataFrame
    ambiguous: DataFrame
    repriced: DataFrame
    changes: Changes
    replaced: tuple[DataFrame, ...]

    @classmethod
    def nothing(cls, spark: SparkSession) -> "Load":
        append_tables = [*CARD_TABLES, "publications", "card_traces"]
        return cls(
            empty_table(spark, SCHEMAS["price_batches"]),
            empty_table(spark, AMBIGUOUS_CODES_SCHEMA),
            empty_table(spark, REPRICED_PARAMS_SCHEMA),
            Changes.publishing(
                {name: empty_table(spark, SCHEMAS[name]) for name in append_tables}
            ),
            (
                empty_table(spark, REPRICED_PARAMS_SCHEMA).drop(
                    "batch_id", "card_version"
                ),
            ),
        )

    @property
    def added(self) -> Tables:
        """The rows appended to the five card tables, `publications` and `card_traces`."""
        return self.changes.appended

    @property
    def cards(self) -> DataFrame:
        """The cards affected by each batch, with the version before the batch and `card_action`."""
        return self.added.card_traces

    def then(self, other: "Load") -> "Load":
        return Load(
            self.outcomes.unionByName(other.outcomes),
            self.ambiguous.unionByName(other.ambiguous),
            self.repriced.unionByName(other.repriced),
            self.changes.then(other.changes),
            self.replaced + other.replaced,
        )


def build_status_changes(
    outcomes: DataFrame, errors: DataFrame, lines: DataFrame
) -> Changes:
    """Build upserts that set batch statuses and flag exactly the lines that caused them."""
    flagged = recompute_line_flags(
        filter_lines_by_batch(lines, outcomes), select_deciding_faults(errors, outcomes)
    )
    return Changes(
        upsert={
            "price_batches": Upsert(
                outcomes.select(SCHEMAS["price_batches"].names), ["batch_id"]
            ),
            "price_lines": Upsert(flagged, LINE_KEY),
        }
    )


class _LoadContext(NamedTuple):
    """Inputs to batch evaluation, read from the stored tables. None depend on a batch's outcome."""

    scope: Scope
    offers: DataFrame
    invalid: DataFrame
    ambiguous: DataFrame
    queue: NumberedRows
    last_ids: list[int]


def _find_invalid_keys(
    requests: DataFrame, unrouted: DataFrame, mapping: DataFrame, check_mapping: bool
) -> DataFrame:
    if not check_mapping:
        return requests.selectExpr(*LINE_KEY, "int(NULL) AS status").limit(0)
    return materialize(find_mapping_errors(requests, mapping, unrouted), "invalid")


def _build_load_context(
    tables: Tables, batches: DataFrame, order_by: str, check_mapping: bool, strict: bool
) -> _LoadContext:
    spark = batches.sparkSession
    lines = filter_lines_by_batch(tables.price_lines, batches)
    requests, queue, max_ids = run_concurrently(
        spark,
        lambda: materialize(aggregate_price_requests(lines), "requests", compact=True),
        lambda: number_rows(batches, queue_order(order_by), "turn"),
        lambda: last_ids(tables),
    )
    mapping = materialize(
        select_repricing_mapping(requests, tables, exact=False), "mapping", compact=True
    )
    routed, unrouted = route_requests(requests, mapping, tables)

    def build_scope_and_offers() -> tuple[Scope, DataFrame]:
        scope = cut_scope(routed, tables)
        return scope, materialize(offers(scope), "offers", compact=True)

    def validate_lines() -> tuple[DataFrame, DataFrame]:
        invalid = _find_invalid_keys(
            requests, unrouted, mapping.where("NOT is_idle"), check_mapping
        )
        if not strict:
            return invalid, empty_table(spark, AMBIGUOUS_CODES_SCHEMA)
        ambiguous = anti_join(
            find_ambiguous_codes(lines, tables), invalid, ["batch_id"]
        )
        return invalid, materialize(ambiguous, "ambiguous")

    scope_and_offers, validation_results = run_concurrently(
        spark, build_scope_and_offers, validate_lines
    )
    return _LoadContext(*scope_and_offers, *validation_results, queue, max_ids)


def _build_header_changes(
    tables: Tables, published: DataFrame, signature: Signature
) -> Changes:
    """Build a header and publication record per new version, and upsert each draft's final date."""
    latest_batches = published.groupBy("card_id").agg(
        F.max_by("batch_id", "step").alias("batch_id"),
        F.max_by("effective_at", "step").alias("effective_at"),
    )
    updated_drafts = update_draft_dates(
        filter_drafts(tables.card_versions), latest_batches
    ).where("batch_id IS NOT NULL")
    versions = published.selectExpr(*VERSION_KEY, "effective_at AS valid_from")
    appends = {
        "card_versions": publish_headers(tables.card_versions, versions, signature),
        "publications": published.select(SCHEMAS["publications"].names),
    }
    return Changes.publishing(
        appends, {"card_versions": Upsert(updated_drafts.drop("batch_id"), VERSION_KEY)}
    )


def _build_trace_changes(batch_cards: DataFrame, signature: Signature) -> Changes:
    """Build trace rows with the prior state and action taken for each batch and affected card."""
    new_version = F.expr(f"if(status = {Status.PUBLISHED}, card_version + 1, NULL)")
    traces = classify_cards(batch_cards).withColumns(
        {
            "new_version": new_version,
            "traced_at": timestamp_literal(signature.modified_at),
        }
    )
    return Changes.publishing(
        {"card_traces": traces.select(SCHEMAS["card_traces"].names)}
    )


def _reprice_and_publish(
    tables: Tables, context: _LoadContext, verdicts: Verdicts, signature: Signature
) -> tuple[DataFrame, DataFrame, Changes]:
    """Return the per-batch draft value changes, the net value changes and the catalog changes."""
    scope = context.scope
    max_versions = verdicts.most_versions
    published = verdicts.visits.where(f"status = {Status.PUBLISHED}").selectExpr(
        "batch_id",
        "card_id",
        "card_version + 1 AS card_version",
        "effective_at",
        "card_version + 1 - stored_version AS step",
    )
    releases = published.groupBy("card_id").agg(
        F.min("card_version").alias("card_version"), F.max("step").alias("n_versions")
    )

    def prefilter_by_published_cards(df: DataFrame) -> DataFrame:
        return sieve(df, published, "card_id").candidates

    def reprice_cells() -> DataFrame:
        spans = price_spans(context.offers, published, max_versions)
        return materialize(
            cell_spans(prefilter_by_published_cards(scope.cells), spans),
            "spans",
            compact=True,
        )

    def allocate_ids() -> ReservedIds:
        elements = publishable_elements(
            prefilter_by_published_cards(scope.elements), releases
        )
        return reserve_ids(elements, *context.last_ids)

    repriced_spans, ids, header_changes, zones = run_concurrently(
        published.sparkSession,
        reprice_cells,
        allocate_ids,
        lambda: _build_header_changes(tables, published, signature),
        lambda: prefilter_by_published_cards(tables.card_zones),
    )
    other_params = sieve(scope.other_params, ids.elements, "element_id").candidates
    params = union_all([params_by_span(repriced_spans), other_params])
    child_changes = Changes.publishing(
        build_child_rows(zones, params, releases, ids, max_versions),
        {"card_params": Upsert(final_draft_params(repriced_spans), PARAM_KEY)},
    )
    return (
        value_changes(repriced_spans, published),
        replaced_values(repriced_spans),
        header_changes.then(child_changes),
    )


def _build_staging_changes(
    tables: Tables, context: _LoadContext, verdicts: Verdicts, trace: bool
) -> Changes:
    """Build the staging table updates for batch statuses and line flags."""
    catalog_errors = catalog_faults(verdicts, context.scope.asked, context.offers)
    errors = context.invalid.union(
        anti_join(catalog_errors, context.invalid, ["batch_id"])
    )
    errors = materialize(errors, "faults")
    evaluated = context.queue.rows
    if verdicts.postponed is not None:
        evaluated = evaluated.join(verdicts.postponed, "batch_id", "anti")
    rejected = context.ambiguous.selectExpr("batch_id", f"{Status.VALIDATED} AS status")
    candidate_statuses = union_all(
        [errors, rejected, verdicts.visits.select("batch_id", "status")]
    )
    outcomes = set_batch_status(evaluated, candidate_statuses, Status.NO_CARD)
    reason = F.when(F.col("status") == Status.VALIDATED, AMBIGUITY_REASON)
    outcomes = outcomes.withColumn("error_text", reason.otherwise(F.col("error_text")))
    if trace:
        outcomes = append_batch_trace(outcomes, classify_cards(verdicts.visits))
    return build_status_changes(
        materialize(outcomes, "outcomes"), errors, tables.price_lines
    )


def plan_load(
    tables: Tables,
    batches: DataFrame,
    options: LoadOptions,
    order_by: str,
    check_mapping: bool,
) -> tuple[Load, DataFrame | None]:
    """Plan the batches as if they ran sequentially, ordered by the `order_by` timestamp, then id.

    Returns the plan and any deferred batches, which can only be evaluated once it is applied.
    """
    context = _build_load_context(
        tables, batches, order_by, check_mapping, options.strict
    )
    queue, n_batches = context.queue
    valid_batches = queue.join(
        union_all([context.invalid, context.ambiguous]), "batch_id", "anti"
    )
    cards = stored_cards(tables.card_versions, context.scope.entries)
    verdicts = judge_queue(
        NumberedRows(valid_batches, n_batches),
        context.scope.asked,
        context.offers,
        cards,
    )
    staging_changes, (repriced, replaced, catalog_changes) = run_concurrently(
        batches.sparkSession,
        lambda: _build_staging_changes(tables, context, verdicts, options.trace),
        lambda: _reprice_and_publish(tables, context, verdicts, options.signature),
    )
    load = Load(
        outcomes=staging_changes.upsert["price_batches"].rows,
        ambiguous=context.ambiguous,
        repriced=repriced,
        changes=staging_changes.then(catalog_changes).then(
            _build_trace_changes(verdicts.visits, options.signature)
        ),
        replaced=(replaced,),
    )
    if verdicts.postponed is None:
        return load, None
    return load, queue.drop("turn").join(verdicts.postponed, "batch_id", "semi")
