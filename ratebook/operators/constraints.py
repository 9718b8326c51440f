"""Check constraints that files do not enforce: types, lengths, primary keys and foreign keys."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ratebook.functions.codes import all_not_null
from ratebook.functions.text import empty_as_null
from ratebook.schemas import TARGET_KEY, VERSION_KEY
from ratebook.tables import Tables
from ratebook.toolkit.combine import hot_join, union_all

MAX_NAME_LENGTH = 128


class ColumnRule(NamedTuple):
    """Length and nullability constraints for a column. Lengths are in code points."""

    max_length: int | None = None
    required: bool = True


_OPTIONAL = ColumnRule(required=False)
_PROBLEMS_TYPE = (
    "array<struct<column_name: string, problem: string, bad_value: string>>"
)

# The declared text lengths and required columns of the staging tables.
STAGING_RULES = {
    "price_mapping": {
        "service": ColumnRule(MAX_NAME_LENGTH, required=False),
        "destination": ColumnRule(MAX_NAME_LENGTH, required=False),
        "package_code": ColumnRule(10),
        "service_code": ColumnRule(10),
        "zone_name": ColumnRule(30),
        "band_name": ColumnRule(30),
        "usage_code": ColumnRule(10),
        "rate_type_code": ColumnRule(10),
    },
    "price_lines": {
        "service": ColumnRule(MAX_NAME_LENGTH),
        "destination": ColumnRule(MAX_NAME_LENGTH),
    },
    "price_batches": {"file_name": ColumnRule(64)},
}


class SchemaCheckResult(NamedTuple):
    """Valid typed rows, quarantined raw rows with their `problems`, and violation counts."""

    conforming: DataFrame
    set_aside: DataFrame
    violations: DataFrame


def _column_problem_sql(
    name: str, source_sql: str, cast_sql: str, rule: ColumnRule
) -> str:
    """Build a SQL expression for a column's violation type, or null if the value is valid."""
    return f"""CASE
        WHEN length(string(`{name}`)) > {rule.max_length or "NULL"} THEN 'too_long'
        WHEN {cast_sql} IS NOT NULL THEN NULL
        WHEN {source_sql} IS NOT NULL THEN 'wrong_type'
        WHEN {rule.required} THEN 'missing'
        WHEN `{name}` IS NOT NULL THEN 'emptied' END"""


def enforce_schema(
    df: DataFrame, schema: StructType, rules: Mapping[str, ColumnRule]
) -> SchemaCheckResult:
    """Validate rows against the schema and column rules, treating empty strings as null.

    'too_long', 'wrong_type' (which includes overflow) and 'missing' quarantine a row. 'emptied'
    only reports that an empty string in an optional column became null.
    """
    casts, problems = {}, {}
    for field in schema:
        name, actual_type = field.name, df.schema[field.name].dataType
        source_sql = (
            f"nullif(`{name}`, '')"
            if isinstance(actual_type, StringType)
            else f"`{name}`"
        )
        casts[name] = f"try_cast({source_sql} AS {field.dataType.simpleString()})"
        if name in rules or actual_type != field.dataType:
            problems[name] = _column_problem_sql(
                name, source_sql, casts[name], rules.get(name, _OPTIONAL)
            )
    structs_sql = ", ".join(
        f"struct('{name}', {problem}, coalesce(string(`{name}`), ''))"
        for name, problem in problems.items()
    )
    problems_col = F.expr(
        f"filter(CAST(array({structs_sql}) AS {_PROBLEMS_TYPE}), n -> n.problem IS NOT NULL)"
    )
    has_problem = f"coalesce({', '.join([*problems.values(), 'NULL'])}) IS NOT NULL"
    checks = [
        f"coalesce({problem}, 'emptied') = 'emptied'" for problem in problems.values()
    ]
    is_valid = F.expr(" AND ".join([*checks, "true"]))
    violations = df.where(has_problem).select(F.inline(problems_col))
    return SchemaCheckResult(
        df.where(is_valid).selectExpr(
            [f"{value} AS `{name}`" for name, value in casts.items()]
        ),
        df.where(~is_valid).withColumn("problems", problems_col),
        violations.groupBy(violations.columns).agg(F.count("*").alias("n_rows")),
    )


def check_mapping_constraints(mapping: DataFrame) -> DataFrame:
    """Convert empty strings to null, deduplicate, and add each row's first `fault` or null.

    'missing': a target column is null. 'too_long': a string exceeds its maximum length.
    'duplicate': another row, valid or not, has the same target key.
    """
    max_lengths = {
        name: rule.max_length for name, rule in STAGING_RULES["price_mapping"].items()
    }
    normalized = mapping.withColumns(
        {name: empty_as_null(F.col(name)) for name in max_lengths}
    ).distinct()
    duplicate_keys = normalized.groupBy(TARGET_KEY).count().where("count > 1")
    is_too_long = " OR ".join(
        f"length({name}) > {limit}" for name, limit in max_lengths.items()
    )
    fault = F.when(~all_not_null(TARGET_KEY), "missing").when(
        F.expr(is_too_long), "too_long"
    )
    fault = fault.when(F.isnotnull("count"), "duplicate")
    return hot_join(normalized, duplicate_keys, TARGET_KEY, "left").select(
        *mapping.columns, fault.alias("fault")
    )


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with total and distinct row counts."""
    row_counts = df.groupBy(df.columns).agg(F.count("*").alias("n_copies"))
    key_counts = row_counts.groupBy(*key).agg(
        F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_variants")
    )
    key_text = F.array_join(
        F.array([F.col(name).cast("string") for name in key]), "|", ""
    )
    key_stats = key_counts.select(
        key_text.alias("key_text"),
        "n_rows",
        "n_variants",
        (~all_not_null(key)).alias("has_null"),
    )
    return key_stats.where("n_rows > 1 OR has_null")


def count_orphans(
    children: DataFrame, parents: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row counting all children, null-key children, orphans and missing parents.

    Uses a union and aggregation so that skewed keys are partially aggregated before the shuffle.
    """
    combined = children.selectExpr(*key, "true AS is_child").union(
        parents.selectExpr(*key, "false")
    )
    key_stats = combined.groupBy(*key).agg(
        F.expr("count_if(is_child) AS n"), F.expr("bool_or(NOT is_child) AS has_parent")
    )
    return key_stats.withColumn("has_null", ~all_not_null(key)).selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "coalesce(sum(if(has_null, n, 0)), 0) AS n_null",
        "coalesce(sum(if(has_null OR has_parent, 0, n)), 0) AS n_orphans",
        "count_if(NOT (has_null OR has_parent)) AS n_missing_parents",
    )


def check_referential_integrity(tables: Tables) -> DataFrame:
    """Count orphans for every foreign key in the staging and card tables."""
    plans = tables.model_versions.where("kind = 'plan'").selectExpr(
        "model_id AS plan_id", "model_version AS plan_version"
    )
    foreign_keys = {
        "line_batch": (tables.price_lines, tables.price_batches, ["batch_id"]),
        "link_plan": (tables.plan_links, plans, ["plan_id", "plan_version"]),
        "link_card": (tables.plan_links, tables.card_versions, ["card_id"]),
        "zone_header": (tables.card_zones, tables.card_versions, VERSION_KEY),
        "entry_header": (tables.card_entries, tables.card_versions, VERSION_KEY),
        "element_entry": (tables.card_elements, tables.card_entries, ["entry_id"]),
        "param_element": (tables.card_params, tables.card_elements, ["element_id"]),
    }
    return union_all(
        count_orphans(*foreign_key).selectExpr(f"'{name}' AS check_name", "*")
        for name, foreign_key in foreign_keys.items()
    )
