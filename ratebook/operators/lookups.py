"""Resolve the mapping's codes and names to ids using the six lookup tables in catalog_codes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.schemas import CODE_COLUMNS
from ratebook.toolkit.combine import broadcast_if_small, hot_join

# Lookups that are usually small enough to broadcast, regardless of catalog size.
SHORT_KINDS = {"usage", "band", "rate_type"}


def get_code_lookup(codes: DataFrame, kind: str) -> DataFrame:
    """Return one lookup, with its code under the mapping's column name and id as `<kind>_id`."""
    lookup = codes.where(f"kind = '{kind}'")
    lookup = lookup.selectExpr(f"code AS {CODE_COLUMNS[kind]}", f"code_id AS {kind}_id")
    return broadcast_if_small(lookup) if kind in SHORT_KINDS else lookup


def resolve_codes(
    mapping: DataFrame,
    codes: DataFrame,
    kinds: Iterable[str] = CODE_COLUMNS,
    how: str = "inner",
) -> DataFrame:
    """Add `<kind>_id` for each kind. A code that matches several ids produces one row per id.

    A row with an unknown code is dropped, or kept with a null id if `how="left"`.
    """
    for kind in kinds:
        mapping = mapping.join(get_code_lookup(codes, kind), CODE_COLUMNS[kind], how)
    return mapping


def strict_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    value_col: str,
    strict: bool = True,
) -> DataFrame:
    """Add `value_col` from each row's unique match in `lookup`, along with `n_matches`.

    Unmatched keys yield null. Multiple matches fail the job with the key in the error message, or
    yield null if `strict` is False.
    """
    matches = lookup.groupBy(*key).agg(
        F.count("*").alias("n_matches"), F.min(value_col).alias(value_col)
    )
    joined = hot_join(df, matches, key, "left").fillna(0, ["n_matches"])
    if strict:
        message = F.concat(F.lit("Ambiguous lookup key: "), F.concat_ws(" ", *key))
        joined = joined.where(F.assert_true(F.col("n_matches") <= 1, message).isNull())
    return joined.withColumn(
        value_col, F.when(F.col("n_matches") == 1, F.col(value_col))
    )


def look_up_codes(
    mapping: DataFrame, codes: DataFrame, strict: bool = False
) -> DataFrame:
    """Return each code used in the mapping with its `outcome`: 'ok', 'unknown' or 'ambiguous'."""
    code_cols = [F.col(column).alias(kind) for kind, column in CODE_COLUMNS.items()]
    used_codes = mapping.select(code_cols).unpivot(
        [], list(CODE_COLUMNS), "kind", "code"
    )
    used_codes = used_codes.groupBy("kind", "code").agg(F.count("*").alias("n_uses"))
    outcome = (
        "CASE n_matches WHEN 0 THEN 'unknown' WHEN 1 THEN 'ok' ELSE 'ambiguous' END"
    )
    return strict_lookup(
        used_codes, codes, ["kind", "code"], "code_id", strict
    ).selectExpr(
        "kind", "code", "n_uses", "n_matches", f"{outcome} AS outcome", "code_id"
    )
