"""Helpers for null handling, code mapping and batch status codes."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.status import STATUS_PRECEDENCE, REJECTION_REASONS, Status


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all of `columns` are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls using per-column defaults, each either a literal or a Column."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()}
    )


def translate_codes(code: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up `code` in `mapping`, falling back to `default`. A None key matches null."""
    translated = F.lit(default)
    for key, value in mapping.items():
        translated = F.when(code.eqNullSafe(key), value).otherwise(translated)
    return translated


def status_label(status: Column) -> Column:
    """Return the label for a batch status. Older batches that matched no card have null status."""
    labels = {code: code.name.lower() for code in Status}
    return translate_codes(status, labels | {None: labels[Status.NO_CARD]}, "other")


def rejection_reason(status: Column) -> Column:
    """Return the rejection message for the sender, or null if the status is not a rejection."""
    return translate_codes(status, REJECTION_REASONS)


def most_severe_status(status_col: str = "status") -> Column:
    """Aggregate a batch's statuses to the one with the highest precedence."""
    precedence = ", ".join(str(code.value) for code in STATUS_PRECEDENCE)
    return F.expr(
        f"min_by({status_col}, array_position(array({precedence}), {status_col}))"
    )
