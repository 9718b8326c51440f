"""Column expressions for the catalog's timezone-naive timestamps."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.schemas import TIME


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the system and session time zones."""
    return F.lit(timestamp.isoformat()).cast(TIME)


def format_year_month(timestamp_col: str) -> Column:
    return F.date_format(timestamp_col, "yyyy-MM")
