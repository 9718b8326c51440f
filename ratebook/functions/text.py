"""The text of price files: `service;destination;price`, each field bare or in double quotes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD = r'([^";]*+|"[^"]*+(?:""[^"]*+)*+")'
_THREE_FIELDS = rf"\A{_FIELD};{_FIELD};{_FIELD}\z"
_NUMBER = r"\A-?[0-9]++(\.[0-9]++)?\z"
_DATED_FILE_NAME = r"_(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\.csv\z"


def empty_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def clean_line(line_col: str = "raw_line") -> Column:
    """Strip a single trailing carriage return, returning null if the result is empty."""
    return empty_as_null(F.regexp_replace(line_col, r"\r\z", ""))


def _unquote(field: Column) -> Column:
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))


def split_fields(text: Column) -> Column:
    """Split a line into an array of three unquoted fields, or return null if it is malformed."""
    fields = F.array(
        *(_unquote(F.regexp_extract(text, _THREE_FIELDS, n)) for n in (1, 2, 3))
    )
    return F.when(text.rlike(r'\A[^";]*+;[^";]*+;[^";]*+\z'), F.split(text, ";")).when(
        text.rlike(_THREE_FIELDS), fields
    )


def is_number(text: Column) -> Column:
    """Check that `text` consists of digits with an optional minus sign and fractional part."""
    return text.rlike(_NUMBER)


def parse_file_date(file_name_col: str = "file_name") -> Column:
    """Parse a `_yyyyMMdd.csv` suffix as a midnight timestamp; null if missing or invalid."""
    date_parts = [
        F.regexp_extract(file_name_col, _DATED_FILE_NAME, n).try_cast("int")
        for n in (1, 2, 3)
    ]
    return F.try_make_timestamp_ntz(*date_parts, F.lit(0), F.lit(0), F.lit(0))
