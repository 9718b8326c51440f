"""Price files on disk: UTF-8, one header line, then `service;destination;price`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators.price_files import FIELDS, parse_lines
from ratebook.schemas import FILE_LINE_COLUMNS
from ratebook.sources.exports import export
from ratebook.sources.text_files import read_lines


def load_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the files under `folder`, always skipping each file's first line as its header.

    Files are read as text because Spark's CSV reader repairs or skips some malformed lines that
    must be rejected.
    """
    return parse_lines(
        read_lines(spark, folder).where("line_no > 1").select(FILE_LINE_COLUMNS)
    )


def export_price_files(prices: DataFrame, root: str) -> str:
    """Export prices as delimited files that round-trip unchanged, and return the output folder."""
    write_csv = partial(
        prices.select(FIELDS).write.csv,
        header=True,
        sep=";",
        escape='"',
        encoding="UTF-8",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return export(prices.sparkSession, root, {"prices": write_csv})["prices"]
