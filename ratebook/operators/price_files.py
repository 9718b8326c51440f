"""Parse raw price file lines into typed rows and register new files as batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.text import parse_file_date, is_number, clean_line, split_fields
from ratebook.operators.constraints import MAX_NAME_LENGTH
from ratebook.schemas import FILE_LINE_COLUMNS, PRICE, SCHEMAS
from ratebook.status import Status
from ratebook.toolkit.combine import highest, anti_join
from ratebook.toolkit.ordering import NumberedRows, number_rows

FIELDS = ["service", "destination", "price"]


def extract_file_lines(inbox: DataFrame, *file_cols: str) -> DataFrame:
    """Return the inbox's deduplicated data lines, with any requested file-level columns."""
    return inbox.where("line_no > 1").select(*FILE_LINE_COLUMNS, *file_cols).distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `raw_line` into `service`, `destination` and `price`, or a rejection `reason`.

    Empty lines are skipped and malformed lines never fail the job. Supports streaming DataFrames.
    """
    parsed = lines.withColumn("text", clean_line()).where("text IS NOT NULL")
    parsed = parsed.withColumn("fields", split_fields(F.col("text")))
    service = F.col("fields")[0]
    destination = F.col("fields")[1]
    price_text = F.trim(F.col("fields")[2])
    price = price_text.try_cast(PRICE)
    reason = (
        F.when(F.isnull("fields"), "malformed")
        .when((service == "") | (destination == ""), "missing_key")
        .when(
            F.greatest(F.length(service), F.length(destination)) > MAX_NAME_LENGTH,
            "too_long",
        )
        .when(price_text == "", None)
        .when(~is_number(price_text), "bad_price")
        .when(price.isNull(), "overflow")
    )
    field_cols = [
        F.when(F.isnull("reason"), value).alias(name)
        for name, value in zip(FIELDS, (service, destination, price))
    ]
    return parsed.withColumn("reason", reason).select(
        *lines.columns, *field_cols, "reason"
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NULL").drop("raw_line", "reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and rejection reason."""
    return parsed.where("reason IS NOT NULL").drop(*FIELDS)


def register_batches(
    inbox: DataFrame, batches: DataFrame, lines: DataFrame
) -> NumberedRows:
    """Create a pending batch for each unregistered file, assigning ids in arrival order."""
    files = inbox.groupBy("file_name").agg(F.min("arrived_at").alias("loaded_at"))
    new_batches, n_new_batches = number_rows(
        anti_join(files, batches, ["file_name"]),
        ["loaded_at", "file_name"],
        "batch_id",
        after=highest("batch_id", batches, lines),
    )
    pending = new_batches.withColumns(
        {
            "effective_at": parse_file_date(),
            "status": F.lit(Status.PENDING),
            "error_text": F.expr("string(NULL)"),
        }
    )
    return NumberedRows(pending.select(SCHEMAS["price_batches"].names), n_new_batches)
