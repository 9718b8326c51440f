"""XML import and export: one `<row>` per row, with one child element per non-null column."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ratebook.functions.text import empty_as_null
from ratebook.schemas import SCHEMAS
from ratebook.sources.changes import Changes
from ratebook.sources.exports import export, exported_folders
from ratebook.sources.store import Store, sole_writer
from ratebook.tables import Tables

_XML_OPTIONS = {
    "rowTag": "row",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Each XML file is read by a single task, so keep files small.
ROWS_PER_FILE = 25_000

# XML 1.0 cannot represent most control characters. Strings that contain one, or that start with the
# marker itself, are written as the marker followed by their hex-encoded UTF-8 bytes.
_HEX_MARKER = "utf8-hex:"
_NEEDS_HEX_PATTERN = rf"\A{_HEX_MARKER}|[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def _encode(text: Column) -> Column:
    encoded = F.concat(F.lit(_HEX_MARKER), F.hex(text))
    return F.when(text.rlike(_NEEDS_HEX_PATTERN), encoded).otherwise(
        empty_as_null(text)
    )


def _decode(text: Column) -> Column:
    decoded = F.unhex(F.substr(text, F.lit(len(_HEX_MARKER) + 1))).cast("string")
    return F.when(text.startswith(_HEX_MARKER), decoded).otherwise(empty_as_null(text))


def _transform_string_columns(
    rows: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    return rows.withColumns({name: transform(F.col(name)) for name in string_cols})


def select_tables(include: Iterable[str], exclude: Iterable[str] = ()) -> list[str]:
    """Return the distinct included table names in order. `exclude` takes precedence."""
    excluded = set(exclude)
    return [name for name in dict.fromkeys(include) if name not in excluded]


def write_xml(rows: DataFrame, folder: str) -> None:
    writer = _transform_string_columns(rows, _encode).write.options(
        rootTag="rows", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.options(**_XML_OPTIONS).xml(folder)


def read_xml(
    spark: SparkSession, folder: str, schema: StructType, is_export: bool
) -> DataFrame:
    """Read a directory of XML files, failing on any value that does not match the schema.

    Hex-encoded strings are decoded only in files exported by this library (`is_export`).
    """
    reader = spark.read.schema(schema).options(
        ignoreSurroundingSpaces=False, mode="FAILFAST"
    )
    return _transform_string_columns(
        reader.options(**_XML_OPTIONS).xml(folder),
        _decode if is_export else empty_as_null,
    )


def export_xml(
    spark: SparkSession,
    tables: Tables,
    root: str,
    include: Iterable[str],
    exclude: Iterable[str] = (),
) -> dict[str, str]:
    """Replace the previous export under `root` with the selected tables. Return their directories."""
    writers = {
        name: partial(write_xml, tables[name])
        for name in select_tables(include, exclude)
    }
    return export(spark, root, writers)


@sole_writer
def import_xml(
    store: Store, root: str, include: Iterable[str], exclude: Iterable[str] = ()
) -> list[str]:
    """Atomically overwrite the selected tables in the store from XML. Return their names.

    `root` is an export, or any directory with one subdirectory of XML files per table.
    """
    export_paths = exported_folders(store.spark, root)
    imported_dfs = {}
    for name in select_tables(include, exclude):
        folder = export_paths[name] if export_paths else f"{root}/{name}"
        imported_dfs[name] = read_xml(
            store.spark, folder, SCHEMAS[name], is_export=bool(export_paths)
        )
    store.commit(Changes(replace=imported_dfs))
    return list(imported_dfs)
