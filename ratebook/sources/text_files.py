"""Read every text file under a directory verbatim, with line numbers.

Spark's built-in readers skip file names starting with `_` or `.` and strip byte order marks. Here
Spark only distributes byte ranges (splits), and each task reads its splits through PyArrow.
"""

from collections.abc import Iterator
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.toolkit import files
from ratebook.toolkit.scratch import materialize

SPLIT_BYTES = 16 * 2**20

# Magic bytes of the `.<name>.crc` checksum files that Hadoop writes next to local files.
_CHECKSUM_MAGIC = b"crc\0"

_SPLIT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "start": pa.int64(),
        "arrived_at": pa.timestamp("us"),
        "may_be_checksum": pa.bool_(),
    }
)


def resolve_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style directory path to a PyArrow filesystem and path."""
    scheme, _, path = files.qualify_path(spark, folder).partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(path, safe='/:@')}"
    )


def _plan_splits(
    filesystem: fs.FileSystem, root: str, split_bytes: int
) -> tuple[pa.Table, int]:
    """Return a table with one row per file split, and the total size of all files in bytes."""
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    file_infos = [entry for entry in entries if entry.is_file]
    checksum_paths = {
        f"{file.path.removesuffix(file.base_name)}.{file.base_name}.crc"
        for file in file_infos
    }
    splits = [
        (
            file.path.removeprefix(f"{root}/"),
            start,
            file.mtime_ns // 1000,
            file.path in checksum_paths,
        )
        for file in file_infos
        for start in range(0, file.size, split_bytes)
    ]
    return pa.Table.from_struct_array(pa.array(splits, pa.struct(_SPLIT_SCHEMA))), sum(
        f.size for f in file_infos
    )


def read_lines(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Recursively read every line under `folder` into the columns of `price_inbox`.

    `file_name` is the path relative to `folder`, and `arrived_at` is the file's modification time
    in UTC. LF is the only line terminator; a non-empty unterminated last line is included. Invalid
    UTF-8 bytes are replaced with U+FFFD. A line belongs to the split in which it starts.
    """
    filesystem, root = resolve_filesystem(spark, folder)

    def read_split(split: dict) -> list[str]:
        with BufferedReader(
            filesystem.open_input_file(f"{root}/{split['file_name']}")
        ) as file:
            if (
                split["may_be_checksum"]
                and file.read(len(_CHECKSUM_MAGIC)) == _CHECKSUM_MAGIC
            ):
                return []
            file.seek(max(split["start"] - 1, 0))
            chunk = (
                file.read(split_bytes)
                if split["start"]
                else b"\n" + file.read(split_bytes - 1)
            )
            if b"\n" not in chunk:
                return []
            lines = (chunk + file.readline()).decode(errors="replace").split("\n")[1:]
        return lines if lines[-1] else lines[:-1]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, split in enumerate(batch.to_pylist()):
                lines = pa.array([read_split(split)], pa.list_(pa.string()))
                yield batch.slice(index, 1).append_column("lines", lines)

    splits, total_bytes = _plan_splits(filesystem, root, split_bytes)
    schema_ddl = "file_name string, start long, arrived_at timestamp_ntz, may_be_checksum boolean"
    n_partitions = (
        min(
            len(splits),
            total_bytes // split_bytes + spark.sparkContext.defaultParallelism,
        )
        or 1
    )
    splits = spark.createDataFrame(splits, schema_ddl).repartition(n_partitions)
    splits = splits.mapInArrow(read_partition, f"{schema_ddl}, lines array<string>")
    splits = materialize(splits.withColumn("n_lines", F.size("lines")), "text")
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("start")
    )
    offsets_df = splits.select(
        "file_name", "start", (cumulative_lines - F.col("n_lines")).alias("n_earlier")
    )
    lines_df = splits.join(offsets_df, ["file_name", "start"]).selectExpr(
        "*", "posexplode(lines)"
    )
    return lines_df.selectExpr(
        "file_name", "n_earlier + pos + 1 AS line_no", "arrived_at", "col AS raw_line"
    )
