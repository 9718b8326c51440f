"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

# On a local file system, rename overwrites an existing file, so serialize renames across threads.
_rename_lock = Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_modification_times(spark: SparkSession, folder: str) -> list[float]:
    """Return the modification time of each file in a folder, in epoch seconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return [
        status.getModificationTime() / 1000 for status in fs.listStatus(hadoop_path)
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create or overwrite an empty file. Works even where modification times cannot be set."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by renaming a hidden temp file. Raise if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rsplit('/', 1)[0]}/.{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    with _rename_lock:
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)


def _create_unique_folder(spark: SparkSession, parent: str):
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent.rstrip('/')}/ratebook-{uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def application_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under `parent` that is deleted when the application exits."""
    fs, hadoop_path = _create_unique_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a folder under `parent` that is deleted when the context exits."""
    fs, hadoop_path = _create_unique_folder(spark, parent)
    try:
        yield hadoop_path.toString()
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_file(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create an empty file under `parent` that is deleted when the context exits."""
    path = f"{parent}/{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()
    try:
        yield path
    finally:
        fs.delete(hadoop_path, False)
