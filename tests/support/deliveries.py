"""Helpers to write streaming input files and simulate stream failures."""

from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ratebook import Store
from ratebook.schemas import SCHEMAS


def write_stream_file(source_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Write a new Parquet file to a stream's source directory."""
    source_dir.mkdir(exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(arrow_table, source_dir / f"{uuid4().hex}.parquet")


def drop_last_checkpoint_commit(store: Store, stream_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the store commit."""
    commits_dir = Path(urlparse(store.root).path) / "_streams" / stream_name / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
