"""Parquet table store with atomic multi-table commits.

Publishing a card modifies five tables, and plain Parquet has no transactions. Spark therefore
writes to new directories, and a single manifest, written last, lists the directories of every
table. Reads are plain scans of those directories. Updates rewrite the affected buckets; see
`layout`.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial, wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook.schemas import CARD_TABLES, INPUT_SCHEMAS, SCHEMAS
from ratebook.sources.changes import Changes, Upsert
from ratebook.sources.claims import claim
from ratebook.sources.journal import Journal
from ratebook.sources.layout import (
    ANCESTOR_TABLES,
    OWNER_EXPRS,
    SETTLED_BUCKET,
    split_by_ownership,
    with_bucket,
)
from ratebook.tables import Tables, empty_table, scan_table
from ratebook.toolkit import files
from ratebook.toolkit.combine import estimate_size_bytes, union_all
from ratebook.toolkit.scratch import (
    COMPACT_PARQUET_OPTIONS,
    NO_SUCCESS_MARKER_OPTIONS,
    materialize_with_metrics,
    run_concurrently,
)
from ratebook.toolkit.sieves import is_cheap_to_shuffle, sieve, prefiltered_anti_join

_log = logging.getLogger(__name__)

DEFAULT_BUCKETS = 8


@dataclass(frozen=True)
class _Table:
    """A table's entry in the manifest.

    folders: maps each directory to its bucket, or to None if its rows are not yet bucketed.
    key: the upsert key columns.
    highest: upper bounds (high-water marks) for the tracked ID columns.
    """

    schema: dict
    folders: dict[str, int | None] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    highest: dict[str, int] = field(default_factory=dict)

    @classmethod
    def empty(cls, schema: StructType) -> "_Table":
        return cls(schema.toNullable().jsonValue())

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def folders_of(self, buckets: Iterable[int | None]) -> list[str]:
        selected_buckets = set(buckets)
        return [
            folder
            for folder, bucket in self.folders.items()
            if bucket in selected_buckets
        ]

    def after(self, result: "_Write") -> "_Table":
        retained = {
            folder: bucket
            for folder, bucket in self.folders.items()
            if folder not in result.superseded
        }
        max_ids = {
            column: max(old_max, result.highest.get(column) or 0)
            for column, old_max in self.highest.items()
        }
        return replace(self, folders=retained | result.folders, highest=max_ids)


class _Write(NamedTuple):
    """Result of a write: the new directories, their maximum IDs and the directories they replace."""

    folders: dict[str, int | None]
    highest: dict[str, int | None]
    superseded: frozenset[str] = frozenset()


class Store:
    """The tables under `root`, as of the latest commit this instance has read or written.

    `n_buckets` only applies to a new store. Choose it so that a single bucket of drafts is cheap to
    rewrite. Each job needs its own instance.
    """

    def __init__(
        self, spark: SparkSession, root: str, n_buckets: int = DEFAULT_BUCKETS
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.n_buckets = n_buckets
        self._is_writer = False
        self.refresh()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def commit_no(self) -> int:
        """The number of commits so far."""
        return self._journal.number

    @property
    def table_names(self) -> list[str]:
        return list(self._tables)

    def refresh(self) -> None:
        """Reload the manifest to pick up commits from other jobs."""
        self._journal = Journal(self.spark, self.root)
        self.n_buckets = self._journal.state.get("n_buckets", self.n_buckets)
        self._tables = {
            name: _Table(**table) for name, table in self._section("tables").items()
        }

    @contextmanager
    def writing(self, wait: bool = False) -> Iterator[None]:
        """Hold the exclusive write lock, refreshing to the latest commit. See `claims.claim`."""
        if self._is_writer:
            yield
            return
        with claim(self.spark, self.root, wait):
            self.refresh()
            self._is_writer = True
            try:
                yield
            finally:
                self._is_writer = False

    def attach(self, source_path: str, names: list[str] | None = None) -> "Store":
        """Register tables from a directory or another store. Source files are never modified."""
        source_tables = Store(self.spark, source_path)._as_unsorted_files()
        names = names or list(source_tables)
        if not names or not source_tables.keys() >= set(names):
            raise FileNotFoundError(f"{source_path} lacks the tables to attach.")
        if conflicts := [name for name in names if name in self]:
            raise ValueError(f"The store already holds {', '.join(conflicts)}.")
        self._switch_to(self._tables | {name: source_tables[name] for name in names})
        return self

    def tables(self) -> Tables:
        """Return a snapshot of the tables that is unaffected by later commits."""
        max_ids = {name: table.highest for name, table in self._tables.items()}
        return Tables(partial(self._read, self._tables), max_ids)

    def read(self, name: str) -> DataFrame:
        """Read a table by name or alias."""
        return self._read(self._tables, self._section("aliases").get(name, name))

    def read_near(self, name: str, df: DataFrame) -> DataFrame:
        """Read only the buckets that `df` maps to, plus any unbucketed data. Scans `df` once."""
        table = self._tables.get(name) or _Table.empty(SCHEMAS[name])
        buckets = (
            self._with_bucket(name, table, df).agg(F.collect_set("bucket")).first()[0]
        )
        return self._scan(table.columns, table.folders_of([None, *buckets]))

    def last_epoch(self, stream_name: str) -> int:
        """Return the epoch ID of the stream's last committed micro-batch, or -1 if there is none."""
        return self._section("epochs").get(stream_name, -1)

    def commit(
        self,
        changes: Changes,
        *,
        epochs: dict[str, int] | None = None,
        aliases: dict[str, str] | None = None,
    ) -> Changes:
        """Atomically commit changes, stream progress and aliases. Return the changes as stored."""
        tables, stored_changes = self.write_files(changes)
        self._switch_to(tables, epochs, aliases)
        _log.info("Made commit %d of %s", self.commit_no, self.root)
        return stored_changes

    def write_files(self, changes: Changes) -> tuple[dict[str, _Table], Changes]:
        """Run the first phase of a commit: write data files that readers cannot see yet.

        Return the table entries for the next manifest and the changes read back from storage.
        """
        tables = self._ready_for(changes)
        operations = [
            *((name, self._write_plainly, df) for name, df in changes.replace.items()),
            *((name, self._upsert, upsert) for name, upsert in changes.upsert.items()),
            *(
                (name, self._settle if name in changes.final else self._append, df)
                for name, df in changes.append.items()
            ),
        ]
        write_tasks = [
            partial(write_fn, name, tables[name], data)
            for name, write_fn, data in operations
        ]
        results = run_concurrently(self.spark, *write_tasks)
        for (name, _, _), (result, _) in zip(operations, results):
            tables[name] = tables[name].after(result)
        stored_data = (data for _, data in results)
        change_groups = changes.replace, changes.upsert, changes.append
        return tables, Changes(
            *(dict(zip(names, stored_data)) for names in change_groups), changes.final
        )

    def _section(self, name: str) -> dict:
        return self._journal.state.get(name, {})

    def _switch_to(
        self,
        tables: dict[str, _Table],
        epochs: dict | None = None,
        aliases: dict | None = None,
    ) -> None:
        manifest = {
            "n_buckets": self.n_buckets,
            "tables": {name: asdict(table) for name, table in tables.items()},
            "epochs": self._section("epochs") | (epochs or {}),
            "aliases": self._section("aliases") | (aliases or {}),
        }
        self._journal.commit(manifest)
        self._tables = tables

    def _as_unsorted_files(self) -> dict[str, _Table]:
        if self.commit_no:
            return {
                name: _Table(
                    table.schema, dict.fromkeys(map(self._journal.path, table.folders))
                )
                for name, table in self._tables.items()
            }
        file_names = files.list_names(self.spark, self.root)
        return {
            name: _Table(schema.jsonValue(), {f"{self.root}/{name}.parquet": None})
            for name, schema in INPUT_SCHEMAS.items()
            if f"{name}.parquet" in file_names
        }

    def _ready_for(self, changes: Changes) -> dict[str, _Table]:
        """Prepare manifest entries: start new and replaced tables empty, and set upsert keys."""
        tables = {
            name: table
            for name, table in self._tables.items()
            if name not in changes.replace
        }
        upsert_dfs = {name: upsert.rows for name, upsert in changes.upsert.items()}
        for name, df in (changes.append | upsert_dfs | changes.replace).items():
            if name not in tables:
                tables[name] = _Table.empty(SCHEMAS.get(name) or df.schema)
        for name, (_, key, _) in changes.upsert.items():
            if tables[name].key not in ([], key):
                raise ValueError(
                    f"{name} is upserted by {tables[name].key}, not by {key}."
                )
            tables[name] = replace(tables[name], key=key)
        # New parent rows can change the owner of existing rows, which must then be rebucketed.
        changed_tables = changes.replace.keys() | changes.append.keys() - changes.final
        for name in (
            name for name in tables if changed_tables & ANCESTOR_TABLES.get(name, set())
        ):
            tables[name] = replace(
                tables[name], folders=dict.fromkeys(tables[name].folders)
            )
        return tables

    def _read(self, tables: dict[str, _Table], name: str) -> DataFrame:
        if name not in tables and name not in SCHEMAS:
            raise KeyError(f"No table {name} in {self.root}")
        table = tables.get(name) or _Table.empty(SCHEMAS[name])
        return self._scan(table.columns, table.folders)

    def _scan(
        self, schema: StructType, folders: Iterable[str], **options: str
    ) -> DataFrame:
        if paths := [self._journal.path(folder) for folder in folders]:
            return self.spark.read.schema(schema).options(**options).parquet(*paths)
        return empty_table(self.spark, schema)

    def _with_bucket(self, name: str, table: _Table, df: DataFrame) -> DataFrame:
        return with_bucket(name, df, table.key, self.tables(), self.n_buckets)

    def _write(
        self,
        name: str,
        table: _Table,
        df: DataFrame,
        *partition_cols: str,
        below: str = "",
    ) -> tuple[str, dict]:
        """Write to a new directory, or its subpath `below`. Return it and the maximum IDs written."""
        folder = self._journal.new_folder(name) + below
        observation = Observation()
        schema = (
            table.columns.add(*partition_cols, "integer")
            if partition_cols
            else table.columns
        )
        df = df.select(schema.names).to(schema)
        if table.highest:
            df = df.observe(
                observation, *(F.max(column).alias(column) for column in table.highest)
            )
        writer = df.write.options(
            **NO_SUCCESS_MARKER_OPTIONS, **COMPACT_PARQUET_OPTIONS
        ).partitionBy(*partition_cols)
        writer.parquet(self._journal.path(folder))
        return folder, observation.get if table.highest else {}

    def _write_plainly(
        self, name: str, table: _Table, df: DataFrame, bucket: int | None = None
    ) -> tuple[_Write, DataFrame]:
        folder, max_ids = self._write(name, table, df)
        return _Write({folder: bucket}, max_ids), self._scan(table.columns, [folder])

    def _write_settled_bucket(self, name: str, table: _Table, df: DataFrame) -> _Write:
        """Write directly to the settled bucket. A partitioned write would sort all rows and spill."""
        folder, max_ids = self._write(
            name, table, df, below=f"/bucket={SETTLED_BUCKET}"
        )
        return _Write({folder: SETTLED_BUCKET}, max_ids)

    def _write_buckets(
        self, name: str, table: _Table, df: DataFrame, *settled_dfs: DataFrame
    ) -> _Write:
        """Write `df` rebalanced by bucket. `settled_dfs` share one bucket and skip the shuffle."""
        output_df = union_all([df.hint("rebalance", "bucket"), *settled_dfs])
        folder, max_ids = self._write(name, table, output_df, "bucket")
        entries = files.list_names(self.spark, self._journal.path(folder))
        buckets = [
            entry.removeprefix("bucket=")
            for entry in entries
            if entry.startswith("bucket=")
        ]
        return _Write(
            {f"{folder}/bucket={bucket}": int(bucket) for bucket in buckets}, max_ids
        )

    def _settle(
        self, name: str, table: _Table, df: DataFrame
    ) -> tuple[_Write, DataFrame]:
        return self._write_plainly(name, table, df, SETTLED_BUCKET)

    def _append(
        self, name: str, table: _Table, df: DataFrame
    ) -> tuple[_Write, DataFrame]:
        """Append rows, bucketing them on write only if the rest of the table is already bucketed."""
        if (
            name in ANCESTOR_TABLES
            or not (name in OWNER_EXPRS or table.key)
            or table.folders_of([None])
        ):
            return self._write_plainly(name, table, df)
        result = self._write_buckets(name, table, self._with_bucket(name, table, df))
        return result, self._scan(table.columns, result.folders)

    def _upsert(
        self, name: str, table: _Table, upsert: Upsert
    ) -> tuple[_Write, Upsert]:
        """Rewrite the affected buckets. The first upsert also buckets the rest of the table.

        An upsert that affects every bucket gains nothing from pruning, so it leaves a large
        unbucketed table unbucketed.
        """
        changes_df = [upsert.rows.withColumn("is_new", F.lit(True)), upsert.removed]
        changes_df = self._with_bucket(
            name, table, union_all(df for df in changes_df if df is not None)
        )
        changes_df, affected_buckets = materialize_with_metrics(
            changes_df, "upsert", "collect_set(bucket)"
        )
        new_df = changes_df.where("is_new")
        stored_upsert = upsert._replace(rows=new_df.select(upsert.rows.columns))
        if not affected_buckets:
            return _Write({}, {}), stored_upsert
        unbucketed_folders = table.folders_of([None])
        affected_folders = table.folders_of(affected_buckets)
        superseded = frozenset(unbucketed_folders + affected_folders)
        affects_all_buckets = (
            len(set(affected_buckets) - {SETTLED_BUCKET}) == self.n_buckets
        )
        if affects_all_buckets and not is_cheap_to_shuffle(
            self._scan(table.columns, unbucketed_folders)
        ):
            retained_df = prefiltered_anti_join(
                self._scan(table.columns, unbucketed_folders + affected_folders),
                changes_df,
                table.key,
            )
            result, _ = self._write_plainly(
                name, table, union_all([retained_df, new_df])
            )
            return result._replace(superseded=superseded), stored_upsert
        partitioned_schema = table.columns.add("write_id", "string").add(
            "bucket", "integer"
        )
        existing_df = self._scan(
            partitioned_schema, affected_folders, basePath=self._journal.path(name)
        )
        size_bytes = estimate_size_bytes(existing_df)
        settled_dfs = []
        settled_folders = {}
        if unbucketed_folders:
            unbucketed_df = self._scan(table.columns, unbucketed_folders)
            owned_df, unowned_df = split_by_ownership(
                name, unbucketed_df, table.key, self.tables(), self.n_buckets
            )
            existing_df = union_all([existing_df, owned_df])
            size_bytes = size_bytes + estimate_size_bytes(unbucketed_df)
            if SETTLED_BUCKET in affected_buckets:
                unowned_df = sieve(unowned_df, changes_df, table.key).unmatched
            # Only card tables consist mostly of settled rows, which justifies a separate write.
            if name in CARD_TABLES:
                settled_folders = self._write_settled_bucket(
                    name, table, unowned_df
                ).folders
            else:
                settled_dfs.append(unowned_df)
        retained_df = sieve(existing_df, changes_df, table.key, size_bytes).unmatched
        result = self._write_buckets(
            name, table, union_all([retained_df, new_df]), *settled_dfs
        )
        result = result._replace(folders=result.folders | settled_folders)
        return result._replace(superseded=superseded), stored_upsert


def sole_writer(job: Callable) -> Callable:
    """Decorate a job to hold the write lock on its store (the first argument) for its entire run."""

    @wraps(job)
    def wrapper(store: Store, *args, **kwargs):
        with store.writing():
            return job(store, *args, **kwargs)

    return wrapper


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables of a store, or of a plain directory with one `<name>.parquet` per table."""
    store = Store(spark, folder)
    return (
        store.tables()
        if store.commit_no
        else Tables(partial(scan_table, spark, folder))
    )
