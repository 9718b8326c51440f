"""Tests for the store and its atomic multi-table commits."""

import os
import time
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from ratebook import Store, open_tables
from ratebook.plans.archive import compact
from ratebook.sources import claims
from ratebook.sources.changes import Changes, Upsert
from ratebook.sources.journal import ConcurrentCommitError
from ratebook.toolkit.scratch import materialize, short_lived_scratch, run_concurrently
from tests.support.compare import assert_same_rows, frame


@pytest.fixture
def rows(spark):
    return lambda *records: frame(spark, "id long, note string", records)


@pytest.fixture
def store(empty_store, rows):
    empty_store.commit(
        Changes(append={"notes": rows((1, "a"), (1, "a"), (2, "b"), (None, "c"))})
    )
    return empty_store


def upsert(updates_df):
    return Changes(upsert={"notes": Upsert(updates_df, ["id"])})


def test_upsert_replaces_existing_rows_but_not_later_appends(spark, store, rows):
    store.commit(upsert(rows((1, "new"), (3, "added"))))
    store.commit(Changes(append={"notes": rows((1, "later"))}))
    expected = [(1, "new"), (1, "later"), (2, "b"), (3, "added"), (None, "c")]
    assert_same_rows(Store(spark, store.root).read("notes"), expected)


def test_chained_changes_equal_separate_commits(store, rows):
    first = upsert(rows((2, "first"))).then(
        Changes(append={"notes": rows((4, "d"), (5, "e"))})
    )
    second = upsert(rows((2, "second"), (4, "second"), (6, "f")))
    chained_df = first.then(second).applied_to(store.tables())["notes"]
    store.commit(first)
    store.commit(second)
    assert_same_rows(chained_df, store.read("notes"))


def test_failed_commit_leaves_all_tables_unchanged(spark, store, rows):
    failing_df = spark.range(1).where(
        F.assert_true(F.col("id") > 0, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        store.commit(Changes(replace={"notes": rows((9, "z")), "other": failing_df}))
    reopened = Store(spark, store.root)
    assert reopened.table_names == ["notes"]
    assert reopened.read("notes").count() == 4


def test_readers_have_snapshot_isolation(spark, store, rows):
    snapshot = store.tables()
    store.commit(Changes(replace={"notes": rows((9, "z"))}))
    assert snapshot["notes"].count() == 4
    assert Store(spark, store.root).read("notes").count() == 1


def test_upsert_can_delete_keys(store, rows):
    store.commit(
        Changes(upsert={"notes": Upsert(rows((3, "c")), ["id"], rows((1, None)))})
    )
    assert_same_rows(store.read("notes"), [(2, "b"), (3, "c"), (None, "c")])


def test_commit_from_stale_snapshot_fails(spark, store, rows):
    stale_store = Store(spark, store.root)
    store.commit(upsert(rows((2, "faster"))))
    with pytest.raises(ConcurrentCommitError):
        stale_store.commit(upsert(rows((2, "slower"))))
    assert_same_rows(
        Store(spark, store.root).read("notes").where("id = 2"), [(2, "faster")]
    )


def test_writer_lease_is_held_only_while_job_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(claims, "RENEW_SECONDS", 0.05)
    (tmp_path / "_writers").mkdir()
    expired_lease = tmp_path / "_writers" / "killed"
    expired_lease.touch()
    os.utime(expired_lease, (0, 0))
    with claims.claim(spark, str(tmp_path)):
        (active_lease,) = set(expired_lease.parent.glob("[!.]*")) - {expired_lease}
        os.utime(active_lease, (0, 0))
        time.sleep(1)
        with pytest.raises(claims.StoreBusyError), claims.claim(spark, str(tmp_path)):
            pass
    assert list(expired_lease.parent.iterdir()) == [expired_lease]


def test_compaction_rewrites_table_into_one_directory(store, rows):
    for note in ("x", "y"):
        store.commit(upsert(rows((1, note))))
    compact(store, ["notes"])
    assert_same_rows(store.read("notes"), [(1, "y"), (2, "b"), (None, "c")])
    assert len({Path(file).parent for file in store.read("notes").inputFiles()}) == 1


def test_max_id_is_cached_in_manifest_and_updated_on_commit(spark, store, rows):
    assert store.tables().highest("id", "notes") == 2
    store.commit(upsert(rows((8, "h"))))
    store.commit(Changes(append={"notes": rows((5, "e"))}))
    # Corrupt the data files so the maximum can only come from the manifest.
    for file in store.read("notes").inputFiles():
        Path(unquote(urlparse(file).path)).write_bytes(b"not parquet")
    assert Store(spark, store.root).tables().highest("id", "notes") == 8


def test_branched_store_is_isolated_from_source(spark, store, rows, tmp_path):
    branch = Store(spark, str(tmp_path / "branch")).attach(store.root)
    branch.commit(upsert(rows((1, "branch"))))
    store.commit(upsert(rows((2, "trunk"))))
    assert_same_rows(branch.read("notes"), [(1, "branch"), (2, "b"), (None, "c")])
    expected_source_rows = [(1, "a"), (1, "a"), (2, "trunk"), (None, "c")]
    assert_same_rows(open_tables(spark, store.root)["notes"], expected_source_rows)


def test_invalid_operations_raise(store, rows, tmp_path):
    with pytest.raises(KeyError):
        store.read("unknown")
    with pytest.raises(FileNotFoundError):
        store.attach(str(tmp_path / "nowhere"))
    store.commit(upsert(rows((1, "x"))))
    with pytest.raises(ValueError, match="upserted by"):
        store.commit(Changes(upsert={"notes": Upsert(rows((1, "x")), ["note"])}))


def test_scratch_uses_checkpoint_dir_and_cleanup_is_scoped(spark):
    def write_scratch_file():
        return Path(
            urlparse(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )

    outer_file = write_scratch_file()
    with short_lived_scratch(spark):
        (scoped_file,) = run_concurrently(spark, write_scratch_file)
        assert scoped_file.exists()
    assert outer_file.exists() and not scoped_file.exists()
    assert outer_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
