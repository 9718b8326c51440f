"""Tests for the output and idempotency of staging and maintenance jobs."""

from datetime import datetime

import pytest

from ratebook import Status
from ratebook.operators.batches import pending_batches
from ratebook.plans import archive, ingest, latest_prices, migrate, staging
from ratebook.schemas import CARD_TABLES, SCHEMAS, STAGING_TABLES
from tests.support.compare import assert_same_rows, to_multiset


def total(rows, column):
    return sum(row[column] for row in rows)


def test_install_staging_is_idempotent(empty_store, store):
    mapping_df = store.read("price_mapping")
    assert staging.ensure_tables(empty_store, ["price_lines"]) == ["price_lines"]
    staging.install_staging(empty_store, mapping_df)
    report = staging.install_staging(empty_store, mapping_df).collect()
    assert all(not row.created and row.rows_before == row.rows_after for row in report)
    assert all(
        empty_store.read(name).schema == SCHEMAS[name] for name in STAGING_TABLES
    )
    assert_same_rows(empty_store.read("price_mapping"), mapping_df.distinct())


def test_files_and_their_lines_are_ingested_once(store):
    before = store.tables()
    files = ingest.ingest_inbox(store).collect()
    assert ingest.ingest_inbox(store).isEmpty()
    after = store.tables()
    assert after.price_batches.count() - before.price_batches.count() == len(files)
    assert after.price_lines.count() - before.price_lines.count() == total(
        files, "n_staged"
    )
    assert after.price_quarantine.count() == total(files, "n_rejected") > 0


def test_invalid_lines_are_quarantined_once(store):
    ingest.parse_inbox(store)
    invalid_df = ingest.parse_inbox(store).where("reason IS NOT NULL")
    quarantine_df = store.read("price_quarantine")
    assert_same_rows(quarantine_df, invalid_df.select(quarantine_df.columns))


def test_reconcile_draft_flags_only_lines_with_null_status(store):
    before = to_multiset(store.read("price_lines"))
    n_flagged = total(staging.reconcile_draft(store).collect(), "n_flagged")
    after = to_multiset(store.read("price_lines"))
    assert (after - before).total() == (before - after).total() == n_flagged > 0
    assert {line[-1] for line in before - after} == {None}
    assert {line[-1] for line in after - before} == {Status.DRAFT_DIFFERS}


def test_schema_enforcement_preserves_total_row_count(store):
    n_lines = store.read("price_lines").count()
    staging.enforce_staging_schema(store)
    assert staging.enforce_staging_schema(store).isEmpty()
    quarantined_rows = store.read("price_lines_set_aside").collect()
    assert quarantined_rows and all(row.problems for row in quarantined_rows)
    assert store.read("price_lines").count() + len(quarantined_rows) == n_lines


def test_archive_finished_lines_is_idempotent(store):
    archive.archive_finished_lines(store)
    after_first_run = store.tables()
    assert archive.archive_finished_lines(store).isEmpty()
    for name in ("price_lines", "price_history"):
        assert_same_rows(store.read(name), after_first_run[name])


def test_purge_preserves_all_rows_across_catalog_and_archive(store):
    before = store.tables()
    cutoff = datetime(2025, 1, 1)
    assert not archive.purge_old_versions(store, cutoff).card_params.isEmpty()
    assert archive.purge_old_versions(store, cutoff).card_versions.isEmpty()
    for name in CARD_TABLES:
        assert_same_rows(
            store.read(name).unionByName(store.read(f"{name}_archive")), before[name]
        )


def test_upsert_latest_prices_is_idempotent(store):
    pending_df = pending_batches(store.read("price_batches"))
    first_run_rows = latest_prices.upsert_latest_prices(store, pending_df).collect()
    second_run_df = latest_prices.upsert_latest_prices(store, pending_df)
    assert {row.outcome for row in first_run_rows} == {"inserted"}
    assert_same_rows(second_run_df, [(*row[:-1], "kept") for row in first_run_rows])


def test_migration_repoints_alias_and_preserves_source_table(store):
    migrate.point_alias(store, "params", "card_params")
    migrate.migrate_table(
        store, "params", "amounts", migrate.build_decimal_param_columns(), ["card_id"]
    )
    assert store.read("params").columns[-3:] == ["amount", "is_lossy", "card_id"]
    assert store.read("card_params").schema == SCHEMAS["card_params"]
    with pytest.raises(ValueError):
        migrate.migrate_table(
            store, "params", "card_params", migrate.build_decimal_param_columns()
        )
