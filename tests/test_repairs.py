"""Tests for restoring previous card versions and quarantining orphaned rows."""

from ratebook.operators.cells import live_and_draft_cells, price_cells
from ratebook.plans.quarantine import quarantine_orphans
from ratebook.plans.restore import restore_card_versions
from tests.support.compare import assert_same_rows


def test_quarantine_is_lossless_and_idempotent(store):
    original_tables = store.tables()
    for name, moved_df in quarantine_orphans(store).items():
        assert not moved_df.isEmpty()
        quarantined_df = store.read(f"{name}_quarantine").drop("reason")
        assert_same_rows(
            store.read(name).unionByName(quarantined_df), original_tables[name]
        )
    assert_same_rows(
        live_and_draft_cells(store.tables()), live_and_draft_cells(original_tables)
    )
    commit_no = store.commit_no
    assert all(moved_df.isEmpty() for moved_df in quarantine_orphans(store).values())
    assert store.commit_no == commit_no
