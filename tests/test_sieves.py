"""Tests that `sieve` matches semi and anti joins and avoids shuffling unmatched rows."""

from datetime import datetime

import pytest
from ratebook.plans import archive, restore
from ratebook.queries import pending
from ratebook.toolkit import sieves
from ratebook.toolkit.sieves import sieve
from tests.support.cases import ScenarioBuilder
from tests.support.compare import assert_same_rows, frame, write_folder
from tests.support.settings import NO_BROADCAST, settings
from tests.support.shuffles import count_shuffled_rows

N_UNMATCHED_ROWS = 5_000


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(sieves, "CHEAP_TO_JOIN_BYTES", 0)
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def crowded():
    """Build a card with a batch, a card with two versions, and many unrelated synthetic params."""
    scenario = ScenarioBuilder()
    scenario.card(1)
    scenario.map("calls", "north", 1)
    scenario.batch(1, ("calls", "north", "0.5"))
    versions = [
        {"card_id": 2, "card_version": n, "valid_from": datetime(2020 + n, 1, 1)}
        for n in (1, 2)
    ]
    unrelated_params = [
        {"element_id": 10**6 + n, "slot": 1, "tier": 1} for n in range(N_UNMATCHED_ROWS)
    ]
    scenario.tables["card_versions"] += versions
    scenario.tables["card_params"] += unrelated_params
    return scenario.tables


@pytest.mark.parametrize("most_bytes", [0, 2**20])
def test_sieve_on_ids_matches_semi_and_anti_joins(spark, monkeypatch, most_bytes):
    monkeypatch.setattr(sieves, "ID_BITMAP_BYTES", most_bytes)
    ids = [None, -(2**63), -4097, -64, -1, 0, 0, 31, 32, 63, 64, 4095, 4096, 2**63 - 1]
    df = frame(spark, "k bigint", [(k,) for k in [*ids, *range(-70, 70), 2**63 - 2]])
    keys_df = frame(spark, "k bigint", [(k,) for k in ids])
    result = sieve(df, keys_df, "k", size=2**20)
    assert result.is_exact == bool(most_bytes)
    assert_same_rows(result.matched, df.join(keys_df, "k", "semi"))
    assert_same_rows(result.unmatched, df.join(keys_df, "k", "anti"))


@pytest.mark.parametrize("n_keys", [0, 4])
def test_sieve_on_composite_keys_matches_joins_despite_hash_collisions(spark, n_keys):
    df = frame(
        spark, "a string, b int", [(a, b) for a in ("x", "y", None) for b in (1, 1, 2)]
    )
    keys_df = frame(
        spark, "a string, b bigint", [("x", 1), ("x", 1), (None, 2), ("y", 3)][:n_keys]
    )
    result = sieve(df, keys_df, ["a", "b"], size=3)
    assert_same_rows(result.matched, df.join(keys_df, ["a", "b"], "semi"))
    assert_same_rows(result.unmatched, df.join(keys_df, ["a", "b"], "anti"))


def test_restore_does_not_shuffle_unaffected_params(spark, store_of, crowded):
    store = store_of(crowded)
    timestamps = (datetime(2021, 6, 1), datetime(2023, 1, 1))
    assert (
        count_shuffled_rows(
            spark, lambda: restore.restore_card_versions(store, *timestamps)
        )
        < N_UNMATCHED_ROWS
    )
    assert (
        store.read("card_versions").where("card_id = 2 AND card_version = 3").count()
        == 1
    )


def test_purge_does_not_shuffle_retained_params(spark, store_of, crowded):
    store = store_of(crowded)
    cutoff = datetime(2022, 6, 1)
    assert (
        count_shuffled_rows(spark, lambda: archive.purge_old_versions(store, cutoff))
        < N_UNMATCHED_ROWS
    )
    assert store.read("card_versions_archive").count() == 1
    assert store.read("card_params").count() == len(crowded["card_params"])


@pytest.mark.parametrize(
    "query", [pending.update_draft_prices, pending.reconcile_draft]
)
def test_draft_reports_do_not_shuffle_unrelated_params(spark, tmp_path, crowded, query):
    folder, rows = write_folder(tmp_path, crowded), []
    assert (
        count_shuffled_rows(spark, lambda: rows.extend(query(spark, folder).collect()))
        < N_UNMATCHED_ROWS
    )
    assert rows
