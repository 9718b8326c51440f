"""Tests that a load shuffles each row only a few times and never shuffles unaffected rows."""

import pytest
from ratebook.operators import publishing, routing
from ratebook.plans.publish import join_elements_to_entries
from ratebook.schemas import LINE_KEY
from ratebook.sources.changes import Changes, Upsert
from ratebook.toolkit import sieves
from ratebook.toolkit.scratch import materialize
from tests.support.cases import ScenarioBuilder
from tests.support.compare import assert_same_rows
from tests.support.settings import NO_BROADCAST, settings
from tests.support.shuffles import count_shuffled_rows

N_ROWS = 5_000


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(sieves, "CHEAP_TO_JOIN_BYTES", 0)
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def cases():
    """Build a scenario with one card and one mapping row, which targets draft element 1."""
    scenario = ScenarioBuilder()
    scenario.card(1)
    scenario.map("calls", "north", 1)
    return scenario


def test_upsert_into_every_bucket_does_not_shuffle_table(spark, store_of, cases):
    for n in range(N_ROWS):
        cases.add("price_lines", batch_id=n % 100, service="calls", destination=str(n))
    store = store_of(cases.tables)

    def upsert_status(n_lines, status):
        updates_df = store.read("price_lines").where(f"int(destination) < {n_lines}")
        updates_df = updates_df.selectExpr("* EXCEPT (status)", f"{status} AS status")
        store.commit(Changes(upsert={"price_lines": Upsert(updates_df, LINE_KEY)}))

    assert count_shuffled_rows(spark, lambda: upsert_status(100, 10)) < N_ROWS / 2
    upsert_status(1, 20)
    lines_df = store.read("price_lines")
    assert_same_rows(
        lines_df.groupBy("status").count(), [(20, 1), (10, 99), (None, N_ROWS - 100)]
    )
    assert (
        store.read_near("price_lines", lines_df.where("status = 20")).count()
        < N_ROWS / 2
    )


def test_id_sequence_compresses_to_under_one_byte_per_row(spark, empty_store, tmp_path):
    ids_df = spark.range(N_ROWS, numPartitions=1).selectExpr("id * 3 AS element_id")
    empty_store.commit(Changes(replace={"ids": ids_df}))
    assert 0 < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < N_ROWS
    assert_same_rows(empty_store.read("ids"), ids_df)


def test_assigns_element_and_entry_ids_in_one_shuffle(spark, store_of, cases):
    for n in range(100, 100 + N_ROWS):
        zone_id = n % 1000 or None
        cases.add(
            "card_entries", entry_id=n, card_id=2, card_version=1, zone_id=zone_id
        )
        cases.add("card_elements", element_id=n, entry_id=n, quantity_id=zone_id)
    joined_df = join_elements_to_entries(store_of(cases.tables).tables()).where(
        "card_id = 2"
    )
    released_df = materialize(joined_df.selectExpr("*", "2 n_versions"), "released")
    elements, entries = [], []

    def publish():
        ids = publishing.reserve_ids(released_df, 10**6, 10**7)
        elements.extend(
            publishing.publish_elements(ids.elements, ids.entries, 2).collect()
        )
        entries.extend(publishing.publish_entries(ids.entries, 2).collect())

    assert count_shuffled_rows(spark, publish) == N_ROWS
    parents = {entry.entry_id: (entry.zone_id, entry.card_version) for entry in entries}
    element_ids = {element.element_id for element in elements}
    assert len(parents) == len(entries) == 2 * 1000 and min(parents) > 10**6
    assert len(element_ids) == len(elements) == 2 * N_ROWS and min(element_ids) > 10**7
    assert all(
        parents[row.entry_id] == (row.quantity_id, row.card_version) for row in elements
    )


def _make_addresses_df(spark, *extra_exprs):
    address_exprs = [
        "1L card_id",
        "id zone_id",
        "1L band_id",
        "1L rate_type_id",
        "1 tier",
    ]
    return materialize(
        spark.range(N_ROWS).selectExpr(*address_exprs, *extra_exprs), "addresses"
    )


def test_only_rows_with_an_ambiguous_code_are_shuffled(spark, store_of, cases):
    cases.add("catalog_codes", code_id=9, kind="service", code="S1")
    cases.batch(1, ("calls", "north", "0.5"))
    cases.batch(2, *(("calls", str(n), "1") for n in range(N_ROWS)))
    for n in range(N_ROWS):
        cases.map("calls", str(n), 2)
    tables = store_of(cases.tables).tables()
    ambiguous_codes = []

    def collect_ambiguous_codes():
        ambiguous_codes.extend(
            routing.find_ambiguous_codes(tables.price_lines, tables).collect()
        )

    assert count_shuffled_rows(spark, collect_ambiguous_codes) < N_ROWS / 2
    assert_same_rows(ambiguous_codes, [(1, "service", "S1")])
