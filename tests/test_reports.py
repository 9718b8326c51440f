"""Test the history, mapping and approval reports on one card against hand-computed results.

          version 1   version 2   version 4   draft
North        1.0         1.0         4.0       2.0
South        1.0          -           -        2.0
"""

from decimal import Decimal

import pytest

from ratebook.queries import history, mapping, pending
from tests.support.cases import APRIL, FEBRUARY, JANUARY, MARCH, ZONES, ScenarioBuilder
from tests.support.compare import assert_same_rows, write_folder

NORTH, SOUTH = ZONES.values()


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a query runner that filters per-address results to tier 1 and keys them by zone only."""
    scenario = ScenarioBuilder()
    scenario.card(1)
    for version, valid_from, price in [(2, MARCH, 1.0), (4, APRIL, 4.0)]:
        scenario.add(
            "card_versions", card_id=1, card_version=version, valid_from=valid_from
        )
        scenario.entry(1, version, "North", price)
    scenario.map("calls", "Peru", 1, tier=1)
    scenario.map("texts", "Peru", 1, tier=1)
    scenario.map("calls", "Chile", 1, "South")
    scenario.map("calls", "Cuba", 1, tier=3)
    scenario.map("calls", "Mars", 9)
    scenario.batch(
        1, ("calls", "Peru", "5"), ("texts", "Peru", "1"), ("calls", "Chile", "7")
    )
    scenario.batch(2, ("calls", "Mars", "1"), ("calls", "Peru", "4"))
    folder = write_folder(tmp_path_factory.mktemp("tables"), scenario.tables)

    def run_query(query, *args):
        df = query(spark, folder, *args)
        if "zone_id" in df.columns:
            return df.where("tier = 1").drop(
                "card_id", "band_id", "rate_type_id", "tier"
            )
        return df

    return run_query


def test_history_reports(report):
    expected_changes = [
        (SOUTH, 2, 1, "removed", 1.0, None),
        (NORTH, 4, 2, "changed", 1.0, 4.0),
    ]
    assert_same_rows(report(history.version_price_diff), expected_changes)
    expected_intervals = [
        (NORTH, 1, 2, 1.0, FEBRUARY, APRIL, False),
        (NORTH, 4, 4, 4.0, APRIL, None, True),
        (SOUTH, 1, 1, 1.0, FEBRUARY, MARCH, False),
    ]
    assert_same_rows(report(history.price_intervals), expected_intervals)
    expected_drift = [(NORTH, "changed", 4.0, 2.0), (SOUTH, "added", None, 2.0)]
    assert_same_rows(report(history.draft_drift), expected_drift)
    as_of_df = report(history.prices_as_of, [JANUARY, MARCH]).select(
        "zone_id", "card_version", "rate"
    )
    assert_same_rows(as_of_df, [(NORTH, 2, 1.0)])


def test_mapping_reports(report):
    dead_rows_df = report(mapping.dead_mapping_rows).select("destination", "reason")
    assert_same_rows(
        dead_rows_df,
        [("Chile", "no_cell"), ("Cuba", "no_tier"), ("Mars", "unknown_code")],
    )
    assert_same_rows(report(mapping.mapping_coverage), [(1, 2, 1, 0.5)])
    expected_collisions = [(NORTH, 2, "calls", "Peru", "texts", "Peru")]
    assert_same_rows(report(mapping.mapping_collisions), expected_collisions)


def test_approval_reports(report):
    expected_unapplied = [
        (1, "calls", "Chile", "no_live_cell", 1),
        (2, "calls", "Mars", "no_card", 1),
    ]
    assert_same_rows(report(pending.unapplied_lines), expected_unapplied)
    expected_changes = [
        (1, 1, NORTH, 4.0, Decimal(1), -0.75),
        (1, 2, NORTH, 4.0, Decimal(5), 0.25),
    ]
    assert_same_rows(report(pending.largest_price_changes), expected_changes)
