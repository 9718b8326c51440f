"""Tests that strict loads and installs reject invalid input without writing it."""

import pytest

from ratebook import Store
from ratebook.plans.staging import InvalidMappingError, install_staging
from tests.support.cases import ScenarioBuilder
from tests.support.compare import assert_same_rows


def test_strict_install_reports_all_invalid_rows_and_writes_nothing(store_of):
    scenario = ScenarioBuilder()
    scenario.map("calls", "", 1)
    scenario.map("calls", None, 1)
    scenario.map("calls", "Peru", 2, zone="")
    scenario.map("calls", "x" * 129, 3)
    scenario.map("calls", "Chile", 3)
    store = store_of(scenario.tables)
    with pytest.raises(InvalidMappingError) as exc_info:
        install_staging(store, store.read("price_mapping"), strict=True)
    violations_df = exc_info.value.faulty_rows.select("service_code", "fault")
    assert_same_rows(
        violations_df, [("S2", "missing"), ("S3", "too_long"), ("S3", "duplicate")]
    )
    assert Store(store.spark, store.root).commit_no == 1

    install_staging(
        store, store.read("price_mapping").where("service_code = 'S1'"), strict=True
    )
    assert_same_rows(store.read("price_mapping").select("destination"), [(None,)])
