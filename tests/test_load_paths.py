"""Tests for long batch dependency chains, retries, restarts after staging and report consistency."""

from datetime import timedelta

from ratebook import Store
from ratebook.plans import ingest
from tests.support.cases import MARCH, ScenarioBuilder
from tests.support.compare import assert_same_rows

CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}


def test_restart_loads_staged_file_once_after_existing_batch_with_same_date(
    spark, store_of
):
    scenario = ScenarioBuilder()
    scenario.card(1)
    scenario.map("calls", "Peru", 1)
    scenario.batch(5, ("calls", "Peru", "0.5"))
    line = {
        "line_no": 2,
        "raw_line": "calls;Peru;0.6",
        "arrived_at": MARCH - timedelta(days=9),
    }
    scenario.add("price_inbox", file_name="new_20250301.csv", **line)
    store = store_of(scenario.tables)
    ingest.ingest_inbox(store)

    restarted_store = Store(spark, store.root)
    ingest.files_to_catalog(restarted_store)
    assert_same_rows(restarted_store.read("publications"), [(5, 1, 2), (6, 1, 3)])
    assert restarted_store.read("price_lines").count() == 2
