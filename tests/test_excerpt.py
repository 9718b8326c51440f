"""Tests that pruning the catalog to the cards of queued batches does not change results."""

import pytest

from ratebook import open_tables, queries
from ratebook.operators import excerpt, routing
from ratebook.queries import pending
from ratebook.queries.statements import load_sql_statements
from tests.support.compare import assert_matches_sql, assert_same_rows


def test_pruning_for_few_batches_drops_most_params(spark, folder):
    tables = open_tables(spark, folder)
    pruned = excerpt.prune_for_batches(
        tables.price_batches.where("status = 20"), tables
    )
    assert 0 < pruned.card_params.count() < tables.card_params.count() / 2


def test_selects_only_referenced_and_idle_mapping_rows(spark, folder, input_rows):
    lines = input_rows["price_lines"]
    tables = open_tables(spark, folder)
    batch_id = next(line["batch_id"] for line in lines if line["batch_id"])
    batch_keys = {
        (line["service"], line["destination"])
        for line in lines
        if line["batch_id"] == batch_id
    }
    used_services = {line["service"] for line in lines}
    mapping_keys = [
        (row["service"], row["destination"]) for row in input_rows["price_mapping"]
    ]
    expected = [(*key, False) for key in mapping_keys if key in batch_keys]
    expected += [
        (*key, True)
        for key in mapping_keys
        if key[0] not in used_services and key[1] is not None
    ]
    mapping_df = routing.select_repricing_mapping(
        tables.price_lines.where(f"batch_id = {batch_id}"), tables
    )
    assert_same_rows(mapping_df.select("service", "destination", "is_idle"), expected)


@pytest.mark.parametrize(
    "query", [pending.update_draft_prices, pending.draft_mismatches]
)
def test_reports_match_reference_sql(spark, folder, query):
    statement = load_sql_statements(queries)[query.__name__]
    assert_matches_sql(query(spark, folder), statement, folder)
