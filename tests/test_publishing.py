"""Test publishing of draft rows against a plain Python reference implementation."""

from types import SimpleNamespace

import pytest

from ratebook.queries import publishing
from tests.support.compare import assert_same_rows
from tests.support.one_by_one import group_by_key
from tests.support.settings import NO_BROADCAST, settings


@pytest.fixture(scope="module")
def expected(input_rows):
    """Return the publishable elements, their deduplicated entries and each card's next version."""
    next_version = {}
    for card_id, headers in group_by_key(
        input_rows["card_versions"], "card_id"
    ).items():
        versions = {header["card_version"] for header in headers}
        if 0 in versions and max(versions) > 0:
            next_version[card_id] = max(versions) + 1
    elements_by_entry = group_by_key(input_rows["card_elements"], "entry_id")
    elements = []
    first_by_content = {}
    canonical_entries = {}
    for entry in sorted(input_rows["card_entries"], key=lambda row: row["entry_id"]):
        if entry["card_version"] != 0 or entry["card_id"] not in next_version:
            continue
        content = tuple(
            (entry | {"entry_id": None, "has_external_charge": None}).values()
        )
        for element in elements_by_entry[entry["entry_id"]]:
            if element["module_code"] is not None or entry["has_external_charge"]:
                elements.append(element)
                canonical_entries[entry["entry_id"]] = first_by_content.setdefault(
                    content, entry
                )
    return SimpleNamespace(
        elements=elements, first_equal=canonical_entries, next_version=next_version
    )


@pytest.fixture(scope="module")
def entries(spark, folder):
    return publishing.publish_entries(spark, folder).collect()


@pytest.fixture(scope="module")
def elements(spark, folder):
    return publishing.publish_elements(spark, folder).collect()


def assert_ids_are_new(ids, existing_rows, id_column):
    assert len(set(ids)) == len(ids)
    assert min(ids) > max(
        row[id_column] for row in existing_rows if row[id_column] is not None
    )


def test_deduplicates_entries(entries, expected, input_rows):
    groups = group_by_key(expected.first_equal.values(), "entry_id")
    assert sorted(row.draft_entry_id for row in entries) == sorted(groups)
    for row in entries:
        source, *duplicates = groups[row.draft_entry_id]
        expected_row = source | {
            "draft_entry_id": source["entry_id"],
            "entry_id": row.entry_id,
            "n_sources": 1 + len(duplicates),
            "card_version": expected.next_version[source["card_id"]],
        }
        assert row.asDict().items() <= expected_row.items()
    existing_rows = input_rows["card_entries"] + input_rows["card_elements"]
    assert_ids_are_new([row.entry_id for row in entries], existing_rows, "entry_id")


def test_entry_id_map_is_independent_of_query_plan(spark, folder, entries, expected):
    new_entry_ids = {row.draft_entry_id: row.entry_id for row in entries}
    expected_pairs = [
        (source_id, new_entry_ids[canonical["entry_id"]])
        for source_id, canonical in expected.first_equal.items()
    ]
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(publishing.entry_id_map(spark, folder), expected_pairs)


def test_published_elements_reference_published_entries(
    entries, elements, expected, input_rows
):
    new_entry_ids = {row.draft_entry_id: row.entry_id for row in entries}
    published_by_draft_id = {row.draft_element_id: row for row in elements}
    assert len(elements) == len(expected.elements)
    for source in expected.elements:
        published = published_by_draft_id[source["element_id"]]
        parent = expected.first_equal[source["entry_id"]]
        expected_row = source | {
            "element_id": published.element_id,
            "entry_id": new_entry_ids[parent["entry_id"]],
        }
        assert expected_row.items() <= published.asDict().items()
    existing_rows = input_rows["card_elements"] + input_rows["card_params"]
    assert_ids_are_new(
        [row.element_id for row in elements], existing_rows, "element_id"
    )


def test_publishes_params_only_for_elements_with_module(
    spark, folder, elements, input_rows
):
    params_by_element = group_by_key(input_rows["card_params"], "element_id")
    expected_rows = [
        (
            *(param[name] for name in ("element_id", "slot", "tier")),
            *(element[name] for name in ("element_id", "card_id", "card_version")),
            param["param_value"],
        )
        for element in elements
        if element.module_code is not None
        for param in params_by_element[element.draft_element_id]
    ]
    assert_same_rows(publishing.publish_params(spark, folder), expected_rows)
