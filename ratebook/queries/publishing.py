"""Queries that publish stored drafts, end to end and for each table."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import publishing, versions
from ratebook.operators.publishing import Signature
from ratebook.plans import publish
from ratebook.queries.trial import SANDBOX_SIGNATURE, create_sandbox_store
from ratebook.schemas import SCHEMAS, VERSION_KEY
from ratebook.sources.store import open_tables
from ratebook.tables import Tables


def _get_publishable_elements(tables: Tables) -> DataFrame:
    releases = versions.get_next_versions(tables.card_versions)
    return publishing.publishable_elements(
        publish.join_elements_to_entries(tables), releases
    )


def publish_drafts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every card's draft and return the inserted row counts per version and table."""
    inserted_rows = publish.publish_drafts(
        create_sandbox_store(spark, folder), SANDBOX_SIGNATURE
    )
    return publishing.count_rows_per_version(inserted_rows).select(
        *VERSION_KEY, *publishing.ROW_COUNT_COLUMNS
    )


def next_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next version number for each card that is ready to publish."""
    return versions.get_next_versions(open_tables(spark, folder).card_versions).select(
        VERSION_KEY
    )


def publishable_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the draft elements that would be copied to each card's next version."""
    elements = _get_publishable_elements(open_tables(spark, folder))
    return elements.select(*VERSION_KEY, *SCHEMAS["card_elements"].names)


def publish_headers(
    spark: SparkSession, folder: str, signature: Signature = SANDBOX_SIGNATURE
) -> DataFrame:
    """Return the header row for each card's next version."""
    headers = open_tables(spark, folder).card_versions
    version_keys = versions.get_next_versions(headers).select(VERSION_KEY)
    return publishing.publish_headers(headers, version_keys, signature)


def publish_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return each draft's zone settings, assigned to the card's next version."""
    tables = open_tables(spark, folder)
    return publishing.publish_zones(
        tables.card_zones, versions.get_next_versions(tables.card_versions)
    )


def publish_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated entries of each card's next version, with new IDs."""
    tables = open_tables(spark, folder)
    entry_ids = publishing.reserve_entry_ids(
        _get_publishable_elements(tables), publishing.last_entry_id(tables)
    )
    return publishing.publish_entries(entry_ids).select(
        "draft_entry_id", "entry_id", "n_sources", *publishing.ENTRY_CONTENT_COLUMNS
    )


def entry_id_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each publishable draft entry to the ID of its published copy."""
    tables = open_tables(spark, folder)
    elements = _get_publishable_elements(tables)
    entry_ids = publishing.reserve_entry_ids(elements, publishing.last_entry_id(tables))
    return publishing.entry_id_map(elements, entry_ids)


def publish_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the elements of each card's next version, with new entry and element IDs."""
    tables = open_tables(spark, folder)
    elements, (last_entry_id, last_element_id) = _get_publishable_elements(
        tables
    ), publish.last_ids(tables)
    return publishing.publish_elements(
        publishing.reserve_element_ids(elements, last_element_id),
        publishing.reserve_entry_ids(elements, last_entry_id),
    )


def publish_params(spark: SparkSession, folder: str) -> DataFrame:
    """Return the params of each card's next version, remapped to the new element IDs."""
    tables = open_tables(spark, folder)
    last_element_id = publishing.last_element_id(tables)
    element_ids = publishing.reserve_element_ids(
        _get_publishable_elements(tables), last_element_id
    )
    return publishing.publish_params(tables.card_params, element_ids)
