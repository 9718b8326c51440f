"""Round-trip tests for delimited files, XML, a database and partitioned tables."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ratebook import open_tables
from ratebook.plans.ingest import bulk_load, ingest_inbox, receive_files
from ratebook.queries import upkeep
from ratebook.sources import xml
from ratebook.sources.delimited import export_price_files, load_delimited
from ratebook.sources.partitioned import (
    PartitionedTable,
    period_name,
    range_upper_bound,
)
from ratebook.sources.text_files import read_lines
from tests.support.compare import assert_same_rows, frame

# Synthetic names covering encoding, whitespace, quoting and escaping edge cases.
NAMES = [
    "Côte d'Ivoire",
    " padded ",
    "a;b",
    'say "hi"',
    "<A & B>",
    "back\\slash",
    "#1",
    "e\u0301",
]


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_lines_are_numbered_across_file_splits(spark, tmp_path, split_bytes):
    lines = ["\ufeffmarked", "", "é\r", "a\u2028b\x0bc", ""]
    lines += [f"line {n}" for n in range(split_bytes)]
    (tmp_path / "ended").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "open.gz").write_text("\n".join(lines), encoding="utf-8")
    (tmp_path / "empty").touch()
    expected = [
        (name, *line) for name in ("ended", "open.gz") for line in enumerate(lines, 1)
    ]
    assert_same_rows(
        read_lines(spark, tmp_path, split_bytes).drop("arrived_at"), expected
    )


def test_files_are_received_once_per_relative_path(empty_store, tmp_path):
    names = [
        "a/rates.csv",
        "b/rates.csv",
        "Côte d.csv",
        "5%20+[x].csv",
        "_a.csv",
        ".k=v/.b.csv",
    ]
    for name in names:
        (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / name).write_text("header\ncalls;Peru;1\n")
    received_df = receive_files(empty_store, str(tmp_path / "drop"))
    assert_same_rows(received_df.select("file_name"), [(name,) for name in names * 2])
    batches_df = ingest_inbox(empty_store).select("file_name", "n_staged")
    assert_same_rows(batches_df, [(name, 1) for name in names])
    assert receive_files(empty_store, str(tmp_path / "drop")).isEmpty()

    (tmp_path / "drop" / "_a.csv").write_text("edited\nedited\ngrown")
    arrived_at = datetime(2025, 7, 1)
    appended_df = receive_files(empty_store, str(tmp_path / "drop"), arrived_at)
    assert_same_rows(appended_df, [("_a.csv", 3, arrived_at, "grown")])


def test_exported_prices_round_trip(spark, tmp_path):
    rows = [
        (name, name, price) for name in NAMES for price in (Decimal("-0.0001"), None)
    ]
    prices_df = frame(
        spark, "service string, destination string, price decimal(10,4)", rows
    )
    loaded_df = load_delimited(spark, export_price_files(prices_df, str(tmp_path)))
    assert_same_rows(loaded_df.select(prices_df.columns), rows)


def test_bulk_load_quarantines_invalid_lines(empty_store, tmp_path):
    (tmp_path / "in").mkdir()
    header = "service;destination;price"
    (tmp_path / "in" / "a.csv").write_text(
        f"{header}\r\na;b;1.5\r\n\r\na;b;2\n{header}\n \n"
    )
    totals_df = bulk_load(empty_store, str(tmp_path / "in"), "prices")
    reject_totals = [("bad_price", 1, None, None), ("malformed", 1, None, None)]
    assert_same_rows(totals_df, [("loaded", 2, 1, Decimal("3.5")), *reject_totals])
    expected_rejects = [
        ("a.csv", 5, header, "bad_price"),
        ("a.csv", 6, " ", "malformed"),
    ]
    assert_same_rows(empty_store.read("prices_rejects"), expected_rejects)


def test_external_xml_values_are_imported_verbatim(empty_store, tmp_path):
    (tmp_path / "xml" / "catalog_codes").mkdir(parents=True)
    content = "<rows><row><code>utf8-hex:41</code></row></rows>"
    (tmp_path / "xml" / "catalog_codes" / "codes.xml").write_text(content)
    xml.import_xml(empty_store, str(tmp_path / "xml"), ["catalog_codes"])
    assert_same_rows(empty_store.read("catalog_codes"), [(None, None, "utf8-hex:41")])


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    def open_table():
        return PartitionedTable(spark, str(tmp_path), "period")

    schema = "n int, period string"
    open_table().write(
        frame(spark, schema, [(1, "2025-01"), (1, "2025-01"), (2, "later"), (3, None)])
    )
    files_before = set(open_table().read().inputFiles())
    open_table().replace_partitions(["later"], frame(spark, schema, [(4, "later")]))
    assert_same_rows(
        open_table().read(), [(1, "2025-01"), (1, "2025-01"), (4, "later"), (3, None)]
    )
    assert len(files_before & set(open_table().read().inputFiles())) == 2

    # Corrupt this file to verify partition pruning: reading another partition must not open it.
    next(tmp_path.rglob("period=2025-01/*.parquet")).write_bytes(b"not parquet")
    assert_same_rows(open_table().read().where("period = 'later'"), [(4, "later")])


def test_replace_partitions_can_empty_listed_partitions_and_rejects_unlisted(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), "period")
    df = frame(spark, "n int, period string", [(1, "a/b"), (2, "later"), (3, None)])
    table.write(df)
    with pytest.raises(ValueError, match="period=later"):
        table.replace_partitions(["a/b", None], df)
    table.replace_partitions(["a/b", None], df.limit(0))
    assert_same_rows(table.read(), [(2, "later")])


def test_rewrite_with_new_date_bound_preserves_row_count(spark, folder, tmp_path):
    root = str(tmp_path)
    n_lines = open_tables(spark, folder).price_lines.count()
    upkeep.write_date_partitioned(spark, folder, root)
    periods = upkeep.write_date_partitioned(
        spark, folder, root, datetime(2026, 7, 1)
    ).collect()
    assert sum(period.n_rows for period in periods) == n_lines


def test_rewrite_drops_empty_range_partitions(spark, store_of, tmp_path):
    entries = [{"entry_id": n, "card_id": 1, "card_version": n} for n in (1, 2, 3)]
    for source_rows in (entries, entries[::2]):
        store = store_of({"card_entries": source_rows})
        ranges_df = upkeep.write_range_partitioned(spark, store.root, str(tmp_path))
    assert_same_rows(ranges_df.select("upper_bound", "n_rows"), [(2, 1), (4, 1)])


def test_range_and_period_bounds_are_exclusive(spark):
    values_df = frame(spark, "n int", [(-7,), (9,), (10,), (14,), (15,), (None,)])
    bounds_df = values_df.select("n", range_upper_bound("n", first_bound=10, width=5))
    assert_same_rows(
        bounds_df, [(-7, 10), (9, 10), (10, 15), (14, 15), (15, 20), (None, None)]
    )
    bound = datetime(2025, 7, 1)
    timestamps_df = frame(
        spark, "t timestamp_ntz", [(datetime(2025, 6, 30, 23, 59),), (bound,), (None,)]
    )
    periods_df = timestamps_df.select(period_name("t", bound))
    assert_same_rows(periods_df, [("2025-06",), ("later",), ("undated",)])
