"""Tests for streaming jobs with late data, duplicates, restarts and micro-batch replay."""

from datetime import datetime
from decimal import Decimal

import pytest

from ratebook.schemas import SCHEMAS
from ratebook.streaming import inbox, lines
from ratebook.streaming.runner import StreamOptions, read_stream
from tests.support.cases import APRIL, MARCH, ScenarioBuilder
from tests.support.compare import assert_same_rows
from tests.support.deliveries import write_stream_file, drop_last_checkpoint_commit


def make_timestamp(hour, minute=0):
    return datetime(2025, 3, 1, hour, minute)


INBOX = [
    [
        ("a.csv", 1, make_timestamp(10), "service;destination;price"),
        ("a.csv", 5, make_timestamp(10, 59), "calls;Peru;1.5"),
        ("a.csv", 6, make_timestamp(11), "calls;Peru"),
    ],
    [
        ("a.csv", 5, make_timestamp(12), "calls;Peru;1.5"),
        ("a.csv", 6, make_timestamp(12), "calls;Peru"),
        ("a.csv", 2, make_timestamp(9), "calls;Peru;1.5"),
        ("b.csv", 2, make_timestamp(10, 30), "\r"),
    ],
]


@pytest.fixture
def play(spark, tmp_path):
    """Run a job once per micro-batch. Each restart first replays the previous micro-batch."""

    def run_stream(job, store, stream_name, **micro_batches):
        for rows_per_table in zip(*micro_batches.values()):
            for table, rows in zip(micro_batches, rows_per_table):
                records = [dict(zip(SCHEMAS[table].names, row)) for row in rows]
                write_stream_file(tmp_path / table, table, records)
            sources = [
                read_stream(spark, tmp_path / table, table) for table in micro_batches
            ]
            job(*sources, store, StreamOptions(state_partitions=2)).awaitTermination()
            drop_last_checkpoint_commit(store, stream_name)

    return run_stream


def test_each_line_is_staged_or_quarantined_exactly_once(play, empty_store):
    play(inbox.stage_lines, empty_store, "staged_lines", price_inbox=INBOX)
    staged = [("a.csv", line_no, "calls", "Peru", Decimal("1.5")) for line_no in (2, 5)]
    assert_same_rows(empty_store.read("staged_lines"), staged)
    quarantined = [("a.csv", 6, "calls;Peru", "malformed")]
    assert_same_rows(empty_store.read("price_quarantine"), quarantined)


def test_file_completeness_counts_missing_and_duplicate_lines(play, empty_store):
    play(inbox.track_files, empty_store, "line_deliveries", price_inbox=INBOX)
    expected = [
        ("a.csv", 6, 2, 2, make_timestamp(9), make_timestamp(11)),
        ("b.csv", 2, 1, 0, make_timestamp(10, 30), make_timestamp(10, 30)),
    ]
    assert_same_rows(inbox.get_file_completeness(empty_store), expected)


def test_late_rows_are_counted_in_their_event_time_window(spark, play, empty_store):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    play(inbox.track_arrivals, empty_store, "hourly_arrivals", price_inbox=INBOX)
    expected = [
        (make_timestamp(9), 1, 1, 0),
        (make_timestamp(10), 3, 2, 1),
        (make_timestamp(11), 1, 1, 0),
        (make_timestamp(12), 2, 1, 0),
    ]
    assert_same_rows(inbox.get_arrival_counts(empty_store), expected)
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_price_conflicts_are_detected_across_micro_batches(play, store_of):
    scenario = ScenarioBuilder()
    scenario.map("calls", "Peru", 1)
    scenario.map("calls", "Perú", 1)
    store = store_of(scenario.tables)
    micro_batches = [
        [(1, "calls", "Peru", 1), (2, "calls", "Peru", 1), (3, "calls", "Peru", 1)],
        [(1, "calls", "Perú", 2), (2, "calls", "Chile", 1), (None, "calls", "Peru", 3)],
    ]
    play(lines.validate_lines, store, "batch_verdicts", price_lines=micro_batches)
    expected = [(1, 2, 0, 1, 40), (2, 2, 1, 0, 10), (3, 1, 0, 0, 2)]
    assert_same_rows(store.read("batch_verdicts"), expected)


def test_lines_are_buffered_until_their_price_batch_arrives(play, empty_store):
    play(
        lines.keep_latest_prices,
        empty_store,
        "latest_prices",
        price_lines=[
            [
                (1, "calls", "Peru", 1),
                (2, "calls", "Chile", 2),
                (9, "calls", "Cuba", 3),
            ],
            [(2, "calls", "Peru", 4), (3, "calls", "Peru", 5), (1, "texts", "*", 6)],
        ],
        price_batches=[
            [(1, "newer.csv", None, APRIL, 0)],
            [(2, "older.csv", None, MARCH, 100), (3, "rejected.csv", None, APRIL, 10)],
        ],
    )
    expected = [
        ("calls", "Peru", 1, 1, APRIL),
        ("calls", "Chile", 2, 2, MARCH),
        ("texts", "*", 6, 1, APRIL),
    ]
    assert_same_rows(empty_store.read("latest_prices"), expected)
    assert_same_rows(empty_store.read("waiting_lines"), [(9, "calls", "Cuba", 3)])


def test_small_micro_batch_rewrites_only_affected_buckets(play, empty_store):
    def run_and_list_files(price_lines, batch_ids):
        price_batches = [(batch_id, "a.csv", None, MARCH, 0) for batch_id in batch_ids]
        micro_batches = {"price_lines": [price_lines], "price_batches": [price_batches]}
        play(lines.keep_latest_prices, empty_store, "latest_prices", **micro_batches)
        return [set(empty_store.read(name).inputFiles()) for name in table_names]

    table_names = "latest_prices", "waiting_lines"
    files_before = run_and_list_files(
        [(n, "calls", f"place {n}", 1) for n in range(200)], range(100)
    )
    files_after = run_and_list_files([], [150])
    assert [len(files) for files in files_before] == [empty_store.n_buckets] * 2
    assert [len(old - new) for old, new in zip(files_before, files_after)] == [1, 1]
    assert [empty_store.read(name).count() for name in table_names] == [101, 99]
    single_batch_df = empty_store.read("waiting_lines").where("batch_id = 160")
    assert (
        len(empty_store.read_near("waiting_lines", single_batch_df).inputFiles()) == 1
    )
