"""End-to-end CLI tests, from ingesting a price file to publishing its prices."""

import re
from pathlib import Path

import pytest

from ratebook import Store
from ratebook.cli import main
from ratebook.plans.ingest import receive_files
from ratebook.queries.listing import get_all_queries
from tests.support.cases import ScenarioBuilder
from tests.support.compare import assert_same_rows, write_folder
from tests.support.deliveries import write_stream_file


@pytest.fixture
def paths(spark, tmp_path):
    """Return the paths of a new single-card store and a directory with two synthetic price files."""
    scenario = ScenarioBuilder()
    scenario.card(1)
    scenario.map("calls", "Perú", 1)
    store_path = str(tmp_path / "store")
    input_dir = tmp_path / "files"
    main(["init", store_path, write_folder(tmp_path / "tables", scenario.tables)])
    input_dir.mkdir()
    header = "service;destination;price\n"
    (input_dir / "good_20250301.csv").write_text(
        f"{header}calls;Perú;0.5\nbroken\n", encoding="utf-8"
    )
    (input_dir / "typo_20250301.csv").write_text(
        f"{header}calls;Peru;0.6\n", encoding="utf-8"
    )
    return store_path, str(input_dir)


def test_ingests_and_publishes_price_file(spark, paths, tmp_path, capsys):
    store_path, input_dir = paths
    main(["ingest", store_path, "--files", input_dir])
    main(["ingest", store_path, "--files", input_dir])
    main(["validate", store_path])
    main(["apply", store_path, "--user", "night shift"])
    main(["archive", store_path])
    main(["query", "current_price_list", store_path, "--out", str(tmp_path / "list")])

    output = capsys.readouterr().out.replace(" ", "")
    assert "|10|unmapped|1|1|" in output and "|100|published|1|1|" in output
    north_df = spark.read.parquet(str(tmp_path / "list")).where(
        "zone_name = 'North' AND tier = 1"
    )
    assert_same_rows(north_df.select("card_version", "price"), [(0, 0.5), (2, 0.5)])
    tables = Store(spark, store_path).tables()
    assert (
        tables.card_versions.where("card_version = 2").first().modified_by
        == "night shift"
    )
    assert (tables.price_lines.count(), tables.price_history.count()) == (0, 2)


def test_export_import_and_stream_commands(spark, paths, tmp_path):
    store_path = paths[0]
    xml_root = str(tmp_path / "xml")
    main(["export-xml", store_path, xml_root, "--include", "price_mapping"])
    main(["import-xml", store_path, xml_root, "--include", "price_mapping"])
    main(["export-prices", store_path, str(tmp_path / "prices")])
    (exported_file,) = (tmp_path / "prices").rglob("*.csv")
    assert (
        exported_file.read_text(encoding="utf-8")
        == "service;destination;price\ncalls;Perú;1.0000\n"
    )

    line = {"batch_id": 7, "service": "calls", "destination": "Perú", "price": 1}
    write_stream_file(tmp_path / "price_lines", "price_lines", [line])
    main(["stream", store_path, "validate-lines", str(tmp_path)])
    assert_same_rows(Store(spark, store_path).read("batch_verdicts"), [(7, 1, 0, 0, 2)])


def test_repairs_leave_valid_catalog_unchanged(spark, paths, capsys):
    before_df = Store(spark, paths[0]).read("card_params")
    main(["quarantine", paths[0]])
    main(["restore", paths[0], "2025-06-01"])
    assert "Moved 0 rows of card_params." in capsys.readouterr().out
    assert_same_rows(Store(spark, paths[0]).read("card_params"), before_df)


def test_invalid_input_exits_with_error_message(paths, tmp_path):
    invalid_tables = {"price_mapping": [{"service": "calls"}]}
    error_cases = {
        "No store": ["load", str(tmp_path / "mistyped")],
        "Batch 7": ["apply", paths[0], "7"],
        "at least 1": ["load", paths[0], "--batches-per-commit", "-5"],
        "faulty rows": [
            "install",
            paths[0],
            write_folder(tmp_path / "bad", invalid_tables),
            "--strict",
        ],
        "No query": ["query", "unknown", paths[0]],
    }
    for message, argv in error_cases.items():
        with pytest.raises(SystemExit, match=message):
            main(argv)


def test_all_queries_are_listed_and_documented(capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_queries())
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", docs, re.MULTILINE)) == set(get_all_queries())
