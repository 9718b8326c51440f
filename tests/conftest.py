"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from ratebook import Store, get_spark
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import read_folder, write_folder

# Queries on tiny datasets finish before Spark codegen or JVM JIT compilation would pay off.
_TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.shuffle.partitions": "4",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_spark("local[4]", _TEST_SPARK_CONF | dir_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def input_rows(sample):
    """Return the sample tables plus synthetic edge-case rows, as lists of dicts."""
    edge_cases = generate_edge_case_tables(seed=1, n_carriers=150, stray_share=0.02)
    return {name: rows + edge_cases[name] for name, rows in read_folder(sample).items()}


@pytest.fixture(scope="session")
def folder(input_rows, tmp_path_factory):
    """Write `input_rows` as Parquet tables and return the folder path."""
    return write_folder(tmp_path_factory.mktemp("tables"), input_rows)


@pytest.fixture(scope="session")
def store_of(spark, tmp_path_factory):
    """Return a factory that creates a store from tables given as lists of dicts."""

    def make_store(tables: dict[str, list[dict]]) -> Store:
        root = tmp_path_factory.mktemp("store")
        return Store(spark, str(root / "store")).attach(
            write_folder(root / "tables", tables)
        )

    return make_store


@pytest.fixture
def store(spark, folder, tmp_path):
    """Return a new store initialized with the tables in `folder`."""
    return Store(spark, str(tmp_path / "store")).attach(folder)


@pytest.fixture
def empty_store(spark, tmp_path):
    return Store(spark, str(tmp_path / "empty store"))
