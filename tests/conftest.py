"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests.odd_dataset import generate_edge_case_tables, write_dataset
from tillbook.session import build_session

# Tests run thousands of tiny plans once each, too briefly for the optimizing JIT compiler to pay off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
MISSING_DATA_MESSAGE = (
    "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
)


def pytest_collection_finish(session):
    """Exit before any test runs if the selected tests need test data and TEST_DATA_DIR is unset."""
    needs_test_data = any("data_root" in item.fixturenames for item in session.items)
    if needs_test_data and not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(MISSING_DATA_MESSAGE, returncode=pytest.ExitCode.USAGE_ERROR)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ.get("TEST_DATA_DIR") or pytest.exit(MISSING_DATA_MESSAGE))


@pytest.fixture(scope="session")
def shop_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def unreadable_data(spark, tmp_path_factory) -> str:
    """Edge-case dataset with one deliberately malformed sale date, which causes every day to be rejected."""
    tables = generate_edge_case_tables(seed=2)
    tables["sales_extract"][0]["sale_date"] = "16 June"
    return write_dataset(tmp_path_factory.mktemp("unreadable"), **tables)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
