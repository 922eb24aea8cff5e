"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forgepulse.operators.joins import BROADCAST_SETTING, HOT_KEY_SETTING
from forgepulse.session import JOB_SETTINGS, temporary_settings
from tests.awkward import make_edge_case_tables
from tests.support import write_dataset

# Test runtime is dominated by query planning and compilation rather than data processing.
TEST_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST, since results must not depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
        .config("spark.driver.memory", "4g")
        .config(map=JOB_SETTINGS | TEST_SPARK_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def hot_keys_everywhere(spark: SparkSession) -> Iterator[None]:
    """Treat any key with more than three rows as hot, so that small inputs are salted too."""
    with temporary_settings(spark, {HOT_KEY_SETTING: "3"}):
        yield


@pytest.fixture
def nothing_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins, so that small inputs are shuffled too."""
    settings = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with temporary_settings(spark, settings):
        yield


def dataset_path(name: str) -> str:
    """Return the path of the named dataset under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path of a 3,000-event dataset."""
    return dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path of a 30,000-event dataset, large enough to evaluate models and estimates."""
    return dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an edge-case dataset with many nulls, ties, duplicates, renames and malformed strings."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of empty tables."""
    return write_dataset(tmp_path_factory.mktemp("empty"))
