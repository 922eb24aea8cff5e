"""SparkSession lifecycle, configuration and concurrency helpers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

APP_NAME = "forgepulse"

# Settings for sessions that a job creates itself. Jobs run alone and unattended, so disable the
# Spark UI, along with the call-site tracking and artifact isolation that slow down every plan.
JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Session settings required by the Delta Lake connector.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}

# Number of narrow rows (a few ids each) that one task can safely group or sort in memory.
ROWS_PER_TASK = 500_000
# Number of ids in an array that use about as much memory as one such row.
IDS_PER_ROW = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def session_scope(spark: SparkSession | None = None) -> Iterator[SparkSession]:
    """Yield the caller's session, or create one and stop it on exit, even after an error.

    A session that is already active in this process is treated as the caller's.
    """
    existing_session = spark or _running_session()
    if existing_session is not None:
        yield existing_session
        return
    new_session = _new_session()
    try:
        yield new_session
    finally:
        new_session.stop()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within the `with` block, then restore their previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, or the shuffle partition count if explicitly set higher."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or 1
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed to process `rows` rows without spilling, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, and wait for all results.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _running_session() -> SparkSession | None:
    try:
        return SparkSession.active()
    except RuntimeError:
        return None


def _new_session() -> SparkSession:
    # Spark's 1g default is too small for local mode. This has no effect under spark-submit.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    builder = SparkSession.builder.appName(APP_NAME).config(map=JOB_SETTINGS)
    try:
        from delta import configure_spark_with_delta_pip
    except ImportError:
        return builder.getOrCreate()
    return configure_spark_with_delta_pip(
        builder.config(map=DELTA_SETTINGS)
    ).getOrCreate()
