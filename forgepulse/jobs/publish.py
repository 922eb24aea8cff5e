"""Publish the rollups in every output format and read them back."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.functions.event_kinds import ISSUE_OPENED, PR_OPENED, STAR
from forgepulse.plans.rollups import REPO_DAILY, ROLLUPS, Rollup
from forgepulse.session import run_concurrently
from forgepulse.sources.filesystem import Location, ManagedFolder, timestamp_folder_name
from forgepulse.sources.formats import ALL_FORMATS, PARQUET, OutputFormat, Roots
from forgepulse.sources.stored_table import read_or_empty

log = logging.getLogger(__name__)

REPLACED_DIR = "_replaced"

_AUDITED_KINDS = {"stars": STAR, "issues": ISSUE_OPENED, "prs": PR_OPENED}


class RollupUnavailable(RuntimeError):
    """A published rollup is missing or can't be read."""


def publish_rollups(
    tables: Mapping[Rollup, DataFrame],
    root: Roots,
    formats: Sequence[OutputFormat] = ALL_FORMATS,
) -> list[OutputFormat]:
    """Overwrite the rollups in each format and return the formats written.

    Outputs are staged and swapped in only after every write completes, so a failed write leaves
    the published data unchanged. Previous versions are archived in `_replaced`.
    Each table is evaluated once, for the first format; the other formats are copied from that.
    Formats unavailable in the session are logged before anything is written, and skipped.
    """
    spark = next(iter(tables.values())).sparkSession
    available = [fmt for fmt in formats if fmt.is_available(spark)]
    for fmt in formats:
        if fmt not in available:
            log.warning(
                "%s is unavailable in this session; its copies are skipped", fmt.name
            )

    non_transactional = [fmt for fmt in available if not fmt.transactional]
    staging_dirs = {
        fmt.name: ManagedFolder(spark, fmt.folder(root), "_staging")
        for fmt in non_transactional
    }
    staging_paths = {name: folder.path for name, folder in staging_dirs.items()}

    def stage_rollup(rollup: Rollup) -> DataFrame:
        # Cluster by date and id so readers filtering on either can skip nearly all of the data.
        df = (
            tables[rollup]
            .hint("rebalance", "date")
            .sortWithinPartitions(*rollup.keys[:2])
        )
        for fmt in non_transactional:
            fmt.write(df, staging_paths, rollup.name)
            df = non_transactional[0].read(
                spark, staging_paths, rollup.name, rollup.schema
            )
        return df

    try:
        staged_tables = dict(zip(tables, run_concurrently(spark, stage_rollup, tables)))
        for fmt, rollup in product(available, tables):
            if fmt.transactional:
                fmt.write(staged_tables[rollup], root, rollup.name)
        version = timestamp_folder_name()
        for fmt, rollup in product(non_transactional, tables):
            published = Location(spark, fmt.path(root, rollup.name))
            if published.exists():
                backup_path = fmt.path(root, f"{REPLACED_DIR}/{version}/{rollup.name}")
                published.move_to(Location(spark, backup_path))
            Location(spark, fmt.path(staging_paths, rollup.name)).move_to(published)
    finally:
        for folder in staging_dirs.values():
            folder.remove()
    log.info("published in %s", ", ".join(fmt.folder(root) for fmt in available))
    return available


def get_incremental_marker(spark: SparkSession, root: Roots) -> Location:
    """Return the marker file indicating that incremental updates supersede the published output.

    The marker is stored inside that output, so republishing clears it.
    """
    return Location(spark, f"{PARQUET.path(root, REPO_DAILY.name)}/_SUPERSEDED")


def read_published(spark: SparkSession, root: Roots, rollup: Rollup) -> DataFrame:
    """Read a rollup's Parquet output, or return an empty DataFrame if it was never written."""
    return read_or_empty(spark, PARQUET.path(root, rollup.name), rollup.schema)


def require_published(spark: SparkSession, root: Roots, rollup: Rollup) -> DataFrame:
    """Read a rollup's Parquet output, validating that it exists and has the expected columns."""
    path = PARQUET.path(root, rollup.name)
    try:
        return spark.read.parquet(path).select(*rollup.keys, *rollup.metric_names)
    except (PySparkException, Py4JJavaError) as error:
        raise RollupUnavailable(
            f"cannot read {path}; run the rollup job first"
        ) from error


def read_published_rollups(spark: SparkSession, root: Roots) -> DataFrame:
    """Read the Parquet outputs of both rollups and combine them with `union_rollups`."""
    return union_rollups(
        {rollup: read_published(spark, root, rollup) for rollup in ROLLUPS}
    )


def union_rollups(tables: Mapping[Rollup, DataFrame]) -> DataFrame:
    """Union both rollups. For users, `num_stars` counts stars given and `num_forks` is null."""
    repos, users = (
        tables[rollup]
        .select(F.lit(rollup.name).alias("rollup_name"), "*")
        .withColumnsRenamed(
            {rollup.id_column: "entity_id", rollup.name_column: "entity_name"}
        )
        for rollup in ROLLUPS
    )
    users = users.withColumnRenamed("num_starred_projects", "num_stars")
    return repos.unionByName(users, allowMissingColumns=True)


def count_published_rows(spark: SparkSession, root: Roots) -> tuple[int, ...]:
    """Return the row counts of the published repository and user rollups."""
    return tuple(
        run_concurrently(
            spark, lambda r: read_published(spark, root, r).count(), ROLLUPS
        )
    )


def compute_published_daily_totals(spark: SparkSession, root: Roots) -> DataFrame:
    """Compute daily row counts and metric totals for both published rollups."""
    repos, users = (
        read_published(spark, root, rollup).groupBy("date") for rollup in ROLLUPS
    )
    starred_column = "num_starred_projects"
    return (
        repos.agg(
            F.count("*").alias("repo_rows"), *sum_columns(REPO_DAILY.metric_names)
        )
        .join(
            users.agg(F.count("*").alias("user_rows"), *sum_columns([starred_column])),
            "date",
        )
        .select(
            "date", "repo_rows", "user_rows", *REPO_DAILY.metric_names, starred_column
        )
    )


def audit_copies(spark: SparkSession, root: Roots) -> DataFrame:
    """Read back each output and compute control totals; all formats of a rollup should match."""
    audits = (
        _audit_copy(spark, root, *output) for output in product(ROLLUPS, ALL_FORMATS)
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), audits)


def _audit_copy(
    spark: SparkSession, root: Roots, rollup: Rollup, fmt: OutputFormat
) -> DataFrame:
    labels = F.lit(rollup.name).alias("rollup_name"), F.lit(fmt.name).alias(
        "file_format"
    )
    if not fmt.is_available(spark):
        return spark.range(1, numPartitions=1).select(
            *labels, F.lit("skipped").alias("status")
        )
    metric_by_kind = {metric.kind: metric.name for metric in rollup.metrics}
    return fmt.read(spark, root, rollup.name, rollup.schema).agg(
        *labels,
        F.lit("written").alias("status"),
        F.count("*").alias("row_count"),
        F.count_if(F.col(rollup.id_column).isNull()).alias("null_ids"),
        *(
            F.zeroifnull(F.sum(metric_by_kind[k])).alias(name)
            for name, k in _AUDITED_KINDS.items()
        ),
    )
