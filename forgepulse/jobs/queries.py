"""Run the batch jobs on a dataset folder, writing under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.jobs.fetch import make_replay_transport, resume_fetch
from forgepulse.jobs.late_files import FullRefresh, LateFileUpdate
from forgepulse.jobs.publish import (
    union_rollups,
    audit_copies,
    publish_rollups,
    compute_published_daily_totals,
)
from forgepulse.jobs.resent_files import ReplaceableRollups
from forgepulse.periods import DEFAULT_MONTH, DEFAULT_PERIOD, Period
from forgepulse.plans.rollups import REPO_DAILY, USER_DAILY, Rollup, compute_rollups
from forgepulse.sources.dataset import read_clean_events, read_table
from forgepulse.sources.formats import CSV, PARQUET
from forgepulse.sources.scratch import create_scratch_folder
from forgepulse.sources.stored_table import StoredTable


def month_fetch_resume(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, runs: int = 3
) -> DataFrame:
    """Replay the recorded download runs and return each file's request count and final status."""
    responses = read_table(spark, data_dir, "fetch_responses")
    transports = [
        make_replay_transport(responses, run_no) for run_no in range(1, runs + 1)
    ]
    return resume_fetch(read_table(spark, data_dir, "landed_files"), transports, month)


def month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both rollups, rebuild them with the late files, and return daily totals."""
    job = FullRefresh(spark, create_scratch_folder(spark, "month-refresh"), [PARQUET])
    job.refresh(read_table(spark, data_dir, "raw_events"))
    job.refresh(read_table(spark, data_dir, "backfill_events"))
    return compute_published_daily_totals(spark, job.root)


def repo_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late files into the repository rollup and return each row with its change type."""
    job = LateFileUpdate(spark, create_scratch_folder(spark, "repo-upsert"), REPO_DAILY)
    job.merge(read_table(spark, data_dir, "raw_events"))
    late_deliveries = job.merge(read_table(spark, data_dir, "backfill_events"))
    return job.stored.read_with_change_kind(late_deliveries)


def user_rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the user rollup partitions affected by late files and flag the rebuilt rows."""
    job = LateFileUpdate(
        spark, create_scratch_folder(spark, "user-backfill"), USER_DAILY
    )
    job.backfill(read_table(spark, data_dir, "raw_events"))
    late_deliveries = job.backfill(read_table(spark, data_dir, "backfill_events"))
    return job.stored.read_with_rebuilt(late_deliveries)


def replace_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace truncated files with more complete redeliveries and return both rollups."""
    job = ReplaceableRollups(spark, create_scratch_folder(spark, "resent-files"))
    job.apply(read_table(spark, data_dir, "raw_events"))
    job.apply(read_table(spark, data_dir, "refetched_events"))
    return union_rollups(job.read())


def rollup_format_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both rollups in every format and return each output's control totals."""
    root = create_scratch_folder(spark, "format-fanout")
    publish_rollups(compute_rollups(read_clean_events(spark, data_dir)), root)
    return audit_copies(spark, root)


def rollup_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the repository rollup to CSV and read it back."""
    root = create_scratch_folder(spark, "csv-export")
    CSV.write(
        REPO_DAILY.compute(read_clean_events(spark, data_dir)), root, REPO_DAILY.name
    )
    return CSV.read(spark, root, REPO_DAILY.name, REPO_DAILY.schema)


def repo_daily_in_range(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write the repository rollup partitioned by date and read the partitions in `period`."""
    return _stored(spark, data_dir, REPO_DAILY).read_dates(period.day_names())


def user_daily_in_range(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write the user rollup partitioned by date and read the partitions in `period`."""
    return _stored(spark, data_dir, USER_DAILY).read_dates(period.day_names())


def _stored(spark: SparkSession, data_dir: str, rollup: Rollup) -> StoredTable:
    table = StoredTable(
        spark, f"{create_scratch_folder(spark, 'by-date')}/{rollup.name}", rollup.schema
    )
    table.overwrite(rollup.compute(read_clean_events(spark, data_dir)))
    return table
