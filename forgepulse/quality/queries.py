"""Data quality queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.file_names import is_input_file
from forgepulse.periods import DEFAULT_MONTH, Period
from forgepulse.plans.rollups import ROLLUPS
from forgepulse.quality import arrivals, coverage, lines, reconciliation, repeats
from forgepulse.sources.dataset import read_clean_events, read_table
from forgepulse.sources.scratch import materialize, create_scratch_folder

DEFAULT_BASE_URL = "https://archive.example/"


def parsed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, rejected (by reason) and valid rows for each landed file."""
    return arrivals.count_rows_by_outcome(read_table(spark, data_dir, "raw_events"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days late events arrive, which shows when a day's data stops changing."""
    return arrivals.summarize_lateness(read_table(spark, data_dir, "raw_events"))


def repeat_inflation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events inflate daily issue and pull request counts."""
    return repeats.measure_duplicate_inflation(
        read_table(spark, data_dir, "raw_events")
    )


def resent_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare redelivered files, which were skipped by file name, with their originals."""
    original = read_table(spark, data_dir, "raw_events")
    return repeats.compare_redelivered_files(
        original, read_table(spark, data_dir, "backfill_events")
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line that the rollup job drops, and list each with its rejection reason."""
    path = f"{create_scratch_folder(spark, 'quarantine')}/lines"
    return lines.quarantine(_read_input_lines(spark, data_dir), path).drop("line")


def schema_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types present in the raw files."""
    return lines.profile_fields(_read_input_lines(spark, data_dir))


def hourly_manifest(
    spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """List the name and URL of every hourly file in the months being ingested."""
    return coverage.build_manifest(
        read_table(spark, data_dir, "landed_files"), base_url
    )


def missing_hours(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """List the month's hours that have no data, with the reason and gap length."""
    landed_files = read_table(spark, data_dir, "landed_files")
    return coverage.find_gaps(
        landed_files, read_table(spark, data_dir, "raw_events"), Period.month(month)
    )


def coverage_summary(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Compare available and expected hourly files, per day and for the month."""
    landed_files = read_table(spark, data_dir, "landed_files")
    return coverage.summary(
        landed_files, read_table(spark, data_dir, "raw_events"), Period.month(month)
    )


def thin_hours(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """List the month's hourly files that landed but appear truncated."""
    return coverage.find_undersized_files(
        read_table(spark, data_dir, "raw_events"), Period.month(month)
    )


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily totals of both rollups, logging mismatches as errors."""
    events = read_clean_events(spark, data_dir)
    partials = (rollup.partials(events, grouped_by=["date"]) for rollup in ROLLUPS)
    reconciled = materialize(reconciliation.reconcile(*partials), "reconciliation")
    reconciliation.report_mismatches(reconciled)
    return reconciled


def _read_input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_lines").filter(
        is_input_file(F.col("file_name"))
    )
