"""Resumable download of a month's hourly files.

Missing files are found by joining the month's manifest with the landed files. Requests are
delegated to a transport, which either uses the network or replays a table of recorded responses.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.file_names import extract_file_name
from forgepulse.periods import DEFAULT_MONTH, Period
from forgepulse.quality.coverage import expected_hours
from forgepulse.sources.download import download_files
from forgepulse.sources.filesystem import Location
from forgepulse.sources.raw_folder import RawFolder
from forgepulse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Maps each requested `file_name` to one row of `file_name` and `error` (null on success).
Transport = Callable[[DataFrame], DataFrame]


def download_month(
    spark: SparkSession,
    base_url: str,
    raw_dir: str,
    month: str = DEFAULT_MONTH,
    connections: int = 8,
    max_attempts: int = 1,
) -> DataFrame:
    """Download the month's files missing from `raw_dir`, trying each up to `max_attempts` times."""
    target_uri = Location(spark, raw_dir).uri()

    def download(requested_files: DataFrame) -> DataFrame:
        return download_files(requested_files, base_url, target_uri, connections)

    return resume_fetch(
        RawFolder(spark, raw_dir).listing(), [download] * max_attempts, month
    )


def resume_fetch(
    landed_files: DataFrame, transports: Sequence[Transport], month: str = DEFAULT_MONTH
) -> DataFrame:
    """Run each transport in turn on the files still missing; return one row per hour.

    `status` is 'skipped' (already present, regardless of size), 'fetched' or 'failed'.
    `fetched_run` is the 1-based number of the successful run, and `requests` counts the attempts.
    A failed download is logged and does not block the other files.
    """
    existing_files = landed_files.select("file_name", F.lit("skipped").alias("status"))
    files = (
        expected_hours(landed_files.sparkSession, Period.month(month))
        .join(existing_files, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("status", F.lit("failed")).alias("status"),
            F.lit(None).cast("int").alias("fetched_run"),
            F.lit(0).alias("requests"),
        )
    )
    is_pending = F.col("status") == "failed"
    is_fetched = is_pending & F.col("error").isNull()
    for run_no, transport in enumerate(transports, start=1):
        results = transport(files.filter(is_pending).select("file_name"))
        updated = files.join(results, "file_name", "left").withColumns(
            {
                "status": F.when(is_fetched, "fetched").otherwise(F.col("status")),
                "fetched_run": F.when(is_fetched, run_no).otherwise(
                    F.col("fetched_run")
                ),
                "requests": F.col("requests") + is_pending.cast("int"),
            }
        )
        # Materialize the results so later actions don't repeat the requests.
        files = materialize(updated, "fetch-run")
        _log_run_summary(files, run_no)
        files = files.drop("error")
    return files


def make_replay_transport(responses: DataFrame, run_no: int) -> Transport:
    """Build a transport that replays one run; a file succeeds if any of its responses did."""
    is_success = (F.col("http_status") < 400) & F.col("error_text").isNull()
    reason = F.coalesce(
        "error_text", F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))
    )
    results = (
        responses.filter(F.col("run_no") == run_no)
        .groupBy(extract_file_name(F.col("url")).alias("file_name"))
        .agg(F.bool_or(is_success).alias("succeeded"), F.min(reason).alias("reason"))
    )
    error = F.when(F.col("succeeded"), None).otherwise(
        F.coalesce("reason", F.lit("no answer"))
    )

    def replay(requested_files: DataFrame) -> DataFrame:
        return requested_files.join(results, "file_name", "left").select(
            "file_name", error.alias("error")
        )

    return replay


def _log_run_summary(files: DataFrame, run_no: int) -> None:
    """Log a run's failures and progress. Collecting is safe: a month has at most 744 files."""
    rows = files.select("file_name", "error").collect()
    failures = sorted(row for row in rows if row.error is not None)
    for name, error in failures:
        log.warning("run %d could not fetch %s: %s", run_no, name, error)
    log.info(
        "run %d: %d of %d files available", run_no, len(rows) - len(failures), len(rows)
    )
