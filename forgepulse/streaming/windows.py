"""Streaming aggregations over event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forgepulse.functions.dates import SECONDS_PER_HOUR, time_bucket, utc_date
from forgepulse.functions.event_kinds import FORK, ISSUE_OPENED, PR_OPENED, STAR
from forgepulse.operators.cleaning import clean_timestamped_events
from forgepulse.operators.links import star_events
from forgepulse.sources.batch_log import BatchLog, just
from forgepulse.sources.revised_table import MergeOnReadTable
from forgepulse.sources.stored_table import StoredTable
from forgepulse.streaming.job import StreamJob, for_each_batch

BURST_SECONDS = SECONDS_PER_HOUR
BURST_STEP_SECONDS = SECONDS_PER_HOUR // 4


class HourlyTrend(StreamJob):
    """Maintain site-wide counts of events, stars, forks, issues and pull requests per UTC hour."""

    # State is one row per hour, far too small to need a state store per default shuffle partition.
    settings = {"spark.sql.shuffle.partitions": "2"}

    KINDS = {
        "star_events": STAR,
        "fork_events": FORK,
        "num_issues_created": ISSUE_OPENED,
        "num_prs_created": PR_OPENED,
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        count_fields = (f"{name} bigint" for name in ["event_count", *self.KINDS])
        schema = ", ".join(["hour_start timestamp_ltz", *count_fields])
        self.table = self.single_folder_table("hourly_trend", schema)

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        count_exprs = (
            F.count_if(kind.matches()).alias(name) for name, kind in self.KINDS.items()
        )
        hourly_counts = (
            clean_timestamped_events(raw_df)
            .groupBy(F.window("event_time", "1 hour")["start"].alias("hour_start"))
            .agg(F.count("*").alias("event_count"), *count_exprs)
        )
        return {"hourly_trend": for_each_batch(hourly_counts, self._upsert)}

    def result(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, updates: DataFrame, _: int) -> None:
        self.table.upsert(updates, ["hour_start"])


class StarBursts(StreamJob):
    """Maintain one alert per repository and sliding hour with at least `min_stargazers` stargazers.

    Windows start at every UTC quarter hour, and an alert's count is updated as more stars arrive.
    A star is stored under each hour in which one of its windows starts, so a repository's alerts
    for an hour can be computed from only the stars stored under that hour.
    """

    SCHEMA = "repo_id bigint, window_start timestamp_ltz, stargazers bigint, date date"

    def __init__(
        self, spark: SparkSession, folder: str, min_stargazers: int = 5
    ) -> None:
        super().__init__(spark, folder)
        self.min_stargazers = min_stargazers
        alerts = StoredTable(spark, f"{folder}/alerts", self.SCHEMA)
        self.table = MergeOnReadTable(alerts, ["date", "repo_id", "window_start"])
        star_schema = (
            "repo_id bigint, user_id bigint, step_start bigint, hour bigint, date date"
        )
        self._stars = BatchLog(spark, f"{folder}/stars", star_schema)

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        last_window_start = (
            time_bucket(F.col("event_time"), BURST_STEP_SECONDS) * BURST_STEP_SECONDS
        )
        first_window_start = last_window_start - (BURST_SECONDS - BURST_STEP_SECONDS)
        hours = (
            F.floor(start / SECONDS_PER_HOUR)
            for start in (first_window_start, last_window_start)
        )
        stars = star_events(clean_timestamped_events(raw_df)).select(
            "repo_id",
            "user_id",
            last_window_start.alias("step_start"),
            F.explode(F.array_distinct(F.array(*hours))).alias("hour"),
        )
        day = utc_date(F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR))
        return {"alerts": for_each_batch(stars.withColumn("date", day), self._alert)}

    def result(self) -> DataFrame:
        return self.table.read().drop("date")

    def _alert(self, stars: DataFrame, batch_id: int) -> None:
        self._stars.write(stars.distinct(), batch_id)
        window_duration = f"{BURST_SECONDS} seconds"
        slide_duration = f"{BURST_STEP_SECONDS} seconds"
        window = F.window(
            F.timestamp_seconds("step_start"), window_duration, slide_duration
        )
        alerts = (
            self._stars.history(just(batch_id), "repo_id", "hour")
            .withColumn("window_start", window["start"])
            .filter(
                time_bucket(F.col("window_start"), SECONDS_PER_HOUR) == F.col("hour")
            )
            .groupBy("date", "repo_id", "window_start")
            .agg(F.count_distinct("user_id").alias("stargazers"))
            .filter(F.col("stargazers") >= self.min_stargazers)
        )
        self.table.fold(before=batch_id)
        self.table.revise(alerts, batch_id)
