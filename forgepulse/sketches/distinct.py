"""Approximate distinct counts using HyperLogLog sketches, which unlike exact counts are mergeable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.operators.links import star_events
from forgepulse.periods import Period
from forgepulse.sketches.merging import merge_group_id
from forgepulse.sources.stored_table import StoredTable

# 2**14 registers: a standard error of 0.8%, and at most 16 KB per sketch.
PRECISION = 14


def daily_active(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users and repositories per date.

    Includes a grand total row with a null date.
    """
    grouped = events.withColumn("merger", merge_group_id(events.sparkSession)).groupBy(
        "date", "merger"
    )
    partials = grouped.agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg("user_id", PRECISION).alias("users"),
        F.hll_sketch_agg("repo_id", PRECISION).alias("repos"),
    )
    unions = (F.hll_union_agg(name).alias(name) for name in ("users", "repos"))
    daily_sketches = partials.groupBy("date").agg(
        *sum_columns(["event_count"]), *unions
    )
    daily_estimates = daily_sketches.select(
        "date",
        "event_count",
        F.hll_sketch_estimate("users").alias("active_users"),
        F.hll_sketch_estimate("repos").alias("active_repos"),
    )
    grand_total = daily_sketches.agg(
        *sum_columns(["event_count"]),
        _merged_estimate("users").alias("active_users"),
        _merged_estimate("repos").alias("active_repos"),
    )
    return daily_estimates.unionByName(grand_total, allowMissingColumns=True)


class StargazerSketches:
    """A table of stargazer sketches per repository and date, mergeable over any date range."""

    SCHEMA = "date date, repo_id bigint, stargazers bigint, sketch binary"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, self.SCHEMA)

    def store(self, events: DataFrame) -> None:
        """Overwrite the sketches for every date that has star events in `events`."""
        self.table.overwrite_dates(
            star_events(events)
            .select("date", "repo_id", "user_id")
            .distinct()
            .groupBy("date", "repo_id")
            .agg(
                F.count("*").alias("stargazers"),
                F.hll_sketch_agg("user_id", PRECISION).alias("sketch"),
            )
        )

    def in_period(self, period: Period) -> DataFrame:
        """Return each repository's exact sum of daily stargazers and approximate distinct count."""
        return (
            self.table.read_dates(period.day_names())
            .groupBy("repo_id")
            .agg(
                F.sum("stargazers").alias("daily_sum"),
                _merged_estimate("sketch").alias("stargazers"),
            )
        )


def _merged_estimate(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(
        F.hll_union_agg(sketch_column, allowDifferentLgConfigK=True)
    )
