"""Approximate queries over a dataset directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.periods import DEFAULT_PERIOD, Period
from forgepulse.plans.rollups import ROLLUPS
from forgepulse.sketches import distinct, frequencies
from forgepulse.sources.dataset import read_clean_events
from forgepulse.sources.scratch import create_scratch_folder


def approx_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users and repositories per day and overall."""
    return distinct.daily_active(read_clean_events(spark, data_dir))


def approx_range_stargazers(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Store daily stargazer sketches, then estimate the period's distinct stargazers from them."""
    sketches = distinct.StargazerSketches(
        spark, create_scratch_folder(spark, "stargazer-sketches")
    )
    sketches.store(read_clean_events(spark, data_dir))
    return sketches.in_period(period)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily activity quantiles for repositories and users."""
    events = read_clean_events(spark, data_dir)
    activity_per_rollup = (
        rollup.compute(events).select(
            F.lit(rollup.name).alias("rollup_name"),
            "date",
            rollup.activity().alias("activity"),
        )
        for rollup in ROLLUPS
    )
    activity = reduce(DataFrame.unionByName, activity_per_rollup)
    return frequencies.count_quantiles(activity, ["rollup_name", "date"], "activity")


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the repositories and users that account for a large share of all events."""
    return frequencies.heavy_hitters(read_clean_events(spark, data_dir))
