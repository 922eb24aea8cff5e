"""Evaluate a batch of dashboard requests in a single job.

A request has `request_id`, `start_date`, `end_date` and `top_n`. If either date is null, it
defaults to the repository rollup's full date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.dashboard import panels
from forgepulse.functions.aggregates import sum_columns
from forgepulse.operators.joins import lookup_join
from forgepulse.operators.ranking import top_n_per_group
from forgepulse.plans.rollups import Rollup
from forgepulse.session import get_parallelism

_RANGE_COLUMNS = ["range_start", "range_end"]


def compute_totals_per_request(repo_daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the summary totals and resolved date range for each request.

    A scalar subquery first reduces the rollup to an array of daily totals. Each request then sums
    the entries in its date range, without a join or a shuffle.
    """
    daily_struct = F.struct("date", *panels.TOTAL_COLUMN_NAMES)
    daily_totals = (
        panels.compute_daily_totals(repo_daily)
        .agg(F.collect_list(daily_struct))
        .scalar()
    )
    dates = F.col("calendar.date")
    totals_in_range = F.filter(
        "calendar", lambda entry: entry["date"].between(*map(F.col, _RANGE_COLUMNS))
    )
    zero = F.lit(0).cast("long")
    return (
        requests.withColumn("calendar", daily_totals)
        .withColumns(_resolve_date_range(F.array_min(dates), F.array_max(dates)))
        .withColumn("days", totals_in_range)
        .select(
            "request_id",
            *_RANGE_COLUMNS,
            *(
                F.aggregate(f"days.{metric}", zero, lambda acc, x: acc + x).alias(name)
                for metric, name in panels.TOTAL_COLUMN_NAMES.items()
            ),
        )
    )


def compute_ranking_per_request(
    daily_df: DataFrame, rollup: Rollup, requests: DataFrame, dates: list[str]
) -> DataFrame:
    """Return each request's `top_n` entities by the sum of the rollup's metrics in its date range.

    Ranges are clamped to the rollup's `dates`, and requests with the same clamped range share a
    ranking. This bounds the work regardless of the number of requests or any outlier dates.
    """
    rollup_dates = F.lit(dates).cast("array<date>")
    dates_in_range = F.filter(
        rollup_dates, lambda day: day.between(*map(F.col, _RANGE_COLUMNS))
    )
    resolved_requests = (
        requests.withColumns(
            _resolve_date_range(F.array_min(rollup_dates), F.array_max(rollup_dates))
        )
        .select(
            "request_id",
            F.array_min(dates_in_range).alias("range_start"),
            F.array_max(dates_in_range).alias("range_end"),
            F.coalesce("top_n", F.lit(panels.DEFAULT_TOP_N)).alias("top_n"),
        )
        .filter(F.col("range_start").isNotNull())
    )
    ranges = resolved_requests.groupBy(*_RANGE_COLUMNS).agg(
        F.max("top_n").alias("top_n")
    )
    exploded_ranges = ranges.select("*", F.explode(dates_in_range).alias("date"))
    max_top_n, lookup_row_count = exploded_ranges.agg(
        F.zeroifnull(F.max("top_n")), F.count("*")
    ).first()

    # Repartition by entity so the per-range aggregation needs no further shuffle.
    num_partitions = get_parallelism(daily_df.sparkSession)
    candidates = _filter_top_n_candidates(daily_df, rollup, max_top_n).repartition(
        num_partitions, *rollup.entity
    )
    totals = (
        lookup_join(candidates, exploded_ranges.drop("top_n"), "date", lookup_row_count)
        .groupBy(*_RANGE_COLUMNS, *rollup.entity)
        .agg(*sum_columns(rollup.metric_names))
    )
    order_by = [rollup.activity().desc(), *rollup.entity]
    return (
        top_n_per_group(totals, _RANGE_COLUMNS, order_by, max_top_n)
        .join(resolved_requests, _RANGE_COLUMNS)
        .filter(F.col("rank_no") <= F.col("top_n"))
        .select("request_id", "rank_no", *rollup.entity, *rollup.metric_names)
    )


def _filter_top_n_candidates(daily_df: DataFrame, rollup: Rollup, n: int) -> DataFrame:
    """Keep the rows that can affect a top-`n` ranking.

    Among rows with zero activity, only the first `n` per date in entity order can qualify.
    """
    identified = daily_df.filter(rollup.is_identified())
    is_inactive = rollup.activity() == 0
    inactive_candidates = top_n_per_group(
        identified.filter(is_inactive), ["date"], rollup.entity, n
    ).drop("rank_no")
    return identified.filter(~is_inactive).unionByName(inactive_candidates)


def _resolve_date_range(
    default_start: Column, default_end: Column
) -> dict[str, Column]:
    has_both_dates = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    return {
        "range_start": F.when(has_both_dates, F.col("start_date")).otherwise(
            default_start
        ),
        "range_end": F.when(has_both_dates, F.col("end_date")).otherwise(default_end),
    }
