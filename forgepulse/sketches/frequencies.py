"""Quantiles and heavy hitters, computed from summaries that each task builds independently."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.sketches.merging import merge_group_id

PER_MILLES = (500, 900, 990, 999)
ENTITY_IDS = {"repo": "repo_id", "user": "user_id"}

# With this many counters, a frequent-items sketch's error is below 0.035% of its input count.
TRACKED_IDS = 10_000


def count_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    per_milles: Sequence[int] = PER_MILLES,
) -> DataFrame:
    """Return `row_count` and the nearest-rank quantile of `value_column` per group and `per_mille`.

    Quantiles are computed from a histogram. Counts that sum to N have at most sqrt(2N) distinct
    values, so the histogram is as compact as a sketch and gives exact results.
    """
    group_window = Window.partitionBy(*group_keys)
    return (
        df.groupBy(*group_keys, value_column)
        .count()
        .withColumns(
            {
                "row_count": F.sum("count").over(group_window),
                "covered": F.sum("count").over(group_window.orderBy(value_column)),
            }
        )
        .withColumn("per_mille", F.explode(F.lit(list(per_milles))))
        .filter(F.col("covered") * 1000 >= F.col("per_mille") * F.col("row_count"))
        .groupBy(*group_keys, "per_mille", "row_count")
        .agg(F.min(value_column).alias(value_column))
    )


def heavy_hitters(
    events: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find repositories and users with at least `share` of the events where that id is non-null.

    A single pass builds a fixed-size frequent-items sketch per entity kind, avoiding a shuffle by
    id. An id that falls below `share` by less than `tolerance` may also be reported.
    """
    if not 0.001 <= tolerance <= share:
        raise ValueError("tolerance must lie between 0.001 and share")
    cutoff = share - tolerance / 2

    def build_sketch(kind: str, column: str) -> Column:
        sketch_sql = f"approx_top_k_accumulate({column}, {TRACKED_IDS})"
        return F.struct(
            F.lit(kind).alias("entity_kind"),
            F.expr(f"{sketch_sql} FILTER (WHERE {column} IS NOT NULL)").alias("sketch"),
            F.count(column).alias("count"),
        )

    sketches = F.array(
        *(build_sketch(kind, column) for kind, column in ENTITY_IDS.items())
    )
    top_items = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / cutoff)})")
    top_item = F.inline(top_items).alias("entity_id", "event_estimate")
    return (
        events.withColumn("merger", merge_group_id(events.sparkSession))
        .groupBy("merger")
        .agg(sketches.alias("sketches"))
        .select(F.inline("sketches"))
        .groupBy("entity_kind")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_IDS})").alias("sketch"),
            F.sum("count").alias("total_events"),
        )
        .select("entity_kind", top_item, "total_events")
        .filter(F.col("event_estimate") >= cutoff * F.col("total_events"))
    )
