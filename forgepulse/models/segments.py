"""User segmentation by k-means on star, issue and contribution activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.plans.rollups import USER_DAILY
from forgepulse.session import run_concurrently
from forgepulse.sources.scratch import materialize

Point = Sequence[float]


def segment_users(
    user_daily: DataFrame, k: int = 5, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Return each user's metric totals and `segment`, numbered from least to most active.

    A user's feature vector is ln(1 + total) per metric. Most users share their vector with many
    others, so the model is fitted to the distinct vectors, weighted by user count. One model is
    fitted per seed, and the one with the lowest training cost is kept.
    """
    metrics = USER_DAILY.metric_names
    totals = (
        user_daily.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*sum_columns(metrics))
    )
    users = materialize(totals, "user-totals").withColumn(
        "point", F.array(*map(F.log1p, metrics))
    )
    points = materialize(users.groupBy("point").count(), "user-points")
    centroids = [row.point for row in points.take(k + 1)]
    if len(centroids) > k:
        centroids = _reseed_empty_clusters(points, _fit(points, k, seeds), k)
    return users.select(
        "user_id", *metrics, _nearest_centroid(centroids).alias("segment")
    )


def _fit(points: DataFrame, k: int, seeds: Sequence[int]) -> list[Point]:
    training_df = points.select(
        array_to_vector(F.col("point")).alias("features"), "count"
    )

    def fit_with_seed(seed: int) -> tuple[float, list[Point]]:
        model = KMeans(k=k, weightCol="count", seed=seed).fit(training_df)
        return model.summary.trainingCost, [c.tolist() for c in model.clusterCenters()]

    return min(run_concurrently(points.sparkSession, fit_with_seed, seeds))[1]


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Reseed empty clusters one at a time, using the point with the highest weighted loss."""
    while True:
        cluster_ids = points.select(_nearest_centroid(centroids)).distinct().collect()
        centroids = [
            _sort_centroids(centroids)[cluster_id] for (cluster_id,) in cluster_ids
        ]
        if len(centroids) == k:
            return centroids
        loss = F.array_min(_squared_distances(centroids)) * F.col("count")
        centroids.append(points.orderBy(loss.desc(), "point").first().point)


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances(_sort_centroids(centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _sort_centroids(centroids: list[Point]) -> list[Point]:
    return sorted(centroids, key=lambda centroid: (sum(centroid), centroid))


def _squared_distances(centroids: list[Point]) -> Column:
    distances = (
        sum((F.col("point")[i] - x) ** 2 for i, x in enumerate(c)) for c in centroids
    )
    return F.array(*distances).cast("array<double>")
