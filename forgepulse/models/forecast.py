"""Forecast each repository's weekly activity by regression on the previous two weeks.

The model is trained to predict the latest known week from the two before it, then applied one
week forward. It uses ln(1 + activity) so that highly active repositories don't dominate the fit.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.models.linear import linear_score
from forgepulse.periods import Period
from forgepulse.plans.rollups import REPO_DAILY
from forgepulse.sources.scratch import materialize

RIDGE_REG_PARAM = 0.001


def forecast_activity(repo_daily: DataFrame, week: Period) -> DataFrame:
    """Return `last_week`, `actual` and `predicted` activity for each repository seen before `week`.

    Activity is the sum of the four metrics. Data from `week` onwards does not affect the
    prediction. With no training data, the prediction falls back to the previous week's activity.
    """
    daily_activity = (
        repo_daily.filter(F.col("repo_id").isNotNull() & (F.col("date") <= week.end))
        .groupBy("repo_id", "date")
        .agg(F.sum(REPO_DAILY.activity()).alias("activity"))
    )
    history = daily_activity.groupBy("repo_id").agg(
        F.min("date").alias("first_seen"),
        _total(week.previous()).alias("last_week"),
        _total(week).alias("actual"),
        _build_features(before=week.previous()).alias("then"),
        _build_features(before=week).alias("now"),
    )
    repos = materialize(
        history.filter(F.col("first_seen") < week.start), "repo-history"
    )
    training_df = repos.filter(F.col("first_seen") < week.previous().start).select(
        array_to_vector(F.col("then")).alias("features"),
        F.log1p("last_week").alias("label"),
    )
    if training_df.isEmpty():
        predicted = F.col("last_week").cast("double")
    else:
        model = LinearRegression(regParam=RIDGE_REG_PARAM, solver="normal").fit(
            training_df
        )
        predicted = F.expm1(F.greatest(linear_score(model, F.col("now")), F.lit(0.0)))
    return repos.select("repo_id", "last_week", "actual", predicted.alias("predicted"))


def _build_features(before: Period) -> Column:
    """Build log-scaled features from the two weeks preceding `before`.

    The features are each week's total, the combined total excluding the peak day, the number of
    days with a row, and the number of days with nonzero activity.
    """
    recent = before.previous()
    earlier = before.previous().previous()
    lookback = Period(earlier.start, recent.end)
    counts = (
        _total(recent),
        _total(earlier),
        _total(lookback) - F.max(_activity_in(lookback)),
        F.count_if(lookback.holds()),
        F.count_if(_activity_in(lookback) > 0),
    )
    return F.array(*map(F.log1p, counts))


def _total(period: Period) -> Column:
    return F.sum(_activity_in(period))


def _activity_in(period: Period) -> Column:
    return F.when(period.holds(), F.col("activity")).otherwise(0)
