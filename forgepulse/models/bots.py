"""Score accounts by how closely their behaviour resembles that of labelled bots.

The login is used only to derive the label. Users are split into folds, and each fold is scored
by a logistic regression trained on the other folds, which prevents label leakage. An account
that is not marked as a bot but has a high score is likely to be one.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import bit_mask
from forgepulse.functions.dates import SECONDS_PER_HOUR, instant, time_bucket
from forgepulse.functions.event_kinds import (
    FORK,
    ISSUE_OPENED,
    PR_OPENED,
    STAR,
    EventKind,
    has_bot_login,
)
from forgepulse.models.linear import linear_score
from forgepulse.operators.cleaning import clean_events
from forgepulse.session import run_concurrently
from forgepulse.sources.scratch import materialize

# Event kinds whose share of a user's activity is used as a model feature.
KINDS = (
    STAR,
    FORK,
    ISSUE_OPENED,
    PR_OPENED,
    EventKind("event_type = 'PullRequestEvent' AND action = 'closed'"),
    EventKind("event_type = 'PushEvent'"),
    EventKind("event_type = 'IssueCommentEvent'"),
    EventKind("event_type = 'CreateEvent'"),
    EventKind("event_type = 'DeleteEvent'"),
)
RIDGE_REG_PARAM = 0.002
TOLERANCE = 1e-4
# The hour's sine and cosine are summed as fixed-point integers so row order can't affect the sum.
_FIXED_POINT_SCALE = 1_000


def score_bots(raw_events: DataFrame, num_folds: int = 3) -> DataFrame:
    """Return each user's `event_count`, `marked_bot` and `bot_score` (0 to 1).

    `marked_bot` is true if any of the user's logins ends in '[bot]'.
    """
    users = materialize(_build_user_features(raw_events, num_folds), "behaviour")
    fold_labels = users.select("fold", "marked_bot").distinct().collect()

    def score_fold(fold: int) -> Column:
        training_labels = {row.marked_bot for row in fold_labels if row.fold != fold}
        if len(training_labels) < 2:
            # Too few classes to train on: predict the only label, or 0 if there is none.
            return F.lit(float(True in training_labels))
        training_df = users.filter(F.col("fold") != fold).select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("marked_bot").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=RIDGE_REG_PARAM, tol=TOLERANCE).fit(
            training_df
        )
        return 1 / (1 + F.exp(-linear_score(model, F.col("features"))))

    scores = F.array(
        *run_concurrently(raw_events.sparkSession, score_fold, range(num_folds))
    )
    return users.select(
        "user_id", "event_count", "marked_bot", F.get(scores, "fold").alias("bot_score")
    )


def _build_user_features(raw_events: DataFrame, num_folds: int) -> DataFrame:
    """Build one feature row per user, hashing the id to spread similar bots across folds."""
    hour = F.pmod(
        time_bucket(instant(F.col("created_at")), SECONDS_PER_HOUR), F.lit(24)
    ).cast("int")
    angle = F.col("hour") * (2 * math.pi / 24)
    event_count = F.count("*")
    # Mean resultant length: 1 if always active at the same hour, near 0 if evenly active all day.
    sin_cos_sums = (
        F.sum(F.floor(fn(angle) * _FIXED_POINT_SCALE)) for fn in (F.sin, F.cos)
    )
    hour_concentration = F.hypot(*sin_cos_sums) / _FIXED_POINT_SCALE / event_count
    counts = (
        event_count,
        F.datediff(F.max("date"), F.min("date")),
        _bitmask_count_distinct(F.col("hour")),
        F.count_if(STAR.matches() | FORK.matches()),
    )
    conditions = F.weekday("date") >= 5, *(kind.matches() for kind in KINDS)
    shares = (F.count_if(condition) / event_count for condition in conditions)
    features = F.array(
        *map(F.log1p, counts), *shares, F.nvl(hour_concentration, F.lit(1))
    )
    events = clean_events(raw_events, hour.alias("hour")).filter(
        F.col("user_id").isNotNull()
    )
    repo_counts = events.groupBy("user_id").agg(
        F.log1p(F.count_distinct("repo_id")).alias("repos")
    )
    users = events.groupBy("user_id").agg(
        event_count.alias("event_count"),
        F.bool_or(has_bot_login()).alias("marked_bot"),
        features.alias("features"),
        F.pmod(F.xxhash64("user_id"), F.lit(num_folds)).cast("int").alias("fold"),
    )
    all_features = F.array_append("features", F.col("repos"))
    return (
        users.join(repo_counts, "user_id")
        .withColumn("features", all_features)
        .drop("repos")
    )


def _bitmask_count_distinct(value: Column) -> Column:
    """Count a group's distinct integers from 0 to 63, using a bitmask to avoid a second shuffle."""
    return F.zeroifnull(F.bit_count(F.bit_or(bit_mask(value))))
