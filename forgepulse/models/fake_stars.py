"""Anomaly scores for coordinated or purchased stars.

Each star is checked for three signals:

- hollow: the account has no activity other than starring;
- burst: the star falls in the repository's busiest three-day window;
- herd: several other accounts starred a similar set of repositories (lockstep behaviour).

Each signal alone has legitimate causes, such as passive users, news coverage or a class of
students. The mean and variance of each signal's share are fitted as a function of repository
size: first on all repositories, then again without outliers, so that fake stars don't bias the
baseline. A repository's score is the second highest of its three z-scores against that baseline,
so it is only high when two signals agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.functions.event_kinds import STAR
from forgepulse.graph.network import REPO, USER, BipartiteGraph
from forgepulse.operators.joins import find_hot_keys, salted_join
from forgepulse.operators.links import first_stars
from forgepulse.sources.scratch import materialize

SIGNALS = ("hollow", "burst", "herd")

# A lockstep group needs this many accounts with one fingerprint, each with at least as many stars.
MIN_LOCKSTEP_ACCOUNTS = 3
# Floor on a share's standard deviation, which bounds the z-score of a very rare signal.
MIN_DEVIATION = 0.05
# Repositories that reach this score in the first pass are excluded from the final baseline.
OUTLIER_SCORE = 1.5


def score_fake_stars(events: DataFrame) -> DataFrame:
    """Return `stargazers`, their share with each signal, and `fake_score` per starred repository.

    The score is in standard deviations, and 3 or more warrants review. It is 0 for repositories at
    or below the baseline. Every repository is scored; fewer stargazers mean more expected variance.
    """
    repos = materialize(_aggregate_signals(events), "star-signs")
    inliers = repos.filter(_anomaly_score(repos) < OUTLIER_SCORE)
    return repos.withColumn(
        "fake_score", F.greatest(_anomaly_score(inliers), F.lit(0.0))
    )


def _anomaly_score(baseline_df: DataFrame) -> Column:
    shares = [F.col(f"{signal}_share") for signal in SIGNALS]
    expected_shares = _fit(baseline_df, shares, F.col("stargazers") ** -0.5)
    residuals = [share - mean for share, mean in zip(shares, expected_shares)]
    variances = _fit(
        baseline_df, [residual**2 for residual in residuals], 1 / F.col("stargazers")
    )
    z_scores = (
        residual / F.sqrt(F.greatest(variance, F.lit(MIN_DEVIATION**2)))
        for residual, variance in zip(residuals, variances)
    )
    return F.sort_array(F.array(*z_scores), asc=False)[1]


def _aggregate_signals(events: DataFrame) -> DataFrame:
    stars = BipartiteGraph(first_stars(events))
    three_day_window = (
        Window.partitionBy(REPO).orderBy(F.unix_date("date")).rangeBetween(-1, 1)
    )
    return (
        stars.attach(_flag_accounts(events, stars), USER)
        .groupBy(REPO, "date")
        .agg(
            F.count("*").alias("stargazers"),
            F.count_if("hollow").alias("hollow"),
            F.count_if("in_herd").alias("herd"),
        )
        .withColumn("burst", F.sum("stargazers").over(three_day_window))
        .groupBy(REPO)
        .agg(
            *sum_columns(["stargazers", "hollow", "herd"]),
            F.max("burst").alias("burst"),
        )
        .selectExpr(
            REPO,
            "stargazers",
            *(f"{signal} / stargazers AS {signal}_share" for signal in SIGNALS),
        )
    )


def _flag_accounts(events: DataFrame, stars: BipartiteGraph) -> DataFrame:
    """Flag accounts that only star (`hollow`) or belong to a lockstep group (`in_herd`).

    The fingerprint combines the minimum and maximum hash of an account's repositories. Accounts
    with similar stars are likely to share it, which avoids pairwise comparison.
    """
    repo_hash = F.xxhash64(REPO)
    fingerprints = (
        stars.links.groupBy(USER)
        .agg(
            F.xxhash64(F.min(repo_hash), F.max(repo_hash)).alias("print"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") >= MIN_LOCKSTEP_ACCOUNTS)
    )
    groups = (
        fingerprints.groupBy("print")
        .count()
        .filter(F.col("count") >= MIN_LOCKSTEP_ACCOUNTS)
    )
    hot_keys = find_hot_keys(fingerprints, "print", stars.size)
    lockstep_users = salted_join(fingerprints, groups, "print", hot_keys, "left_semi")
    return (
        events.filter(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(F.bool_and(STAR.matches()).alias("hollow"))
        .join(lockstep_users.select(USER, F.lit(True).alias("in_herd")), USER, "left")
    )


def _fit(df: DataFrame, targets: list[Column], x: Column) -> list[Column]:
    """Fit a least-squares line for each target on `x`, with zero slope if `x` is constant."""
    slopes = F.array(*(F.zeroifnull(F.regr_slope(target, x)) for target in targets))
    means = F.array(*map(F.avg, targets))
    slopes, means, mean_x = df.agg(slopes, means, F.avg(x)).first()
    return [
        F.lit(mean) + slope * (x - F.lit(mean_x)) for slope, mean in zip(slopes, means)
    ]
