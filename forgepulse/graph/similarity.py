"""Set similarity join on repository stargazers, using prefix filtering.

Two similar sets must overlap in their least frequent elements (Chaudhuri, Ganti and Kaushik, 2006;
Wang, Li and Feng, 2012). With users ordered by ascending degree, a user is a join key for a
repository only if that user and the later ones could still supply the required overlap. Accounts
that star everything sort last, so regardless of their number, they generate candidate pairs only
for repositories that they alone make similar. Every pair that meets the threshold is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.graph.co_stars import HEAVY_USER_STARS
from forgepulse.graph.network import OTHER, REPO, SHARED, USER, BipartiteGraph
from forgepulse.operators.joins import find_frequent_keys, fan_out_join
from forgepulse.sources.scratch import materialize

# Users are bucketed by the logarithm of their star count, giving at most a few hundred levels.
LEVELS_PER_DOUBLING = 4
# Keeps floating-point error from making a bound too strict.
_EPSILON = 1e-6


def similar_repos(
    graph: BipartiteGraph, threshold: float = 0.5, min_stargazers: int = 5
) -> DataFrame:
    """Return repository pairs whose stargazers' Jaccard `similarity` is at least `threshold`."""
    repo_sizes = graph.degrees(REPO, "size").filter(F.col("size") >= min_stargazers)
    level = F.floor(F.log2("stars") * LEVELS_PER_DOUBLING).alias("level")
    user_levels = graph.degrees(USER, "stars").select(USER, level)
    stars = materialize(
        graph.attach(user_levels, USER, to=graph.attach(repo_sizes, REPO)), "stars"
    )

    stars_with_counts = graph.attach(
        _count_stargazers_by_level(stars), REPO, to=stars
    ).withColumn("standing", F.col("standings")[F.col("level")])
    candidates = _find_candidate_pairs(
        stars_with_counts.select(USER, REPO, "size", "standing.*"), threshold
    )

    overlap = F.col(SHARED)
    return (
        graph.attach(candidates, REPO, to=stars.select(USER, REPO))
        .join(stars.select(USER, F.col(REPO).alias(OTHER)), [USER, OTHER], "left_semi")
        .groupBy(REPO, OTHER, "both_sizes")
        .agg(F.count("*").alias(SHARED))
        .select(
            F.least(REPO, OTHER).alias("repo_id_a"),
            F.greatest(REPO, OTHER).alias("repo_id_b"),
            overlap,
            (overlap / (F.col("both_sizes") - overlap)).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _count_stargazers_by_level(stars: DataFrame) -> DataFrame:
    """Count stargazers per repository at or above (`remaining`) and above (`busier`) each level."""
    remaining = F.sum("count").over(Window.partitionBy(REPO).orderBy(F.desc("level")))
    counts = F.struct(
        "remaining", (F.col("remaining") - F.col("count")).alias("busier")
    )
    return (
        stars.groupBy(REPO, "level")
        .count()
        .withColumn("remaining", remaining)
        .groupBy(REPO)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("level", counts))).alias(
                "standings"
            )
        )
    )


def _join_prefixes(stars: DataFrame, threshold: float) -> DataFrame:
    """Self-join the prefixes on user, treating the `other` repository as the larger of the pair."""
    remaining = F.col("remaining")
    size = F.col("size")
    probe_prefixes = materialize(
        stars.filter(remaining >= threshold * size - _EPSILON), "prefixes"
    )
    index_prefixes = probe_prefixes.filter(
        remaining >= _min_overlap_ratio(threshold) * 2 * size - _EPSILON
    )
    other_prefixes = probe_prefixes.toDF(
        USER, OTHER, "other_size", "other_remaining", "other_busier"
    )
    return fan_out_join(
        other_prefixes,
        index_prefixes,
        USER,
        find_frequent_keys(probe_prefixes, USER, HEAVY_USER_STARS),
    )


def _find_candidate_pairs(stars: DataFrame, threshold: float) -> DataFrame:
    """Return pairs whose overlap upper bound meets the threshold, smaller repository first."""
    is_smaller = (F.col("size") < F.col("other_size")) | (
        (F.col("size") == F.col("other_size")) & (F.col(REPO) < F.col(OTHER))
    )
    min_overlap = _min_overlap_ratio(threshold) * F.col("both_sizes") - _EPSILON
    return (
        _join_prefixes(stars, threshold)
        .withColumn("both_sizes", F.col("size") + F.col("other_size"))
        .filter(is_smaller & (F.least("remaining", "other_remaining") >= min_overlap))
        .groupBy(REPO, OTHER, "both_sizes")
        .agg((F.count("*") + F.min(F.least("busier", "other_busier"))).alias("at_most"))
        .filter(F.col("at_most") >= min_overlap)
        .drop("at_most")
    )


def _min_overlap_ratio(threshold: float) -> float:
    """Return the minimum required overlap as a fraction of the two sets' summed sizes."""
    return threshold / (1 + threshold)
