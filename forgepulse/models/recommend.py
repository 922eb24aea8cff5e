"""Recommend repositories by item-based collaborative filtering (Deshpande and Karypis, 2004).

The model stores each repository's nearest neighbours, with the conditional probability that its
stargazers also star them. A user's score for a repository is the sum of those probabilities over
the user's stars, plus the repository's overall popularity. No user-repository cross join is needed.

Candidates are shuffled by user once, as arrays, then aggregated and ranked within each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.co_stars import rank_co_starred_repos
from forgepulse.graph.network import OTHER, REPO, SHARED, USER, BipartiteGraph
from forgepulse.operators.joins import (
    fan_out_join,
    get_hot_key_threshold,
    find_hot_keys,
    lookup_join,
)
from forgepulse.operators.ranking import with_global_rank, top_n_per_group
from forgepulse.session import IDS_PER_ROW, estimate_task_count
from forgepulse.sources.scratch import ScratchTable, materialize

NEIGHBOURS = 20
MIN_SHARED = 2
# Pseudo-count added to the stargazer count to shrink probabilities for small repositories.
SHRINKAGE = 2
# Probabilities are summed as fixed-point integers so row order can't affect the sum.
_FIXED_POINT_SCALE = 10**9
_PAGES_PER_ROW = 10_000


def recommend(
    stars: BipartiteGraph,
    n: int = 10,
    neighbours: int = NEIGHBOURS,
    min_shared: int = MIN_SHARED,
) -> DataFrame:
    """Return the top `n` repositories in the graph that each user has not starred.

    The model keeps each repository's closest `neighbours` among those that share at least
    `min_shared` stargazers with it. Both affect the scores: more neighbours increase the work per
    star, and a lower minimum admits coincidental co-occurrences.
    """
    spark = stars.links.sparkSession
    users = stars.degrees(USER, "count")
    popularity = stars.degrees(REPO, "stargazers")
    user_count = users.count()
    # Each star yields its neighbours, one extra popularity candidate, and the starred repository.
    rows_per_star = neighbours + 2
    max_candidates = stars.size * rows_per_star + user_count * 2 * n
    join_tasks = estimate_task_count(spark, 2 * max_candidates // IDS_PER_ROW)
    starred_marker = F.array(F.lit(None).cast("long")).alias("chance")
    candidates = (
        _neighbour_candidates(
            stars,
            popularity,
            rank_co_starred_repos(stars, neighbours, min_shared),
            join_tasks,
        )
        .unionByName(
            _popularity_candidates(stars, popularity, user_count, n, join_tasks)
        )
        .unionByName(
            stars.links.select(USER, F.array(REPO).alias(REPO), starred_marker)
        )
    )

    tasks = estimate_task_count(spark, max_candidates)
    hot_users = ScratchTable(
        users.filter(F.col("count") * rows_per_star > get_hot_key_threshold(users)),
        "busy-users",
    )
    if not hot_users.size:
        return _rank_candidates(
            _explode_candidates(candidates.repartition(tasks, USER)), n
        )

    # Hot users have too many candidates for one task, so partition theirs by repository as well.
    regular_df, hot_df = (
        lookup_join(candidates, hot_users.rows.select(USER), USER, hot_users.size, how)
        for how in ("left_anti", "left_semi")
    )
    hot_tasks = estimate_task_count(
        spark, hot_users.rows.agg(F.sum("count")).first()[0] * rows_per_star
    )
    hot_candidates = _explode_candidates(hot_df).repartition(hot_tasks, USER, REPO)
    return _rank_candidates(
        _explode_candidates(regular_df.repartition(tasks, USER)), n
    ).unionByName(_rank_candidates(hot_candidates, n))


def _rank_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Rank candidates by summed `chance`, excluding already starred ones (marked by a null)."""
    score = (F.sum("chance") / _FIXED_POINT_SCALE).alias("score")
    starred = F.bool_or(F.col("chance").isNull()).alias("starred")
    scores = candidates.groupBy(USER, REPO).agg(score, starred).filter("NOT starred")
    return top_n_per_group(scores.drop("starred"), [USER], [F.desc("score"), REPO], n)


def _neighbour_candidates(
    stars: BipartiteGraph, popularity: DataFrame, neighbours: DataFrame, tasks: int
) -> DataFrame:
    probability = _to_fixed_point(F.col(SHARED) / (F.col("stargazers") + SHRINKAGE))
    model = neighbours.join(popularity, REPO).select(REPO, OTHER, probability)
    model = materialize(
        _collect_candidates(model.toDF("source", REPO, "chance"), "source"),
        "neighbours",
    )
    edges = stars.links.select(USER, F.col(REPO).alias("source"))
    return fan_out_join(edges, model, "source", stars.hubs(REPO), tasks).drop("source")


def _popularity_candidates(
    stars: BipartiteGraph, popularity: DataFrame, user_count: int, n: int, tasks: int
) -> DataFrame:
    """Return enough of the most popular repositories to give each user `n` unstarred candidates.

    The ranking is split into pages of `n`, and each user gets one more than their stars could fill.
    """
    users = stars.degrees(USER, "stars")
    pages = with_global_rank(popularity, "stargazers", REPO).select(
        F.floor(F.col("place") / n).alias("page"),
        REPO,
        _to_fixed_point(F.col("stargazers") / user_count),
    )
    first, last = F.col("first"), F.col("last")
    user_pages = (
        users.withColumn("last", F.ceil(F.col("stars") / n))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), last, F.lit(_PAGES_PER_ROW)))
        )
        .withColumn(
            "page",
            F.explode(F.sequence(first, F.least(last, first + _PAGES_PER_ROW - 1))),
        )
        .select(USER, "page")
    )
    hot_pages = find_hot_keys(user_pages, "page", stars.size)
    return fan_out_join(
        user_pages, _collect_candidates(pages, "page"), "page", hot_pages, tasks
    ).drop("page")


def _collect_candidates(candidates: DataFrame, key: str) -> DataFrame:
    """Collect `repo_id` and `chance` into parallel arrays, with one row per `key`."""
    grouped = candidates.groupBy(key).agg(
        F.collect_list(F.struct(REPO, "chance")).alias("both")
    )
    return grouped.select(key, f"both.{REPO}", "both.chance")


def _explode_candidates(candidate_arrays: DataFrame) -> DataFrame:
    return candidate_arrays.select(USER, F.inline(F.arrays_zip(REPO, "chance")))


def _to_fixed_point(probability: Column) -> Column:
    return F.ceil(probability * _FIXED_POINT_SCALE).alias("chance")
