"""Rank the most co-starred repositories for each repository, using exact shared stargazer counts.

A user with n stars generates n**2 pairs, so one account that stars everything would dominate a
plain self-join. Pairs are therefore generated from light users only. Heavy user counts are added
to the pairs that could still reach the top n, and a heavy-user-only search runs just for the
repositories whose ranking could still change.

Most pairs share a single user and are filtered out. To avoid shuffling individual pairs, id arrays
are partitioned by the less starred repository of each pair, then counted and filtered locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.graph.heavy_users import HeavyUsers
from forgepulse.graph.network import OTHER, REPO, SHARED, USER, BipartiteGraph
from forgepulse.operators.joins import find_hot_keys, salted_join, compute_salt_counts
from forgepulse.operators.ranking import top_n_per_group
from forgepulse.session import IDS_PER_ROW, estimate_task_count
from forgepulse.sources.scratch import ScratchTable, materialize

HEAVY_USER_STARS = 1_000
# Above this stargazer count, a repository's pairs are counted across multiple tasks to avoid skew.
POPULAR_STARGAZERS = 10_000


def rank_co_starred_repos(
    graph: BipartiteGraph,
    n: int = 5,
    min_shared: int = 2,
    heavy_stars: int = HEAVY_USER_STARS,
) -> DataFrame:
    """Return the top `n` co-starred repositories per repository, ranked by `shared_users`.

    Ties are broken by the lower id. Users with more than `heavy_stars` stars are treated as heavy
    users, which affects performance but not the result.
    """
    heavy_degrees = graph.degrees(USER, "count").filter(F.col("count") > heavy_stars)
    salts = compute_salt_counts(heavy_degrees, USER, heavy_stars)
    repos = graph.degrees(REPO, "stargazers").filter(F.col("stargazers") >= min_shared)
    if not salts:
        pairs = _build_repo_pairs(
            graph, graph.links, repos.withColumn("at_least", F.lit(min_shared))
        )
        return _top_n_per_repo(_symmetrize_pairs(pairs), n)

    light_edges, heavy_edges = (
        graph.attach(heavy_degrees.select(USER), USER, how)
        for how in ("left_anti", "left_semi")
    )
    heavy_users = HeavyUsers(heavy_edges, salts)
    min_light_users = (min_shared - F.zeroifnull("heavy_users")).alias("at_least")
    repos = repos.join(heavy_users.audiences, REPO, "left").select(
        REPO, "stargazers", min_light_users
    )
    pairs = ScratchTable(_build_repo_pairs(graph, light_edges, repos), "ordinary-pairs")
    pair_counts = _count_light_user_pairs(pairs, heavy_users, n, min_shared)
    top_pairs = materialize(
        _top_n_per_repo(_symmetrize_pairs(pair_counts), n), "co-star-leaders"
    )
    pairs.discard()

    cutoffs = top_pairs.filter(F.col("rank_no") == n).select(REPO, SHARED)
    query_repos = heavy_users.audiences.join(cutoffs, REPO, "left").filter(
        F.col("heavy_users") >= F.coalesce(SHARED, F.lit(min_shared))
    )
    # The heavy user search undercounts pairs that also share light users. Such a pair is either
    # already in top_pairs or ranks below all of them even with its full count.
    heavy_pairs = heavy_users.best_others(query_repos.drop(SHARED), n, min_shared)
    candidates = top_pairs.drop("rank_no").unionByName(heavy_pairs)
    candidates = candidates.repartition(graph.tasks, REPO)
    return _top_n_per_repo(
        candidates.groupBy(REPO, OTHER).agg(F.max(SHARED).alias(SHARED)), n
    )


def _count_light_user_pairs(
    pairs: ScratchTable, heavy_users: HeavyUsers, n: int, min_shared: int
) -> DataFrame:
    """Return total counts for pairs that share a light user and can still reach the top `n`."""
    cutoffs = _top_n_per_repo(_symmetrize_pairs(pairs.rows), n).filter(
        F.col("rank_no") == n
    )
    repo_stats = heavy_users.audiences.join(cutoffs, REPO, "full").select(
        REPO, "voices", "heavy_users", SHARED
    )
    enriched = pairs.rows
    for key, prefix in ((REPO, "own"), (OTHER, "their")):
        prefixed_stats = repo_stats.toDF(
            key, f"{prefix}_voices", f"{prefix}_heavy", f"{prefix}_floor"
        )
        enriched = salted_join(
            enriched,
            prefixed_stats,
            key,
            find_hot_keys(pairs.rows, key, pairs.size),
            "left",
        )

    upper_bound = F.col(SHARED) + F.least("own_heavy", "their_heavy")
    min_required = F.greatest(F.least("own_floor", "their_floor"), F.lit(min_shared))
    fewer_groups_first = _pair_directions()[
        (F.col("own_voices") > F.col("their_voices")).cast("int")
    ]
    candidates = (
        enriched.fillna(0)
        .filter(upper_bound >= min_required)
        .withColumn("pair", fewer_groups_first)
    )
    candidates = materialize(candidates.select("pair.*", SHARED), "hopeful-pairs")
    totals = (
        candidates.unionByName(heavy_users.shared_by(candidates))
        .groupBy(REPO, OTHER)
        .agg(*sum_columns([SHARED]))
    )
    return totals.filter(F.col(SHARED) >= min_shared)


def _build_repo_pairs(
    graph: BipartiteGraph, stars: DataFrame, repos: DataFrame
) -> DataFrame:
    """Count shared users in `stars`, a subset of the graph's edges, per unordered pair of `repos`.

    A pair is kept if it meets the `at_least` threshold of its repository with fewer `stargazers`.
    """
    spark = stars.sparkSession
    star_count = F.col("count")
    stars_per_user = stars.groupBy(USER).count()
    num_pairs = (
        stars_per_user.agg(F.sum(star_count * (star_count - 1))).first()[0] or 0
    ) // 2

    sorted_repos = F.sort_array(
        F.collect_list(F.struct("stargazers", REPO, "at_least"))
    )
    neighbor_lists = (
        graph.attach(repos, REPO, to=stars)
        .repartition(
            estimate_task_count(spark, graph.size + num_pairs // IDS_PER_ROW), USER
        )
        .groupBy(USER)
        .agg(sorted_repos.alias("starred"))
        .select(F.col("starred")[REPO].alias("ids"), "starred")
        .select("ids", F.posexplode("starred"))
        .filter(F.col("pos") + 1 < F.size("ids"))
        .select(
            "col.*", F.slice("ids", F.col("pos") + 2, F.size("ids")).alias("others")
        )
    )

    def count_pairs(df: DataFrame) -> DataFrame:
        exploded = df.select(REPO, "at_least", F.explode_outer("others").alias(OTHER))
        pairs = exploded.groupBy(REPO, OTHER, "at_least").agg(
            F.count("*").alias(SHARED)
        )
        return pairs.filter(F.col(SHARED) >= F.col("at_least")).drop("at_least")

    # A popular repository's lists hold only the few other popular ones, so they aggregate map-side.
    is_popular = F.col("stargazers") > POPULAR_STARGAZERS
    repartitioned = neighbor_lists.filter(~is_popular).repartition(
        estimate_task_count(spark, num_pairs), REPO
    )
    return count_pairs(repartitioned).unionByName(
        count_pairs(neighbor_lists.filter(is_popular))
    )


def _pair_directions() -> Column:
    reversed_pair = F.struct(F.col(OTHER).alias(REPO), F.col(REPO).alias(OTHER))
    return F.array(F.struct(REPO, OTHER), reversed_pair)


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.inline(_pair_directions()), SHARED)


def _top_n_per_repo(pairs: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(pairs, [REPO], [F.desc(SHARED), OTHER], n)
