"""Count the heavy users shared by repository pairs without enumerating all pairs.

Heavy users with identical stars are deduplicated into one user group, weighted by its size. The
`voices` column counts a repository's user groups. Repositories with the same groups share an
`audience` hash, and only the lowest ids in an audience can reach the top n. Audiences with few
groups are joined on their common subsets, at a cost linear in the number of audiences; only
audiences with many groups are joined on individual groups (Deng, Tao and Li, 2018).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.graph.network import OTHER, REPO, SHARED, USER, BipartiteGraph
from forgepulse.operators.joins import Salts, fan_out_join, find_hot_keys, salted_join
from forgepulse.operators.ranking import top_n_per_group
from forgepulse.session import get_parallelism
from forgepulse.sources.scratch import materialize

# Audiences with at most this many user groups are small enough for subset enumeration.
FEW_VOICES = 12

_HASH_HALF_COLUMNS = ["high", "low"]


class HeavyUsers:
    """Overlap queries on the heavy users' `edges`, using `salts` to handle skew in self-joins."""

    def __init__(self, edges: DataFrame, salts: Salts) -> None:
        self._salts = salts
        user_groups = (
            edges.groupBy(USER)
            .agg(_set_hash(REPO).alias("stars"))
            .groupBy("stars")
            .agg(F.min(USER).alias(USER), F.count("*").alias("weight"))
        )
        self._voices = BipartiteGraph(
            salted_join(edges, user_groups.drop("stars"), USER, salts)
        )
        audiences = self._voices.links.groupBy(REPO).agg(
            _set_hash(USER).alias("audience"),
            F.count("*").alias("voices"),
            F.sum("weight").alias("heavy_users"),
        )
        self.audiences = materialize(audiences, "audiences")

    def shared_by(self, pairs: DataFrame) -> DataFrame:
        """Count the heavy users shared by each pair, joining from the pair's first repository."""
        other_edges = self._voices.links.select(USER, F.col(REPO).alias(OTHER))
        hot_keys = find_hot_keys(pairs, REPO, pairs.count())
        pair_users = fan_out_join(
            pairs.select(REPO, OTHER), self._voices.links, REPO, hot_keys
        )
        shared = pair_users.join(other_edges, [USER, OTHER], "left_semi")
        return shared.groupBy(REPO, OTHER).agg(F.sum("weight").alias(SHARED))

    def best_others(self, query_repos: DataFrame, n: int, min_shared: int) -> DataFrame:
        """Return the top `n` matches for each query repository, counting heavy users only.

        `query_repos` is a subset of the rows of `audiences`.
        """
        eligible = self.audiences.filter(F.col("heavy_users") >= min_shared)
        # Keep n + 1 candidates, since a repository may match itself.
        candidates = top_n_per_group(eligible, ["audience"], [REPO], n + 1)
        representatives = candidates.filter("rank_no = 1").join(
            query_repos, "audience", "left_semi"
        )
        query_edges, candidate_edges = (
            materialize(self._voices.attach(repos.drop("rank_no"), REPO), "voices")
            for repos in (representatives, candidates)
        )

        is_small = F.col("voices") <= FEW_VOICES
        matches = (
            _find_candidates_by_subset(
                query_edges.filter(is_small),
                candidate_edges.filter(is_small),
                n + 1,
                min_shared,
            )
            .unionByName(
                self._by_voices(
                    query_edges.filter(is_small), candidate_edges.filter(~is_small)
                )
            )
            .unionByName(
                self._by_voices(query_edges.filter(~is_small), candidate_edges)
            )
            .filter(F.col(SHARED) >= min_shared)
        )
        top_matches = top_n_per_group(
            matches, ["audience"], [F.desc(SHARED), OTHER], n + 1
        )
        query_repos, top_matches = (
            df.withColumn("print", F.xxhash64("audience"))
            for df in (query_repos, top_matches.withColumn("sought", F.col("audience")))
        )
        hot_keys = find_hot_keys(query_repos, "print", self._voices.size)
        pairs = salted_join(
            query_repos, top_matches.drop("audience"), "print", hot_keys
        )
        return pairs.filter(f"audience = sought AND {REPO} != {OTHER}").select(
            REPO, OTHER, SHARED
        )

    def _by_voices(
        self, query_edges: DataFrame, candidate_edges: DataFrame
    ) -> DataFrame:
        other_edges = candidate_edges.select(USER, F.col(REPO).alias(OTHER))
        matches = fan_out_join(query_edges, other_edges, USER, self._salts)
        return matches.groupBy("audience", OTHER).agg(F.sum("weight").alias(SHARED))


def _find_candidates_by_subset(
    query_edges: DataFrame, candidate_edges: DataFrame, n: int, min_shared: int
) -> DataFrame:
    """Find candidate matches by joining on subsets of user groups.

    A top match is always among the `n` lowest repository ids that have all of its shared groups.
    """
    candidate_subsets = _enumerate_subsets(candidate_edges, min_shared).select(
        *_HASH_HALF_COLUMNS, F.col(REPO).alias(OTHER)
    )
    lowest_ids = top_n_per_group(candidate_subsets, _HASH_HALF_COLUMNS, [OTHER], n)
    subset_index = lowest_ids.groupBy(*_HASH_HALF_COLUMNS).agg(
        F.collect_list(OTHER).alias("others")
    )
    matches = _enumerate_subsets(query_edges, min_shared).join(
        materialize(subset_index, "subset-holders"), _HASH_HALF_COLUMNS
    )
    # Once a subset matches n repositories, matches on lower-weight subsets can't reach the top n.
    cutoff = F.max(F.when(F.size("others") == n, F.col(SHARED))).over(
        Window.partitionBy(REPO)
    )
    return (
        matches.withColumn("enough", F.zeroifnull(cutoff))
        .filter(F.col(SHARED) >= F.col("enough"))
        .withColumn(OTHER, F.explode("others"))
        .groupBy("audience", OTHER)
        .agg(F.max(SHARED).alias(SHARED))
    )


def _enumerate_subsets(edges: DataFrame, min_shared: int) -> DataFrame:
    """Return the hash and weight of each repository's user group subsets that meet `min_shared`."""

    def build_subset(halves: Iterable[Column], weight: Column) -> Column:
        return F.struct(*_named(halves), weight.alias(SHARED))

    def extend_power_set(subsets: Column, user_group: Column) -> Column:
        def add_group(subset: Column) -> Column:
            halves = (
                subset[half].bitwiseXOR(user_group[half]) for half in _HASH_HALF_COLUMNS
            )
            return build_subset(halves, subset[SHARED] + user_group[SHARED])

        return F.concat(subsets, F.transform(subsets, add_group))

    zero = F.lit(0).cast("long")
    user_groups = F.collect_list(build_subset(_hash_halves(USER), F.col("weight")))
    power_set = F.aggregate(
        user_groups, F.array(build_subset((zero, zero), zero)), extend_power_set
    )
    return (
        edges.repartition(get_parallelism(edges.sparkSession), REPO)
        .groupBy(REPO, "audience")
        .agg(power_set.alias("subsets"))
        .select(REPO, "audience", F.inline_outer("subsets"))
        .filter(F.col(SHARED) >= min_shared)
    )


def _set_hash(column: str) -> Column:
    """Return an order-independent 128-bit hash of a group's values, which must be distinct."""
    return F.struct(*_named(map(F.bit_xor, _hash_halves(column))))


def _hash_halves(column: str) -> list[Column]:
    return [F.xxhash64(F.lit(name), column) for name in _HASH_HALF_COLUMNS]


def _named(halves: Iterable[Column]) -> list[Column]:
    return [half.alias(name) for half, name in zip(halves, _HASH_HALF_COLUMNS)]
