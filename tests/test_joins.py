"""Tests that skew-resistant joins and rankings match their standard equivalents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forgepulse.operators import joins
from forgepulse.operators.joins import (
    fan_out_join,
    find_hot_keys,
    lookup_join,
    filter_by_keys,
    salted_join,
)
from forgepulse.operators.ranking import with_global_rank, top_n
from forgepulse.session import temporary_settings
from tests.support import rows
from tests.work import collect_execution_metrics

MIN_ID = -(2**63)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table with two hot keys, many nulls and a long tail of unique keys."""
    key_expr = f"CASE WHEN id < 100 THEN 0 WHEN id < 130 THEN {MIN_ID}L WHEN id >= 200 THEN id END"
    return spark.range(300).withColumn("key", F.expr(key_expr))


@pytest.fixture
def lookup(spark):
    return spark.range(0, 400, 2).selectExpr("id AS key", "'found' AS value")


@pytest.mark.usefixtures("hot_keys_everywhere")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(facts, lookup, how):
    hot_keys = find_hot_keys(facts, "key", 300)
    assert hot_keys == {0: 34, MIN_ID: 10}
    assert rows(salted_join(facts, lookup, "key", hot_keys, how)) == rows(
        facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("hot", [{}, {0: 7}])
def test_fan_out_join_matches_standard_join(facts, hot):
    right_df = facts.toDF("other", "key")
    assert rows(fan_out_join(facts, right_df, "key", hot)) == rows(
        facts.join(right_df, "key")
    )


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_lookup_join_above_broadcast_limit_matches_standard_join(facts, lookup, how):
    assert rows(lookup_join(facts, lookup, "key", 200, how)) == rows(
        facts.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("hot_keys_everywhere", "nothing_broadcast")
def test_salted_join_distributes_hot_key_across_partitions(spark, lookup):
    facts_df = spark.range(4_000).selectExpr("id", "id DIV 4000 AS key")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            facts_df, lookup, "key", find_hot_keys(facts_df, "key", 4_000)
        )
        sizes = [
            size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(sizes) == 4_000 and max(sizes) < 1_600


def test_filter_by_keys_keeps_matching_keys_including_null(spark, facts):
    keys_df = spark.createDataFrame([(None,), (200,), (200,)], "key bigint")
    assert rows(filter_by_keys(facts, keys_df, ["key"]).groupBy("key").count()) == [
        (None, 70),
        (200, 1),
    ]


def test_filter_by_keys_above_broadcast_limit_shuffles_few_unmatched_rows(spark):
    history_df = spark.range(100_000).toDF("key")
    keys_df = spark.range(0, 100_000, 500).toDF("key")

    def run_filter() -> None:
        assert rows(
            filter_by_keys(history_df, keys_df.union(keys_df), ["key"])
        ) == rows(keys_df)

    settings = {
        joins.BROADCAST_SETTING: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        assert collect_execution_metrics(spark, run_filter)["shuffled"] < 10_000


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_hot_keys_above_inline_limit_are_salted_from_a_table(
    facts, lookup, monkeypatch
):
    monkeypatch.setattr(joins, "LISTED_HOT_KEYS", 1)
    hot_keys = find_hot_keys(facts, "key", 300)
    assert rows(hot_keys.rows) == [(MIN_ID, 10), (0, 34)]
    assert rows(salted_join(facts, lookup, "key", hot_keys, "left")) == rows(
        facts.join(lookup, "key", "left")
    )


def test_top_n_ranks_rows_across_partitions(spark):
    scored_df = spark.range(0, 1_000, numPartitions=7).withColumn(
        "stars", F.col("id") % 400
    )
    assert rows(top_n(scored_df, "stars", ["id"], 3)) == [
        (1, 399, 399),
        (2, 799, 399),
        (3, 398, 398),
    ]


@pytest.mark.parametrize("count", ["id % 3", "9000 DIV (id + 50)"])
def test_global_rank_numbers_all_rows_by_descending_count(spark, count):
    counts_df = spark.range(2_000).withColumn("stars", F.expr(count))
    ranked_rows = rows(
        with_global_rank(counts_df, "stars", "id").select("place", "stars")
    )
    assert [rank for rank, _ in ranked_rows] == list(range(2_000))
    assert [(stars,) for _, stars in ranked_rows] == rows(counts_df.select("stars"))[
        ::-1
    ]
