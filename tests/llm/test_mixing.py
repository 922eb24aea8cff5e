"""Tests for source mixing: targets against a water-filling reference, and sampling guarantees."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from forgepulse.llm.mixing import mix_sources, plan_mix
from forgepulse.llm.queries import read_corpus_table, source_mix
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    uses_python_udf,
)
from tests.support import rows

WEIGHTS = (5, 2, 1)


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(WEIGHTS))
    )
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        level = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in uncapped
            if level * weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | {name: level * weights[name] for name in uncapped}
        capped |= over_cap


def check_plan(plan: list, docs: list[tuple]) -> None:
    doc_metadata = {
        doc_id: (len((text or "").encode().split()), s) for doc_id, text, _, s in docs
    }
    by_source = defaultdict(list)
    for row in plan:
        size, source = doc_metadata.pop(row.doc_id)
        assert row.size == size and row.taken == row.copies * size and row.copies <= 3
        by_source[source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group = by_source[source]
        assert all(
            (r.source_size, r.target) == pytest.approx((sizes[source], target))
            for r in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
        assert max(row.copies for row in group) - min(row.copies for row in group) <= 1
    assert not doc_metadata


def test_redistributes_capped_excess_and_approximates_source_targets(
    spark, no_coalescing, nothing_broadcast
):
    counts = {"": 2, "B": 300, "a": 40, "b": 35, "😀": 5, "～": 3, None: 20}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [
        (n, generate_text(n, 1 + n % 30), None, source)
        for n, source in enumerate(sources)
    ]
    docs += [
        (-1, None, None, "a"),
        (-2, " ", None, "empty"),
        (-3, "a\xa0b\x0bc", None, "a"),
    ]
    plan_df = plan_mix(make_documents(spark, docs), WEIGHTS)
    check_plan(plan_df.collect(), docs)
    assert rows(plan_mix(make_documents(spark, docs[::-1]), WEIGHTS)) == rows(plan_df)
    assert not uses_python_udf(plan_df)


def test_sampling_respects_quality_scores_and_named_weights(spark):
    sources = ["kept"] * 3000 + [None] * 100
    docs_df = make_documents(
        spark, [(n, "one two", None, source) for n, source in enumerate(sources)]
    )
    quality = F.lit([4.0, 1.0, None])[F.col("doc_id") % 3]
    plan_df = plan_mix(docs_df, {"kept": 1, "absent": 9}, quality=quality, share=0.1)
    sampled_ids = [row.doc_id for row in plan_df.filter("copies > 0").collect()]
    by_quality = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert len(sampled_ids) == 310 and max(sampled_ids) < 3000
    assert 2.7 < by_quality[0] / by_quality[1] < 5 and by_quality[2] == 0


def test_mix_replicates_full_rows_according_to_plan(spark):
    docs = [
        (*row, None, "rare") for row in edge_case_rows() if len(row[1] or "") < 10_000
    ]
    docs += [(n, generate_text(n, 100), "aa", "wide") for n in range(40)]
    mixed_df = mix_sources(make_documents(spark, docs), WEIGHTS)
    assert rows(mixed_df.filter("source = 'rare'")) == rows(
        make_documents(spark, docs[:-40] * 3)
    )
    assert rows(
        mixed_df.filter("source = 'wide'").agg(F.count("*"), F.count_distinct("doc_id"))
    ) == [(34, 34)]


def test_handles_empty_input_and_null_text(spark):
    assert rows(plan_mix(make_documents(spark, []), WEIGHTS)) == []
    assert rows(plan_mix(make_documents(spark, [(1, None)]), WEIGHTS)) == [
        (1, 0, 0, 0.0, 0, 0)
    ]


def test_query_meets_source_targets(spark, small):
    docs = rows(
        read_corpus_table(spark, small).select("doc_id", "text", "lang", "source")
    )
    check_plan(source_mix(spark, small).collect(), docs)
