"""Licence detection using the Dice coefficient of word bigrams.

A licence can be a whole file, a header or one sentence, with arbitrary line wrapping. Texts are
therefore split into segments at line and sentence boundaries, and every run of consecutive segments
is a candidate passage. Sets of sizes a <= b share at most a bigrams, so they can reach a
coefficient t only if a / b >= t / (2 - t). Passages are compared only with templates that pass this
length filter.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.expressions import (
    document_key,
    case_folded_words,
    let,
    evaluate_once,
    shingle_hashes,
    text_or_empty,
)
from forgepulse.llm.license_templates import default_templates

MIN_DICE = 0.8

# Limit the total size of the templates, since they are broadcast.
MAX_TEMPLATE_CHARS = 1 << 23

_SEGMENT_BOUNDARY_PATTERN = r"\n|(?<=[.!?])\s"

_RUN_SCHEMA = (
    "struct<start: int, bigrams: array<long>, familiar: array<long>, grew: boolean>"
)
_SCAN_STATE_SCHEMA = f"struct<n_words: int, runs: array<{_RUN_SCHEMA}>, spans: array<struct<start: int, end: int>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each document's best `license`, its `dice` coefficient and all detected `licenses`.

    `templates` are (licence ID, text) pairs and default to those in `license_templates`. Matching
    ignores case, punctuation, whitespace and the "licence"/"license" spelling. Each passage that
    reaches `min_dice` is assigned only to its most similar template. Ties are broken by the longer
    template, then by licence name.

    A passage's weight is the number of bigrams it shares with its template minus the number it
    does not. Among overlapping passages only the highest-weighted is kept, so the first clauses of
    a licence aren't mistaken for a shorter licence. `license` comes from the highest-weighted
    passage overall, so "All rights reserved" doesn't mask the licence below it. `dice` is the
    maximum over all passages assigned to that licence.

    If nothing matches, as with empty or null text, `license` is null, `dice` is 0 and `licenses` is
    empty.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    templates_df = _build_template_bigrams(
        docs.sparkSession, default_templates() if templates is None else templates
    )
    min_ratio = min_dice / (2 - min_dice) - 1e-9

    # A document's overlap with the template vocabulary bounds any passage-template overlap.
    bigram_sets = [row.template for row in templates_df.collect()]
    vocabulary = ", ".join(f"{bigram}L" for bigram in sorted({0}.union(*bigram_sets)))
    in_vocab_bigrams = F.expr(
        f"transform(bigrams, b -> IF(b IN ({vocabulary}), b, NULL))"
    )
    template_sizes = [len(bigrams) for bigrams in bigram_sets]
    max_overlap = F.least(
        F.size(_distinct_non_null(F.col("familiar"))),
        F.lit(max(template_sizes, default=0)),
    )
    # Disable the prefilter for single-word templates, which never occur in a longer text's bigrams.
    min_overlap = (
        0
        if 1 in template_sizes
        else math.ceil(min_ratio * min(template_sizes, default=1))
    )

    texts_df = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    candidates_df = (
        texts_df.withColumn("bigrams", evaluate_once(_bigram_hashes("text")))
        .withColumn("familiar", evaluate_once(in_vocab_bigrams))
        .withColumn("most_shared", evaluate_once(max_overlap))
        .filter(F.col("most_shared") >= min_overlap)
    )
    matches_df = _match_templates(
        _extract_candidate_passages(candidates_df, min_ratio), templates_df, min_ratio
    ).filter(F.col("dice") >= min_dice)

    return texts_df.join(_resolve_license_matches(matches_df), "key", "left").select(
        "key.doc_id",
        "license",
        F.coalesce("dice", F.lit(0.0)).alias("dice"),
        F.coalesce("licenses", F.array()).alias("licenses"),
    )


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    templates_json = json.dumps(
        [{"license": name, "text": text} for name, text in templates]
    )
    parsed = F.from_json(
        F.lit(templates_json), "array<struct<license: string, text: string>>"
    )
    templates_df = spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
    bigrams = F.array_distinct(_bigram_hashes("text")).alias("template")
    return templates_df.select("license", bigrams).filter("size(template) > 0")


def _match_templates(
    passages_df: DataFrame, templates_df: DataFrame, min_ratio: float
) -> DataFrame:
    """Compute `dice` for each passage-template pair whose size ratio is at least `min_ratio`."""
    passage_size = F.size("bigrams")
    template_size = F.size("template")
    min_size = template_size * min_ratio
    max_size = template_size / min_ratio
    size_classes = F.sequence(_size_class(min_size), _size_class(max_size))
    binned_templates_df = F.broadcast(
        templates_df.withColumn("size_class", F.explode(size_classes))
    )
    pairs_df = passages_df.withColumn("size_class", _size_class(passage_size)).join(
        binned_templates_df, "size_class"
    )
    overlap = F.size(F.array_intersect("bigrams", "template"))
    overlaps_df = pairs_df.filter(passage_size.between(min_size, max_size)).withColumn(
        "shared", evaluate_once(overlap)
    )
    return overlaps_df.withColumn(
        "dice", 2 * F.col("shared") / (passage_size + template_size)
    )


def _size_class(size: Column) -> Column:
    return F.floor(2 * F.log2(size))


def _resolve_license_matches(matches_df: DataFrame) -> DataFrame:
    """Resolve overlapping matches and return `license`, `dice` and `licenses` for each `key`."""

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        has_overlap = F.exists(
            acc, lambda m: (m.start < match.end) & (match.start < m.end)
        )
        return F.when(has_overlap, acc).otherwise(F.concat(acc, F.array(match)))

    similarity_order = -F.col("dice"), -F.size("template"), F.col("license")
    weight = 2 * F.col("shared") - F.size("bigrams")
    # On a tie, a nested match sorts before the match that contains it.
    sort_key = F.struct(
        -weight, *similarity_order, "end", -F.col("start"), "start", "dice"
    )
    ranked_df = matches_df.withColumn(
        "pair", evaluate_once(F.struct(*similarity_order, sort_key.alias("match")))
    )
    best_matches_df = ranked_df.groupBy("key", "start", "end").agg(
        F.min("pair").match.alias("match")
    )
    doc_matches_df = best_matches_df.groupBy("key").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    disjoint_matches = F.aggregate(
        "matches", F.slice("matches", 1, 1), append_if_disjoint
    )
    best_license = F.col("matches")[0].license
    return doc_matches_df.select(
        "key",
        best_license.alias("license"),
        F.array_max(
            F.filter("matches", lambda match: match.license == best_license).dice
        ).alias("dice"),
        F.sort_array(F.array_distinct(disjoint_matches.license)).alias("licenses"),
    )


def _extract_candidate_passages(texts_df: DataFrame, min_ratio: float) -> DataFrame:
    """Return each candidate passage's distinct `bigrams` and word range [`start`, `end`)."""
    segments = F.filter(
        F.transform(F.split("text", _SEGMENT_BOUNDARY_PATTERN), _normalised_words),
        lambda s: F.size(s) > 0,
    )
    segmented_df = texts_df.withColumn("pieces", evaluate_once(segments)).withColumn(
        "words", F.flatten("pieces")
    )
    # Put the spans in their own column so that exploding them doesn't copy the text for each span.
    spans_df = segmented_df.withColumn(
        "spans", evaluate_once(_find_candidate_spans(min_ratio))
    ).select("*", F.inline("spans"))
    slice_start = F.col("start") + 1
    n_bigrams = F.col("end") - F.col("start") - 1
    unigram = F.array(F.xxhash64(F.slice("words", slice_start, 1)))
    bigrams = F.when(
        n_bigrams > 0, F.slice("bigrams", slice_start, n_bigrams)
    ).otherwise(unigram)
    return spans_df.select(
        "key", "start", "end", evaluate_once(F.array_distinct(bigrams)).alias("bigrams")
    )


def _find_candidate_spans(min_ratio: float) -> Column:
    """Find runs of segments (`pieces`) with enough in-vocabulary bigrams (`familiar`) in one pass.

    Each segment extends the active runs and starts a new one. A match shares at least `min_ratio`
    of its bigrams with a template, so a run is pruned once even the maximum overlap (`most_shared`)
    could not reach that ratio. Runs that contain a shorter run with the same bigrams are dropped,
    so repeated lines don't inflate the number of passages.
    """
    max_overlap = F.col("most_shared")

    def can_extend(run: Column) -> Column:
        return (
            F.size(run.bigrams) - F.least(F.size(run.familiar), max_overlap)
            <= max_overlap / min_ratio - max_overlap
        )

    def is_candidate(run: Column) -> Column:
        return run.grew & (F.size(run.familiar) >= F.size(run.bigrams) * min_ratio)

    def prune_runs(runs: Column) -> Column:
        def differs_from_next(run: Column, i: Column) -> Column:
            return ~F.size(run.bigrams).eqNullSafe(F.size(F.get(runs, i + 1).bigrams))

        return F.filter(
            runs, lambda run, i: can_extend(run) & differs_from_next(run, i)
        )

    def process_segment(state: Column, segment: Column) -> Column:
        start, n_words = state.n_words, F.size(segment)

        def extend_run(run: Column) -> Column:
            in_vocab_bigrams = F.array_union(
                run.familiar, _distinct_non_null(F.slice("familiar", start, n_words))
            )
            return let(
                F.array_union(run.bigrams, F.slice("bigrams", start, n_words)),
                lambda bigrams: _run_struct(
                    run.start,
                    bigrams,
                    in_vocab_bigrams,
                    F.size(bigrams) > F.size(run.bigrams),
                ),
            )

        def to_span(run: Column) -> Column:
            return F.struct(run.start.alias("start"), (start + n_words).alias("end"))

        def build_next_state(runs: Column) -> Column:
            new_spans = F.transform(F.filter(runs, is_candidate), to_span)
            spans = F.when(
                F.size(new_spans) > 0, F.concat(state.spans, new_spans)
            ).otherwise(state.spans)
            return F.struct(start + n_words, runs, spans)

        segment_slices = (
            F.slice(name, start + 1, n_words - 1) for name in ("bigrams", "familiar")
        )
        new_run = F.array(
            _run_struct(start, *map(_distinct_non_null, segment_slices), F.lit(True))
        )
        return let(
            let(F.concat(F.transform(state.runs, extend_run), new_run), prune_runs),
            build_next_state,
        )

    initial_state = F.expr(f"CAST(struct(0, array(), array()) AS {_SCAN_STATE_SCHEMA})")
    return F.aggregate(
        "pieces", initial_state, process_segment, lambda state: state.spans
    )


def _run_struct(
    start: Column, bigrams: Column, in_vocab_bigrams: Column, has_new_bigrams: Column
) -> Column:
    fields = {
        "start": start,
        "bigrams": bigrams,
        "familiar": in_vocab_bigrams,
        "grew": has_new_bigrams,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _distinct_non_null(hashes: Column) -> Column:
    """Return the distinct non-null values of an array."""
    return F.array_except(hashes, F.array(F.lit(None).cast("long")))


def _normalised_words(text: Column) -> Column:
    return case_folded_words(F.regexp_replace(text, "(?i)icence", "icense"))


def _bigram_hashes(text: str) -> Column:
    return shingle_hashes(_normalised_words(F.col(text)), 2)
