"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source's budget is first filled with as many full epochs as fit. For the remainder, each
document gets an exponentially distributed key divided by its quality, and documents are selected in
key order until the budget is reached. This is quality-weighted sampling without replacement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.expressions import (
    DOCUMENT_KEY_SCHEMA,
    document_id,
    document_key,
    text_or_empty,
)
from forgepulse.llm.working import checkpoint_to_scratch, with_prefix_sums
from forgepulse.operators.joins import lookup_join

MAX_EPOCHS = 3

# Weights keyed by source name, or a sequence assigned round-robin to sources sorted by name.
Weights = Mapping[str | None, float] | Sequence[float]


def word_count() -> Column:
    """Count the words in the `text` column, splitting on ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))


def prose_ratio() -> Column:
    """Return a simple quality score: the fraction of `text` bytes in letters and whitespace."""
    non_prose = F.regexp_replace(text_or_empty(), r"[\p{L}\s]+", "")
    return 1 - F.try_divide(F.octet_length(non_prose), F.octet_length("text"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `size`, `source_size`, `target`, `copies` and sampled size (`taken`).

    The budget is `share` times the total document size, allocated across sources by `weights`.
    Each target is capped at `max_epochs` times its source's size, and the excess is redistributed
    to the other sources by weight. A source's sampled size is within half a document of its target.

    `size` defaults to `word_count` and `quality` to `prose_ratio`. A null `source` is treated as a
    separate source that sorts last. Sources missing from a `weights` mapping get weight 0.
    Documents with null or non-positive quality are sampled last. Documents with zero or null size
    are included in the full epochs. Sampling keys are hashes of `seed`, id and text, so results are
    deterministic. Duplicate rows get the same key but are counted separately.
    """
    plan_df = _build_mix_plan(
        docs, document_id(), weights, size, quality, share, max_epochs, seed
    )
    return plan_df.selectExpr(
        "payload AS doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs`, each repeated according to its `copies` in `plan_mix`."""
    metadata_hash = F.xxhash64(F.to_json(F.struct("*").dropFields("text")))
    join_key = F.struct(document_key(), metadata_hash).cast(
        f"struct<key: {DOCUMENT_KEY_SCHEMA}, others: long>"
    )
    plan_df = _build_mix_plan(
        docs, join_key, weights, size, quality, share, max_epochs, seed
    )
    keyed_df = docs.select(join_key.alias("payload"), F.struct("*").alias("row"))
    sampled_df = plan_df.filter("copies > 0").select("payload", "copies")
    repeated_rows = F.array_repeat("row", F.col("copies").cast("int"))
    return sampled_df.join(keyed_df.dropDuplicates(["payload"]), "payload").select(
        F.inline(repeated_rows)
    )


def _build_mix_plan(
    docs: DataFrame,
    payload: Column,
    weights: Weights,
    size: Column | None,
    quality: Column | None,
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    size = word_count() if size is None else size
    quality = prose_ratio() if quality is None else quality
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), document_key()), 12) + 0.5
    ) / 2**52
    clamped_quality = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(1e-300)
    )
    doc_sizes_df = docs.select(
        payload.alias("payload"),
        _source_key(F.col("source")).alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        (-F.log(uniform) / clamped_quality).alias("key"),
    )
    doc_sizes_df = checkpoint_to_scratch(doc_sizes_df, "mix-sizes").rows

    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    targets = checkpoint_to_scratch(
        _allocate_target_sizes(
            _assign_weights(source_sizes_df, weights), share, max_epochs
        ),
        "mix-targets",
    )
    cumulative_df = with_prefix_sums(
        doc_sizes_df, ["source"], ["key", "payload"], ahead=F.col("size")
    )
    joined_df = lookup_join(cumulative_df, targets.rows, "source", targets.size)

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_budget = F.col("target") - full_epochs * F.col("source_size")
    is_sampled = F.col("ahead") + F.col("size") / 2 < remaining_budget
    return joined_df.withColumn("copies", full_epochs + is_sampled.cast("long"))


def _source_key(source: Column) -> Column:
    """Return a non-null key that preserves the sort order of `source`, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def _assign_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        source_keys = F.transform(F.lit(list(weights)), _source_key)
        weight = F.try_element_at(
            F.map_from_arrays(source_keys, F.lit(values)), "source"
        )
        return sources_df.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked_df = with_prefix_sums(sources_df, [], ["source"], rank=F.lit(1))
    return ranked_df.withColumn("weight", F.lit(values)[F.col("rank") % len(values)])


def _allocate_target_sizes(
    sources_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source's target is min(`level` * weight, cap).

    Sources reach their caps in order of cap / weight. Assuming that only the first k are capped
    never overestimates the level, so the true level is the maximum over all k.
    """
    sources_df = checkpoint_to_scratch(sources_df, "mix-sources").rows
    total_size, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap = F.col("source_size") * float(max_epochs)
    weighted_df = sources_df.filter("weight > 0").withColumn(
        "capped_at", cap / F.col("weight")
    )
    cumulative_df = with_prefix_sums(
        weighted_df, [], ["capped_at", "source"], caps=cap, weights=F.col("weight")
    )
    uncapped_weight = F.greatest(F.lit(total_weight) - F.col("weights"), "weight")
    (level,) = cumulative_df.agg(
        F.max((share * (total_size or 0) - F.col("caps")) / uncapped_weight)
    ).first()
    target = F.least(cap, F.col("weight") * (level or 0.0))
    return sources_df.select("source", "source_size", target.alias("target"))
