"""Detect benchmark contamination in documents.

Benchmark items are grouped into size classes by word count. For each class, a slightly smaller
window slides over every document, with a stride short enough that at least one window falls
entirely inside any copy of an item. The SimHash of the window's word bigrams is looked up by
Hamming block in an index of item windows at every offset. Each match aligns the item with a
candidate passage, which is then verified with an exact similarity computation.

A single inserted word can move a window's SimHash beyond any useful radius. Each item is therefore
also indexed in the size class of the longest run of words guaranteed to be intact in an edited
copy. Those windows match exactly, so their blocks need no bit-flip variants and add few index rows.

The corpus is only scanned: the index is broadcast, and only candidate passages are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.expressions import (
    count_below,
    document_key,
    case_folded_words,
    indices,
    let,
    evaluate_once,
    shingle_hashes,
    text_or_empty,
)
from forgepulse.llm.window_simhash import (
    BLOCK_BITS,
    BLOCKS,
    MAX_WIDTH,
    block_error_masks,
    block_keys,
    with_window_simhash,
)
from forgepulse.llm.working import checkpoint_to_scratch, with_prefix_sums

HAMMING_RADIUS = 7
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Index rows per broadcast, about 50 bytes each. Larger benchmarks require multiple corpus scans.
INDEX_ROWS = 1_000_000

# Longer items are split into sections so that no single item can exceed `INDEX_ROWS` by much.
SECTION_WORDS = 2_000


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    index_rows: int = INDEX_ROWS,
) -> DataFrame:
    """Return each document's `contaminated` flag, matching `item_ids` and highest `similarity`.

    `benchmark` has `item_id` and `text` columns. Case, punctuation and whitespace are ignored.
    Similarity is the frequency-weighted Jaccard index of the item's and the passage's shingles.
    Candidates include every position where an item-sized window is within `radius` bits of one of
    the item's windows, and every copy that still reaches `min_similarity` after word substitutions,
    insertions or deletions. Each candidate takes the higher score of two passages: one of the
    item's length, and the best-matching shorter or longer one. Clean documents have similarity 0.

    Empty and null texts never match, on either side. An item shorter than a shingle would match by
    chance, so it only matches a document consisting of exactly its words. Items with identical
    words are deduplicated and reported under their lowest id. Items longer than `SECTION_WORDS`
    are split into equal sections, and a match on any section counts as a match on the item.
    """
    contaminated = _find_contaminated_docs(
        docs, benchmark, min_similarity, shingle_words, radius, index_rows
    )
    return (
        docs.select(document_key().alias("key"))
        .join(contaminated, "key", "left")
        .select(
            "key.doc_id",
            F.col("similarity").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    index_rows: int = INDEX_ROWS,
) -> DataFrame:
    """Return the rows of `docs` that `detect_contamination` does not flag."""
    contaminated = _find_contaminated_docs(
        docs, benchmark, min_similarity, shingle_words, radius, index_rows
    )
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed.join(contaminated, "key", "left_anti").select("row.*")


def weighted_jaccard(a: Column, b: Column) -> Column:
    """Compute the weighted Jaccard index of two arrays: sum(min counts) / sum(max counts)."""

    def hash_occurrences(values: Column) -> Column:
        return F.transform(
            values, lambda v, i: F.xxhash64(v, i - count_below(values, v))
        )

    overlap = F.size(
        F.array_intersect(*(let(F.sort_array(arr), hash_occurrences) for arr in (a, b)))
    )
    return let(
        overlap, lambda count: F.try_divide(count, F.size(a) + F.size(b) - count)
    )


def _find_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float,
    shingle_words: int,
    radius: int,
    index_rows: int,
) -> DataFrame:
    """Return the `key`, `item_ids` and `similarity` of each contaminated document."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    hashed = benchmark.select(
        "item_id", F.explode(let(_word_hashes(), _split_into_sections)).alias("hashes")
    )
    items = hashed.groupBy("hashes").agg(F.min("item_id").alias("item_id"))
    min_intact = _min_intact_words(F.size("hashes"), min_similarity, shingle_words)
    items = items.withColumns({"item": F.xxhash64("hashes"), "intact": min_intact})
    items = items.select(
        "*",
        F.inline(F.array_union(*map(_window_size_class, ("size(hashes)", "intact")))),
    )
    is_item_sized = F.col("width") == _window_size_class("size(hashes)")[0].width
    flip_masks = F.when(is_item_sized, F.lit(block_error_masks(radius))).otherwise(
        F.lit([0])
    )
    items = items.withColumn("flips", flip_masks)
    n_rows = (F.size("hashes") - F.col("width") + 1) * BLOCKS * F.size("flips")
    items = with_prefix_sums(items, [], ["width", "item"], rows_before=n_rows)
    items = checkpoint_to_scratch(
        items.withColumn("scan", F.expr(f"rows_before DIV {index_rows}")), "items"
    ).rows

    texts = docs.select(
        document_key().alias("key"), evaluate_once(_word_hashes()).alias("hashes")
    )
    scans = (
        items.groupBy("scan").agg(F.collect_set(F.struct("width", "stride"))).collect()
    )
    scored_dfs = []
    for scan, size_classes in scans or [(0, [(1, 1)])]:
        scan_items = items.filter(F.col("scan") == scan)
        candidates = _align_passages(
            _find_window_matches(
                texts, scan_items, size_classes, radius, shingle_words
            ),
            min_similarity,
        )
        item_lookup = F.broadcast(
            scan_items.select("item", "item_id", "hashes").distinct()
        )
        scored_dfs.append(
            _compare(
                candidates.join(item_lookup, "item"), min_similarity, shingle_words
            )
        )

    verified = reduce(DataFrame.union, scored_dfs).filter(
        F.col("similarity") >= min_similarity
    )
    contaminated = verified.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return checkpoint_to_scratch(contaminated, "leaks").rows


def _find_window_matches(
    texts: DataFrame,
    items: DataFrame,
    size_classes: list,
    radius: int,
    shingle_words: int,
) -> DataFrame:
    """Join text windows (at `start`) to item windows (at `offset`) within `radius` bits."""
    offsets = F.sequence(F.lit(0), F.size("hashes") - F.col("width"))
    index = _explode_hamming_blocks(
        _add_bigram_features(items).withColumn("start", F.explode(offsets))
    )
    block_variants = F.transform("flips", lambda mask: F.col("block").bitwiseXOR(mask))
    index = index.select(
        F.explode(block_variants).alias("block"),
        "item",
        F.size("hashes").alias("item_size"),
        F.col("start").alias("offset"),
        F.col("simhash").alias("item_simhash"),
    )

    classes_sql = ", ".join(
        f"struct({width} AS width, {stride} AS stride)"
        for width, stride in size_classes
    )
    with_classes = _add_bigram_features(texts).selectExpr(
        "*", f"inline(array({classes_sql}))"
    )
    starts = F.sequence(F.lit(0), F.size("hashes") - F.col("width"), "stride")
    eligible = with_classes.filter("width <= size(hashes)")
    windows = _explode_hamming_blocks(eligible.withColumn("start", F.explode(starts)))

    return windows.join(F.broadcast(index), "block").filter(
        f"bit_count(simhash ^ item_simhash) <= {radius}"
        f" AND (item_size >= {shingle_words} OR item_size = size(hashes))"
    )


def _align_passages(matches: DataFrame, min_similarity: float) -> DataFrame:
    """Extract the `passage` aligned with each matched `item`, and `around`, padded for insertions."""

    def slice_passage(margin: Column) -> Column:
        item_start = F.col("start") - F.col("offset")
        slice_start = F.greatest(item_start - margin, F.lit(0))
        return F.slice(
            "hashes",
            slice_start + 1,
            item_start + F.col("item_size") + margin - slice_start,
        )

    max_insertions = F.ceil(F.col("item_size") * (1 / min_similarity - 1)).cast("int")
    passage = slice_passage(F.lit(0)).alias("passage")
    context = slice_passage(max_insertions).alias("around")
    return matches.select("key", "item", passage, context).distinct()


def _compare(pairs: DataFrame, min_similarity: float, shingle_words: int) -> DataFrame:
    """Compute the exact `similarity` of each item's `hashes` to the better of its two passages."""
    for column in ("hashes", "passage", "around"):
        pairs = pairs.withColumn(
            column, evaluate_once(shingle_hashes(F.col(column), shingle_words))
        )
    item = F.col("hashes")
    best_span = let(
        F.sort_array(item),
        lambda target: _best_matching_span("around", target, min_similarity),
    )
    passages = F.array("passage", best_span)
    best_score = F.array_max(
        F.transform(passages, lambda passage: weighted_jaccard(passage, item))
    )
    similarity = F.when(F.col("passage") == item, 1.0).otherwise(best_score)
    return pairs.select("key", "item_id", evaluate_once(similarity).alias("similarity"))


def _best_matching_span(shingles: str, target: Column, min_similarity: float) -> Column:
    """Find the span of `shingles` with the largest margin over `min_similarity` against `target`.

    `target` must be sorted. A shingle scores 1 if it is in `target` and -`min_similarity`
    otherwise, so this is a maximum subarray problem, solved in one pass by Kadane's algorithm.
    """

    def make_span(gain: Column, start: Column, length: Column) -> Column:
        return F.struct(
            gain.alias("gain"), start.alias("start"), length.alias("length")
        )

    def make_state(last: Column, best: Column) -> Column:
        return F.struct(last.alias("last"), F.greatest(last, best).alias("best"))

    def update_state(acc: Column, shingle: Column) -> Column:
        is_match = F.get(target, count_below(target, shingle)) == shingle
        gain = F.when(is_match, 1.0).otherwise(-min_similarity)
        last = acc.last
        extended = make_span(last.gain + gain, last.start, last.length + 1)
        restarted = make_span(gain, last.start + last.length, F.lit(1))
        return let(
            F.when(last.gain > 0, extended).otherwise(restarted),
            lambda s: make_state(s, acc.best),
        )

    empty_span = make_span(F.lit(0.0), F.lit(1), F.lit(0))
    best = F.aggregate(shingles, make_state(empty_span, empty_span), update_state).best
    return let(best, lambda span: F.slice(shingles, span.start, span.length))


def _add_bigram_features(texts: DataFrame) -> DataFrame:
    """Add word bigram hashes. With unigrams, common words would make windows look alike."""
    next_words = F.slice("hashes", 2, F.size("hashes"))
    bigrams = F.zip_with(
        "hashes", next_words, lambda word, next_word: F.xxhash64(word, next_word)
    )
    return texts.withColumn("features", evaluate_once(bigrams))


def _explode_hamming_blocks(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per Hamming `block`, with keys scoped by window width."""
    features = F.slice("features", F.col("start") + 1, F.col("width"))
    blocks = F.explode(block_keys(F.col("simhash")))
    keyed = with_window_simhash(windows, features, step=2).withColumn("block", blocks)
    return keyed.withColumn(
        "block", F.col("block") + F.col("width") * (BLOCKS << BLOCK_BITS)
    )


def _word_hashes() -> Column:
    return F.transform(
        case_folded_words(text_or_empty()), lambda word: F.xxhash64(word)
    )


def _split_into_sections(words: Column) -> Column:
    n_sections = F.ceil(F.size(words) / SECTION_WORDS).cast("int")
    length = F.ceil(F.size(words) / n_sections).cast("int")
    last_start = F.size(words) - length
    return F.transform(
        indices(n_sections),
        lambda i: F.slice(words, F.least(i * length, last_start) + 1, length),
    )


def _min_intact_words(
    n_words: Column, min_similarity: float, shingle_words: int
) -> Column:
    """Return a lower bound on the longest unedited run of words in any sufficiently similar copy.

    An edit invalidates the shingles spanning it in both the item and the copy, which bounds the
    number of edits. The longest run between edits has at least an equal share of the common
    shingles.
    """
    lost_per_edit = max(shingle_words - 1, 1)
    n_shingles = n_words - shingle_words + 1
    # The epsilons keep the bound conservative under floating-point rounding.
    max_edits = F.floor(
        n_shingles * ((1 - min_similarity) / (1 + min_similarity) / lost_per_edit)
        + 1e-9
    )
    min_run = F.ceil(
        min_similarity * (n_shingles + lost_per_edit * max_edits) / (max_edits + 1)
        - 1e-9
    )
    return F.when(
        n_shingles > 0, F.greatest(min_run, F.lit(1)) + shingle_words - 1
    ).otherwise(n_words)


def _window_size_class(n_words: str) -> Column:
    """Return the window `width` and `stride` for `n_words` words, as an array of one struct.

    Each class's minimum size is a third larger than the previous one's. A window spans an even
    number of words, about three quarters of the class's shortest item. The stride is the largest
    that guarantees a full window inside that item.
    """
    size_classes, min_words = [(1, 1, 1)], 2
    while size_classes[-1][1] < 2 * MAX_WIDTH:
        width = 2 * min(math.ceil(3 * min_words / 8), min_words // 2, MAX_WIDTH)
        size_classes.append((min_words, width, min_words - width + 1))
        min_words += max(min_words // 3, 1)
    cases = (
        f"WHEN {n_words} >= {min_words} THEN array(struct({width} AS width, {stride} AS stride))"
        for min_words, width, stride in reversed(size_classes)
    )
    return F.expr(f"CASE {' '.join(cases)} END")
