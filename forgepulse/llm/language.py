"""Compression-based language identification.

Each language has a zstandard raw-content dictionary, which is simply sample text of that language.
A text compresses best with the dictionary of its own language.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.expressions import document_id, text_or_empty

UNDETERMINED = "und"
MIN_MARGIN = 0.01

# Limit the number of dictionaries, since all of them are sent to every task.
MAX_LANGUAGES = 512

# Compress in blocks. Otherwise back-references within a long text would outweigh the dictionary.
BLOCK_BYTES = 2048
COMPRESSION_LEVEL = 7
PASSAGE_CHARS = 1024

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
# zstandard stores poorly compressible blocks raw, which would give a short text the same size in
# every language. This padding always saves enough bytes to force compression.
_PADDING = bytes(32)
_WHITESPACE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_IGNORED_BYTES = (string.digits + string.punctuation).encode()


def learn_dictionaries(
    docs: DataFrame, passages: int = 400, dictionary_bytes: int = 1 << 18
) -> dict[str, bytes]:
    """Build a compression dictionary of at most `dictionary_bytes` for each value of `lang`.

    Each dictionary concatenates one passage from each of at most `passages` distinct texts.
    Texts and passages are sampled by text hash, so results are deterministic and duplicates count
    once. Rows with a null `lang` or no letters are ignored.
    """
    labelled_df = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", F.xxhash64("text").alias("draw"))
    counts = (
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return {}

    # Downsample each language to about twice the sample size, so no task ranks a whole language.
    downsample_factors = F.create_map(
        *(F.lit(x) for lang, n in counts for x in (lang, n // (2 * passages) + 1))
    )
    start = F.pmod(
        "draw", F.greatest(F.length("text") - PASSAGE_CHARS + 1, F.lit(1))
    ).cast("int")
    sample_df = (
        labelled_df.filter(
            F.pmod(F.xxhash64("draw"), downsample_factors[F.col("lang")]) == 0
        )
        .select(
            "lang",
            "draw",
            F.substring("text", start + 1, F.lit(PASSAGE_CHARS)).alias("text"),
        )
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= passages)
    )
    dictionaries: dict[str, bytes] = {}
    for lang, _, passage in sorted(sample_df.select("lang", "rank", "text").collect()):
        dictionaries[lang] = dictionaries.get(lang, b"") + _normalise_text(passage)
    return {lang: content[:dictionary_bytes] for lang, content in dictionaries.items()}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each document's language, returning `lang_pred`, `score` and a `rejected` flag.

    The score is the best language's reduction in compressed size relative to the runner-up. With
    a single language, the baseline is compression without a dictionary. Ties are broken by
    language name and score 0. Documents scoring below `min_margin` are rejected. If a text has no
    letters, or there are no dictionaries, it is labelled `und`, scores 0 and is rejected.
    """
    predictions_df = docs.select(
        document_id(), _predict(dictionaries, min_margin).alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows of `docs` that `identify_languages` rejects."""
    return docs.filter(~_predict(dictionaries, min_margin)["rejected"])


def _predict(dictionaries: Mapping[str, bytes], min_margin: float) -> Column:
    languages = sorted(dictionaries)
    contents = [dictionaries[lang] for lang in languages] + [b""] * (
        len(languages) == 1
    )

    def classify(text: str, compressors: list[zstandard.ZstdCompressor]) -> dict:
        if not languages or not any(map(str.isalpha, text)):
            return {"lang_pred": UNDETERMINED, "score": 0.0, "rejected": True}
        data = memoryview(_normalise_text(text) + _PADDING)
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = [
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in compressors
        ]
        best_idx = min(range(len(languages)), key=sizes.__getitem__)
        # Discount the first byte saved, since it may come from rounding sizes to whole bytes.
        margin = max(1 - (sizes.pop(best_idx) + 1) / min(sizes), 0.0)
        return {
            "lang_pred": languages[best_idx],
            "score": margin,
            "rejected": margin < min_margin,
        }

    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_build_compressor(content) for content in contents]
        for texts in batches:
            yield pa.array([classify(text.as_py(), compressors) for text in texts])

    return F.arrow_udf(classify_batches, _PREDICTION_SCHEMA)(text_or_empty())


def _normalise_text(text: str) -> bytes:
    """Fold case and strip digits and punctuation, which reflect genre more than language."""
    return f" {text.casefold()} ".encode().translate(_WHITESPACE_TABLE, _IGNORED_BYTES)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Minimise frame overhead, which would otherwise reduce the margins of short texts.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=BLOCK_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
