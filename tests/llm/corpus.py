"""Builders for test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren", "tu", "sha", "vo", "pel"),
    "bb": ("zür", "gach", "ein", "stö", "bru", "weiß", "ock", "hal"),
    "cc": ("être", "qui", "ço", "jeu", "dé", "oux", "ful", "aim"),
}

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "key row data size count start end range turn first label fingerprint hashes width block spans"
    " copies payload target score rejected prediction bigrams dice license similarity item part"
).split()

_DOCUMENT_FIELDS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate synthetic text; texts from different seeds share no passage."""
    rng = random.Random(f"{lang}{seed}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, lang[, source]])` rows, plus the conflicting columns."""
    records = [dict(zip(_DOCUMENT_FIELDS, row)) for row in rows]
    return with_conflicting_columns(
        spark, pa.Table.from_pylist(records, pa.schema(_DOCUMENT_FIELDS))
    )


def with_conflicting_columns(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert `table` to a DataFrame, adding any missing `CONFLICTING_COLUMNS` as strings."""
    for name in CONFLICTING_COLUMNS:
        if name not in table.column_names:
            table = table.append_column(
                name, pa.array([name] * len(table), pa.string())
            )
    return spark.createDataFrame(table).coalesce(3)


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "漢字 😀 É",
        generate_text(900, 12_000),
        generate_text(901, 60),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_id = first_id + len(texts)
    return [
        *rows,
        rows[-1],
        (duplicate_id, generate_text(902, 50)),
        (duplicate_id, generate_text(903, 50)),
        (None, generate_text(904, 50)),
        (None, generate_text(905, 50)),
    ]


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan runs a Python UDF."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
