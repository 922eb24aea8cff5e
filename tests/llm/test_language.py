"""Tests for language identification: held-out accuracy and rejection rules."""

from __future__ import annotations

import zlib

import pytest

from forgepulse.llm.language import (
    drop_unidentified,
    identify_languages,
    learn_dictionaries,
)
from forgepulse.llm.queries import languages, read_corpus_table
from tests.llm.corpus import SYLLABLES, make_documents, edge_case_rows, generate_text
from tests.support import rows

TRAINING_DOCS = [
    (n, generate_text(n, 150, lang), lang) for n in range(20) for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_docs = [
        (1, None, "dd"),
        (2, "12 34", "ee"),
        (3, generate_text(1, 50), None),
    ]
    return learn_dictionaries(make_documents(spark, TRAINING_DOCS + invalid_docs))


def test_training_ignores_unlabelled_non_alphabetic_and_duplicate_texts(
    spark, dictionaries
):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert (
        learn_dictionaries(make_documents(spark, TRAINING_DOCS[::-1] * 2))
        == dictionaries
    )


def test_training_sample_size_is_bounded(spark):
    sampled = learn_dictionaries(make_documents(spark, TRAINING_DOCS), passages=3)
    assert len(sampled) == 3 and all(
        len(content) < 3 * 1400 for content in sampled.values()
    )


def test_identifies_unseen_texts_regardless_of_case_and_label(spark, dictionaries):
    langs = [*SYLLABLES] * 10
    docs = [
        (n, generate_text(100 + n, 15, lang).upper(), "wrong")
        for n, lang in enumerate(langs)
    ]
    predictions = rows(identify_languages(make_documents(spark, docs), dictionaries))
    assert [row[1] for row in predictions] == langs
    assert all(
        0.1 < score <= 1 and not rejected for _, _, score, rejected in predictions
    )


def test_identifies_two_word_texts(spark, dictionaries):
    langs = [*SYLLABLES] * 10
    docs = [(n, generate_text(200 + n, 2, lang)) for n, lang in enumerate(langs)]
    predictions = rows(
        identify_languages(make_documents(spark, docs), dictionaries).drop("score")
    )
    assert predictions == [(n, lang, False) for n, lang in enumerate(langs)]


def test_prediction_uses_full_text(spark, dictionaries):
    docs = [(1, f"{generate_text(50, 3000, 'aa')} {generate_text(51, 9000, 'cc')}")]
    assert (
        identify_languages(make_documents(spark, docs), dictionaries).first().lang_pred
        == "cc"
    )


def test_rejects_texts_without_letters_or_score_margin(spark, dictionaries):
    docs = [(1, None), (2, ""), (3, "12 + 3 😀"), (4, "ωψχ")]
    assert rows(identify_languages(make_documents(spark, docs), dictionaries)) == [
        *((n, "und", 0.0, True) for n in (1, 2, 3)),
        (4, "aa", 0.0, True),
    ]


def test_filter_keeps_edge_case_rows_in_known_language(spark, dictionaries):
    filtered_df = drop_unidentified(
        make_documents(spark, edge_case_rows()), dictionaries
    )
    assert rows(filtered_df) == rows(make_documents(spark, edge_case_rows()[5:]))


def test_handles_single_language_no_languages_and_empty_input(spark, dictionaries):
    docs_df = make_documents(spark, [(1, generate_text(70, 40)), (2, "ωψχ")])
    predictions = rows(
        identify_languages(docs_df, {"aa": dictionaries["aa"]}).drop("score")
    )
    assert predictions == [(1, "aa", False), (2, "aa", True)]
    assert learn_dictionaries(make_documents(spark, [])) == {}
    assert rows(identify_languages(docs_df, {})) == [
        (n, "und", 0.0, True) for n in (1, 2)
    ]
    assert rows(identify_languages(make_documents(spark, []), dictionaries)) == []


def test_query_is_accurate_on_held_out_documents(spark, medium):
    predictions = (
        languages(spark, medium)
        .join(read_corpus_table(spark, medium), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.01 * len(held_out)
