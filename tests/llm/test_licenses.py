"""Tests for license detection against a brute-force comparison of all passages and templates."""

from __future__ import annotations

import random
import re
import textwrap
from functools import cache
from itertools import combinations

import pytest

from forgepulse.llm.license_templates import (
    PROPRIETARY,
    LICENSE_TEXTS,
    default_templates,
)
from forgepulse.llm.licenses import scan_licenses
from forgepulse.llm.queries import licenses, read_corpus_table
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    uses_python_udf,
)
from tests.support import normalize_rows, rows
from tests.work import collect_execution_metrics

TEMPLATES = default_templates()


@cache
def bigrams(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.upper().replace("ICENCE", "ICENSE"))
    return set(zip(words, words[1:])) or set(words)


def reference_license_match(
    doc_id: int | None, text: str | None, templates: list = TEMPLATES
) -> tuple:
    segments = [
        segment
        for segment in re.split(r"\n|(?<=[.!?])\s", text or "")
        if bigrams(segment)
    ]
    template_bigrams, matches = [
        (name, bigrams(template)) for name, template in templates
    ], []
    for start, end in combinations(range(len(segments) + 1), 2):
        grams = bigrams(" ".join(segments[start:end]))
        dice, size, name, overlap = min(
            (-2 * len(grams & t) / (len(grams) + len(t)), -len(t), n, len(grams & t))
            for n, t in template_bigrams
        )
        matches += [(len(grams) - 2 * overlap, dice, size, name, end, -start)] * (
            dice <= -0.8
        )
    names, covered = [], set()
    for *_, name, end, start in sorted(matches):
        if covered.isdisjoint(range(-start, end)):
            names.append(name)
            covered.update(range(-start, end))
    best_license = names[0] if names else None
    dice = max(
        (-match[1] for match in matches if match[3] == best_license), default=0.0
    )
    return doc_id, best_license, dice, sorted(set(names))


def lines(seed: int, count: int) -> str:
    return "\n".join(generate_text(1000 * seed + line, 8) for line in range(count))


def bsd_header(name: str) -> str:
    """Build a standard BSD header with one paragraph per clause and a fictional copyright holder."""
    license_text = "\n".join(LICENSE_TEXTS[name]).replace(
        "the copyright holder", "Acme"
    )
    paragraphs = [
        "Copyright 2020 Acme. All rights reserved.",
        *re.split(r"\n| (?=\d\.)", license_text),
    ]
    comments = (
        textwrap.indent(textwrap.fill(paragraph), "# ") for paragraph in paragraphs
    )
    return "\n#\n".join(comments)


def test_detects_license_files_headers_and_sentences(spark):
    header = "\n#\n".join(f"# {paragraph}" for paragraph in LICENSE_TEXTS["Apache-2.0"])
    texts = {
        "MIT": "Copyright 2020 A. Made-Up\n\n"
        + "\n\n".join(LICENSE_TEXTS["MIT"]).replace(", ", ",\n"),
        "Apache-2.0": f"{header}\n\n{generate_text(1, 500)}",
        "BSD-2-Clause": " ".join(LICENSE_TEXTS["BSD-2-Clause"]),
        "BSD-3-Clause": " ".join(LICENSE_TEXTS["BSD-3-Clause"]).replace(
            "the copyright holder", "Acme"
        ),
        "CC-BY-NC-4.0": f"{generate_text(2, 9000)}. LICENCED under cc by-nc 4.0! {generate_text(3, 40)}",
        "CC-BY-4.0": "Licensed under CC BY 4.0",
        "GPL-2.0": "// SPDX-License-Identifier: GPL-2.0\nint main() {}",
        PROPRIETARY: "(c) 2020 A. Made-Up. All rights reserved.",
        None: "The licence was released under the table, and all rights were lost.",
    }
    result_df = scan_licenses(make_documents(spark, enumerate(texts.values())))
    assert [row[1] for row in rows(result_df)] == list(texts)
    assert not uses_python_udf(result_df)


def test_detects_multiline_license_in_long_text(spark):
    mit = textwrap.fill(" ".join(LICENSE_TEXTS["MIT"]), 60)
    expected = {
        bsd_header("BSD-2-Clause"): ["BSD-2-Clause", PROPRIETARY],
        bsd_header("BSD-3-Clause"): ["BSD-3-Clause", PROPRIETARY],
        mit: ["MIT"],
        mit.replace(" ", "\n\n"): ["MIT"],
        f"Licensed under CC BY 4.0\n{mit}\n{LICENSE_TEXTS['ISC'][0]}": [
            "MIT",
            "ISC",
            "CC-BY-4.0",
        ],
        "This file is licensed\nunder the Boost Software\nLicense, Version 1.0.": [
            "BSL-1.0"
        ],
    }
    texts = (f"{lines(1, 300)}\n{text}\n{lines(2, 300)}" for text in expected)
    actual = rows(scan_licenses(make_documents(spark, enumerate(texts))))
    assert [(row[1], row[3]) for row in actual] == [
        (n[0], sorted(n)) for n in expected.values()
    ]
    assert [row[2] == 1.0 for row in actual] == [True, False, True, True, True, True]


def test_compares_all_line_spans_with_repeated_words(spark):
    rng = random.Random(2)
    templates = [
        (f"T{n}", " ".join(rng.choices("abcd", k=n))) for n in (1, 3, 5, 8, 12)
    ]
    words = [
        letter + sep for letter in "aabbccddx" for sep in (" ", " ", "\n", ". ", "\n\n")
    ]
    docs = [(n, "".join(rng.choices(words, k=rng.randrange(50)))) for n in range(200)]
    expected = [reference_license_match(*doc, templates) for doc in docs]
    assert {row[1] for row in expected} == {None, *dict(templates)}
    assert rows(
        scan_licenses(make_documents(spark, docs), templates)
    ) == normalize_rows(expected)


def test_scan_scales_linearly_with_repeated_lines(spark):
    def measure_work(repeats: int) -> int:
        result_df = scan_licenses(
            make_documents(spark, [(1, "All rights reserved.\n" * repeats)])
        )
        return collect_execution_metrics(spark, result_df.collect)["made"]

    assert measure_work(800) < 2.2 * measure_work(400)


def test_size_pruning_preserves_all_matches(spark):
    rng, texts = random.Random(1), []
    long_templates = [template for template in TEMPLATES if len(template[1]) > 200]
    for _, template in rng.sample(TEMPLATES, 40) + long_templates * 3:
        words = [word for word in template.split() if rng.random() > 0.03]
        truncated = words[: rng.randint(len(words) // 2, 2 * len(words))]
        texts.append(
            " ".join(
                [
                    *truncated,
                    generate_text(len(texts), rng.randrange(len(words) // 2 + 1)),
                ]
            )
        )
    docs = [
        *enumerate(texts),
        (999, "All rights reserved.\nReleased under the MIT License."),
    ]
    docs += [docs[-1], (None, "All rights reserved"), *edge_case_rows()]
    expected = [reference_license_match(*doc) for doc in docs]
    assert 0.3 < sum(row[1] is not None for row in expected) / len(docs) < 0.9
    assert rows(scan_licenses(make_documents(spark, docs))) == normalize_rows(expected)


def test_handles_custom_templates_no_templates_and_empty_input(spark):
    docs_df = make_documents(
        spark, [(1, "Free for good, not for evil."), (2, "All rights reserved.")]
    )
    result_df = scan_licenses(
        docs_df, [("Good", "free for good not for evil"), ("Blank", "")]
    )
    assert rows(result_df) == [(1, "Good", 1.0, ["Good"]), (2, None, 0.0, [])]
    assert rows(scan_licenses(docs_df, []).select("license")) == [(None,), (None,)]
    assert rows(scan_licenses(make_documents(spark, []))) == []
    with pytest.raises(ValueError):
        scan_licenses(docs_df, min_dice=0)


def test_query_finds_documents_mentioning_a_license(spark, medium):
    expected_df = read_corpus_table(spark, medium).filter(
        "text RLIKE '(?i)license|rights reserved'"
    )
    result_df = licenses(spark, medium).filter("license IS NOT NULL")
    assert rows(result_df.select("doc_id")) == rows(expected_df.select("doc_id")) != []
