"""Fuzz tests comparing JSON ingestion with a strict parser on corrupted synthetic lines."""

from __future__ import annotations

import json
import random
import re
from collections import Counter

import pytest

from forgepulse.operators.cleaning import flatten
from forgepulse.quality.lines import profile_fields
from forgepulse.sources.raw_folder import RawFolder
from tests.support import event, normalize_rows, rows, write_raw_files

VALID_LINE = json.dumps(
    event("issue", 17, 23, extra={"list": [1.5, {"text": 'é"\\'}], "flag": True})
)
JSON_FRAGMENTS = [
    *'{}[]",:\\ \t\r\x00é',
    "null",
    "{}",
    '"id":',
    "\\u00e9",
    "/**/",
    VALID_LINE,
]
VALUES = ["null", "true", "7", '""', '"7"', str(2**63 - 1), str(2**63)]
KINDS = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}
NESTED_FIELDS = ("actor", "repo", "payload")


def make_fuzzed_line(rng: random.Random) -> str:
    value_match = rng.choice(
        list(re.finditer(r'(?<=: )("[^"\\]*"|\d+|\{[^{}]*\})', VALID_LINE))
    )
    line = (
        VALID_LINE[: value_match.start()]
        + rng.choice(VALUES)
        + VALID_LINE[value_match.end() :]
    )
    offset = rng.choice(
        [0, len(line), rng.randrange(len(line)), rng.randrange(len(line))]
    )
    head, tail = line[:offset], line[offset:]
    return rng.choice(
        [line, head, head + tail[1:], head + rng.choice(JSON_FRAGMENTS) + tail]
    )


def dict_or_empty(value) -> dict:
    return value if isinstance(value, dict) else {}


@pytest.fixture(scope="module")
def lines() -> list[str]:
    rng = random.Random(5)
    return [make_fuzzed_line(rng) for _ in range(5_000)]


@pytest.fixture(scope="module")
def objects(lines) -> list[dict]:
    def parse(line: str) -> dict:
        try:
            return dict_or_empty(json.loads(line))
        except ValueError:
            return {}

    return [parse(line) for line in lines if line.strip(" \t")]


@pytest.fixture
def folder(spark, tmp_path, lines) -> RawFolder:
    return RawFolder(spark, write_raw_files(tmp_path, {"a.json.gz": lines}))


def test_flattened_fields_match_strict_parser(folder, objects):
    def to_string(value) -> str | None:
        return value if value is None or isinstance(value, str) else json.dumps(value)

    def to_long(value) -> int | None:
        return value if type(value) is int and value < 2**63 else None

    def extract_fields(record: dict) -> tuple:
        actor, repo, payload = (
            dict_or_empty(record.get(name)) for name in NESTED_FIELDS
        )
        return (
            to_string(record.get("type")),
            to_long(actor.get("id")),
            to_string(actor.get("login")),
            to_long(repo.get("id")),
            to_string(repo.get("name")),
            to_string(payload.get("action")),
            to_string(record.get("created_at")),
        )

    assert rows(flatten(folder.events())) == normalize_rows(
        map(extract_fields, objects)
    )


def test_field_profile_counts_match_strict_parser(folder, objects):
    counts = Counter()
    for record in objects:
        nested = {
            f"{name}.{k}": v
            for name in NESTED_FIELDS
            for k, v in dict_or_empty(record.get(name)).items()
        }
        counts.update(
            (path, KINDS.get(type(v), "number"))
            for path, v in (record | nested).items()
        )
    profile_df = profile_fields(folder.lines()).drop("in_schema")
    assert rows(profile_df) == normalize_rows(
        (*field, count) for field, count in counts.items()
    )
