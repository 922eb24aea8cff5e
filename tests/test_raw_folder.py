"""Tests for hourly file discovery and parsing. Malformed lines and corrupt files are synthetic."""

from __future__ import annotations

import gzip
import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from forgepulse.operators.cleaning import clean_events, flatten
from forgepulse.quality.lines import profile_fields, quarantine
from forgepulse.sources import raw_folder
from forgepulse.sources.raw_folder import RawFolder, exclude_corrupt_files
from tests.awkward import MALFORMED_LINES
from tests.support import event, normalize_rows, rows, write_raw_files

NON_OBJECT_LINES = [
    "7",
    "null",
    '[{"type":"A"}]',
    '{"type":"A"',
    '{"type":"A"}}',
    '{"type":"A"} x',
    '{"type":"A"},{"type":"B"}',
    '{"type":"A"},"repo":{"id":1}',
    '{"type":"A"}],"x":[1',
    '{"type":"A"}],"closed":true} junk',
    '{"type":"A"},{"closed":true}]} junk',
    '{"type":"A"},{"x":[1',
    "{'type':'A'}",
    '{"type":"A","size":NaN}',
    '{"type":"A","payload":{"action":"x",},"created_at":"2024"}',
    '{"type":"A","actor":{"id":01}}',
    '{"type":"A\\q,"created_at":"2024"}',
]


def parse_raw_lines(spark, tmp_path, lines: list) -> list[tuple]:
    return rows(
        flatten(
            RawFolder(spark, write_raw_files(tmp_path, {"a.json.gz": lines})).events()
        )
    )


def test_reads_only_top_level_gzip_json_files(spark, tmp_path):
    input_names = ["2024-01-05-0.json.gz", "odd name+%41é.json.gz"]
    ignored_names = ["a.JSON.GZ", "a.json.gz.tmp"]
    ignored_names += [
        f"{subfolder}/a.json.gz" for subfolder in ("old", "day=1", "b.json.gz")
    ]
    files = {name: [event("star", 1, 10)] for name in input_names + ignored_names}
    folder = RawFolder(spark, write_raw_files(tmp_path / "raw files", files))
    assert sorted(folder.input_files) == input_names
    assert rows(folder.events().select("file_name")) == [
        (name,) for name in input_names
    ]


def test_reads_files_spark_treats_as_hidden(spark, tmp_path):
    input_names = [".a.json.gz", "_a b%.json.gz", "copy-of-_a b%.json.gz"]
    files = {name: ["{}"] for name in [*input_names, "_old/a.json.gz", "_notes.txt"]}
    folder = RawFolder(spark, write_raw_files(tmp_path, files))
    assert sorted(folder.input_files) == input_names
    assert rows(folder.events().select("file_name")) == [
        (name,) for name in input_names
    ]
    assert rows(folder.just(input_names[1:2]).events().select("file_name")) == [
        (input_names[1],)
    ]


def test_non_object_lines_parse_to_nulls_and_blank_lines_are_skipped(spark, tmp_path):
    actual = parse_raw_lines(spark, tmp_path, [*NON_OBJECT_LINES, "", " \t"])
    assert actual == [(None,) * 7] * len(NON_OBJECT_LINES)


def test_type_mismatch_does_not_affect_other_fields(spark, tmp_path):
    lines = [
        {"type": "A", "actor": {"id": "2", "login": "text id"}, "extra": {"deep": [1]}},
        {
            "type": "B",
            "actor": {"id": 1.5, "login": True},
            "repo": {"id": 2**63, "name": "big"},
        },
        {"type": "C", "actor": [{"id": 1}], "payload": "text", "created_at": "kept"},
        {
            "TYPE": "D",
            "payload": {"action": 5},
            "repo": {"id": 2**63 - 1, "name": 'é"\n'},
        },
        '{"type":\r"E"}\r',
    ]
    assert parse_raw_lines(spark, tmp_path, lines) == [
        (None, None, None, 2**63 - 1, 'é"\n', "5", None),
        ("A", None, "text id", None, None, None, None),
        ("B", None, "true", None, "big", None, None),
        ("C", None, None, None, None, None, "kept"),
        ("E", None, None, None, None, None, None),
    ]


def test_string_id_is_cast_to_event_id(spark, tmp_path):
    path = write_raw_files(
        tmp_path, {"a.json.gz": [{"id": "70200000007"}, {"id": "x"}]}
    )
    assert rows(RawFolder(spark, path).events().select("event_id")) == [
        (None,),
        (70200000007,),
    ]


def test_oversized_file_is_parsed_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_folder, "SPREAD_ALWAYS_BYTES", 1_000)
    files = {
        "big.json.gz": [event("star", n, 1) for n in range(2_000)],
        "small.json.gz": ["{}"],
    }
    events_df = RawFolder(spark, write_raw_files(tmp_path, files)).events()
    by_file = events_df.withColumn("task", F.spark_partition_id()).groupBy("file_name")
    big_stats, small_stats = rows(by_file.agg(F.count("*"), F.count_distinct("task")))
    assert big_stats[1] == 2_000 and big_stats[2] > 1
    assert small_stats[1:] == (1, 1)


def test_corrupt_file_fails_read_unless_recorded_and_excluded(spark, tmp_path):
    valid_gzip = gzip.compress(
        "\n".join(json.dumps(event("star", n, n)) for n in range(9_000)).encode()
    )
    corrupt_files = {
        "cut": valid_gzip[: len(valid_gzip) // 2],
        "empty": b"",
        "no end": valid_gzip[:-1],
        "text": b"{}",
    }
    for name, content in (corrupt_files | {"whole": valid_gzip}).items():
        (tmp_path / f"{name}.json.gz").write_bytes(content)
    with pytest.raises(Py4JJavaError, match="cut.json.gz"):
        RawFolder(spark, str(tmp_path), only=["cut.json.gz"]).events().count()

    valid_folder, excluded = exclude_corrupt_files(
        RawFolder(spark, str(tmp_path)), f"{tmp_path}/broken"
    )
    assert excluded == tuple(f"{name}.json.gz" for name in corrupt_files)
    assert [row[0] for row in rows(spark.read.parquet(f"{tmp_path}/broken"))] == list(
        excluded
    )
    assert rows(valid_folder.events().groupBy("file_name").count()) == [
        ("whole.json.gz", 9_000)
    ]


def test_every_line_is_parsed_or_quarantined_with_raw_text(spark, tmp_path):
    lines = [
        *MALFORMED_LINES,
        *NON_OBJECT_LINES,
        '{"type":"A"}',
        json.dumps(event("star", 1, 10)),
    ]
    folder = RawFolder(spark, write_raw_files(tmp_path / "raw", {"a.json.gz": lines}))
    quarantine(folder.lines(), str(tmp_path / "quarantine"))
    quarantined = rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("line", "reason")
    )
    assert len(quarantined) + clean_events(folder.events()).count() == len(lines)
    reasons = dict(quarantined)
    assert {reasons[line] for line in NON_OBJECT_LINES} == {"not_object"}
    assert [reasons[x] for x in (" \t", "{}", '{"type":"A"}')] == [
        "blank",
        "no_type",
        "bad_date",
    ]


def test_profile_distinguishes_json_types_from_lookalike_strings(spark):
    lines = [
        '{"a":"12","a":"true","b 12":12,"payload":"{\\"x\\":1}","org":{"deep":1}}',
        '{"a":null,"payload":{"action":[],"n":false,"n":true,"body":"%s"}}'
        % ('\\"y' * 20_000),
        *NON_OBJECT_LINES,
        '{"a":"bad \\q escape"}',
        '{"a":"raw \t tab"}',
    ]
    profile_df = profile_fields(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )
    assert rows(profile_df) == normalize_rows(
        [
            ("a", "string", 1, False),
            ("a", "null", 1, False),
            ("b 12", "number", 1, False),
            ("org", "object", 1, False),
            ("payload", "string", 1, True),
            ("payload", "object", 1, True),
            ("payload.action", "array", 1, True),
            ("payload.n", "boolean", 1, False),
            ("payload.body", "string", 1, False),
        ]
    )
