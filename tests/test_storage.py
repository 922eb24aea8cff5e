"""Tests for output formats, in-place table updates and scratch storage."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgepulse.sources.batch_log import BatchLog, just
from forgepulse.sources.formats import CSV, DELTA
from forgepulse.sources.revised_table import MergeOnReadTable
from forgepulse.sources.scratch import (
    ScratchTable,
    create_scratch_folder,
    get_checkpoint_root,
)
from forgepulse.sources.stored_table import StoredTable
from tests.support import data_files, rows

ID_NAME_SCHEMA = "id int, name string"
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
]
EDGE_CASE_NAMES += ["#a", "null", "\\N", "ノ🌱", "﻿a", "\t", "a\x00b", "x" * 50_000]

D1, D2, D3 = (date(2024, 1, day) for day in (1, 2, 3))
KEY_VALUE_SCHEMA = "date date, key bigint, value bigint"


def test_csv_round_trips_edge_case_names_with_spark_and_stdlib_readers(spark, tmp_path):
    records = list(enumerate(EDGE_CASE_NAMES))
    CSV.write(spark.createDataFrame(records, ID_NAME_SCHEMA), str(tmp_path), "names")
    assert rows(CSV.read(spark, str(tmp_path), "names", ID_NAME_SCHEMA)) == records
    names_by_id = {}
    for path in tmp_path.rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            names_by_id.update(
                {int(row["id"]): row["name"] for row in csv.DictReader(file)}
            )
    assert names_by_id == {row_id: name or "" for row_id, name in records}


@settings(max_examples=4, deadline=None, database=None)
@given(
    names=st.lists(st.text('",\\\r\n\t #aé', max_size=6), min_size=100, max_size=150)
)
def test_csv_round_trips_special_characters(spark, names):
    root = create_scratch_folder(spark, "csv")
    schema = f"{ID_NAME_SCHEMA}, after int"
    records = [(row_id, name, row_id) for row_id, name in enumerate(names)]
    CSV.write(spark.createDataFrame(records, schema), root, "names")
    assert rows(CSV.read(spark, root, "names", schema)) == records


def test_delta_round_trips_edge_case_names(spark, tmp_path):
    if not DELTA.is_available(spark):
        pytest.skip("the session has no Delta Lake connector")
    DELTA.write(
        spark.createDataFrame(enumerate(EDGE_CASE_NAMES), ID_NAME_SCHEMA),
        str(tmp_path),
        "names",
    )
    assert rows(DELTA.read(spark, str(tmp_path), "names", ID_NAME_SCHEMA)) == list(
        enumerate(EDGE_CASE_NAMES)
    )


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    stored_table.overwrite(
        spark.createDataFrame([(D1, None, 1), (D1, 5, 1), (D2, 5, 1)], KEY_VALUE_SCHEMA)
    )
    return stored_table


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, table):
    original_files = data_files(f"{table.path}/date={D2}")
    table.upsert(
        spark.createDataFrame([(D1, None, 2), (D3, 5, 2)], KEY_VALUE_SCHEMA),
        ["date", "key"],
    )
    assert rows(table.read()) == [(D1, None, 2), (D1, 5, 1), (D2, 5, 1), (D3, 5, 2)]
    assert data_files(f"{table.path}/date={D2}") == original_files
    assert not data_files(f"{table.path}_journal")


def test_deleting_last_row_empties_partition(spark, table):
    deletes_df = spark.createDataFrame(
        [(D2, 5, 1, True)], f"{KEY_VALUE_SCHEMA}, deleted boolean"
    )
    table.upsert(deletes_df, ["date", "key"])
    assert rows(table.read()) == [(D1, None, 1), (D1, 5, 1)]


def test_next_upsert_recovers_partition_lost_by_interrupted_upsert(
    spark, table, monkeypatch
):
    def truncate_partition_and_fail(_):
        empty_df = spark.createDataFrame([], "key bigint, value bigint")
        empty_df.write.mode("overwrite").parquet(f"{table.path}/date={D1}")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "overwrite_dates", truncate_partition_and_fail)
        table.upsert(
            spark.createDataFrame([(D1, 5, 2)], KEY_VALUE_SCHEMA), ["date", "key"]
        )
    reopened_table = StoredTable(spark, table.path, KEY_VALUE_SCHEMA)
    reopened_table.upsert(
        spark.createDataFrame([(D2, 5, 3)], KEY_VALUE_SCHEMA), ["date", "key"]
    )
    assert rows(reopened_table.read()) == [(D1, None, 1), (D1, 5, 2), (D2, 5, 3)]


def test_revisions_are_visible_immediately_and_compacted_only_when_final(spark, table):
    mor_table = MergeOnReadTable(table, ["date", "key"])
    base_files = data_files(table.path)
    schema = f"{KEY_VALUE_SCHEMA}, deleted boolean"
    mor_table.revise(
        spark.createDataFrame([(D1, None, 2, False), (D3, 5, 2, False)], schema), 1
    )
    mor_table.revise(
        spark.createDataFrame([(D1, None, 3, False), (D2, 5, 1, True)], schema), 2
    )
    expected = [(D1, None, 3), (D1, 5, 1), (D3, 5, 2)]
    mor_table.fold(before=2, at_least=1)
    assert rows(mor_table.read()) == expected and data_files(table.path) == base_files
    replayed_df = mor_table.look_up(F.col("date") < D3, table.read(), ["key"], before=2)
    assert rows(replayed_df) == [(D1, None, 2), (D1, 5, 1), (D2, 5, 1)]
    mor_table.fold(before=3, at_least=2)
    assert rows(table.read()) == rows(mor_table.read()) == expected


def test_rewriting_batch_overwrites_it_and_history_is_limited_to_its_dates(
    spark, tmp_path
):
    log = BatchLog(spark, str(tmp_path / "log"), KEY_VALUE_SCHEMA)
    log.write(
        spark.createDataFrame([(D1, 5, 0), (D1, 6, 0), (D2, 5, 0)], KEY_VALUE_SCHEMA), 0
    )
    log.write(spark.createDataFrame([(D3, 5, 1)], KEY_VALUE_SCHEMA), 1)
    log.write(spark.createDataFrame([(D3, 5, -1)], KEY_VALUE_SCHEMA), 2)
    log.write(spark.createDataFrame([(D1, 5, 2)], KEY_VALUE_SCHEMA), 2)
    log.write(spark.createDataFrame([(D1, 5, 3)], KEY_VALUE_SCHEMA), 3)
    history_df = log.history(just(2))
    assert rows(history_df) == [(D1, 5, 0, 0), (D1, 5, 2, 2), (D1, 6, 0, 0)]
    assert {path.split("/")[-2] for path in history_df.inputFiles()} == {
        "batch=0",
        "batch=2",
    }
    assert rows(log.history(just(2), "key")) == [(D1, 5, 0, 0), (D1, 5, 2, 2)]


def test_scratch_table_is_stored_under_checkpoint_root_until_discarded(spark):
    scratch = ScratchTable(spark.range(3), "numbers")
    path = Path(scratch.rows.inputFiles()[0].removeprefix("file:"))
    assert path.is_relative_to(get_checkpoint_root(spark).removeprefix("file:"))
    assert scratch.size == 3
    scratch.discard()
    assert not path.parent.exists()


def fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_root(fake_cluster_session({"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(fake_cluster_session({}))
