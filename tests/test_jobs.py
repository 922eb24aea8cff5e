"""Tests for the rollup job, including interrupted runs, reruns and missing input."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from forgepulse import session
from forgepulse.jobs.daily_rollup import run_daily_rollup
from forgepulse.jobs.publish import (
    publish_rollups,
    count_published_rows,
    read_published_rollups,
)
from forgepulse.plans.rollups import REPO_DAILY, ROLLUPS, USER_DAILY, compute_rollups
from forgepulse.sources.formats import CSV, DELTA, PARQUET
from tests.support import clean_frame, data_files, event, rows, write_raw_files

DAY = date(2024, 1, 5)
FILES = {
    "2024-01-05-0.json.gz": [event("star", 1, 10), event("fork", 2, 10), "not json"],
    "2024-01-05-1.json.gz": [event("star", 1, 10), event("issue", 1, 10)],
}


@pytest.fixture
def raw_dir(tmp_path) -> str:
    return write_raw_files(tmp_path / "raw", FILES)


def test_job_publishes_both_rollups_and_overwrites_partial_output(
    spark, raw_dir, tmp_path
):
    root = tmp_path / "out"
    # Simulate partial output from a run interrupted mid-write.
    for stale_file in (
        "csv/user_aggregates/part-9.csv",
        "parquet/user_aggregates/_temporary/0/x",
    ):
        (root / stale_file).parent.mkdir(parents=True)
        (root / stale_file).write_text("header\nhalf a r")
    report = run_daily_rollup(raw_dir, str(root), spark)
    assert (report.status, report.input_files) == ("done", 2)
    assert ("delta" in report.formats) == DELTA.is_available(spark)
    assert rows(read_published_rollups(spark, str(root))) == [
        ("repo_aggregates", DAY, 10, "org/repo10", 1, 1, 1, 0),
        ("user_aggregates", DAY, 1, "user1", 1, None, 1, 0),
        ("user_aggregates", DAY, 2, "user2", 0, None, 0, 0),
    ]
    for rollup in ROLLUPS:
        read_args = spark, str(root), rollup.name, rollup.schema
        assert rows(CSV.read(*read_args)) == rows(PARQUET.read(*read_args))
    assert not list(root.glob("*/*_aggregates/_temporary"))


def test_run_without_input_warns_and_leaves_output_unchanged(
    spark, raw_dir, tmp_path, caplog
):
    root = str(tmp_path / "out")
    assert run_daily_rollup(str(tmp_path / "missing"), root, spark).status == "skipped"
    assert "does not exist" in caplog.text
    assert count_published_rows(spark, root) == (0, 0)

    run_daily_rollup(raw_dir, root, spark)
    files_before = data_files(root)
    ignored_files_dir = write_raw_files(
        tmp_path / "strays", {"old/a.json.gz": ["{}"], "a.json": ["{}"]}
    )
    assert run_daily_rollup(ignored_files_dir, root, spark).status == "skipped"
    assert "holds no .json.gz files" in caplog.text
    assert data_files(root) == files_before


def test_unreadable_input_preserves_previous_output(spark, raw_dir, tmp_path):
    root = str(tmp_path / "out")
    run_daily_rollup(raw_dir, root, spark)
    files_before = data_files(root)
    # A deliberately corrupted file.
    (tmp_path / "raw/2024-01-05-2.json.gz").write_text("not gzip at all")
    with pytest.raises(Py4JJavaError, match="2024-01-05-2.json.gz"):
        run_daily_rollup(raw_dir, root, spark)
    assert data_files(root) == files_before


def test_failed_publish_preserves_previous_output_in_all_formats(spark, tmp_path):
    roots = {"parquet": f"{tmp_path}/lake", "csv": f"{tmp_path}/exports/daily"}
    old, new = (
        compute_rollups(clean_frame(spark, [event("star", 1, repo)]))
        for repo in (10, 20)
    )
    publish_rollups(old, roots, [PARQUET, CSV])
    files_before = data_files(tmp_path)
    failing_df = new[USER_DAILY].filter("assert_true(user_id < 0) IS NULL")
    with pytest.raises((Py4JJavaError, PySparkException)):
        publish_rollups(new | {USER_DAILY: failing_df}, roots, [PARQUET, CSV])
    assert data_files(tmp_path) == files_before

    publish_rollups(new, roots, [PARQUET, CSV])
    exported_df = spark.read.csv(
        f"{tmp_path}/exports/daily/repo_aggregates", header=True
    )
    assert rows(exported_df.select("repo_id")) == [("20",)]
    assert rows(spark.read.parquet(f"{tmp_path}/lake/repo_aggregates")) == rows(
        new[REPO_DAILY]
    )


def test_delta_is_unavailable_without_connector_even_if_configured(spark, monkeypatch):
    mock_spark = Mock(_jvm=spark._jvm, _jsparkSession=spark._jsparkSession)
    mock_spark.conf = session.DELTA_SETTINGS
    monkeypatch.setattr(DELTA, "name", "no_such_connector")
    assert not DELTA.is_available(mock_spark)
    # ORC ships with Spark, so use it in place of the Delta connector.
    monkeypatch.setattr(DELTA, "name", "orc")
    assert DELTA.is_available(mock_spark)


def test_delta_tables_are_overwritten_in_place_by_connector(
    spark, tmp_path, monkeypatch
):
    # ORC ships with Spark, so use it in place of the Delta connector.
    original_format = DataFrameWriter.format
    monkeypatch.setattr(
        DataFrameWriter,
        "format",
        lambda writer, name: original_format(writer, name.replace("delta", "orc")),
    )
    monkeypatch.setattr(DELTA, "is_available", lambda _: True)
    for repo in (10, 20):
        tables = compute_rollups(clean_frame(spark, [event("star", 1, repo)]))
        assert publish_rollups(tables, str(tmp_path)) == [PARQUET, CSV, DELTA]
    assert sorted(path.name for path in (tmp_path / "delta").iterdir()) == [
        r.name for r in ROLLUPS
    ]
    for rollup in ROLLUPS:
        assert rows(spark.read.orc(f"{tmp_path}/delta/{rollup.name}")) == rows(
            tables[rollup]
        )


def test_published_files_are_clustered_by_date(spark, tmp_path):
    events_df = clean_frame(
        spark, [event("star", n, n, f"2024-01-{1 + n % 9}") for n in range(90)]
    )
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session.temporary_settings(spark, no_coalesce_settings):
        publish_rollups(compute_rollups(events_df), str(tmp_path), [PARQUET])
    stored_df = spark.read.parquet(f"{tmp_path}/parquet/repo_aggregates")
    dates_and_files = rows(stored_df.select("date", "_metadata.file_name").distinct())
    assert len(dates_and_files) == 9 and len({name for _, name in dates_and_files}) > 1


def test_small_rollup_is_coalesced_into_one_file(spark, tmp_path):
    raw_dir = write_raw_files(
        tmp_path, {"a.json.gz": [event("star", n, n) for n in range(500)]}
    )
    with session.temporary_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        run_daily_rollup(raw_dir, str(tmp_path / "out"), spark, [PARQUET, CSV])
    assert len(data_files(tmp_path / "out")) == 4


def test_session_scope_stops_only_sessions_it_created(spark, monkeypatch):
    with session.session_scope() as existing_session:
        assert existing_session.sparkContext is spark.sparkContext
    assert spark.range(1).count() == 1

    owned_session = Mock()
    monkeypatch.setattr(session, "_running_session", lambda: None)
    monkeypatch.setattr(session, "_new_session", lambda: owned_session)
    with pytest.raises(InterruptedError), session.session_scope():
        raise InterruptedError
    owned_session.stop.assert_called_once()
