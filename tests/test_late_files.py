"""Tests for the jobs that process late-arriving files, including interrupted runs and reruns."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest
from forgepulse.jobs.late_files import FullRefresh, LateFileUpdate, read_new_events
from forgepulse.jobs.publish import compute_published_daily_totals
from forgepulse.jobs.resent_files import ReplaceableRollups
from forgepulse.plans.rollups import REPO_DAILY, USER_DAILY
from forgepulse.sources.delivery_log import DeliveryLog
from forgepulse.sources.formats import PARQUET
from forgepulse.sources.raw_folder import RawFolder
from tests.support import (
    clean_frame,
    data_files,
    event,
    raw_frame,
    rows,
    write_raw_files,
)

DAY, NEXT_DAY = date(2024, 1, 5), date(2024, 1, 6)
INITIAL_EVENTS = [
    event("star", 1, 10, file_name="a"),
    event("issue", 1, 10, file_name="a"),
    event("star", 1, 20, file_name="a"),
    event("pr", 2, None, "2024-01-06", name=None, file_name="b"),
]
LATE_EVENTS = [
    event("star", 1, 10, file_name="c"),
    event("issue", 1, 10, file_name="c"),
    event("star", 1, 20, file_name="c"),
    event("push", 3, 30, file_name="c"),
]
LATER_EVENTS = [event("pr", 2, None, "2024-01-06", name=None, file_name="d")]


def test_refresh_skips_ingested_files_and_is_idempotent(spark, tmp_path):
    job = FullRefresh(spark, str(tmp_path), [PARQUET])
    assert job.refresh(raw_frame(spark, INITIAL_EVENTS))
    assert job.refresh(raw_frame(spark, INITIAL_EVENTS + LATE_EVENTS))
    files_before = data_files(tmp_path / "parquet")
    assert not job.refresh(raw_frame(spark, LATE_EVENTS))
    assert data_files(tmp_path / "parquet") == files_before
    assert rows(compute_published_daily_totals(spark, job.root)) == [
        (DAY, 3, 2, 2, 0, 2, 0, 2),
        (NEXT_DAY, 1, 1, 0, 0, 0, 1, 0),
    ]


def test_merge_deduplicates_stars_and_sets_change_kind(spark, tmp_path):
    job = LateFileUpdate(spark, str(tmp_path), REPO_DAILY)
    initial_deliveries = job.merge(raw_frame(spark, INITIAL_EVENTS))
    assert (
        rows(job.stored.changes(initial_deliveries).select("change_kind"))
        == [("inserted",)] * 3
    )
    late_deliveries = job.merge(raw_frame(spark, INITIAL_EVENTS + LATE_EVENTS))
    files_before = data_files(job.stored.table.path)
    rerun_deliveries = job.merge(raw_frame(spark, LATE_EVENTS))
    assert (list(late_deliveries), list(rerun_deliveries)) == ([1], [])
    assert data_files(job.stored.table.path) == files_before
    assert rows(job.stored.changes(rerun_deliveries)) == []
    assert rows(
        job.stored.read_with_change_kind(late_deliveries).drop("repo_name")
    ) == [
        (DAY, 10, 1, 0, 2, 0, "updated"),
        (DAY, 20, 1, 0, 0, 0, "unchanged"),
        (DAY, 30, 0, 0, 0, 0, "inserted"),
        (NEXT_DAY, None, 0, 0, 0, 1, "unchanged"),
    ]


def test_backfill_rewrites_only_affected_date_partitions(spark, tmp_path):
    job = LateFileUpdate(spark, str(tmp_path), USER_DAILY)
    table = job.stored.table
    job.backfill(raw_frame(spark, INITIAL_EVENTS))
    files_before = data_files(f"{table.path}/date={NEXT_DAY}")
    result_df = job.stored.read_with_rebuilt(
        job.backfill(raw_frame(spark, INITIAL_EVENTS + LATE_EVENTS))
    )
    assert rows(result_df.select("date", "rebuilt").distinct()) == [
        (DAY, True),
        (NEXT_DAY, False),
    ]
    assert data_files(f"{table.path}/date={NEXT_DAY}") == files_before
    assert rows(table.read()) == rows(
        USER_DAILY.compute(clean_frame(spark, INITIAL_EVENTS + LATE_EVENTS))
    )


@pytest.mark.parametrize("update", [LateFileUpdate.merge, LateFileUpdate.backfill])
@pytest.mark.parametrize("stop", ["recorded", "writing", "published"])
def test_retry_after_interrupted_update_does_not_double_count(
    spark, tmp_path, update, stop
):
    def mark_or_fail(kind: str, number: int) -> None:
        if kind == stop:
            raise InterruptedError
        DeliveryLog._mark(failing_job.deliveries, kind, number)

    job, failing_job = (
        LateFileUpdate(spark, str(tmp_path), REPO_DAILY) for _ in range(2)
    )
    failing_job.deliveries._mark = mark_or_fail
    if stop == "writing":
        failing_job.stored.table.overwrite_dates = Mock(side_effect=InterruptedError)

    update(job, raw_frame(spark, INITIAL_EVENTS))
    with pytest.raises(InterruptedError):
        update(failing_job, raw_frame(spark, LATE_EVENTS))
    update(job, raw_frame(spark, LATE_EVENTS + LATER_EVENTS))
    all_events_df = clean_frame(spark, INITIAL_EVENTS + LATE_EVENTS + LATER_EVENTS)
    assert rows(job.stored.table.read()) == rows(REPO_DAILY.compute(all_events_df))


def test_uncommitted_delivery_does_not_affect_rollup(spark, tmp_path, monkeypatch):
    job = LateFileUpdate(spark, str(tmp_path), REPO_DAILY)
    job.merge(raw_frame(spark, INITIAL_EVENTS))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DeliveryLog, "_mark", Mock(side_effect=InterruptedError))
        job.merge(raw_frame(spark, LATE_EVENTS))
    job.merge(raw_frame(spark, LATER_EVENTS))
    expected_df = REPO_DAILY.compute(clean_frame(spark, INITIAL_EVENTS + LATER_EVENTS))
    assert rows(job.stored.table.read()) == rows(expected_df)


def test_processed_files_are_not_read_again(spark, tmp_path):
    job = LateFileUpdate(spark, str(tmp_path / "out"), REPO_DAILY)
    raw_dir = write_raw_files(tmp_path / "raw", {"a 1.json.gz": [event("star", 1, 10)]})
    job.merge(read_new_events(RawFolder(spark, raw_dir), job.deliveries))
    # Corrupt the processed file so that reading it again would fail.
    (tmp_path / "raw/a 1.json.gz").write_text("not gzip at all")
    write_raw_files(tmp_path / "raw", {"b 1.json.gz": [event("star", 2, 10)]})
    new_events_df = read_new_events(RawFolder(spark, raw_dir), job.deliveries)
    assert rows(new_events_df.select("file_name", "actor.id")) == [("b 1.json.gz", 2)]


def test_larger_redelivered_file_replaces_old_events_after_interrupted_run(
    spark, tmp_path
):
    job, failing_job = (ReplaceableRollups(spark, str(tmp_path)) for _ in range(2))
    failing_job.tables[USER_DAILY].overwrite_dates = Mock(side_effect=InterruptedError)
    larger_redelivery = [
        event("star", 1, 10, file_name="b"),
        event("fork", 4, 10, file_name="b"),
    ]
    same_size_redelivery = [event("push", 9, 90, file_name="a")] * 3
    job.apply(raw_frame(spark, INITIAL_EVENTS))
    with pytest.raises(InterruptedError):
        failing_job.apply(raw_frame(spark, larger_redelivery + same_size_redelivery))
    job.apply(raw_frame(spark, larger_redelivery + same_size_redelivery))
    for rollup, stored_df in job.read().items():
        assert rows(stored_df) == rows(
            rollup.compute(clean_frame(spark, INITIAL_EVENTS[:3] + larger_redelivery))
        )
