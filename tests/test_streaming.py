"""Check that streaming results match batch regardless of batching, order, failures or replays."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forgepulse.cli import STREAMS
from forgepulse.sources import raw_folder
from forgepulse.sources.raw_folder import RawFolder
from forgepulse.streaming.events import IngestEvents
from forgepulse.streaming.rollups import FinalizeDailyTotals, LiveStarRanking
from forgepulse.streaming.sessions import UserSessions
from forgepulse.streaming.windows import StarBursts
from tests.support import RAW_SCHEMA, event, rows, write_raw_files
from tests.work import collect_execution_metrics

DEFINITIONS = {
    "repo-daily": "repo_daily",
    "user-daily": "user_daily",
    "top-repos": "all_time_star_ranking",
    "day-close": "closed_days",
    "hourly-trend": "hourly_trend",
    "star-bursts": "star_bursts",
    "sessions": "user_sessions",
    "dedup": "unique_events",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds an event file to a directory and returns a stream over it."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def append_events(events: list[dict]):
        pq.write_table(
            pa.Table.from_pylist(events, RAW_SCHEMA),
            input_dir / f"{next(file_ids)}.parquet",
        )
        return spark.readStream.schema(
            spark.read.parquet(str(input_dir)).schema
        ).parquet(str(input_dir))

    return append_events


def remove_last_commit(job_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash after writing the batch output."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", sorted(DEFINITIONS.keys() - {"hourly-trend"}))
def test_micro_batch_shuffles_and_writes_only_incremental_data(
    spark, deliver, tmp_path, name
):
    def format_time(second: int) -> str:
        return f"{datetime(2024, 1, 4) + timedelta(seconds=second):%Y-%m-%dT%H:%M:%SZ}"

    # Two days of history with two continuously active hot keys: one bot and one repository.
    offsets = range(0, 170_000, 20)
    history = [
        event("star", 1, second, format_time(second), event_id=second)
        for second in offsets
    ]
    history += [
        event("star", second, 1, format_time(second), event_id=-second)
        for second in offsets[:-400]
    ]
    batch = [
        event("star", user, 1, format_time(170_000), event_id=user)
        for user in range(1, 11)
    ]
    job = STREAMS[name](spark, str(tmp_path / "job"))
    job.run(deliver(history))
    stream_df = deliver(batch)
    metrics = collect_execution_metrics(spark, lambda: job.run(stream_df))
    assert 0 < metrics["written"] < 150 and metrics["shuffled"] < 400


def test_detects_star_burst_spanning_midnight_across_batches(spark, deliver, tmp_path):
    job = StarBursts(spark, str(tmp_path / "job"), min_stargazers=2)
    assert (
        rows(job.catch_up(deliver([event("star", 1, 10, "2024-01-05T23:45:00Z")])))
        == []
    )
    next_day_stars = [
        event("star", user, 10, "2024-01-06T00:44:59Z") for user in (2, 2)
    ]
    assert rows(job.catch_up(deliver(next_day_stars))) == [
        (10, datetime(2024, 1, 5, 23, 45), 2)
    ]


def test_ingest_processes_each_file_exactly_once(spark, tmp_path):
    def ingest(files: dict) -> list[tuple]:
        folder = RawFolder(spark, write_raw_files(tmp_path / "raw", files))
        job = IngestEvents(spark, str(tmp_path / "job"))
        ingested_df = job.catch_up(
            folder.event_stream(f"{job.folder}/aliases", files_per_batch=1)
        )
        return rows(ingested_df.select("file_name", "user_id"))

    duplicates = [event("star", 1, 10)] * 2
    assert (
        ingest({"b.json.gz": [*duplicates, "{cut"], "old/c.json.gz": duplicates})
        == [("b.json.gz", 1)] * 2
    )
    remove_last_commit(tmp_path / "job")
    hidden_files = dict.fromkeys([".a.json.gz", "_a.json.gz"], duplicates[:1])
    assert len(ingest(hidden_files)) == 4
    assert ingest(
        {"a.json.gz": [event("star", 2, 10, "2023-01-01")], "d.json": duplicates}
    ) == [
        (".a.json.gz", 1),
        ("_a.json.gz", 1),
        ("a.json.gz", 2),
        ("b.json.gz", 1),
        ("b.json.gz", 1),
    ]


def test_ingest_resumes_after_oversized_file_threshold_increases(
    spark, tmp_path, monkeypatch
):
    def ingest(name: str, threshold_bytes: int) -> list[tuple]:
        monkeypatch.setattr(raw_folder, "SPREAD_ALWAYS_BYTES", threshold_bytes)
        path = write_raw_files(
            tmp_path / "raw", {name: [event("star", n, 1) for n in range(50)]}
        )
        job = IngestEvents(spark, str(tmp_path / "job"))
        ingested_df = job.catch_up(
            RawFolder(spark, path).event_stream(f"{job.folder}/aliases")
        )
        return rows(ingested_df.groupBy("file_name").count())

    assert ingest("a.json.gz", 10) == [("a.json.gz", 50)]
    assert ingest("b.json.gz", 10**6) == [("a.json.gz", 50), ("b.json.gz", 50)]


def test_late_event_merges_sessions_across_midnight(spark, deliver, tmp_path):
    job = UserSessions(spark, str(tmp_path / "job"))
    start = datetime(2024, 1, 5, 23, 20)
    end = datetime(2024, 1, 6, 0, 20)
    after_gap = datetime(2024, 1, 6, 0, 50, 1)
    first_batch = [
        event("push", 1, 10, f"{time.isoformat()}Z") for time in (start, end, after_gap)
    ]
    assert job.catch_up(deliver(first_batch)).count() == 3
    assert job.catch_up(deliver([event("push", None, 10)])).count() == 3
    merged_df = job.catch_up(deliver([event("push", 1, 20, "2024-01-05T23:50:00Z")]))
    assert rows(merged_df) == [(1, start, end, 3, 2), (1, after_gap, after_gap, 1, 1)]


def test_repository_outside_top_n_can_enter_ranking_later(spark, deliver, tmp_path):
    job = LiveStarRanking(spark, str(tmp_path / "job"), n=1)
    first_batch = [event("star", 1, 10), event("star", 2, 10), event("star", 1, 20)]
    assert rows(job.catch_up(deliver(first_batch))) == [(1, 10, "org/repo10", 2)]
    second_batch = [event("star", user, 20) for user in (1, 2, 3)]
    assert rows(job.catch_up(deliver(second_batch))) == [(1, 20, "org/repo20", 3)]


def test_events_after_grace_period_go_to_late_events_table(spark, deliver, tmp_path):
    file_names = ["2024-01-06-23.json.gz", "2024-01-07-0.json.gz", "unnamed"]
    job = FinalizeDailyTotals(spark, str(tmp_path / "job"))
    totals_df = job.catch_up(
        deliver([event("star", n, 10, file_name=f) for n, f in enumerate(file_names)])
    )
    assert rows(totals_df.select("on_time_events", "late_events", "num_stars")) == [
        (2, 1, 2)
    ]
    assert rows(job.late_events().select("file_name", "user_id")) == [
        (file_names[1], 1)
    ]


@pytest.mark.parametrize("name", ["day-close", "top-repos", "hourly-trend"])
def test_failure_stops_job_and_restores_session_config(spark, deliver, tmp_path, name):
    def fail(*_):
        raise InterruptedError

    job = STREAMS[name](spark, str(tmp_path / "job"))
    original_conf = spark.conf.getAll
    job.table.overwrite = fail
    with pytest.raises(StreamingQueryException):
        job.run(deliver([event("star", 1, 10)]), interval="1 second")
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf
