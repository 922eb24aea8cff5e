"""Tests for event flattening, date and timestamp parsing, and deduplication."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forgepulse.functions.dates import instant, written_date
from forgepulse.operators.cleaning import clean_events, deduplicate_with_counts
from forgepulse.session import temporary_settings
from tests.support import clean_frame, event, raw_frame, rows

DAY = date(2024, 1, 5)
DATES = {
    "2024-01-05T00:30:00Z": DAY,
    "2024-01-05T23:30:00-08:00": DAY,
    "2024-01-05T25:61:00Z": DAY,
    "2024-01-05 whenever": DAY,
    "  2024-1-5 ": DAY,
    "2024-1-5T": DAY,
    "2024-02-29": date(2024, 2, 29),
    "2024-03": date(2024, 3, 1),
    "2024": date(2024, 1, 1),
    **dict.fromkeys(
        [
            "",
            "unknown",
            "2023-02-29T00:00:00Z",
            "2024-01-32",
            "2024-01-05x",
            "2024-01T10:00",
        ]
    ),
    **dict.fromkeys(
        ["17/01/2024", "1705312800", "20240", "+2024-01-05", "2024-001-05", None]
    ),
    **dict.fromkeys(
        ["+024-01-05T00:00:00Z", "2024-01T00:00:00Z", "2024-01-05Z", "2024-01-05\t"]
    ),
}
INSTANTS = {
    "2024-01-05T00:30:00Z": datetime(2024, 1, 5, 0, 30),
    "2024-01-05T23:30:00-08:00": datetime(2024, 1, 6, 7, 30),
    "2024-03-10T02:30:00+05:30": datetime(2024, 3, 9, 21, 0),
    **dict.fromkeys(
        ["2024-01-05", "2024-01-05T00:30:00", "2024-01-05T00:30:00.5Z", None]
    ),
    **dict.fromkeys(
        ["2024-01-05T24:00:00Z", "2024-01-05T23:59:60Z", "2024-01-05T00:30:00Z\n"]
    ),
    **dict.fromkeys(
        [" 2024-01-05T00:30:00Z", "2024-02-30T00:00:00Z", "2024-01-05T00:00:00+99:00"]
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "parse, expected", [(written_date, DATES), (instant, INSTANTS)]
)
def test_parses_dates_and_timestamps_without_raising(spark, parse, expected, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = spark.createDataFrame([(text,) for text in expected], "text string")
        assert dict(rows(df.select("text", parse(F.col("text"))))) == expected


def test_drops_only_events_missing_type_or_date(spark):
    events = [
        event("star", 1, 10),
        event("star", 2, 10, type=None),
        event("star", 3, 10, at="not a date"),
        {**event("push", 4, 10, type=""), "actor": None, "repo": None, "payload": None},
    ]
    assert rows(clean_frame(spark, events)) == [
        ("", None, None, None, None, DAY, None),
        ("WatchEvent", 1, "user1", 10, "org/repo10", DAY, "started"),
    ]


def test_dedup_requires_event_id_and_matching_columns(spark):
    events = [
        event("issue", 1, 10, event_id=1),
        event("issue", 1, 10, "2024-01-05T11:00:00Z", event_id=1, file_name="later"),
        event("issue", 2, 10, event_id=1),
        event("issue", 3, 10),
        event("issue", 3, 10),
    ]
    deduped_df = deduplicate_with_counts(
        clean_events(raw_frame(spark, events), "event_id")
    )
    assert rows(deduped_df.select("user_id", "copies")) == [
        (1, 2),
        (2, 1),
        (3, 1),
        (3, 1),
    ]
