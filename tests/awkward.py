"""A synthetic dataset with frequent edge cases; its malformed text is intentional.

Low-cardinality users, repositories and timestamps make ties, duplicates and same-second renames
likely. The keys are skewed: one user and one repository each have about a third of the events.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tests.support import KINDS, event

USERS = [None, -3, 0, 2**62, *range(1, 40)]
REPOS = [None, -3, 0, 2**62, *range(1, 30)]
DAYS = [
    date(2023, 12, 29),
    *(date(2024, 1, d) for d in (1, 4, 5, 6, 20, 21, 24, 25, 30, 31)),
]
NAMES = [
    None,
    "",
    "no-slash",
    "/x",
    "a/b/c",
    'q,"u"\\/x ',
    " é/ノ🌱",
    "￮/x",
    "l\r\nf/x",
    "A/B",
]
LOGINS = [None, "", "ci[bot]", "ci[bot] ", "ci[BOT]", "Ünï"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "1705312800",
    "12345",
    "+2024-01-05",
    "2024",
    "2024-1",
    " 2024-1-5 ",
    "2024-01-06",
    "2024-01-05x",
    "2024-02-30T00:00:00Z",
    "2024-01-05T25:61:00Z",
    "2024-01-05T24:00:00Z",
    "2024-01-05T10:00:00",
    "2024-01-05 10:00:00Z",
    "0001-01-01T12:00:00Z",
    "1582-10-10T12:00:00Z",
    "1969-12-31T23:59:59Z",
    "9999-12-31T12:00:00Z",
]
EDGE_CASE_FILE_NAMES = [
    "2024-01-05-03.json.gz",
    "2024-01-05-24.json.gz",
    "2024-02-30-1.json.gz",
    "2024-01-25-2.json.gz.tmp",
    "2024-01-05-3.JSON.GZ",
    "old/2024-03-01-0.json.gz",
    "with space+%20.json.gz",
]
MALFORMED_LINES = [
    "",
    " \t",
    "{}",
    "7",
    '"text"',
    "null",
    "<html>",
    '{"type":"WatchEvent","actor":{"id":1,"log',
    '{"type":"WatchEvent","created_at":"2024-01-05"} trailing',
    '{"type":"WatchEvent","created_at":"2024-01-05"}{"type":"ForkEvent"}',
    "{'type':'WatchEvent','created_at':'2024-01-05'}",
    '{"TYPE":"WatchEvent","created_at":"2024-01-05"}',
    '{"type":"WatchEvent","actor":{"id":"7","login":true},"created_at":"2024-01-05"}',
    '{"type":"ForkEvent","actor":[1],"repo":{"id":1.5,"name":"a/b"},"created_at":"2024-01-05"}',
    '{"type":"","repo":{"id":99999999999999999999},"payload":"{}","created_at":"2024-01-05"}',
    ' { "t\\u0079pe" : "IssuesEvent", "payload":{"action":5,"k\\"12":-1e3},"created_at":2024 } ',
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table in the dataset, keyed by table name."""
    rng = random.Random(seed)
    raw_events = _events(rng, 1_500, hours=[0, 1, 22, 23])
    redelivered_events = [
        row for row in raw_events if row["file_name"].startswith("2024-01-05")
    ]
    lines = [
        (row["file_name"], json.dumps(row)) for row in _events(rng, 200, hours=[0])
    ]
    lines += [("2024-01-05-0.json.gz", line) for line in MALFORMED_LINES * 2]
    file_names = sorted(
        {row["file_name"] for row in raw_events}
        | {"2024-01-09-9.json.gz", *EDGE_CASE_FILE_NAMES}
    )
    item_events = _make_item_events(random.Random(seed))
    lines += [("2024-01-05-0.json.gz", json.dumps(row)) for row in item_events]
    return {
        "raw_events": raw_events,
        "refetched_events": _make_refetched_events(random.Random(seed), raw_events),
        "backfill_events": _events(rng, 60, hours=[2], days=DAYS[3:5])
        + redelivered_events,
        "archive_lines": [
            {"line_id": line_id, "file_name": name, "line": line}
            for line_id, (name, line) in enumerate(lines)
        ],
        "landed_files": [
            {"file_name": name, "size_bytes": rng.choice([0, 10, 500, 500, 500])}
            for name in [*file_names[3:], "2024-03-10-2.json.gz"]
        ],
        "fetch_responses": [_make_response(rng) for _ in range(300)],
        "dashboard_requests": [
            {
                "request_id": request_id,
                "start_date": rng.choice([None, date.min, *DAYS]),
                "end_date": rng.choice([None, date.max, *DAYS]),
                "top_n": rng.choice([None, -1, 0, 1, 5, 50, 5_000]),
            }
            for request_id in range(40)
        ],
    }


def _events(
    rng: random.Random, count: int, hours: list[int], days: list = DAYS
) -> list[dict]:
    def maybe_replace(value, alternatives, probability=0.08):
        return rng.choice(alternatives) if rng.random() < probability else value

    events = []
    for _ in range(count):
        user = maybe_replace(rng.choice(USERS), [9], 0.33)
        repo = maybe_replace(rng.choice(REPOS), [70001], 0.33)
        day, hour = rng.choice(days), rng.choice(hours)
        minute = rng.randrange(0, 60, 15)
        second = maybe_replace(0, [1])
        event_time = datetime(day.year, day.month, day.day, hour, minute, second)
        arrival_date = day + timedelta(days=maybe_replace(0, [-1, 1, 2, 20], 0.15))
        row = event(
            maybe_replace(rng.choice(list(KINDS)), ["star"], 0.3),
            user,
            repo,
            maybe_replace(
                event_time.isoformat()
                + maybe_replace("Z", ["-08:00", "+05:30", "-00:30"]),
                EDGE_CASE_TIMESTAMPS,
            ),
            login=maybe_replace(f"user{user}", LOGINS),
            name=maybe_replace(f"org/repo{repo}", NAMES, 0.2),
            event_id=maybe_replace(rng.randrange(400), [None]),
            file_name=maybe_replace(
                f"{arrival_date}-{hour}.json.gz", EDGE_CASE_FILE_NAMES
            ),
        )
        row["type"] = maybe_replace(
            row["type"], [None, "", "watchevent", "WatchEvent "]
        )
        row["payload"] = maybe_replace(
            row["payload"], [None, {"action": None}, {"action": "Opened"}]
        )
        row["actor"], row["repo"] = (
            maybe_replace(row[field], [None], 0.02) for field in ("actor", "repo")
        )
        events += [row] * maybe_replace(1, [2, 3])
    return events


def _make_refetched_events(rng: random.Random, raw_events: list[dict]) -> list[dict]:
    """Generate three redeliveries of most files, with similar row counts but resampled rows."""
    return [
        row | {"delivery_no": n}
        for n in (1, 2, 3)
        for row in rng.choices(raw_events, k=len(raw_events))
    ]


def _make_item_events(rng: random.Random) -> list[dict]:
    """Generate open and close events for a few issues and PRs, some with non-integer numbers."""
    events = []
    for _ in range(150):
        created_at = (
            f"2024-01-05T{rng.randrange(10, 14)}:00:00{rng.choice(['Z', '-01:00', ''])}"
        )
        kind = rng.choice(["issue", "issue closed", "pr", "pr closed"])
        row = event(kind, 1, rng.randrange(2), created_at)
        payload_number, issue_number = rng.choices(
            [1, 2, 3, 4, 5, None, "1", 1.5, 2**63], k=2
        )
        row["payload"] |= {"number": payload_number, "issue": {"number": issue_number}}
        events.append(row)
    return events


def _make_response(rng: random.Random) -> dict:
    file_name = f"2024-01-{rng.choice(['02', '05'])}-{rng.randrange(25)}.json.gz"
    return {
        "run_no": rng.randrange(5),
        "url": rng.choice(
            ["https://archive.example/", "https://mirror.example/a/", "x"]
        )
        + file_name,
        "http_status": rng.choice([None, 200, 200, 304, 400, 503]),
        "body_bytes": rng.choice([None, 10, 500]),
        "error_text": rng.choice([None, None, "", "connection reset"]),
    }
