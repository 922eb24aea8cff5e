"""Helpers for building synthetic test data and normalizing results for comparison."""

from __future__ import annotations

import gzip
import json
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forgepulse.definitions import load_definition
from forgepulse.operators.cleaning import clean_events

_TEXT, _ID = pa.string(), pa.int64()
RAW_SCHEMA = pa.schema(
    {
        "event_id": _ID,
        "type": _TEXT,
        "actor": pa.struct({"id": _ID, "login": _TEXT}),
        "repo": pa.struct({"id": _ID, "name": _TEXT}),
        "payload": pa.struct({"action": _TEXT}),
        "created_at": _TEXT,
        "file_name": _TEXT,
    }
)
SCHEMAS = {
    "raw_events": RAW_SCHEMA,
    "backfill_events": RAW_SCHEMA,
    "refetched_events": RAW_SCHEMA.append(pa.field("delivery_no", pa.int32())),
    "archive_lines": pa.schema({"line_id": _ID, "file_name": _TEXT, "line": _TEXT}),
    "landed_files": pa.schema({"file_name": _TEXT, "size_bytes": _ID}),
    "fetch_responses": pa.schema(
        {
            "run_no": pa.int32(),
            "url": _TEXT,
            "http_status": pa.int32(),
            "body_bytes": _ID,
            "error_text": _TEXT,
        }
    ),
    "dashboard_requests": pa.schema(
        {
            "request_id": _ID,
            "start_date": pa.date32(),
            "end_date": pa.date32(),
            "top_n": pa.int32(),
        }
    ),
}

KINDS = {
    "star": ("WatchEvent", "started"),
    "fork": ("ForkEvent", None),
    "issue": ("IssuesEvent", "opened"),
    "issue closed": ("IssuesEvent", "closed"),
    "pr": ("PullRequestEvent", "opened"),
    "pr closed": ("PullRequestEvent", "closed"),
    "push": ("PushEvent", None),
}


def event(
    kind: str, user, repo, at: str | None = "2024-01-05T10:00:00Z", **fields
) -> dict:
    """Build a raw event for a `KINDS` key; `fields` overrides `login`, `name` or top-level fields."""
    event_type, action = KINDS[kind]
    return {
        "event_id": None,
        "type": event_type,
        "actor": {"id": user, "login": fields.pop("login", f"user{user}")},
        "repo": {"id": repo, "name": fields.pop("name", f"org/repo{repo}")},
        "payload": {"action": action},
        "created_at": at,
        "file_name": "2024-01-05-10.json.gz",
        **fields,
    }


def raw_frame(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from raw events."""
    return spark.createDataFrame(pa.Table.from_pylist(list(events), RAW_SCHEMA))


def clean_frame(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Create a cleaned DataFrame from raw events."""
    return clean_events(raw_frame(spark, events))


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset directory of Parquet files; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_raw_files(data_dir: Path, files: dict[str, list]) -> str:
    """Write gzipped, newline-delimited files, serializing non-string lines as JSON."""
    for name, lines in files.items():
        path = data_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        text = "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        )
        path.write_bytes(gzip.compress(text.encode()))
    return str(data_dir)


def data_files(data_dir: Path | str) -> set[str]:
    """Return relative paths of the part files under a directory. Names change on every write."""
    return {str(path.relative_to(data_dir)) for path in Path(data_dir).rglob("part-*")}


def rows(df: DataFrame) -> list[tuple]:
    """Collect sorted rows, with timestamps in UTC and floats rounded to nine significant digits."""
    return normalize_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on a dataset and return the column names and normalized rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(statement)
        return list(result.columns), normalize_rows(result.fetchall())


def run_sql_definition(data_dir: str, name: str) -> list[tuple]:
    """Run one of the library's SQL definitions and return its normalized rows."""
    return run_sql(data_dir, load_definition(name))[1]


def normalize_rows(records: Iterable[tuple]) -> list[tuple]:
    """Normalize and sort records for comparison with the output of `rows`."""
    return sorted(
        (tuple(map(_normalize_value, row)) for row in records), key=_nulls_first
    )


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _nulls_first(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)
