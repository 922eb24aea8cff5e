"""Explicit schemas, which avoid the extra pass over the data that schema inference requires."""

from __future__ import annotations

from pyspark.sql.types import StructType

# The fields of the feed's JSON that the rollups read; all others are skipped while parsing.
EVENT_SCHEMA = (
    StructType()
    .add("type", "string")
    .add("actor", StructType().add("id", "long").add("login", "string"))
    .add("repo", StructType().add("id", "long").add("name", "string"))
    .add("payload", StructType().add("action", "string"))
    .add("created_at", "string")
)

RAW_EVENTS_SCHEMA = StructType(
    [
        *StructType().add("event_id", "long"),
        *EVENT_SCHEMA,
        *StructType().add("file_name", "string"),
    ]
)

# Schemas of the tables in a dataset folder, keyed by table name.
TABLE_SCHEMAS = {
    "raw_events": RAW_EVENTS_SCHEMA,
    "backfill_events": RAW_EVENTS_SCHEMA,
    "refetched_events": StructType(
        [*RAW_EVENTS_SCHEMA, *StructType().add("delivery_no", "integer")]
    ),
    "archive_lines": "line_id bigint, file_name string, line string",
    "landed_files": "file_name string, size_bytes bigint",
    "fetch_responses": (
        "run_no int, url string, http_status int, body_bytes bigint, error_text string"
    ),
    "dashboard_requests": "request_id bigint, start_date date, end_date date, top_n int",
}
