"""Parse dates and timestamps from the feed's `created_at` strings.

These expressions are independent of the session time zone and never fail on malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"^ *\d{4}(-\d\d?-\d\d?[T ]|(-\d\d?){0,2} *\z)"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def written_date(text: Column) -> Column:
    """Parse the leading date in `text`, ignoring any time or offset; return null if invalid.

    A bare year or year-month resolves to its first day. The format check rejects the signed and
    overlong years that Spark's cast accepts; standard UTC timestamps skip the regex.
    """
    is_standard_format = (F.instr(text, "-") == 5) & text.endswith("Z")
    return F.when(is_standard_format | text.rlike(_DATE_PATTERN), text).try_cast("date")


def instant(text: Column) -> Column:
    """Parse a `yyyy-MM-ddTHH:mm:ss` timestamp with `Z` or an offset; return null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text).try_cast("timestamp_ltz")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))
