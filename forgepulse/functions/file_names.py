"""Parse and format archive file names. Hourly files use `yyyy-MM-dd-H.json.gz` (unpadded hour)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INPUT_SUFFIX = ".json.gz"

_DATE_PREFIX_PATTERN = r"^\d{4}-\d\d-\d\d"
_HOURLY_FILE_PATTERN = r"^(\d{4}-\d\d-\d\d)-(1?\d|2[0-3])\.json\.gz\z"


def is_input_file(file_name: Column) -> Column:
    """Return whether the file is a job input: gzipped JSON at the top level of the raw folder."""
    return file_name.endswith(INPUT_SUFFIX) & ~file_name.contains("/")


def format_hourly_file_name(day: Column, hour: Column) -> Column:
    """Build the file name for a UTC date and hour."""
    return F.concat(
        day.cast("string"), F.lit("-"), hour.cast("string"), F.lit(INPUT_SUFFIX)
    )


def parse_hourly_file_date(file_name: Column) -> Column:
    """Parse the date from an hourly file name; return null for any other name."""
    return F.regexp_extract(file_name, _HOURLY_FILE_PATTERN, 1).try_cast("date")


def parse_date_prefix(file_name: Column) -> Column:
    """Parse the `yyyy-MM-dd` prefix of any file name; return null if it is missing or invalid."""
    return F.regexp_extract(file_name, _DATE_PREFIX_PATTERN, 0).try_cast("date")


def extract_file_name(url: Column) -> Column:
    """Return the part of a URL after its last slash."""
    return F.substring_index(url, "/", -1)
