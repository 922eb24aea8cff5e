"""Checks on raw JSON lines for bad records and schema drift hidden by the fixed read schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.functions.dates import written_date
from forgepulse.functions.json_lines import is_blank, is_json_object
from forgepulse.sources.filesystem import new_run_partition
from forgepulse.sources.raw_folder import parse_lines
from forgepulse.sources.schemas import EVENT_SCHEMA

_NESTED_FIELDS = {
    f.name: f.dataType.names for f in EVENT_SCHEMA if isinstance(f.dataType, StructType)
}
_READ_PATHS = [
    *EVENT_SCHEMA.names,
    *(f"{name}.{key}" for name in _NESTED_FIELDS for key in _NESTED_FIELDS[name]),
]

# A line's outline preserves keys, empties string values and truncates numbers to their leading
# digit. Only valid tokens match, so the outline is valid JSON if and only if the line is.
_JSON_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_OUTLINE_PATTERN = rf'("{_JSON_STRING_BODY_PATTERN}"\s*+:)|("){_JSON_STRING_BODY_PATTERN}(")|([1-9])\d++'
_OUTLINE_REPLACEMENT = "$1$2$3$4"

# Maps the first character of an outline value to its JSON type; anything else is a number.
_JSON_TYPES = {
    "": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def rejected(lines: DataFrame) -> DataFrame:
    """Return the rows of `lines` that fail validation, with the first applicable `reason`.

    This uses the same parser as the jobs, so every line is either rejected or a clean event.
    """
    event = F.col("event")
    reason = (
        F.when(is_blank(F.col("line")), "blank")
        .when(event.isNull(), "not_object")
        .when(event["type"].isNull(), "no_type")
        .when(written_date(event["created_at"]).isNull(), "bad_date")
    )
    labelled = parse_lines(lines).select(*lines.columns, reason.alias("reason"))
    return labelled.filter(F.col("reason").isNotNull())


def quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write rejected lines and their raw text to a new run partition of `path`, and return them."""
    rejected_lines = rejected(lines)
    partition_path = new_run_partition(path)
    rejected_lines.hint("rebalance").write.parquet(partition_path)
    return lines.sparkSession.read.schema(rejected_lines.schema).parquet(partition_path)


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count lines per field and JSON type, and flag whether each field is in the read schema.

    Covers the top-level keys and the keys directly inside actor, repo and payload. Lines are
    first reduced to outlines with values stripped, so only the few distinct outlines are parsed.
    """
    outline = F.regexp_replace("line", _OUTLINE_PATTERN, _OUTLINE_REPLACEMENT)
    members = F.col("members")
    nested = [
        _describe_fields(
            _parse_json_object(F.try_element_at(members, F.lit(n))), f"{n}."
        )
        for n in _NESTED_FIELDS
    ]
    fields = F.array_distinct(
        F.flatten(F.array_compact(F.array(_describe_fields(members, ""), *nested)))
    )
    return (
        lines.groupBy(outline.alias("outline"))
        .count()
        .select("count", _parse_json_object(F.col("outline")).alias("members"))
        .select("count", F.inline(fields))
        .groupBy("field_path", "json_kind")
        .agg(F.sum("count").alias("line_count"))
        .withColumn("in_schema", F.col("field_path").isin(_READ_PATHS))
    )


def _parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of strings, returning null for any other input."""
    return F.from_json(F.when(is_json_object(text), text), "map<string, string>")


def _describe_fields(members: Column, prefix: str) -> Column:
    def describe_field(entry: Column) -> Column:
        json_type = F.when(entry["value"].isNull(), "null")
        for first_character, type_name in _JSON_TYPES.items():
            json_type = json_type.when(
                F.substring(entry["value"], 1, 1) == first_character, type_name
            )
        return F.struct(
            F.concat(F.lit(prefix), entry["key"]).alias("field_path"),
            json_type.otherwise("number").alias("json_kind"),
        )

    return F.transform(F.map_entries(members), describe_field)
