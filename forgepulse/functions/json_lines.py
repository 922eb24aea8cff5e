"""Strict JSON Lines parsing that requires exactly one object per line.

By default, Spark parses the first value on a line, ignores trailing content and returns partial
results on syntax errors, so concatenated or malformed events would be accepted as valid. To
detect these, each line is wrapped in an array and followed by a sentinel element, which the parser
only reaches if the line ends where its object does. The array and sentinel keys are random, so an
input line cannot spoof the end of the wrapper.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}
_ARRAY, _SENTINEL = (f"k{secrets.token_hex(8)}" for _ in range(2))


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces and tabs."""
    return ~line.startswith("{") & line.rlike(r"^[ \t]*\z")


def is_json_object(line: Column) -> Column:
    """Return true if the line is exactly one valid JSON object, and false otherwise."""

    def is_well_formed(parsed: Column) -> Column:
        has_object = F.get(parsed[_ARRAY], 0).isNotNull()
        return parsed["complaint"].isNull() & _has_sentinel(parsed) & has_object

    return F.exists(_parse_wrapped_line(line, StructType()), is_well_formed)


def parse_json_object(line: Column, schema: StructType) -> Column:
    """Parse the line as a `schema` struct; return null unless it is exactly one valid JSON object.

    A field with a type mismatch becomes null without affecting other fields. Spark populates the
    corrupt record column for both type mismatches and syntax errors, so only the lines flagged as
    corrupt are parsed a second time to distinguish the two.
    """

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = _has_sentinel(parsed) & (
            parsed["complaint"].isNull() | is_json_object(line)
        )
        return F.when(is_valid, F.get(parsed[_ARRAY], 0).dropFields(_SENTINEL))

    return F.transform(_parse_wrapped_line(line, schema), extract_if_valid)[0]


def _parse_wrapped_line(line: Column, schema: StructType) -> Column:
    """Parse the wrapped line into a one-element array, so a lambda can use it without reparsing."""
    element_schema = StructType([*schema, *StructType().add(_SENTINEL, "boolean")])
    wrapper_schema = (
        StructType().add(_ARRAY, ArrayType(element_schema)).add("complaint", "string")
    )
    wrapped_line = F.concat(
        F.lit(f'{{"{_ARRAY}":['), line, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return F.array(F.from_json(wrapped_line, wrapper_schema, _STRICT_JSON_OPTIONS))


def _has_sentinel(parsed: Column) -> Column:
    return F.get(parsed[_ARRAY], 1)[_SENTINEL].isNotNull()
