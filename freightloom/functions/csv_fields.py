"""Strict CSV field splitting and type conversion.

Spark's CSV reader repairs malformed quotes and its casts accept ``7.0`` or `` 7`` as an integer.
A load must reject those with a reason, so each field's format is validated before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

# Possessive quantifiers prevent backtracking, so matching is linear in the line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Required text format for each data type.
_TYPE_PATTERNS = {
    LongType: r"-?[0-9]++",
    IntegerType: r"-?[0-9]++",
    DecimalType: r"-?[0-9]++(?:\.[0-9]++)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    BooleanType: r"[01]",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def has_valid_format(text: Column, data_type: DataType) -> Column:
    """Check that a non-empty field has the type's format, ignoring range and length limits."""
    if isinstance(data_type, StringType):
        return lit(True)
    if isinstance(data_type, DateType):
        return parse_field(text, data_type).isNotNull()
    return _matches_type_pattern(text, data_type)


def parse_field(
    text: Column, data_type: DataType, max_length: int | None = None
) -> Column:
    """Parse a field as ``data_type``; return null if empty, malformed, out of range or too long."""
    if isinstance(data_type, StringType):
        return when(length(text).between(1, max_length), text)
    return when(_matches_type_pattern(text, data_type), text.try_cast(data_type))


def _matches_type_pattern(text: Column, data_type: DataType) -> Column:
    return text.rlike(rf"\A{_TYPE_PATTERNS[type(data_type)]}\z")
