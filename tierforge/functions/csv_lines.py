"""Strict parsing of individual CSV lines. Lines with malformed quoting are rejected."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)
from pyspark.sql.types import DataType, StringType

from tierforge.functions.text_values import cast_text

# Matches a quoted field (inner quotes doubled) or an unquoted one. Possessive quantifiers keep
# matching time linear on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_csv_line(line: Column, field_count: int | None = None) -> Column:
    """Split a CSV line into fields, preserving their quotes.

    Return null if the line is malformed or does not have ``field_count`` fields, when given.
    """
    quantifier = "*+" if field_count is None else f"{{{field_count - 1}}}"
    is_valid = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){quantifier}\z"
    )
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(
        is_valid, when(line.contains('"'), raw_fields).otherwise(split(line, ","))
    )


def csv_text(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )


def parse_csv_value(text: Column, data_type: DataType) -> Column:
    """Cast a field's text to ``data_type``, trimming spaces for non-string types only."""
    return (
        text if isinstance(data_type, StringType) else cast_text(trim(text), data_type)
    )
