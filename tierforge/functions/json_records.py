"""JSON record parsing in which a type mismatch in one field does not affect the others.

Fields of unknown type are parsed as VARIANT and cast afterwards. This preserves information that
typed parsing loses: whether a key was missing or null, and whether a value was quoted.
"""

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    left,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    substr,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
    VariantType,
)

from tierforge.functions.text_values import NUMBER_PATTERN, cast_text

# Randomized so that input records cannot forge the marker.
_END_MARKER = f"_end_{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_PREFIX = "s"


def build_variant_schema(field_names: Iterable[str]) -> StructType:
    """Build a schema of VARIANT fields that accept any JSON value, for :func:`cast_variant`."""
    return StructType([StructField(name, VariantType()) for name in field_names])


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one complete JSON object."""
    marked_json = _append_end_marker(text)
    array_type = ArrayType(
        StructType([*schema, StructField(_END_MARKER, BooleanType())])
    )
    wrapper_schema = (
        StructType().add("values", array_type).add(_CORRUPT_RECORD_COLUMN, "string")
    )

    def extract_record(parsed: Column) -> Column:
        # Spark keeps parsing after either a type mismatch or a syntax error in a declared field.
        # Distinguishing them takes a second parse without those fields, which few records need.
        marker_only = from_json(
            marked_json, f"array<struct<{_END_MARKER}:boolean>>", _STRICT_JSON_OPTIONS
        )
        is_valid = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull() | get(marker_only, 1)[_END_MARKER]
        )
        is_complete = (array_size(parsed["values"]) == 2) & get(parsed["values"], 1)[
            _END_MARKER
        ]
        return when(is_complete & is_valid, get(parsed["values"], 0))

    wrapped_json = concat(lit('{"values":'), marked_json, lit("}"))
    return _evaluate_once(
        from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS), extract_record
    )


def cast_variant(variant: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on failure. Quoted numbers are accepted."""
    text = _get_variant_if_type(variant, "STRING")
    if isinstance(data_type, IntegralType):
        return coalesce(
            _get_variant_if_type(variant, "BIGINT").try_cast(data_type),
            cast_text(text, data_type),
        )
    if isinstance(data_type, FractionalType):
        type_name = schema_of_variant(variant)
        is_number = (
            type_name.startswith("DECIMAL")
            | type_name.isin("BIGINT", "DOUBLE")
            | text.rlike(NUMBER_PATTERN)
        )
        return when(is_number, try_variant_get(variant, "$", data_type.simpleString()))
    if isinstance(data_type, BooleanType):
        return _get_variant_if_type(variant, "BOOLEAN")
    return cast_text(text, data_type)


def is_type_mismatch(variant: Column, data_type: DataType) -> Column:
    """Check whether a variant holds a non-null value that cannot be cast to ``data_type``."""
    return (
        variant.isNotNull()
        & ~is_variant_null(variant)
        & cast_variant(variant, data_type).isNull()
    )


def json_field_types(text: Column) -> Column:
    """Return each top-level key with its JSON type, or null if ``text`` is not a JSON object.

    The result is an array of (field_name, json_type). Duplicate keys use the last value's type.
    """
    # "1" and 1 are indistinguishable once parsed as strings, so prefix every string literal first.
    prefixed_json = regexp_replace(text, _STRING_LITERAL, f'"{_STRING_PREFIX}$1"')
    parsed = from_json(
        _append_end_marker(prefixed_json),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )
    return _evaluate_once(parsed, _extract_field_types)


def _evaluate_once(expression: Column, func: Callable[[Column], Column]) -> Column:
    # Bind the expression to a lambda argument so Spark does not re-evaluate it at every reference.
    return transform(array(expression), func)[0]


def _extract_field_types(parsed: Column) -> Column:
    is_complete = (array_size(parsed) == 2) & map_contains_key(
        get(parsed, 1), _END_MARKER
    )
    reversed_entries = reverse(map_entries(get(parsed, 0)))
    return when(
        is_complete,
        transform(
            _evaluate_once(reversed_entries, _deduplicate_by_key), _name_and_type
        ),
    )


def _deduplicate_by_key(entries: Column) -> Column:
    has_duplicates = array_size(array_distinct(entries.key)) < array_size(entries)
    first_occurrences = F.filter(
        entries,
        lambda entry, index: array_position(entries.key, entry.key) == index + 1,
    )
    return when(has_duplicates, first_occurrences).otherwise(entries)


def _name_and_type(entry: Column) -> Column:
    first_char = left(entry.value, lit(1))
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == _STRING_PREFIX, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return struct(
        substr(entry.key, lit(2)).alias("field_name"), json_type.alias("json_type")
    )


def _append_end_marker(text: Column) -> Column:
    # Spark ignores trailing content after the first JSON value. Wrap the text in an array with an
    # end marker, which is parsed as the second element only if the text is exactly one value.
    return concat(lit("["), text, lit(f',{{"{_END_MARKER}":true}}]'))


def _get_variant_if_type(variant: Column, type_name: str) -> Column:
    return when(
        schema_of_variant(variant) == type_name,
        try_variant_get(variant, "$", type_name),
    )
