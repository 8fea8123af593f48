"""Strict casting of strings to typed values. Invalid values become null.

Spark's casts are lenient: they accept "2026" as a date and ignore surrounding whitespace. Values
are therefore validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
)

INTEGER_PATTERN = r"\A[+-]?\d++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"
NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

# Order matters: the first matching type class determines the pattern.
_PATTERNS = (
    (IntegralType, INTEGER_PATTERN),
    (DecimalType, DECIMAL_PATTERN),
    (FractionalType, NUMBER_PATTERN),
    (DateType, ISO_DATE_PATTERN),
)


def cast_text(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``. Decimals are rounded half-up and must not have an exponent."""
    for type_class, pattern in _PATTERNS:
        if isinstance(data_type, type_class):
            return when(text.rlike(pattern), text.try_cast(data_type))
    return text.try_cast(data_type)
