"""Exact arithmetic for monetary amounts and thresholds."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

MONEY_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(15,2)"
MONEY_GRAND_TOTAL_TYPE = "decimal(20,2)"


def rounded_mean(total: Column, count: Column) -> Column:
    """Round ``total / count`` to two decimals, ties away from zero. Return null if ``count`` is 0.

    Spark's decimal average is already rounded, so rounding it again can be off by a cent for a
    large group. Integer division of hundredths avoids this double rounding.
    """
    hundredths = (total.cast("decimal(30,2)") * 100).cast("decimal(30,0)")
    rounding_offset = when(total < 0, -count).otherwise(count)
    rounded = call_function("div", hundredths * 2 + rounding_offset, count * 2)
    return when(count > 0, rounded * Decimal("0.01"))


def multiply_by_fraction(value: Column, fraction: float) -> Column:
    """Multiply using decimal arithmetic so that a count exactly at a threshold compares equal."""
    return value * Decimal(str(fraction))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_GRAND_TOTAL_TYPE)


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < float("inf"), value)
