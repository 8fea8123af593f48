"""Declarative data quality checks and a runner that evaluates a suite in as few scans as possible.

A check is a set of aggregate expressions. All checks on the untransformed input share one
aggregation. Checks that group or join first, such as uniqueness, add a branch to the same query.
Value checks ignore nulls, which are covered by the completeness checks.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from functools import cache, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from tierforge.functions.logic import any_of, is_true
from tierforge.functions.numbers import multiply_by_fraction, sum_or_zero
from tierforge.operators.history import find_integrity_violations
from tierforge.quality.keys import count_per_key, with_parent_flag

Reshape = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True, eq=False)
class Check:
    """A named data quality rule on ``columns``, defined by aggregate expressions.

    ``checked`` defaults to the row count and ``passed`` to having no violations. ``reshape`` takes
    the input DataFrame and the suite's grouping columns, and returns the DataFrame to aggregate.
    """

    name: str
    columns: Sequence[str]
    violations: Column
    checked: Column | None = None
    passed: Column | None = None
    threshold: float | None = None
    reshape: Reshape | None = None

    def result(self) -> Column:
        """Return the aggregate expression that produces this check's result row."""
        checked = count("*") if self.checked is None else self.checked
        passed = self.violations == 0 if self.passed is None else self.passed
        return struct(
            lit(self.name).alias("check_name"),
            checked.cast("long").alias("checked"),
            self.violations.cast("long").alias("violations"),
            lit(self.threshold).cast("double").alias("threshold"),
            is_true(passed).alias("passed"),
        )


def run_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Run the checks and return one result row per check and ``by`` group.

    Each result has check_name, checked, violations, threshold and passed. Every check is reported;
    a check whose columns are missing fails with null violations.
    """
    checks_by_reshape: dict[Reshape | None, list[Check]] = defaultdict(list)
    for check in checks:
        if set(check.columns) <= set(df.columns):
            checks_by_reshape[check.reshape].append(check)
        else:
            checks_by_reshape[None].append(Check(check.name, (), lit(None)))
    result_dfs = [
        (reshape(df, by) if reshape else df)
        .groupBy(*by)
        .agg(array(*(check.result() for check in branch_checks)).alias("results"))
        .select(*by, inline("results"))
        for reshape, branch_checks in checks_by_reshape.items()
    ]
    return reduce(DataFrame.unionByName, result_dfs)


def pass_rate() -> Column:
    """Return the fraction of checked items that passed, or null if nothing was checked."""
    return try_divide(col("checked") - col("violations"), col("checked"))


def has_schema(
    actual_schema: StructType, required_schema: StructType, name: str = "schema"
) -> Check:
    """Check that every required column exists with the right type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    mismatched_fields = [
        field
        for field in required_schema
        if actual_types.get(field.name) != field.dataType
    ]
    return Check(name, (), lit(len(mismatched_fields)))


def not_empty(columns: Sequence[str] = (), name: str = "not_empty") -> Check:
    """Check that the input is non-empty and none of ``columns`` is entirely null."""
    return Check(
        name, columns, _count_true([count(column) == 0 for column in ("*", *columns)])
    )


def not_null(columns: Sequence[str], name: str = "not_null") -> Check:
    """Check that no row has a null in ``columns``."""
    return Check(name, columns, count_if(any_of(isnull(column) for column in columns)))


def complete(
    columns: Sequence[str], min_ratio: float, name: str, strictly: bool = False
) -> Check:
    """Check that the non-null ratio across ``columns`` meets ``min_ratio``. Empty input fails."""
    value_count = count("*") * len(columns)
    non_null_count = reduce(add, (count(column) for column in columns))
    required_count = multiply_by_fraction(value_count, min_ratio)
    passed = (value_count > 0) & (
        non_null_count > required_count
        if strictly
        else non_null_count >= required_count
    )
    return Check(
        name, columns, value_count - non_null_count, value_count, passed, min_ratio
    )


def null_values(columns: Sequence[str], name: str = "null_values") -> Check:
    """Count the nulls across ``columns``. This check is informational and always passes."""
    value_count = count("*") * len(columns)
    non_null_count = reduce(add, (count(column) for column in columns))
    return Check(
        name, columns, value_count - non_null_count, value_count, passed=lit(True)
    )


def values_satisfy(
    column: str, predicate: Callable[[Column], Column], name: str
) -> Check:
    """Check that every non-null value of ``column`` satisfies ``predicate``."""
    return Check(name, [column], count_if(~predicate(col(column))), count(column))


def in_range(column: str, name: str, low=None, high=None) -> Check:
    """Check that every non-null value is within the given inclusive bounds."""
    value = col(column)
    out_of_range_count = count_if((value < lit(low)) | (value > lit(high)))
    return Check(name, [column], out_of_range_count, count(column))


def positive(column: str, name: str) -> Check:
    """Check that every non-null value is greater than 0."""
    return values_satisfy(column, lambda value: value > 0, name)


def allowed_values(column: str, allowed: Collection[str], name: str) -> Check:
    """Check that every non-null value exactly matches one of ``allowed``."""
    return values_satisfy(column, lambda value: value.isin(*allowed), name)


def values_present(column: str, expected_values: Collection[str], name: str) -> Check:
    """Check that every expected value occurs. Each missing value is a violation."""
    missing_conditions = [
        count_if(col(column) == value) == 0 for value in expected_values
    ]
    return Check(name, [column], _count_true(missing_conditions))


def has_data_since(column: str, min_date: date, name: str) -> Check:
    """Check freshness: at least one row must be dated on or after ``min_date``."""
    return Check(name, [column], _count_true([count_if(col(column) >= min_date) == 0]))


def volume(
    baseline_count: int | None, min_ratio: float = 0.8, name: str = "volume"
) -> Check:
    """Check that the row count is at least ``min_ratio`` of ``baseline_count``, if given.

    The threshold is reported as a row count.
    """
    required_count = math.ceil(Decimal(str(min_ratio)) * (baseline_count or 0))
    return Check(
        name, (), _count_true([count("*") < required_count]), threshold=required_count
    )


def sums_to(column: str, expected_total: Decimal, name: str) -> Check:
    """Check that ``column`` sums to ``expected_total``.

    Violations are the difference in cents, negative for a shortfall.
    """
    return Check(name, [column], (sum_or_zero(column) - expected_total) * 100)


def delay_within(delay: timedelta, max_delay: timedelta, name: str) -> Check:
    """Check that ``delay`` is at most ``max_delay``. Violations are minutes overdue, rounded up."""
    minute = timedelta(minutes=1)
    overdue_minutes = max(0, math.ceil((delay - max_delay) / minute))
    return Check(name, (), lit(overdue_minutes), threshold=max_delay / minute)


def has_valid_history(keys: Sequence[str], name: str) -> Check:
    """Check SCD2 integrity: one current version per key, valid end dates and no overlaps.

    Each invalid key is a violation.
    """

    def reshape(df: DataFrame, by: Sequence[str]) -> DataFrame:
        return find_integrity_violations(df, [*by, *keys])

    return Check(name, keys, count("*"), lit(None), reshape=reshape)


def aggregate_matches(
    expected_df: DataFrame, keys: Sequence[str], measures: Sequence[str], name: str
) -> Check:
    """Check that an aggregate matches ``expected_df``.

    Each missing, mismatched or unexpected group is a violation.
    """

    def reshape(df: DataFrame, by: Sequence[str]) -> DataFrame:
        signed_actual_df, signed_expected_df = (
            input_df.select(
                *by, *keys, struct(*measures).alias("figures"), lit(sign).alias("sign")
            )
            for input_df, sign in ((df, 1), (expected_df, -1))
        )
        is_match = (F.sum("sign") == 0) & (F.min("figures") == F.max("figures"))
        return (
            signed_actual_df.union(signed_expected_df)
            .groupBy(*by, *keys)
            .agg(is_match.alias("agree"))
        )

    return Check(name, [*keys, *measures], count_if(~col("agree")), reshape=reshape)


def unique(keys: Sequence[str], name: str = "unique") -> Check:
    """Check that rows are unique on ``keys``, including nulls. Each extra row is a violation."""
    row_count = _sum_or_zero("copies")
    return Check(
        name, keys, row_count - count("*"), row_count, reshape=_key_count_reshape(*keys)
    )


def no_duplicate_keys(keys: Sequence[str], name: str) -> Check:
    """Like :func:`unique`, but each duplicated key is a single violation."""
    return Check(
        name, keys, count_if(col("copies") > 1), reshape=_key_count_reshape(*keys)
    )


def has_parent(
    key: str, parent_df: DataFrame, name: str, count_keys: bool = False
) -> Check:
    """Check referential integrity: every ``key`` must exist in ``parent_df``. Nulls never match.

    Violations are orphan rows, or distinct orphan keys if ``count_keys`` is set.
    """

    def reshape(df: DataFrame, by: Sequence[str]) -> DataFrame:
        return with_parent_flag(count_per_key(df, [*by, key]), parent_df, key)

    weight = lit(1) if count_keys else col("copies")
    orphan_count = _sum_or_zero(when(~col("has_parent"), weight))
    return Check(name, [key], orphan_count, _sum_or_zero(weight), reshape=reshape)


@cache
def _key_count_reshape(*keys: str) -> Reshape:
    # Cached so that checks on the same keys get the same function and share a query branch.
    return lambda df, by: count_per_key(df, [*by, *keys])


def _sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def _count_true(conditions: Sequence[Column]) -> Column:
    return reduce(add, (condition.cast("long") for condition in conditions))
