"""Reconciliation of two tables that should contain the same rows.

Comparisons are exact and null-safe. All content comparisons build on
:func:`count_row_occurrences`, which needs no key and only one shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    forall,
    inline,
    least,
    lit,
    struct,
    when,
)

from tierforge.functions.logic import concat_true_condition_names
from tierforge.functions.numbers import sum_or_zero
from tierforge.operators.joins import null_safe_join, lookup


def count_row_occurrences(columns: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count each distinct row per table, naming each count column after the table's keyword."""
    tagged_dfs = [
        df.select(*columns, lit(name).alias("_table")) for name, df in tables.items()
    ]
    count_exprs = [count_if(col("_table") == name).alias(name) for name in tables]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*columns).agg(*count_exprs)


def compare_by_content(
    legacy_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows whose occurrence counts differ between the tables, each with a ``finding``."""
    legacy_count = col("legacy_copies")
    new_count = col("new_copies")
    finding = (
        when(new_count == 0, "missing_in_new")
        .when(legacy_count == 0, "extra_in_new")
        .otherwise("copies_differ")
    )
    counts_df = count_row_occurrences(
        columns, legacy_copies=legacy_df, new_copies=new_df
    )
    return counts_df.filter(legacy_count != new_count).withColumn("finding", finding)


def run_sign_off_checks(
    legacy_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    count_tolerance: int = 100,
) -> DataFrame:
    """Check that row counts differ by less than the tolerance and neither table is missing rows.

    Returns one row for each of the three checks, with the overall result in ``signed_off``.
    """
    legacy_count = col("legacy_copies")
    new_count = col("new_copies")
    totals_df = count_row_occurrences(
        columns, legacy_copies=legacy_df, new_copies=new_df
    ).agg(
        *(
            coalesce(F.sum(count_expr), lit(0)).alias(name)
            for name, count_expr in {
                "legacy_rows": legacy_count,
                "new_rows": new_count,
                "missing_in_new": when(new_count == 0, legacy_count),
                "missing_in_legacy": when(legacy_count == 0, new_count),
            }.items()
        )
    )
    check_specs = {
        "row_count": (F.abs(col("legacy_rows") - col("new_rows")), count_tolerance),
        "missing_in_new": (col("missing_in_new"), 1),
        "missing_in_legacy": (col("missing_in_legacy"), 1),
    }
    checks = array(
        *(
            struct(
                lit(name).alias("check_name"),
                "legacy_rows",
                "new_rows",
                differences.alias("differences"),
                (differences < threshold).alias("passed"),
            )
            for name, (differences, threshold) in check_specs.items()
        )
    )
    all_passed = forall(checks, lambda check: check.passed)
    return totals_df.select(inline(checks), all_passed.alias("signed_off"))


def compare_by_period(
    legacy_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    period_col: str,
    amount_col: str,
) -> DataFrame:
    """Return each table's row count, total amount and unmatched row count per period.

    Identical rows are matched one-to-one, so extra duplicates count as unmatched.
    """
    legacy_count = col("legacy_copies")
    new_count = col("new_copies")
    matched_count = least(legacy_count, new_count)
    totals_df = (
        count_row_occurrences(columns, legacy_copies=legacy_df, new_copies=new_df)
        .groupBy(period_col)
        .agg(
            F.sum(legacy_count).alias("legacy_rows"),
            F.sum(new_count).alias("new_rows"),
            sum_or_zero(legacy_count * col(amount_col)).alias("legacy_amount"),
            sum_or_zero(new_count * col(amount_col)).alias("new_amount"),
            F.sum(legacy_count - matched_count).alias("only_legacy"),
            F.sum(new_count - matched_count).alias("only_new"),
        )
    )
    return totals_df.withColumn("is_match", col("only_legacy") + col("only_new") == 0)


def compare_by_key(
    legacy_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return a ``finding`` and ``differing_columns`` per legacy row and per key only in ``new_df``.

    ``new_df`` must have one row per key; ``legacy_df`` may contain duplicate keys.
    """
    new_record = col("_new")
    mismatch_conditions = {
        name: ~col(name).eqNullSafe(new_record[name]) for name in columns
    }
    differing_columns = when(
        new_record.isNotNull(), concat_true_condition_names(mismatch_conditions)
    )
    finding = (
        when(new_record.isNull(), "only_legacy")
        .when(differing_columns.isNull(), "equal")
        .otherwise("different")
    )
    compared_df = lookup(
        legacy_df, new_df.select(*keys, struct(*columns).alias("_new")), keys
    ).select(
        *keys, finding.alias("finding"), differing_columns.alias("differing_columns")
    )
    only_new_df = null_safe_join(
        new_df, legacy_df.select(*keys).distinct(), keys, "left_anti"
    ).select(*keys, lit("only_new").alias("finding"))
    return compared_df.unionByName(only_new_df, allowMissingColumns=True)
