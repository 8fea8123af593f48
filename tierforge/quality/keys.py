"""Uniqueness and consistency checks. Rows are aggregated by key before joins to avoid skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tierforge.functions.logic import is_true
from tierforge.functions.numbers import MONEY_GRAND_TOTAL_TYPE, sum_or_zero


def count_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``keys`` with its row count as ``copies``."""
    return df.groupBy(*keys).agg(count("*").alias("copies"))


def with_parent_flag(
    key_counts_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Add ``has_parent`` to the output of :func:`count_per_key`."""
    parent_keys_df = parent_df.select(key, lit(True).alias("has_parent")).distinct()
    return key_counts_df.join(parent_keys_df, key, "left").withColumn(
        "has_parent", is_true("has_parent")
    )


def duplicate_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single-row summary of duplicates on ``keys``."""
    total_rows = coalesce(F.sum("copies"), lit(0))
    distinct_count = count("*")
    return count_per_key(df, keys).agg(
        total_rows.alias("total_rows"),
        distinct_count.alias("distinct_count"),
        (total_rows - distinct_count).alias("duplicate_rows"),
        count_if(col("copies") > 1).alias("repeated_keys"),
        (total_rows == distinct_count).alias("passed"),
    )


def missing_parent_profile(
    df: DataFrame, parent_df: DataFrame, key: str, max_examples: int = 10
) -> DataFrame:
    """Summarize orphan keys in one row, with exact counts and the smallest keys as examples."""
    flagged_df = with_parent_flag(count_per_key(df, [key]), parent_df, key)
    is_orphan = ~col("has_parent")
    # Using the same rows and columns as the totals lets Spark reuse the scans and shuffles.
    examples_df = (
        flagged_df.filter(is_orphan)
        .orderBy(asc_nulls_last(key), "copies")
        .limit(max_examples)
    )
    example_keys_df = examples_df.agg(
        concat_ws(",", sort_array(collect_list(key)).cast("array<string>"))
    )
    totals_df = flagged_df.agg(
        coalesce(F.sum("copies"), lit(0)).alias("checked_rows"),
        coalesce(F.sum(when(is_orphan, col("copies"))), lit(0)).alias("missing_rows"),
        count_if(is_orphan).alias("missing_keys"),
    )
    return totals_df.withColumns(
        {"example_keys": example_keys_df.scalar(), "passed": col("missing_rows") == 0}
    )


def compare_totals(
    gold_df: DataFrame, source_df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Reconcile row counts and amounts, to the cent, for each group found in gold or source."""
    combined_df = gold_df.select(
        *group_cols, amount_col, lit(True).alias("_is_gold")
    ).unionByName(
        source_df.select(*group_cols, amount_col, lit(False).alias("_is_gold"))
    )
    is_gold = col("_is_gold")
    totals_df = combined_df.groupBy(*group_cols).agg(
        count_if(is_gold).alias("gold_count"),
        count_if(~is_gold).alias("source_count"),
        sum_or_zero(when(is_gold, col(amount_col))).alias("gold_amount"),
        sum_or_zero(when(~is_gold, col(amount_col))).alias("source_amount"),
    )
    amount_gap = (col("gold_amount") - col("source_amount")).cast(
        MONEY_GRAND_TOTAL_TYPE
    )
    passed = (col("gold_count") == col("source_count")) & (amount_gap == 0)
    return totals_df.withColumns({"amount_gap": amount_gap, "passed": passed})


def profile_allowed_values(
    df: DataFrame, group_cols: Sequence[str], column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` and ``verdict`` per group for every allowed or observed value."""
    value = col(column)
    row_count = col("row_count")
    zero_counts = [
        struct(lit(v).alias(column), lit(0).alias("copies")) for v in allowed_values
    ]
    verdict = (
        when(value.isNull(), "unset")
        .when(~value.isin(*allowed_values), "invalid")
        .when(row_count == 0, "missing")
        .otherwise("present")
    )
    return (
        count_per_key(df, [*group_cols, column])
        .select(*group_cols, inline(array(struct(column, "copies"), *zero_counts)))
        .groupBy(*group_cols, column)
        .agg(F.sum("copies").alias("row_count"))
        .withColumns({"verdict": verdict, "passed": verdict.isin("present", "unset")})
    )
