"""SCD Type 1: new values overwrite old ones, and no history is kept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, isnull, struct

from tierforge.functions.logic import is_true
from tierforge.operators.joins import null_safe_join, replace_by_key


def plan_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the source rows that would change ``columns`` or insert a new key.

    ``source_df`` must have one row per key and no null keys.
    """
    incoming_df = source_df.select(*keys, struct(*columns).alias("_offered"))
    match_flags_df = (
        null_safe_join(target_df, incoming_df, keys, "inner")
        .groupBy(*keys)
        .agg(bool_and(struct(*columns) == col("_offered")).alias("_unchanged"))
    )
    return source_df.join(match_flags_df, list(keys), "left").filter(
        ~is_true("_unchanged")
    )


def apply_upsert(
    target_df: DataFrame,
    plan_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the updated and inserted rows for the keys in ``plan_df``.

    In every existing row of a key, ``columns`` are overwritten with the source values, including
    nulls, and other columns are preserved. For a new key, the full source row is inserted.
    """
    updated_df = null_safe_join(
        target_df.drop(*columns), plan_df.select(*keys, *columns), keys, "inner"
    )
    inserted_df = plan_df.filter(isnull("_unchanged"))
    return updated_df.unionByName(inserted_df, allowMissingColumns=True).select(
        *target_df.columns
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df`` and return the full result."""
    plan_df = plan_upsert(target_df, source_df, keys, columns)
    return replace_by_key(
        target_df,
        plan_df.select(*keys),
        apply_upsert(target_df, plan_df, keys, columns),
    )
