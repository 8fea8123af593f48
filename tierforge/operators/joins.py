"""Skew-tolerant equi-joins that split hot keys across tasks.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
a shuffle. A lookup table that was just deduplicated by key does not: Spark reuses its existing
partitioning, and all rows for a hot key end up in one task. A null-safe comparison partitions by
derived expressions, so both sides get their own shuffle and skew join optimization applies. If both
sides have one row per key, prefer a plain join, which preserves their partitioning.

These joins use no hints. Spark broadcasts a side whose measured size is under the session's
broadcast threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tierforge.functions.logic import all_of


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, so that null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    keys_match = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), keys_match, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``lookup_df``, which must be unique by key. Null and unmatched keys get nulls."""
    return null_safe_join(df, drop_null_keys(lookup_df, keys), keys, "left")


def replace_by_key(
    target: DataFrame, keys_df: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Drop the ``target`` rows whose key is in ``keys_df``, then append ``replacements``."""
    unchanged = null_safe_join(target, keys_df, keys_df.columns, "left_anti")
    return unchanged.unionByName(replacements, allowMissingColumns=True)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the ``keys`` columns."""
    return df.filter(all_of(col(key).isNotNull() for key in keys))
