"""SCD Type 3: one row per key with the current value, previous value and change date."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lit, struct, when

from tierforge.operators.dedup import keep_latest


@dataclass(frozen=True)
class PairedColumns:
    """The names of the three columns that track one attribute."""

    current: str
    previous: str
    changed_on: str


def update(
    target_df: DataFrame | None,
    daily_df: DataFrame,
    keys: Sequence[str],
    columns: PairedColumns,
) -> DataFrame:
    """Update ``target_df`` with any number of later days, as if applied sequentially.

    ``daily_df`` has one row per key and day, with the ``current`` and ``changed_on`` columns. A new
    key starts with a null previous value, and a value equal to the current one is a no-op.
    """
    null_previous = lit(None).cast(daily_df.schema[columns.current].dataType)
    versions_df = daily_df.select(
        *keys,
        columns.current,
        null_previous.alias(columns.previous),
        columns.changed_on
    )
    if target_df is not None:
        versions_df = versions_df.unionByName(target_df)
    value = struct(columns.current)
    lagged_value = lag(value).over(
        Window.partitionBy(*keys).orderBy(columns.changed_on)
    )
    previous = when(lagged_value.isNull(), col(columns.previous)).otherwise(
        lagged_value[columns.current]
    )
    flagged_df = versions_df.withColumns(
        {columns.previous: previous, "_changed": ~value.eqNullSafe(lagged_value)}
    )
    return keep_latest(
        flagged_df.filter("_changed").drop("_changed"), keys, [columns.changed_on]
    )
