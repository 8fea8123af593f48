"""Removal of duplicate and superseded rows. Hot keys are reduced map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

# Up to this many rows per group, one full shuffle moves no more data than two deduplicated ones.
_BREAK_EVEN_RATIO = 2

# Minimum number of rows that justifies a separate task.
_MIN_TASK_ROWS = 100_000


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values (nulls lowest).

    Ties are broken by the remaining columns, so the result never depends on the input order.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_latest")
    )
    return latest.select(
        *(
            name if name in keys else col("_latest")[name].alias(name)
            for name in df.columns
        )
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], subkeys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Repartition ``df`` by ``keys``, possibly deduplicating rows on ``keys`` and ``subkeys``.

    A later :func:`keep_latest` on these groups and windows over the keys then share this shuffle.
    The shuffle has no map-side aggregation, so the grouping columns are scanned eagerly to find
    hash buckets with many duplicates, such as those of hot keys. Those buckets are deduplicated
    first. The estimate affects only performance.
    """
    group_keys = [*keys, *subkeys]
    # This many buckets keeps tasks of raw rows no larger than deduplicated ones in a usual shuffle.
    num_buckets = _BREAK_EVEN_RATIO * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(F.hash(*keys), lit(num_buckets))
    distinct_count = approx_count_distinct(xxhash64(*group_keys), rsd=0.1).alias("kept")
    stats = (
        df.groupBy(bucket.alias("bucket"))
        .agg(count("*").alias("given"), distinct_count)
        .collect()
    )

    if hot_buckets := [
        row.bucket for row in stats if row.given > _BREAK_EVEN_RATIO * row.kept
    ]:
        deduplicated = keep_latest(
            df.filter(bucket.isin(hot_buckets)), group_keys, order_by
        )
        df = df.filter(~bucket.isin(hot_buckets)).unionByName(deduplicated)
    num_partitions = min(
        num_buckets, sum(row.given for row in stats) // _MIN_TASK_ROWS + 1
    )
    return df.repartition(num_partitions, *keys)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, rank: str
) -> DataFrame:
    """Return the top ``n`` rows per key, with their row number in the column named by ``rank``.

    Spark optimizes this into a window group limit, so a map task emits at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)
