"""Data file layout: clustering, clustering quality metrics and storage statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    spark_partition_id,
    struct,
)

from tierforge.functions.numbers import rounded_mean
from tierforge.operators.ordering import sort_within_keys
from tierforge.sources.literals import create_literal_df

BYTES_PER_GB = 1024**3


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range partition and sort ``df`` so that each output file holds one range of ``keys``.

    With no keys, the rows are only rebalanced, which discards any existing clustering.
    """
    if not keys:
        return df.hint("rebalance")
    # Using the input partition ID as the last range key lets even identical rows span files.
    salted = df.withColumn("_origin", spark_partition_id())
    return (
        salted.repartitionByRange(*keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*keys)
    )


def with_file_number(stored_df: DataFrame) -> DataFrame:
    """Add a 1-based ``file_no``, in write order, to a scan of the files from a single write."""
    df = stored_df.select("*", "_metadata.file_name")
    files = sort_within_keys(
        df.select("file_name").distinct(), [], [length("file_name"), "file_name"]
    )
    numbered = df.join(files.with_row_number("file_no").rows(), "file_name")
    return numbered.withColumn("file_no", col("file_no").cast("int")).drop("file_name")


def clustering_quality(
    df: DataFrame, file_column: str, candidate_keys: Sequence[str]
) -> DataFrame:
    """Measure file range overlap per candidate key. Less overlap means better data skipping.

    avg_overlap is the mean number of other files whose range overlaps a file's range, and avg_depth
    is the mean number of files whose range contains a file's minimum. Both are computed in one
    sweep-line pass that counts the open ranges at each bound, avoiding pairwise file comparisons.
    """
    opens = col("opens")
    still_open = col("still_open")
    endpoints = (
        _get_range_bounds(df, file_column, candidate_keys)
        .groupBy("cluster_key", *candidate_keys)
        .agg(
            count_if("is_low").alias("opens"), count_if(~col("is_low")).alias("closes")
        )
    )
    running_counts = sort_within_keys(
        endpoints, ["cluster_key"], candidate_keys
    ).with_sum_before("still_open", opens - col("closes"))
    # A range overlaps those still open (counted in both directions) and those with the same start.
    overlaps = opens * (2 * still_open + opens - 1)
    depths = opens * (still_open + opens)
    zero_counts = create_literal_df(
        df.sparkSession,
        [(name, 0) for name in candidate_keys],
        "cluster_key string, opens long",
    )
    return (
        running_counts.rows()
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("cluster_key")
        .agg(
            F.sum(opens).alias("file_count"),
            rounded_mean(F.sum(overlaps), F.sum(opens))
            .cast("decimal(15,2)")
            .alias("avg_overlap"),
            rounded_mean(F.sum(depths), F.sum(opens))
            .cast("decimal(15,2)")
            .alias("avg_depth"),
        )
    )


def _get_range_bounds(
    df: DataFrame, file_column: str, candidate_keys: Sequence[str]
) -> DataFrame:
    """Return each file's min and max per key. Each key has its own column to preserve its type."""
    dtypes = dict(df.dtypes)
    bounds = [
        struct(
            lit(key).alias("cluster_key"),
            lit(is_low).alias("is_low"),
            (count(key) > 0).alias("has_range"),
            *(
                (agg_func(key) if name == key else lit(None).cast(dtypes[name])).alias(
                    name
                )
                for name in candidate_keys
            ),
        )
        for key in candidate_keys
        for is_low, agg_func in ((True, F.min), (False, F.max))
    ]
    file_bounds = df.groupBy(file_column).agg(array(*bounds).alias("ends"))
    return file_bounds.select(inline("ends")).filter("has_range")


def get_storage_stats(stored_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return row count, file count and size per group. ``stored_df`` must read files directly."""
    files = stored_df.groupBy(
        *group_by, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return files.groupBy(*group_by).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("file_count"),
        F.sum("file_size").alias("size_bytes"),
        (F.sum("file_size") / BYTES_PER_GB).alias("size_gb"),
    )
