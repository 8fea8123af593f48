"""Read landing text files as raw lines with lineage metadata.

Lines are parsed downstream because Spark's CSV and JSON readers guess at malformed records and
discard the raw text of valid ones. Both readers here return the same columns in batch or streaming
mode: source_file, source_system, arrived_at and raw_line. Batch reads also include line_no, which
is a sort key within a file rather than a sequential line number.

``line_end`` is the only line separator. By default, Spark also splits at carriage returns in values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from tierforge.functions.times import instant_to_utc
from tierforge.sources.storage import Storage

# Partition columns of the landing zone, outermost directory first.
LANDING_LEVELS = ("source_system", "arrived_at", "source_file")


def read_sender_folder(
    spark: SparkSession,
    path: str,
    source_system: str,
    stream: bool = False,
    line_end: str = "\n",
) -> DataFrame:
    """Read a source system's directory recursively, using file modification time as arrived_at."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path, lineSep=line_end, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("source_file"),
        lit(source_system).alias("source_system"),
        instant_to_utc(col("_metadata.file_modification_time")).alias("arrived_at"),
        *_line_columns(stream),
    )


def read_landing_zone(
    spark: SparkSession, root: str, stream: bool = False, line_end: str = "\n"
) -> DataFrame:
    """Read lines from files under ``root/source_system=.../arrived_at=.../source_file=.../``.

    Encoding lineage in the path preserves it when files are copied, and lets a large delivery be
    split into part files whose names sort in line order.
    """
    schema = ", ".join(f"{name} string" for name in ("value", *LANDING_LEVELS))
    reader = (spark.readStream if stream else spark.read).schema(schema)
    lines_df = reader.text(root, lineSep=line_end).select(
        "source_file",
        # Spark cannot distinguish an empty partition value from null.
        coalesce("source_system", lit("")).alias("source_system"),
        col("arrived_at").cast("timestamp_ntz"),
        *_line_columns(stream),
    )
    # With no files, Spark would treat the partition columns as data columns and fail the scan.
    return lines_df if stream or Storage(spark, root).has_files() else lines_df.limit(0)


def _line_columns(stream: bool) -> list[Column]:
    raw_line = col("value").alias("raw_line")
    if stream:
        return [raw_line]
    sort_key = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("in_block"),
    )
    return [raw_line, sort_key.alias("line_no")]
