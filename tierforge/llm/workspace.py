"""Intermediate job results, materialized to shared storage so that they survive executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tierforge.sources.scratch import get_shared_folder
from tierforge.sources.storage import Storage, unique_label

BROADCAST_ROWS = 1_000_000

_STEP_SPARK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # A materialized step is never recomputed, so its shuffle files can be deleted when it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, Spark ignores bucketing when it scans a union of bucketed tables.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class Workspace:
    """Stores intermediate results until they are released or the application ends."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._storage = Storage(spark, get_shared_folder(spark))
        self._folders: dict[DataFrame, str] = {}

    def new_folder(self) -> str:
        """Return an empty temporary folder that all executors can access."""
        return self._storage.new_folder("corpus_steps", temporary=True)

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads the stored copy."""
        folder = self.new_folder()
        with self._step():
            df.write.mode("append").partitionBy(*partition_by).parquet(folder)
        stored_df = self.spark.read.schema(df.schema).parquet(folder)
        self._folders[stored_df] = folder
        return stored_df

    def store_sorted(self, df: DataFrame, column: str) -> DataFrame:
        """Store ``df`` bucketed and sorted by ``column``, for shuffle-free joins and unions."""
        folder = self.new_folder()
        table = f"corpus_step_{unique_label()}"
        writer = df.repartition(self.partitions, column).write.bucketBy(
            self.partitions, column
        )
        # Sorting scatters repeated values in the other columns, so dictionary encoding is wasted.
        writer = writer.option("parquet.enable.dictionary", False)
        with self._step():
            writer.sortBy(column).saveAsTable(table, format="parquet", path=folder)
        # The DataFrame retains the file paths and bucketing, so the catalog entry can be dropped.
        stored_df = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        self._folders[stored_df] = folder
        return stored_df

    def release(self, *stored_dfs: DataFrame) -> None:
        """Free the storage of DataFrames stored by this workspace. They must not be read again."""
        for df in stored_dfs:
            self._storage.give_up(self._folders.pop(df))

    @contextmanager
    def _step(self) -> Iterator[None]:
        conf = self.spark.conf
        original_conf = {name: conf.get(name) for name in _STEP_SPARK_CONF}
        try:
            for name, value in _STEP_SPARK_CONF.items():
                conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                conf.set(name, value)


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``stored_df`` has at most ``BROADCAST_ROWS`` rows.

    Intended for materialized DataFrames with a few fixed-width columns. Above the threshold, the
    join shuffles both sides and adaptive query execution (AQE) splits skewed partitions.
    """
    return broadcast(stored_df) if stored_df.count() <= BROADCAST_ROWS else stored_df
