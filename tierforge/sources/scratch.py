"""Intermediate results materialized to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierforge.sources.formats import PARQUET
from tierforge.sources.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCRATCH = "tierforge_scratch"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if checkpoint_dir := checkpoint_dir or spark.sparkContext.getCheckpointDir():
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared temporary folder that is deleted when the application exits."""
    return Storage(spark, get_shared_folder(spark)).new_folder(_SCRATCH, temporary=True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame backed by the stored copy.

    This truncates the lineage and provides accurate size statistics, so Spark broadcasts the
    result in downstream joins if and only if it is small.
    """
    return _write_and_read_back(create_scratch_folder(rows.sparkSession), rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but deletes the files on exit, as long-running jobs require."""
    storage = Storage(rows.sparkSession, get_shared_folder(rows.sparkSession))
    folder = storage.new_folder(_SCRATCH)
    try:
        yield _write_and_read_back(folder, rows)
    finally:
        storage.give_up(folder)


def _write_and_read_back(folder: str, rows: DataFrame) -> DataFrame:
    PARQUET.write(rows, folder)
    return PARQUET.read(rows.sparkSession, folder, rows.schema)
