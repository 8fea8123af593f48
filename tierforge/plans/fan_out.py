"""Helpers for running independent loads concurrently and unioning labelled results."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierforge.plans.warehouse import Warehouse
from tierforge.sources.tables import StagedWrite


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable], max_workers: int = 8
) -> list:
    """Run steps that write different tables concurrently. Wait for all before raising any error."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def stage_tables(
    warehouse: Warehouse, table_dfs: Mapping[str, DataFrame]
) -> list[StagedWrite]:
    """Stage overwrites of several tables concurrently, without publishing them."""
    steps = [
        partial(warehouse.table(name).stage_replace, df)
        for name, df in table_dfs.items()
    ]
    return run_concurrently(warehouse.spark, steps)


def replace_tables(
    warehouse: Warehouse, table_dfs: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Stage several tables concurrently, publish them once all are staged, and return them."""
    return [staged.publish().read() for staged in stage_tables(warehouse, table_dfs)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, adding each DataFrame's name as a leading ``label_column``."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
