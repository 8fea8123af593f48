"""Order file ingestion. No business rules are applied, and malformed lines are preserved."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    lit,
    posexplode,
    sort_array,
    to_date,
)
from pyspark.sql.types import StructType

from tierforge.functions.times import timestamp
from tierforge.operators.joins import null_safe_join
from tierforge.operators.ordering import renumber_rows, count_blocks
from tierforge.operators.records import parse_csv_lines, parse_json_lines
from tierforge.plans.bronze.extracts import with_row_seq
from tierforge.plans.defaults import RUN_TIME
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS, ORDER_SCHEMA
from tierforge.plans.warehouse import Warehouse
from tierforge.quality.schemas import infer_csv_types
from tierforge.sources.catalog import quote_identifier
from tierforge.sources.partitioned_tables import AppendOnlyTable
from tierforge.sources.scratch import materialize, materialized

SENDER_SCHEMAS = "config.sender_schemas"


def filter_by_extension(lines_df: DataFrame, extension: str) -> DataFrame:
    """Return the lines from source files with the given extension."""
    return lines_df.filter(col("source_file").endswith(f".{extension}"))


def parse_csv_orders(lines_df: DataFrame) -> DataFrame:
    """Parse the CSV files in ``lines_df`` into bronze rows, preserving each raw line."""
    return _with_load_date(
        parse_csv_lines(filter_by_extension(lines_df, "csv"), ORDER_SCHEMA)
    )


def parse_json_orders(lines_df: DataFrame) -> DataFrame:
    """Parse the JSON files in ``lines_df`` into bronze rows, preserving each raw record."""
    parsed_df = parse_json_lines(filter_by_extension(lines_df, "json"), ORDER_SCHEMA)
    return _with_load_date(parsed_df).withColumnRenamed("raw_line", "raw_json")


def ingest_files(warehouse: Warehouse, lines_df: DataFrame, now: datetime) -> DataFrame:
    """Append the CSV and JSON files that bronze.orders_raw does not have yet. Returns the new rows.

    A row counts as loaded when its file arrived, and row_seq follows file name and line. So the
    merges take an order's last delivered line as its latest. ingested_at is the time of this run.
    """
    bronze_table = warehouse.append_only("bronze.orders_raw")
    new_lines_df = exclude_already_loaded(bronze_table, lines_df, "source_file")
    orders_df = parse_csv_orders(new_lines_df).unionByName(
        parse_json_orders(new_lines_df), allowMissingColumns=True
    )
    # Materialize first: range partitioning samples its input and would parse every line twice.
    with materialized(
        orders_df.withColumnRenamed("arrived_at", "loaded_at")
    ) as parsed_df:
        order_by = ["loaded_at", "source_file", "line_no"]
        sorted_df = (
            parsed_df.repartitionByRange(*order_by)
            .sortWithinPartitions(*order_by)
            .drop("line_no")
        )
        metadata_exprs = {
            "updated_at": lit(None).cast("timestamp_ntz"),
            "ingested_at": timestamp(now),
        }
        return bronze_table.append(
            with_row_seq(sorted_df, bronze_table).withColumns(metadata_exprs)
        )


def register_sender_schemas(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Infer, register and return the CSV column types for new senders.

    Existing senders keep their schema, so one bad delivery cannot change how later ones are parsed.
    """
    schema_registry = warehouse.append_only(SENDER_SCHEMAS)
    new_sender_lines_df = exclude_already_loaded(
        schema_registry, filter_by_extension(lines_df, "csv"), "source_system"
    )
    return schema_registry.append(infer_csv_types(new_sender_lines_df, ORDER_COLUMNS))


def get_sender_schema(warehouse: Warehouse, source_system: str) -> StructType:
    """Return a sender's registered CSV schema, for use with ``parse_csv_lines``."""
    schemas_df = warehouse.read(SENDER_SCHEMAS)
    schema_rows = (
        schemas_df.filter(col("source_system") == source_system)
        .orderBy("position")
        .collect()
    )
    if not schema_rows:
        raise KeyError(f"No schema is stored for {source_system!r}.")
    return StructType.fromDDL(
        ", ".join(
            f"{quote_identifier(row.column_name)} {row.inferred_type}"
            for row in schema_rows
        )
    )


def with_ingest_metadata(lines_df: DataFrame, now: datetime) -> DataFrame:
    """Add the load time, row number and batch ID to each record. Requires a line_no column.

    Empty lines and the first line of each CSV file are dropped. Each arrival date is one batch.
    """
    is_header = (col("line_no") == 1) & col("source_file").endswith(".csv")
    records_df = lines_df.filter((col("raw_line") != "") & ~is_header).withColumn(
        "arrival_date", to_date("arrived_at")
    )
    block_counts_df = materialize(
        count_blocks(records_df, ["source_file", "arrival_date"], "line_no")
    )
    batches_df = block_counts_df.agg(
        sort_array(collect_set("arrival_date")).alias("dates")
    ).select(posexplode("dates").alias("earlier_batches", "arrival_date"))
    numbered_df = renumber_rows(
        records_df, ["source_file"], "line_no", "row_no", block_counts_df
    )
    # Safe to broadcast: there is at most one batch per calendar day, regardless of data volume.
    return numbered_df.join(broadcast(batches_df), "arrival_date").select(
        "source_file",
        "row_no",
        "source_system",
        (col("earlier_batches") + 1).cast("long").alias("batch_id"),
        timestamp(now).alias("loaded_at"),
        lit(now.date()).alias("load_date"),
        "raw_line",
    )


def add_ingest_metadata(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return every landing record with lineage columns identifying its source file and batch."""
    return with_ingest_metadata(Inputs(spark, data_dir)["landing_lines"], now)


def exclude_already_loaded(
    table: AppendOnlyTable, lines_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the lines whose ``key_col`` value is not yet in ``table``.

    The table serves as its own load log, so data and load state cannot diverge after a failure.
    """
    if not table.exists():
        return lines_df
    loaded_keys_df = materialize(table.read().select(key_col).distinct())
    return null_safe_join(lines_df, loaded_keys_df, [key_col], "left_anti")


def _with_load_date(df: DataFrame) -> DataFrame:
    return df.withColumn("load_date", to_date("arrived_at"))
