"""Header-based CSV ingestion that handles schema drift: reordered, dropped and added columns."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, posexplode, when
from pyspark.sql.types import StructType

from tierforge.functions.times import timestamp
from tierforge.operators.cleansing import conform_schema
from tierforge.operators.records import extract_file_headers, split_by_header
from tierforge.plans.bronze.files import (
    SENDER_SCHEMAS,
    filter_by_extension,
    exclude_already_loaded,
    get_sender_schema,
)
from tierforge.plans.warehouse import Warehouse
from tierforge.quality.schemas import infer_lossless_types
from tierforge.sources.scratch import materialized

# A file whose first line has more fields than this is treated as having no header.
MAX_COLUMNS = 1000

_LINEAGE_COLUMNS = ("source_file", "source_system", "arrived_at")
_RESERVED_COLUMNS = (
    *_LINEAGE_COLUMNS,
    *("raw_line", "line_no", "malformed", "failed_casts"),
    *("loaded_at", "load_no", "load_date", "batch_id"),
)
_SCHEMA_REGISTRY_DDL = (
    "source_system string, schema_version int, position int, column_name string, "
    "inferred_type string"
)


def ingest_by_header(
    warehouse: Warehouse,
    lines_df: DataFrame,
    source_system: str,
    table_name: str,
    load_no: int,
    now: datetime,
) -> DataFrame:
    """Append a sender's new CSV files to the bronze table ``table_name`` and return the full table.

    Files of all layouts are read in one scan and remain splittable. A column's type is inferred
    when it first appears and registered in a new version of the sender's schema, which later loads
    are cast to. Lines that do not match their header or the registered types keep their original
    text in raw_line.
    """
    bronze_table = warehouse.append_only(table_name)
    lines_df = exclude_already_loaded(
        bronze_table, filter_by_extension(lines_df, "csv"), "source_file"
    )
    with materialized(extract_file_headers(lines_df)) as headers_df:
        columns = _collect_column_names(headers_df)
        records_df = split_by_header(lines_df, headers_df, columns)
        typed_df = conform_schema(
            records_df, _evolve_schema(warehouse, source_system, records_df, columns)
        )
        is_invalid = col("malformed") | isnotnull("failed_casts")
        metadata_exprs = {
            "raw_line": when(is_invalid, col("raw_line")),
            "loaded_at": timestamp(now),
            "load_no": lit(load_no),
        }
        bronze_table.append(typed_df.withColumns(metadata_exprs).drop("line_no"))
    return bronze_table.read()


def _collect_column_names(headers_df: DataFrame) -> list[str]:
    positions_by_name = headers_df.select(
        posexplode("header").alias("position", "name")
    ).groupBy("name")
    positions_by_name = positions_by_name.agg(
        F.min("position").alias("position")
    ).orderBy("position", "name")
    names = [row.name for row in positions_by_name.take(MAX_COLUMNS + 1)]
    invalid_names = [
        name
        for name in names
        if not (name or "").isidentifier() or name in _RESERVED_COLUMNS
    ]
    if invalid_names or len(names) > MAX_COLUMNS:
        raise ValueError(
            f"Some files start with no usable header: {(invalid_names or names)[:10]}"
        )
    return names


def _evolve_schema(
    warehouse: Warehouse, source_system: str, records_df: DataFrame, columns: list[str]
) -> StructType:
    """Register a new schema version if there are new columns, and return the sender's schema."""
    schema_registry, existing_columns, versions = (
        warehouse.append_only(SENDER_SCHEMAS),
        [],
        set(),
    )
    if schema_registry.exists():
        schema_rows = (
            schema_registry.read()
            .filter(col("source_system") == source_system)
            .collect()
        )
        existing_columns = [row.column_name for row in schema_rows]
        versions = {row.batch_id for row in schema_rows}
    if new_columns := [name for name in columns if name not in existing_columns]:
        new_schema_rows = [
            (source_system, len(versions) + 1, position, *column)
            for position, column in enumerate(
                infer_lossless_types(records_df, new_columns).items(),
                len(existing_columns),
            )
        ]
        schema_registry.append_values(new_schema_rows, _SCHEMA_REGISTRY_DDL)
    return (
        get_sender_schema(warehouse, source_system)
        if existing_columns or new_columns
        else StructType()
    )
