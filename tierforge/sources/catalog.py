"""Catalog helpers for tables and views. All tables are external, so DDL never modifies files."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def describe(spark: SparkSession, name: str) -> dict:
    """Return catalog metadata for a table, a view or a ``table PARTITION (...)``."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])


def find_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Return the lowercase qualified names of tables matching ``namespace.prefix*``."""
    namespace, table_pattern = pattern.lower().split(".")
    tables = spark.sql(f"SHOW TABLES IN {namespace} LIKE '{table_pattern}'").collect()
    return [f"{namespace}.{row.tableName}" for row in tables]


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table, so writes from streams and other jobs are visible."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def align_and_evolve_schema(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Add any new columns in ``df`` to the table, and cast ``df`` to the table's column types."""
    target_types = dict(read_table(spark, name).dtypes)
    new_fields = StructType(
        [field for field in df.schema if field.name not in target_types]
    )
    if new_fields.names:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_fields.toNullable().toDDL()})")
    casts = {
        column: col(column).cast(target_types[column])
        for column, source_type in df.dtypes
        if target_types.get(column, source_type) != source_type
    }
    return df.withColumns(casts) if casts else df


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or alter a view. CREATE OR REPLACE would briefly leave it unavailable."""
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{command} VIEW {name} AS {query}")
