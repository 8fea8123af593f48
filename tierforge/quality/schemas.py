"""Type inference, schema conformance and schema drift detection for source data.

Every line is scanned, since a single invalid value missed by sampling can break a later load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import DateType, DoubleType, LongType, StructType

from tierforge.functions.csv_lines import parse_csv_value
from tierforge.functions.json_records import (
    is_type_mismatch,
    json_field_types,
    parse_json_object,
    build_variant_schema,
)
from tierforge.operators.joins import lookup
from tierforge.operators.records import split_csv_lines, with_parsed
from tierforge.sources.scratch import materialize

# Candidate types in priority order. Columns that match none fall back to string.
_INFERABLE_TYPES = (LongType(), DoubleType(), DateType())


def infer_csv_types(lines_df: DataFrame, header: list[str]) -> DataFrame:
    """Return position, value_count and the first type parsing all values, per source and column."""
    records_df = split_csv_lines(lines_df, header).filter(~col("malformed"))
    column_profiles = []
    for position, name in enumerate(header):
        inferred_type = when(count(name) == 0, "string")
        for candidate_type in _INFERABLE_TYPES:
            all_parsed = count(parse_csv_value(col(name), candidate_type)) == count(
                name
            )
            inferred_type = inferred_type.when(
                all_parsed, candidate_type.simpleString()
            )
        column_profiles.append(
            struct(
                lit(position).alias("position"),
                lit(name).alias("column_name"),
                count(name).alias("value_count"),
                inferred_type.otherwise("string").alias("inferred_type"),
            )
        )
    profiles_df = records_df.groupBy("source_system").agg(
        array(*column_profiles).alias("columns")
    )
    return profiles_df.select("source_system", inline("columns"))


def infer_lossless_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Return the first type that round-trips all values exactly, for each string column.

    This preserves the scale of decimals and the leading zeros of codes.
    """
    type_exprs = []
    for name in columns:
        raw_value = col(name)
        inferred_type = when(count(raw_value) == 0, "string")
        for candidate_type in (
            "bigint",
            "decimal(18,2)",
            "decimal(18,4)",
            "double",
            "date",
        ):
            is_lossless = raw_value.try_cast(candidate_type).cast("string") == raw_value
            inferred_type = inferred_type.when(
                count_if(is_lossless) == count(raw_value), candidate_type
            )
        type_exprs.append(inferred_type.otherwise("string").alias(name))
    return df.agg(*type_exprs).first().asDict()


def json_conformance(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Count missing keys and type mismatches per source system and declared column."""
    record = col("record")
    variant_schema = build_variant_schema(schema.names)
    records_df = with_parsed(
        lines_df, "record", parse_json_object(col("raw_line"), variant_schema)
    )
    column_profiles = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("record_count"),
            count_if(record[field.name].isNull()).alias("missing_count"),
            count_if(is_type_mismatch(record[field.name], field.dataType)).alias(
                "unfit_count"
            ),
        )
        for field in schema
    ]
    return (
        records_df.filter(record.isNotNull())
        .groupBy("source_system")
        .agg(array(*column_profiles).alias("columns"))
        .select("source_system", inline("columns"))
        .withColumn("passed", col("missing_count") + col("unfit_count") == 0)
    )


def json_drift(lines_df: DataFrame, declared_fields: list[str]) -> DataFrame:
    """Report schema drift per source system, field and JSON type.

    Each row has a record count, first and last seen dates, and is_declared and is_new flags.
    """
    records_df = with_parsed(lines_df, "fields", json_field_types(col("raw_line")))
    arrival_date = to_date("arrived_at")
    # inline_outer keeps records with no keys, which may still be a source's earliest records.
    field_stats_df = materialize(
        records_df.filter(isnotnull("fields"))
        .select("source_system", "arrived_at", inline_outer("fields"))
        .groupBy("source_system", "field_name", "json_type")
        .agg(
            count("*").alias("record_count"),
            F.min(arrival_date).alias("first_seen"),
            F.max(arrival_date).alias("last_seen"),
        )
    )
    sources_df = field_stats_df.groupBy("source_system").agg(
        F.min("first_seen").alias("sender_since")
    )
    return lookup(
        field_stats_df.filter(isnotnull("field_name")), sources_df, ["source_system"]
    ).select(
        *field_stats_df.columns,
        col("field_name").isin(declared_fields).alias("is_declared"),
        (col("first_seen") > col("sender_since")).alias("is_new"),
    )
