"""Parsing of text lines into typed rows, preserving malformed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    explode,
    get,
    lower,
    min_by,
    struct,
    to_json,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tierforge.functions.csv_lines import split_csv_line, csv_text, parse_csv_value
from tierforge.functions.json_records import (
    parse_json_object,
    cast_variant,
    build_variant_schema,
)


def with_parsed(df: DataFrame, output_col: str, parse_expr: Column) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. It
    cannot inline the output of a generator.
    """
    return df.withColumn(output_col, explode(array(parse_expr)))


def split_csv_lines(lines_df: DataFrame, columns: list[str]) -> DataFrame:
    """Add one string column per field of raw_line, skipping empty lines and headers.

    A line without exactly the expected fields is flagged ``malformed`` and all its fields are null.
    """
    line = col("raw_line")
    records_df = lines_df.filter(~line.isin("", ",".join(columns)))
    fields = col("_fields")
    field_exprs = [
        csv_text(fields[index]).alias(name) for index, name in enumerate(columns)
    ]
    split_df = with_parsed(records_df, "_fields", split_csv_line(line, len(columns)))
    return split_df.select(
        *lines_df.columns, *field_exprs, fields.isNull().alias("malformed")
    )


def parse_csv_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Apply :func:`split_csv_lines` and cast to ``schema``. Invalid values become null."""
    cast_exprs = [
        parse_csv_value(col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    parsed_df = with_parsed(
        split_csv_lines(lines_df, schema.names), "_values", struct(*cast_exprs)
    )
    return parsed_df.select(*lines_df.columns, "_values.*", "malformed")


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each source_file's first line as header_line and its column names as ``header``."""
    first_lines_df = lines_df.groupBy("source_file").agg(
        min_by("raw_line", "line_no").alias("header_line")
    )
    column_names = transform(
        split_csv_line(col("header_line")), lambda name: trim(csv_text(name))
    )
    return first_lines_df.withColumn(
        "header", transform(column_names, lambda name: lower(name))
    )


def split_by_header(
    lines_df: DataFrame, headers_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Split lines like :func:`split_csv_lines`, using each file's column order from ``headers_df``.

    Columns missing from a file are null in that file's rows.
    """
    line, header = col("raw_line"), col("header")
    records_df = lines_df.join(headers_df, "source_file").filter(
        ~line.isin("", col("header_line"))
    )
    records_df = with_parsed(records_df, "_fields", split_csv_line(line))
    fields = when(array_size("_fields") == array_size(header), col("_fields"))
    indices = [array_position(header, name).cast("int") - 1 for name in columns]
    field_exprs = [
        csv_text(get(fields, index)).alias(name)
        for name, index in zip(columns, indices)
    ]
    return records_df.select(
        *lines_df.columns, *field_exprs, fields.isNull().alias("malformed")
    )


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse raw_line as JSON into one typed column per ``schema`` field, skipping empty lines.

    A line that is not a single JSON object is flagged ``malformed`` and all its fields are null.
    Missing or invalid values become null.
    """
    line, record = col("raw_line"), col("_record")
    cast_exprs = [
        cast_variant(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    parse_expr = parse_json_object(line, build_variant_schema(schema.names))
    parsed_df = with_parsed(lines_df.filter(line != ""), "_record", parse_expr)
    return parsed_df.select(
        *lines_df.columns, *cast_exprs, record.isNull().alias("malformed")
    )


def with_raw_json(df: DataFrame) -> DataFrame:
    """Serialize each row to raw_json, including nulls, for sources without a raw text payload."""
    raw_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return df.withColumn("raw_json", raw_json)
