"""Row-level cleansing of raw data: type casting, validation and sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from tierforge.functions.csv_lines import parse_csv_value
from tierforge.functions.logic import concat_true_condition_names

_HASH_RANGE = 2**32


def conform_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Cast columns to the types in ``schema``, listing those that fail in ``failed_casts``.

    Defaults fill missing columns and nulls, but are never applied to a failed cast. Columns not in
    the schema pass through unchanged.
    """
    dtypes = dict(df.dtypes)
    cast_columns, failures = {}, {}
    for field in schema:
        raw_value = col(field.name) if field.name in dtypes else lit(None)
        if dtypes.get(field.name) == "string":
            cast_value = parse_csv_value(raw_value, field.dataType)
        else:
            cast_value = raw_value.try_cast(field.dataType)
        default = (defaults or {}).get(field.name, lit(None)).cast(field.dataType)
        cast_columns[field.name] = when(raw_value.isNull(), default).otherwise(
            cast_value
        )
        failures[field.name] = raw_value.isNotNull() & cast_value.isNull()
    return df.withColumns(
        {**cast_columns, "failed_casts": concat_true_condition_names(failures)}
    )


def with_reject_reasons(df: DataFrame, reject_rules: Mapping[str, Column]) -> DataFrame:
    """Add ``reasons``: the names of all reject rules a row matches, or null for a valid row."""
    return df.withColumn("reasons", concat_true_condition_names(reject_rules))


def split_valid(
    df: DataFrame, reject_rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and rejected rows with ``reasons``. Null conditions do not reject."""
    checked = with_reject_reasons(df, reject_rules)
    return checked.filter(isnull("reasons")).drop("reasons"), checked.filter(
        isnotnull("reasons")
    )


def sample_by_key(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample deterministically by hashing the keys and seed, regardless of files or partitions."""
    key_hash = pmod(xxhash64(lit(seed), *keys), lit(_HASH_RANGE))
    return df.filter(key_hash < int(fraction * _HASH_RANGE))
