"""Row hashes that any SQL engine can reproduce from the values cast to strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    md5,
    sha2,
    substring,
)


def plain_hash(columns: Sequence[str]) -> Column:
    """Return the MD5 of the values joined by "|", for compatibility with legacy tools.

    Nulls are skipped, so ("a", null) and (null, "a") collide.
    """
    return md5(concat_ws("|", *(col(name).cast("string") for name in columns)))


def concat_length_prefixed(columns: Sequence[str]) -> Column:
    """Concatenate the values with "|", encoding each as "length:text" and nulls as "N"."""
    string_columns = (col(name).cast("string") for name in columns)
    prefixed = (
        concat(length(text).cast("string"), lit(":"), text) for text in string_columns
    )
    return concat_ws("|", *(coalesce(text, lit("N")) for text in prefixed))


def safe_hash(columns: Sequence[str]) -> Column:
    """Return the MD5 of :func:`concat_length_prefixed`, avoiding null and delimiter collisions."""
    return md5(concat_length_prefixed(columns))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of :func:`concat_length_prefixed`, for use in place of the values."""
    return sha2(concat_length_prefixed(columns), 256)


def md5_bucket(key: str, num_buckets: int) -> Column:
    """Assign a bucket from the first eight hex digits of the key's MD5. Null keys return null."""
    hash_prefix = substring(md5(col(key).cast("string")), 1, 8)
    return conv(hash_prefix, 16, 10).cast("long") % num_buckets
