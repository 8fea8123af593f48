"""Document schema conventions for the operators, and dataset loading for the queries.

Operators read only ``doc_id`` and ``text``, so other input columns cannot collide with internal
ones. Null text is treated as empty. Ids should be unique, but this is not assumed: intermediate
results are joined on a composite key of the id and a digest of the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    transform,
    xxhash64,
)

from tierforge.llm.workspace import broadcast_if_small

KEY_FIELD_DDL = "key struct<doc_id: long, digest: long>"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet dataset."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, replacing null text with an empty string."""
    return docs.select(_doc_id_column(docs), _text_column(docs))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and text as non-null columns."""
    return docs.select(document_key(docs).alias("key"), _text_column(docs))


def document_key(docs: DataFrame) -> Column:
    """Build a null-safe join key shared only by rows with the same id and text."""
    return struct(_doc_id_column(docs), xxhash64(_text_column(docs)).alias("digest"))


def exclude_by_key(docs: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``stored_keys`` on the document key, preserving all columns."""
    keys = broadcast_if_small(stored_keys.select("key"))
    return docs.join(keys, document_key(docs) == keys["key"], "left_anti")


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether doc_id hashes to ``fold``. Folds are deterministic and exclude null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), lambda x: func(x))[0]


def _doc_id_column(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("long").alias("doc_id")


def _text_column(docs: DataFrame) -> Column:
    return coalesce(docs["text"], lit("")).alias("text")
