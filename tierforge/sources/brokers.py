"""Kafka source for change messages. Requires Spark's Kafka connector on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierforge.functions.times import instant_to_utc


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream change messages from a topic. New queries start at the earliest offsets by default."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": "earliest",
        **options,
    }
    return to_change_messages(
        spark.readStream.load(format="kafka", subscribe=topic, **kafka_options)
    )


def to_change_messages(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to log_seq, payload and received_at.

    Offsets are only ordered within a topic partition. That is enough to order each key's messages,
    as long as the topic is partitioned by that key.
    """
    return kafka_df.select(
        col("offset").alias("log_seq"),
        col("value").cast("string").alias("payload"),
        instant_to_utc(col("timestamp")).alias("received_at"),
    )
