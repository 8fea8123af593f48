"""Streaming deduplication of redelivered messages with bounded state."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from tierforge.functions.times import epoch_millis_to_instant, interval, instant_to_utc

# Extra watermark delay for messages read out of order, e.g. across topic partitions.
OUT_OF_ORDER_TOLERANCE = timedelta(hours=1)


def drop_redelivered(
    messages: DataFrame, dedup_keys: Sequence[str], grace: timedelta
) -> DataFrame:
    """Return the ``dedup_keys`` of each distinct event received at most ``grace`` after its ts_ms.

    State is retained until no duplicate can arrive within the grace period. Future-dated events
    are also deduplicated but do not advance the watermark; otherwise, one producer with clock
    skew would cause all subsequent events to be dropped as late.

    The result must be written in update mode. An aggregation is used instead of dropDuplicates so
    that partial aggregation reduces bursts of duplicates before the shuffle.
    """
    event_time = instant_to_utc(col("_event_time"))
    received_at = col("received_at")
    timestamped_df = messages.withColumn(
        "_event_time", epoch_millis_to_instant(col("ts_ms"))
    )
    on_time_df = timestamped_df.filter(
        event_time.between(received_at - interval(grace), received_at)
    )
    watermark_delay = f"{(grace + OUT_OF_ORDER_TOLERANCE).total_seconds()} seconds"
    events_df = on_time_df.withWatermark("_event_time", watermark_delay).union(
        timestamped_df.filter(event_time > received_at)
    )
    # current_timestamp() is fixed per micro-batch. An event seen in only one micro-batch is new.
    grouped = events_df.withColumn("_batch", current_timestamp()).groupBy(
        *dedup_keys, "_event_time"
    )
    is_new = F.min("_batch") == F.max("_batch")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").select(*dedup_keys)
