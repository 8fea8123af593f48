"""Change data capture (CDC) messages: {"before": row, "after": row, "op": ..., "ts_ms": ...}.

The input has the JSON text in ``payload`` and its log sequence number in ``log_seq``. Parsing
supports both batch and streaming DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    try_subtract,
    when,
)
from pyspark.sql.types import StructType

from tierforge.functions.json_records import (
    parse_json_object,
    cast_variant,
    build_variant_schema,
)
from tierforge.functions.logic import is_true
from tierforge.functions.times import date_of_epoch_millis, epoch_millis
from tierforge.operators import scd2
from tierforge.operators.dedup import keep_latest
from tierforge.operators.joins import null_safe_join
from tierforge.operators.records import with_parsed

CREATE, UPDATE, DELETE = "c", "u", "d"
ROUTES = {CREATE: "create", UPDATE: "update", DELETE: "delete"}
REJECTED = "rejected"

# Event time determines the latest message per key. The log sequence number only breaks ties.
EVENT_ORDER = ("ts_ms", "log_seq")


@dataclass(frozen=True)
class Envelope:
    """The schema of the ``before`` and ``after`` row images, and their integer key column."""

    image: StructType
    key: str

    @property
    def schema(self) -> StructType:
        """The schema used to parse messages. Spark parses only unquoted integers as longs."""
        image_schema = build_variant_schema(self.fields).add(self.key, "long")
        message_schema = (
            StructType().add("before", image_schema).add("after", image_schema)
        )
        return message_schema.add("op", "string").add("ts_ms", "long")

    @property
    def fields(self) -> list[str]:
        """The non-key column names of the row image."""
        return [name for name in self.image.names if name != self.key]


def parse_messages(messages: DataFrame, envelope: Envelope) -> DataFrame:
    """Parse the payload, adding the key, op, ts_ms, typed before and after images, and ``usable``.

    ``usable`` marks valid messages: those with a known op, an integer timestamp and an integer key
    (read from ``before`` for deletes). Any other field that cannot be parsed becomes null.
    """
    message = col("_message")
    image = when(message.op == DELETE, message.before).otherwise(message.after)
    parsed = with_parsed(
        messages, "_message", parse_json_object(col("payload"), envelope.schema)
    )
    parsed = parsed.select(
        *messages.columns,
        image[envelope.key].alias(envelope.key),
        "_message.op",
        "_message.ts_ms",
        _cast_image(message.before, envelope).alias("before"),
        _cast_image(message.after, envelope).alias("after"),
    )
    is_valid = col("op").isin(*ROUTES) & isnotnull("ts_ms") & isnotnull(envelope.key)
    return parsed.withColumn("usable", is_true(is_valid))


def route() -> Column:
    """Return the route of a parsed message: create, update, delete or rejected."""
    route_expr = when(~col("usable"), REJECTED)
    for op, name in ROUTES.items():
        route_expr = route_expr.when(col("op") == op, name)
    return route_expr


def extract_valid_changes(parsed: DataFrame, envelope: Envelope) -> DataFrame:
    """Flatten valid messages, using the before image for deletes and the after image otherwise."""
    is_delete = col("op") == DELETE
    image_columns = {
        name: when(is_delete, col("before")[name]).otherwise(col("after")[name])
        for name in envelope.fields
    }
    return (
        parsed.filter("usable")
        .withColumns(image_columns)
        .drop("payload", "before", "after", "usable")
    )


def get_latest_changes(changes: DataFrame, envelope: Envelope) -> DataFrame:
    """Return the latest change per key. Deletes remain as tombstones to supersede stale updates."""
    projected = changes.select(envelope.key, *envelope.fields, "op", *EVENT_ORDER)
    return keep_latest(projected, [envelope.key], EVENT_ORDER)


def apply_changes(
    snapshot: DataFrame, latest_changes: DataFrame, key: str
) -> DataFrame:
    """Apply the upserts and deletes from :func:`get_latest_changes` to ``snapshot``."""
    unchanged = null_safe_join(snapshot, latest_changes, [key], "left_anti")
    upserts = latest_changes.filter(col("op") != DELETE).drop("op", "log_seq")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def build_scd2_from_changes(
    changes: DataFrame, key: str, tracked_columns: list[str]
) -> DataFrame:
    """Build daily SCD Type 2 history by event time. A delete closes a version and leaves a gap."""
    is_delete = col("op") == DELETE
    dated_changes = changes.select(
        key,
        *(when(~is_delete, col(name)).alias(name) for name in tracked_columns),
        is_delete.alias("_deleted"),
        date_of_epoch_millis(col("ts_ms")).alias("effective_date"),
        *EVENT_ORDER,
    )
    daily = keep_latest(dated_changes, [key, "effective_date"], EVENT_ORDER).drop(
        *EVENT_ORDER
    )
    history = scd2.build_history(daily, [key], [*tracked_columns, "_deleted"])
    return history.filter(~col("_deleted")).drop("_deleted")


def get_changed_fields(parsed: DataFrame, envelope: Envelope) -> DataFrame:
    """Return one row per field changed by a valid message, with old and new values as strings."""
    op = col("op")
    value_pairs = [
        struct(
            lit(name).alias("field_name"),
            when(op != CREATE, col("before")[name].cast("string")).alias("old_value"),
            when(op != DELETE, col("after")[name].cast("string")).alias("new_value"),
        )
        for name in envelope.fields
    ]
    exploded = parsed.filter("usable").select(
        "log_seq", envelope.key, "op", "ts_ms", inline(array(*value_pairs))
    )
    return exploded.filter(~col("old_value").eqNullSafe(col("new_value")))


def message_latencies(messages: DataFrame) -> DataFrame:
    """Return received_at and ``latency_ms`` for every message with an event time, valid or not."""
    ts_schema = StructType().add("ts_ms", "long")
    event_ts = parse_json_object(col("payload"), ts_schema).ts_ms
    latency = try_subtract(epoch_millis(col("received_at")), col("_sent"))
    latencies = with_parsed(messages, "_sent", event_ts).withColumn(
        "latency_ms", latency
    )
    return latencies.filter(isnotnull("latency_ms")).select("received_at", "latency_ms")


def _cast_image(image: Column, envelope: Envelope) -> Column:
    return struct(
        *(
            cast_variant(image[name], envelope.image[name].dataType).alias(name)
            for name in envelope.fields
        )
    )
