"""Streaming commands that run until stopped or until all available input is processed."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierforge.commands.context import Run
from tierforge.sources.brokers import read_topic
from tierforge.streaming import change_log, monitors
from tierforge.streaming.files import land_json_files
from tierforge.streaming.medallion import carry_through_layers

TOPIC = "cdc.orders"


def stream_layers(
    run: Run,
    brokers: str | None = None,
    topic: str = TOPIC,
    minutes: int = 15,
    drain: bool = False,
) -> None:
    """Stream order CDC events through bronze, silver and gold in micro-batches."""
    messages_df = _read_cdc_stream(run, brokers, topic)
    start_query = partial(
        carry_through_layers, run.warehouse, messages_df, lambda: run["dim_discounts"]
    )
    _run_streams(run, [start_query], minutes, drain)


def stream_changes(
    run: Run,
    brokers: str | None = None,
    topic: str = TOPIC,
    minutes: int = 15,
    drain: bool = False,
) -> None:
    """Ingest, route, replicate and deduplicate order CDC events, and monitor their latency."""
    messages_df = _read_cdc_stream(run, brokers, topic)
    query_starters = [
        partial(change_log.route_messages, run.warehouse, messages_df),
        partial(change_log.replicate_orders, run.warehouse),
        partial(change_log.deduplicate_events, run.warehouse),
        partial(monitors.watch_latency, run.warehouse, messages_df),
    ]
    _run_streams(run, query_starters, minutes, drain)


def stream_files(
    run: Run,
    folder: str,
    sender: str | None = None,
    crlf: bool = False,
    minutes: int = 15,
    drain: bool = False,
) -> None:
    """Ingest JSON files into bronze as they arrive in a folder."""
    lines_df = run.delivered_lines(folder, sender, crlf, stream=True)
    _run_streams(
        run, [partial(land_json_files, run.warehouse, lines_df)], minutes, drain
    )


def stream_metrics(run: Run, minutes: int = 15, drain: bool = False) -> None:
    """Update hourly quality metrics per sender as files are added to the bronze order dataset."""
    bronze_df = run.inputs.stream("bronze_orders")
    _run_streams(
        run, [partial(monitors.watch_loads, run.warehouse, bronze_df)], minutes, drain
    )


def _read_cdc_stream(run: Run, brokers: str | None, topic: str) -> DataFrame:
    return (
        read_topic(run.spark, brokers, topic)
        if brokers
        else run.inputs.stream("order_cdc_log")
    )


def _run_streams(
    run: Run,
    query_starters: Sequence[Callable[..., StreamingQuery]],
    minutes: int,
    drain: bool,
) -> None:
    # A query may read an earlier query's output, so drain mode runs them sequentially.
    for start_query in query_starters:
        if drain:
            start_query().awaitTermination()
        else:
            start_query(every=timedelta(minutes=minutes))
    if not drain:
        run.spark.streams.awaitAnyTermination()
