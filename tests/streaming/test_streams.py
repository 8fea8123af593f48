"""Streams that are fed incrementally and restarted must match one batch run over all input."""

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    to_multiset,
    local_path,
    reopen_warehouse,
    count_scanned_rows,
    stopping_before,
)
from tierforge.operators.cdc import message_latencies
from tierforge.operators.history import find_integrity_violations
from tierforge.plans.gold.sales import aggregate_sales_by_month
from tierforge.plans.inputs import Inputs
from tierforge.sources.landing import read_landing_zone
from tierforge.streaming import change_log, medallion, monitors
from tierforge.streaming.files import land_json_files, landing_summary

CDC_LOG_DATASET = "order_cdc_log"
HISTORY_TABLE = medallion.STREAMED_HISTORY
START = datetime(2026, 2, 1)


class FileStreamSource:
    """A streaming source folder that tests add Parquet files to one at a time."""

    def __init__(self, spark, folder):
        self.stream = Inputs(spark, folder).stream
        self._folder = folder
        self._numbers = count()

    def add(self, dataset, table):
        (self._folder / f"{dataset}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            table,
            self._folder / f"{dataset}.parquet" / f"{next(self._numbers)}.parquet",
        )

    def in_pieces(self, data_dir, dataset, sort_by, pieces=3):
        """Sort a dataset and add it in chunks, yielding the chunk index after each write."""
        table = pq.read_table(f"{data_dir}/{dataset}.parquet").sort_by(sort_by)
        chunk_size = math.ceil(len(table) / pieces)
        for chunk_index in range(pieces):
            self.add(dataset, table.slice(chunk_index * chunk_size, chunk_size))
            yield chunk_index

    def send(self, received_hour, event_hour, amount):
        """Add one CDC update message for order 1."""
        ts_ms = (
            START + timedelta(hours=event_hour) - datetime(1970, 1, 1)
        ).total_seconds() * 1000
        payload = {
            "after": {"order_id": 1, "amount": amount},
            "op": "u",
            "ts_ms": int(ts_ms),
        }
        message = {
            "log_seq": next(self._numbers),
            "payload": json.dumps(payload),
            "received_at": START + timedelta(hours=received_hour),
        }
        self.add(CDC_LOG_DATASET, pa.Table.from_pylist([message]))


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


def delete_last_commit(warehouse, stream_name):
    """Delete the last checkpoint commit to simulate a crash just after its batch was written."""
    commits_dir = local_path(warehouse.checkpoint(stream_name)) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


def run_medallion_stream(warehouse, feed, inputs):
    medallion.carry_through_layers(
        reopen_warehouse(warehouse),
        feed.stream(CDC_LOG_DATASET),
        lambda: inputs["dim_discounts"],
    ).awaitTermination()


def test_routing_and_deduplication_are_idempotent_on_replay(
    warehouse, feed, awkward_dir
):
    for chunk_index in feed.in_pieces(awkward_dir, CDC_LOG_DATASET, "received_at"):
        if chunk_index:
            delete_last_commit(warehouse, change_log.MESSAGES)
            delete_last_commit(warehouse, "silver.order_events")
        change_log.route_messages(
            warehouse, feed.stream(CDC_LOG_DATASET)
        ).awaitTermination()
        change_log.deduplicate_events(warehouse).awaitTermination()
    messages_df = warehouse.read(change_log.MESSAGES).select(
        "log_seq", "payload", "received_at"
    )
    assert to_multiset(messages_df) == to_multiset(
        Inputs(warehouse.spark, awkward_dir)[CDC_LOG_DATASET]
    )
    events_df = change_log.distinct_events(warehouse)
    assert_matches_sql(events_df, change_log.stream_dedup, awkward_dir)


def test_uncommitted_files_from_failed_task_are_ignored(warehouse, feed):
    feed.send(0, 0, 1)
    change_log.route_messages(
        warehouse, feed.stream(CDC_LOG_DATASET)
    ).awaitTermination()
    committed_file = local_path(warehouse.read(change_log.MESSAGES).inputFiles()[0])
    committed_file.with_name("part-lost.parquet").write_bytes(
        committed_file.read_bytes()[:100]
    )
    assert warehouse.read(change_log.MESSAGES).count() == 1
    change_log.replicate_orders(warehouse).awaitTermination()
    assert change_log.replicated_orders(warehouse).count() == 1


def test_replica_handles_out_of_order_messages_and_restarts(
    warehouse, feed, awkward_dir
):
    for chunk_index in feed.in_pieces(awkward_dir, CDC_LOG_DATASET, "payload"):
        change_log.route_messages(
            warehouse, feed.stream(CDC_LOG_DATASET)
        ).awaitTermination()
        if chunk_index == 1:
            with stopping_before("silver.order_replica"):
                change_log.replicate_orders(warehouse).awaitTermination()
        change_log.replicate_orders(reopen_warehouse(warehouse)).awaitTermination()
    replica_df = change_log.replicated_orders(warehouse)
    assert_matches_sql(replica_df, change_log.stream_cdc_upsert, awkward_dir)


def test_clock_skew_drops_no_events_and_state_stays_bounded(warehouse, feed):
    far_future_hour = 10_000
    batches = [
        [(0, 0, 1), (0, far_future_hour, 2)],
        [(48, 48, 3)],
        [(48, 0, 1), (48, 0, 4), (49, 0, 666), (900, 900, 5)],
        [(901, far_future_hour, 2)],
    ]
    for batch in batches:
        for message in batch:
            feed.send(*message)
        change_log.route_messages(
            warehouse, feed.stream(CDC_LOG_DATASET)
        ).awaitTermination()
        query = change_log.deduplicate_events(warehouse)
        query.awaitTermination()
    amounts_df = warehouse.read("silver.order_events").select("amount")
    assert to_multiset(amounts_df) == to_multiset((amount,) for amount in range(1, 6))
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_layers_converge_when_out_of_order_batches_fail_and_retry(
    warehouse, feed, inputs
):
    failure_points = [
        "gold.fact_orders",
        HISTORY_TABLE,
        "gold.fact_orders",
        "gold.agg_monthly_sales",
    ]
    for chunk_index in feed.in_pieces(
        inputs.folder, CDC_LOG_DATASET, "payload", pieces=4
    ):
        with stopping_before(failure_points[chunk_index]):
            run_medallion_stream(warehouse, feed, inputs)
        run_medallion_stream(warehouse, feed, inputs)
    facts_df = warehouse.read("gold.fact_orders")
    assert_matches_sql(facts_df, medallion.stream_medallion, inputs.folder)
    assert to_multiset(warehouse.read("gold.agg_monthly_sales")) == to_multiset(
        aggregate_sales_by_month(facts_df)
    )
    assert find_integrity_violations(
        warehouse.read(HISTORY_TABLE), ["order_id"]
    ).isEmpty()
    expected_df = medallion.new_order_states(inputs[CDC_LOG_DATASET])
    assert to_multiset(
        warehouse.read("bronze.order_changes").select(*expected_df.columns)
    ) == to_multiset(expected_df)


def test_streaming_into_existing_history_preserves_all_versions(
    warehouse, feed, inputs
):
    warehouse.table("silver.orders").adopt(inputs.path("silver_orders"))
    for _ in feed.in_pieces(inputs.folder, CDC_LOG_DATASET, "received_at", pieces=1):
        run_medallion_stream(warehouse, feed, inputs)
    preserved_columns = ["order_id", "order_amount", "effective_date", "created_at"]
    before_df = inputs["silver_orders"]
    after_df = warehouse.read(HISTORY_TABLE)
    assert to_multiset(before_df.select(*preserved_columns)) < to_multiset(
        after_df.select(*preserved_columns)
    )


def test_rejected_last_message_of_day_removes_order_from_silver_and_gold(
    warehouse, feed, inputs
):
    for hour, amount, expected_count in ((1, 5, 1), (2, -5, 0)):
        feed.send(hour, hour, amount)
        run_medallion_stream(warehouse, feed, inputs)
        for table in (HISTORY_TABLE, "gold.fact_orders", "gold.agg_monthly_sales"):
            assert warehouse.read(table).count() == expected_count


def test_incremental_batch_reads_and_reprices_only_affected_orders(
    spark, warehouse, feed
):
    other_orders_df = spark.sql("""
        SELECT id AS order_id, 1L AS customer_id, DATE '2020-01-01' AS order_date,
               CAST(10 AS DECIMAL(10, 2)) AS order_amount, 'pending' AS status,
               DATE '2020-01-01' AS effective_date, CAST(NULL AS DATE) AS end_date,
               true AS is_current
        FROM range(5000000, 5020000)
    """)

    def process_update(hour, discount):
        feed.send(hour, hour, amount=hour)
        discounts_df = spark.sql(
            f"SELECT 1L AS customer_id, {discount} AS discount_pct"
        )
        query = medallion.carry_through_layers(
            warehouse, feed.stream(CDC_LOG_DATASET), lambda: discounts_df
        )
        query.awaitTermination()

    warehouse.table("silver.orders").replace(other_orders_df)
    process_update(1, 0.1)
    assert count_scanned_rows(spark, lambda: process_update(2, 0.5)) < 100
    assert to_multiset(warehouse.read("gold.fact_orders").select("net_amount")) == {
        (9,): 20_000,
        (2,): 1,
    }
    totals_df = warehouse.read("gold.agg_monthly_sales").select("total_amount")
    assert to_multiset(totals_df) == to_multiset([(200_000,), (2,)])


def test_hourly_metrics_count_late_rows_exactly_once(warehouse, feed, awkward_dir):
    for chunk_index in feed.in_pieces(
        awkward_dir, "bronze_orders", [("loaded_at", "descending")]
    ):
        if chunk_index:
            delete_last_commit(warehouse, "audit.hourly_load_metrics")
        monitors.watch_loads(
            reopen_warehouse(warehouse), feed.stream("bronze_orders")
        ).awaitTermination()
    metrics_df = warehouse.read("audit.hourly_load_metrics")
    assert_matches_sql(metrics_df, monitors.stream_load_metrics, awkward_dir)


@pytest.mark.parametrize("pieces", [1, 3])
def test_hourly_latency_has_exact_counts_and_p99_within_tolerance(
    warehouse, feed, inputs, pieces
):
    if pieces == 1:
        metrics = monitors.stream_latency_sla(warehouse.spark, inputs.folder).collect()
    else:
        for _ in feed.in_pieces(inputs.folder, CDC_LOG_DATASET, "payload", pieces):
            monitors.watch_latency(
                warehouse, feed.stream(CDC_LOG_DATASET)
            ).awaitTermination()
        metrics = warehouse.read("audit.hourly_latency").collect()
    latencies_by_hour = defaultdict(list)
    for received_at, latency in (
        message_latencies(inputs[CDC_LOG_DATASET]).orderBy("latency_ms").collect()
    ):
        latencies_by_hour[
            received_at.replace(minute=0, second=0, microsecond=0)
        ].append(latency)
    assert len(metrics) == len(latencies_by_hour)
    for hour_start, message_count, slow_count, approx_p99, passed in metrics:
        latencies = latencies_by_hour[hour_start]
        assert (message_count, slow_count) == (
            len(latencies),
            sum(ms >= 60_000 for ms in latencies),
        )
        min_rank = max(1, math.floor(0.985 * message_count))
        max_rank = math.ceil(0.995 * message_count)
        assert latencies[min_rank - 1] <= approx_p99 <= latencies[max_rank - 1]
        assert passed == (approx_p99 < 60_000)


def test_running_file_stream_ingests_each_new_file_once(spark, warehouse, tmp_path):
    # The last line is intentionally truncated.
    content = '{"order_id": 1}\n{"order_id": 1}\n\n{"order'
    (tmp_path / "zone").mkdir()
    for name in ("a.json", "b.json"):
        lines_df = read_landing_zone(spark, str(tmp_path / "zone"), stream=True)
        query = land_json_files(
            reopen_warehouse(warehouse), lines_df, every=timedelta(milliseconds=200)
        )
        folder = (
            tmp_path
            / f"zone/source_system=shop/arrived_at=2026-02-01/source_file={name}"
        )
        folder.mkdir(parents=True)
        (tmp_path / name).write_text(content)
        (tmp_path / name).rename(folder / "part-0")
        # The first call may return after a directory listing that started before the file existed.
        query.processAllAvailable()
        query.processAllAvailable()
        query.stop()
    totals_df = (
        landing_summary(warehouse)
        .groupBy()
        .sum("file_count", "landed_rows", "malformed_rows")
    )
    assert totals_df.first() == (2, 6, 2)
