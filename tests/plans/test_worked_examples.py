"""Test reports on small datasets around their thresholds, against hand-computed results."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import to_multiset
from tierforge.functions.times import EPOCH
from tierforge.plans.inputs import SCHEMAS
from tierforge.queries import discover_queries

TICK = timedelta.resolution


def at(day, hour=0, minute=0):
    return datetime(2026, 2, day, hour, minute)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture
def report(spark, tmp_path):
    """Run a query and return the selected columns as a multiset. Omitted input columns are null."""

    def run_report(query_name, output_columns, *args, **datasets):
        for dataset, records in datasets.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[dataset]))
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{dataset}.parquet"
            )
        return to_multiset(
            discover_queries()[query_name](spark, str(tmp_path), *args).select(
                *output_columns.split()
            )
        )

    return run_report


def test_quality_alerts(report):
    runs = rows(
        "run_id table_name cadence scheduled_at metric_date total_rows null_pct "
        "load_duration_minutes",
        (1, "t", "hourly", at(1, 1), at(1, 1, 30), 100, 0.02, 10.0),
        (2, "t", "hourly", at(1, 2), at(1, 2, 30) + TICK, 80, 0.021, 19.0),
        (3, "t", "hourly", at(1, 3), at(1, 3, 29), 63, 0.0, 29.0),
    )
    assert report(
        "quality_alerts", "run_id alert_name", load_audit=runs
    ) == to_multiset(
        [(2, "late_load"), (2, "null_share"), (3, "row_drop"), (3, "slow_load")]
    )


def test_check_load_deadline(report):
    runs = rows(
        "table_name cadence scheduled_at metric_date",
        ("a", "daily", at(1, 3), at(1, 4)),
        ("b", "daily", at(1, 3), at(1, 4, 1)),
        ("c", "hourly", at(1, 3), at(1, 3, 30) + TICK),
        ("d", "monthly", at(1), at(4)),
        ("by hand", None, None, at(9)),
    )
    output_columns = "table_name late_runs worst_delay_seconds passed"
    assert report(
        "check_load_deadline", output_columns, load_audit=runs
    ) == to_multiset(
        [("a", 0, 0, True), ("b", 1, 60, False), ("c", 1, 0, False), ("d", 0, 0, True)]
    )


@pytest.mark.parametrize(("now", "missed"), [(at(9, 4) - TICK, 3), (at(9, 4), 4)])
def test_find_missed_loads_includes_job_that_never_resumed(report, now, missed):
    runs = rows(
        "table_name cadence scheduled_at",
        *(("stopped", "daily", at(day, 3)) for day in (1, 2, 5)),
        *(("running", "hourly", at(9, hour)) for hour in (2, 3)),
    )
    assert report("find_missed_loads", "*", now, load_audit=runs) == to_multiset(
        [
            ("stopped", "daily", at(2), at(5), 2),
            ("stopped", "daily", at(5), None, missed),
        ]
    )


def test_check_volume(report):
    loads = rows("loaded_at", *[(at(2),)] * 4, *[(at(3),)] * 3, (at(5),))
    audit_rows = [
        ("bronze.orders_raw", at(day), count) for day, count in ((1, 5), (2, 4), (3, 1))
    ]
    runs = rows("table_name metric_date total_rows", *audit_rows)
    datasets = {"bronze_orders": loads, "load_audit": runs}
    date_range = date(2026, 2, 2), date(2026, 2, 5)
    assert report(
        "check_volume", "row_count baseline_rows outcome", *date_range, **datasets
    ) == to_multiset(
        [(4, 5, "passed"), (3, 4, "failed"), (0, 1, "failed"), (1, None, "skipped")]
    )


def test_check_latency(report):
    def make_message(day, latency_ms):
        sent_at_ms = (at(day) - EPOCH) // timedelta(milliseconds=1) - latency_ms
        return {"received_at": at(day), "payload": json.dumps({"ts_ms": sent_at_ms})}

    cdc_log = [make_message(1, latency_ms) for latency_ms in [1] * 98 + [59_999, 10**6]]
    cdc_log += [
        make_message(2, latency_ms) for latency_ms in [1] * 98 + [60_000, 60_001]
    ]
    assert report(
        "check_latency", "p99_latency_ms passed", order_cdc_log=cdc_log
    ) == to_multiset([(59_999, True), (60_000, False)])


def test_cdc_audit_trail(report):
    old = {"order_id": 1, "amount": 5, "status": "a"}
    new = {"order_id": 1, "amount": 5.004}
    messages = [("u", old, new), ("d", new, None), ("u", old, old), ("r", None, old)]
    cdc_log = [
        {
            "log_seq": seq,
            "payload": json.dumps(
                {"op": op, "ts_ms": 1, "before": before, "after": after}
            ),
        }
        for seq, (op, before, after) in enumerate(messages)
    ]
    actual = report(
        "cdc_audit_trail",
        "log_seq field_name old_value new_value",
        order_cdc_log=cdc_log,
    )
    assert actual == to_multiset(
        [(0, "status", "a", None), (1, "amount", "5.00", None)]
    )


def test_late_arrival_profile(report):
    update_times = [at(10) + TICK, at(10), at(9) + TICK, at(9), at(8)]
    loads = rows(
        "order_id updated_at loaded_at",
        (99, at(10), at(10)),
        (99, at(10), at(11)),
        *(
            (order_id, updated_at, at(11))
            for order_id, updated_at in enumerate(update_times)
        ),
    )
    output_columns = "change_count late_count missed_24h missed_48h"
    assert report(
        "late_arrival_profile", output_columns, bronze_orders=loads
    ) == to_multiset([(1, 0, 0, 0), (5, 4, 2, 1)])


def test_clustering_health(report):
    id_ranges = {"a": (1, 5), "b": (5, 8), "c": (9, 9)}
    loads = rows(
        "source_file order_id",
        *((file, bound) for file in id_ranges for bound in id_ranges[file]),
    )
    actual = report(
        "clustering_health", "cluster_key avg_overlap avg_depth", bronze_orders=loads
    )
    assert ("order_id", Decimal("0.67"), Decimal("1.33")) in actual
    assert ("customer_id", None, None) in actual


def test_check_foreign_keys(report):
    customer_ids = [None, 3, *range(13)]
    orders = rows(
        "customer_id product_id is_current", *((key, 1, True) for key in customer_ids)
    )
    datasets = {
        "source_orders": orders,
        "silver_orders": orders,
        "silver_customers": rows("customer_id is_current", (0, True), (1, True)),
        "product_prices": rows("product_id", (1,)),
    }
    actual = report(
        "check_foreign_keys", "missing_rows missing_keys example_keys", **datasets
    )
    assert set(actual) == {(13, 12, "2,3,4,5,6,7,8,9,10,11"), (0, 0, "")}


def test_find_orphans(report):
    columns = "customer_id is_current"
    datasets = {
        "silver_orders": rows(
            columns, (1, True), (2, True), (3, True), (None, True), (4, None)
        ),
        "silver_customers": rows(columns, (1, False), (1, True), (2, False), (2, None)),
    }
    actual = report("find_orphans", "customer_id reason", **datasets)
    assert actual == to_multiset(
        [(2, "not_current"), (3, "unknown"), (None, "null_key")]
    )


def test_dual_run_report(report):
    day1 = date(2026, 2, 1)
    day2 = date(2026, 2, 2)
    columns = "order_id order_date status"
    legacy = rows(
        columns, (1, day1, None), (2, day2, ""), (3, None, "x"), (3, None, "x")
    )
    new = rows(columns, (1, day1, None), (2, day2, None), (3, None, "x"))
    output_columns = "order_date only_legacy only_new is_match"
    assert report(
        "dual_run_report", output_columns, legacy_orders=legacy, source_orders=new
    ) == to_multiset([(day1, 0, 0, True), (day2, 1, 1, False), (None, 1, 0, False)])


def test_reconcile_sample(report):
    legacy = rows("order_id customer_id status", (1, 1, None), (2, 0, "a"), (3, 1, "a"))
    new = rows("order_id customer_id status", (1, 1, None), (2, None, "A"), (4, 1, "a"))
    assert report(
        "reconcile_sample", "*", 1, legacy_orders=legacy, source_orders=new
    ) == to_multiset(
        [
            (1, "equal", None),
            (2, "different", "customer_id,status"),
            (3, "only_legacy", None),
            (4, "only_new", None),
        ]
    )
