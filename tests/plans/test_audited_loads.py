"""Test the audited daily loads and their run log against a pure-Python reference implementation."""

from datetime import date, datetime, time, timedelta

import pytest

from tests.support import (
    to_multiset,
    create_df,
    local_path,
    reopen_warehouse,
    count_scanned_rows,
    stopping_before,
)
from tierforge.plans.defaults import RUN_TIME
from tierforge.plans.inputs import SCHEMAS, Inputs
from tierforge.plans.medallion.audited import audited_daily_loads, load_audited_days
from tierforge.plans.monitoring.load_runs import publish_dashboard
from tierforge.plans.orders import ORDER_COLUMNS
from tierforge.quality.loads import AlertRules, run_alerts
from tierforge.sources.partitioned_tables import batch_id_at
from tierforge.sources.scratch import materialize

OUTAGE_DATE = date(2026, 2, 21)
DAYS = [OUTAGE_DATE + timedelta(days=offset) for offset in (-1, 0, 1)]
AUDIT_COLUMNS = [
    "run_date",
    "table_name",
    "total_rows",
    "null_pct",
    "baseline_rows",
    "validation_passed",
]
MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def build_expected_audit_log(inputs):
    bronze_rows = inputs["bronze_orders"].orderBy("loaded_at", "row_seq").collect()
    current_rows = inputs["silver_orders"].filter("is_current").collect()
    audit_log = {}

    def validate_and_log(day, table, rows, min_ratio):
        baseline = audit_log.get((day - timedelta(days=1), table), [None])[0]
        null_count = sum(row[name] is None for row in rows for name in ORDER_COLUMNS)
        passed = len(rows) >= min_ratio * (baseline or 0)
        audit_log[day, table] = (
            len(rows),
            null_count / (5 * len(rows)) if rows else None,
            baseline,
            passed,
        )
        return passed

    for day in DAYS:
        batch, merged = [
            row for row in bronze_rows if row.loaded_at.date() == day
        ], current_rows
        for key, new_row in {
            row.order_id: row for row in batch if row.order_id is not None
        }.items():
            amount = new_row.order_amount
            if (amount is None or amount > 0) and (new_row.order_date or day) <= day:
                merged = [
                    r for r in merged if r.order_id != key or r.order_amount == amount
                ]
                merged += [new_row] * all(row.order_id != key for row in merged)
        if validate_and_log(day, "bronze.orders_raw", batch, 0.8):
            current_rows = (
                merged
                if validate_and_log(day, "silver.orders", merged, 0.75)
                else current_rows
            )
    return to_multiset((*key, *metrics) for key, metrics in audit_log.items())


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_audit_log_matches_reference_implementation(request, spark, data):
    data_dir = request.getfixturevalue(data)
    audit_df = audited_daily_loads(spark, data_dir, DAYS[0], DAYS[-1])
    assert to_multiset(audit_df.select(*AUDIT_COLUMNS)) == build_expected_audit_log(
        Inputs(spark, data_dir)
    )


def test_outage_is_checked_against_job_baseline_and_logged_once(warehouse, inputs):
    def run_load(end_date):
        bronze_df = inputs["bronze_orders"]
        return load_audited_days(
            reopen_warehouse(warehouse), bronze_df, DAYS[0], end_date, RUN_TIME
        )

    warehouse.table("silver.orders").adopt(inputs.path("silver_orders"))
    run_load(DAYS[0])
    with stopping_before("silver.orders"):
        run_load(DAYS[-1])
    audit_df = run_load(DAYS[-1])
    assert to_multiset(audit_df.select(*AUDIT_COLUMNS)) == build_expected_audit_log(
        inputs
    )
    alerts_df = warehouse.audit.alerts.read().select(
        "table_name", "business_day", "severity"
    )
    assert to_multiset(alerts_df) == to_multiset(
        [("bronze.orders_raw", OUTAGE_DATE, "critical")]
    )
    assert (
        run_alerts(audit_df, AlertRules()).filter("alert_name = 'row_drop'").count()
        == 1
    )
    assert publish_dashboard(warehouse, RUN_TIME.date()).count() == 2


def delivered(spark, rows):
    """Build a bronze DataFrame from (row_seq, order_id, load date) tuples, with other columns null."""
    rows = [
        (
            row_seq,
            order_id,
            *[None] * 5,
            day and datetime.combine(day, time.max),
            *[None] * 3,
        )
        for row_seq, order_id, day in rows
    ]
    return create_df(spark, SCHEMAS["bronze_orders"], rows)


def test_source_is_scanned_once_for_all_days(spark, warehouse):
    historical_df = delivered(spark, [(1, 1, date(2025, 1, 1))]).crossJoin(
        spark.range(50_000).select()
    )
    source_df = materialize(historical_df.union(delivered(spark, [(2, 1, DAYS[0])])))

    def run_load():
        load_audited_days(warehouse, source_df, DAYS[0], DAYS[1], RUN_TIME)

    assert count_scanned_rows(spark, run_load) < 51_000
    assert count_scanned_rows(spark, run_load) < 100


def test_loads_days_in_order_and_skips_rows_ingested_by_other_jobs(spark, warehouse):
    first_day, second_day = DAYS[:2]
    existing_rows = [(1, 1, first_day), (4, 4, first_day)]
    new_rows = [
        (2, None, first_day),
        (3, 3, first_day),
        (3, 3, first_day),
        (4, 4, second_day),
        (None, 5, second_day),
    ]
    source_df = delivered(
        spark, [existing_rows[0], *new_rows, (6, 6, None), (7, 7, DAYS[2])]
    )
    bronze_table = warehouse.append_only("bronze.orders_raw")
    bronze_table.append(delivered(spark, existing_rows), batch_id=1)

    def assert_loaded_through(day):
        batch_rows = [(*row, batch_id_at(row[2])) for row in new_rows if row[2] <= day]
        stored_df = bronze_table.read().select(
            "row_seq", "order_id", "load_date", "batch_id"
        )
        assert to_multiset(stored_df) == to_multiset(
            [(*row, 1) for row in existing_rows] + batch_rows
        )
        partition_dirs = local_path(warehouse.storage.home(bronze_table.name)).glob(
            "*/load_date=*"
        )
        assert len(list(partition_dirs)) == len(bronze_table.partitions())

    with stopping_before("silver.orders"):
        load_audited_days(warehouse, source_df, first_day, second_day, RUN_TIME)
    assert_loaded_through(first_day)
    load_audited_days(warehouse, source_df, first_day, second_day, RUN_TIME)
    assert_loaded_through(second_day)


def test_empty_replay_removes_rows_from_previous_attempt(spark, warehouse):
    bronze_table = warehouse.append_only("bronze.orders_raw")
    original_max_writers = spark.conf.get(MAX_WRITERS_CONF_KEY)
    bronze_table.append(delivered(spark, [(1, 1, OUTAGE_DATE)]), batch_id=1)
    with bronze_table.staged(delivered(spark, [])) as staged:
        assert bronze_table.read().count() == 1
        bronze_table.append_staged(staged, OUTAGE_DATE, batch_id=1)
    assert bronze_table.read().isEmpty()
    assert spark.conf.get(MAX_WRITERS_CONF_KEY) == original_max_writers
