"""Test that each job writing to the order history reprocesses rolled-back days after a restore."""

import os
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import to_multiset, create_df, reopen_warehouse, stopping_before
from tierforge.plans.defaults import RUN_TIME
from tierforge.plans.medallion.audited import load_audited_days
from tierforge.plans.medallion.deliveries import load_files_to_silver
from tierforge.plans.silver.order_history import merge_source_changes
from tierforge.plans.upkeep.restore import restore_history
from tierforge.sources.landing import read_sender_folder

FIRST, SECOND = date(2026, 2, 1), date(2026, 2, 2)

# SCD2 versions as (amount, effective day, end day) for an order with amount 1 on day 1 and 2 on day 2.
BOTH_VERSIONS = to_multiset([(1, 1, 1), (2, 2, None)])


def make_order_loads(spark, *days):
    rows = [
        (day, 1, None, None, Decimal(day), None, datetime(2026, 2, day, 8))
        for day in days
    ]
    schema = (
        "row_seq long, order_id long, customer_id long, order_date date, "
        "order_amount decimal(10,2), status string, updated_at timestamp_ntz"
    )
    return create_df(spark, schema, rows).withColumn("loaded_at", col("updated_at"))


def collect_versions(history_df):
    return to_multiset(
        history_df.select("order_amount", F.day("effective_date"), F.day("end_date"))
    )


def roll_back_second_day(warehouse):
    assert collect_versions(warehouse.read("silver.orders")) == BOTH_VERSIONS
    restored_df = restore_history(reopen_warehouse(warehouse), "silver.orders", FIRST)
    assert collect_versions(restored_df) == to_multiset([(1, 1, None)])


def test_audited_load_reprocesses_and_logs_rolled_back_day(spark, warehouse):
    def run_load():
        audit_df = load_audited_days(
            reopen_warehouse(warehouse),
            make_order_loads(spark, 1, 2),
            FIRST,
            SECOND,
            RUN_TIME,
        )
        return to_multiset(
            audit_df.select("run_date", "table_name", "total_rows", "baseline_rows")
        )

    original_log = run_load()
    roll_back_second_day(warehouse)
    assert run_load() == original_log
    assert collect_versions(warehouse.read("silver.orders")) == BOTH_VERSIONS


def test_rolled_back_files_are_reprocessed_without_duplicate_quarantine_rows(
    spark, warehouse, tmp_path
):
    def run_load():
        lines_df = read_sender_folder(spark, str(tmp_path), "shop")
        return load_files_to_silver(reopen_warehouse(warehouse), lines_df, RUN_TIME)

    for day in (1, 2):
        # The negative amounts are intentionally invalid test data.
        (tmp_path / f"{day}.csv").write_text(f"1,,,{day},\n2,,,-{day},")
        os.utime(
            tmp_path / f"{day}.csv",
            (datetime(2026, 2, day, tzinfo=UTC).timestamp(),) * 2,
        )
    run_load()
    roll_back_second_day(warehouse)
    with stopping_before("silver.orders"):
        run_load()
    assert collect_versions(run_load()) == BOTH_VERSIONS
    assert warehouse.read("quarantine.delivered_orders").count() == 2

    base_before_rerun = warehouse.table("silver.orders").base()
    run_load()
    assert warehouse.table("silver.orders").base() == base_before_rerun


def test_restore_rolls_back_high_water_mark(spark, warehouse):
    def run_merge(day):
        run_time = datetime(2026, 2, day, 23)
        return merge_source_changes(
            reopen_warehouse(warehouse), make_order_loads(spark, day), run_time
        )

    run_merge(1)
    run_merge(2)
    roll_back_second_day(warehouse)
    assert collect_versions(run_merge(2)) == BOTH_VERSIONS
