import os
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_df,
    reopen_warehouse,
    stopping_before,
)
from tierforge.operators import scd2
from tierforge.operators.history import current
from tierforge.plans.defaults import BUSINESS_DAY, FIRST_OPEN_DAY, RUN_TIME
from tierforge.plans.gold.sales import aggregate_sales_by_month
from tierforge.plans.medallion.backfill import merge_days
from tierforge.plans.medallion.deliveries import load_files_to_silver
from tierforge.plans.medallion.release import Release, release_layers, stopped_at
from tierforge.plans.orders import (
    ORDER_KEY,
    ORDER_VERSION_COLUMNS,
    TRACKED_COLUMNS,
    get_valid_per_day,
)
from tierforge.plans.silver import holding
from tierforge.plans.upkeep.restore import restore_history, restore_silver_history
from tierforge.plans.warehouse import MERGED_ROW_SEQ
from tierforge.sources.landing import read_sender_folder
from tierforge.sources.scratch import materialize


def test_each_quality_gate_blocks_invalid_release_and_preserves_previous_data(
    warehouse, inputs
):
    daily_df = get_valid_per_day(inputs["bronze_orders"])
    history_df = materialize(scd2.build_history(daily_df, ORDER_KEY, TRACKED_COLUMNS))
    facts_df = current(history_df)
    sla_cutoff = RUN_TIME - timedelta(hours=1)
    sales_df = aggregate_sales_by_month(facts_df)
    pending_df = facts_df.filter("status = 'pending'")
    releases = {
        None: Release(history_df, facts_df, sales_df, sla_cutoff),
        "sums": Release(
            history_df, pending_df, aggregate_sales_by_month(pending_df), sla_cutoff
        ),
        "refresh": Release(pending_df, pending_df, sales_df, sla_cutoff),
        "delay": Release(
            pending_df,
            pending_df,
            aggregate_sales_by_month(pending_df),
            sla_cutoff - timedelta.resolution,
        ),
        "history": Release(
            history_df.filter("NOT is_current"), facts_df, sales_df, sla_cutoff
        ),
    }
    for failed_gate, release in releases.items():
        assert stopped_at(release_layers(warehouse, release, RUN_TIME)) == failed_gate
    assert to_multiset(warehouse.read("silver.orders")) == to_multiset(pending_df)
    assert to_multiset(warehouse.read("gold.fact_orders")) == to_multiset(facts_df)
    assert to_multiset(warehouse.read("gold.agg_monthly_sales")) == to_multiset(
        sales_df
    )
    assert warehouse.audit.results.read().count() == 5 * 4
    assert warehouse.audit.alerts.read().count() == 4


def test_files_load_to_silver_exactly_once_despite_failures_and_late_arrival(
    spark, warehouse, tmp_path
):
    def write_landing_file(filename, day, *lines):
        (tmp_path / filename).write_text("\n".join(lines))
        os.utime(
            tmp_path / filename, (datetime(2026, 2, day, tzinfo=UTC).timestamp(),) * 2
        )

    def run_load():
        lines_df = read_sender_folder(spark, str(tmp_path), "shop")
        return load_files_to_silver(reopen_warehouse(warehouse), lines_df, RUN_TIME)

    # The truncated line and the negative amount are intentionally invalid test data.
    write_landing_file("a.csv", 1, "1,,,9,", "1,,,5,", "2,,,-1,", "3,,")
    write_landing_file("c.json", 3, '{"order_id": 1, "order_amount": 5}')
    for table in ("silver.orders", MERGED_ROW_SEQ):
        with stopping_before(table):
            run_load()
    assert run_load().count() == 1
    write_landing_file("b.json", 2, '{"order_id": 1, "order_amount": 7}')
    filename_col = substring_index("source_file", "/", -1)
    versions_df = run_load().select(
        "order_amount", F.day("effective_date"), F.day("end_date"), filename_col
    )
    assert to_multiset(versions_df) == to_multiset(
        [(5, 1, 1, "a.csv"), (7, 2, 2, "b.json"), (5, 3, None, "c.json")]
    )
    quarantined_df = warehouse.read("quarantine.delivered_orders").select(
        "raw_line", "reasons"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [("2,,,-1,", "bad_amount"), ("3,,", "malformed,missing_key")]
    )


def test_orders_with_missing_customer_are_held_until_grace_period_expires(
    spark, warehouse
):
    def at_hour(hours):
        return datetime(2026, 2, 1) + timedelta(hours=hours)

    order_loads = [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 51),
        (6, 52),
        (7, 100),
    ]
    customer_loads = [
        (2, at_hour(0)),
        (3, at_hour(48)),
        (4, at_hour(48) + timedelta.resolution),
        (6, at_hour(100)),
    ]
    sources = (
        create_df(
            spark,
            "customer_id long, loaded_at timestamp_ntz",
            [(c, at_hour(h)) for c, h in order_loads],
        ),
        create_df(spark, "cust_id long, loaded_at timestamp_ntz", customer_loads),
        create_df(
            spark, "customer_id long, is_current boolean", [(1, True), (5, False)]
        ),
    )
    with stopping_before("staging.waiting_orders"):
        holding.admit_orders(warehouse, *sources, at_hour(10))
    for hours in (10, 100, 100):
        holding.admit_orders(reopen_warehouse(warehouse), *sources, at_hour(hours))
    columns = ["customer_id", "outcome", "admitted_at"]
    assert [
        to_multiset(warehouse.read(view).select(*columns))
        for view in holding.OUTPUT_FILTERS
    ] == [
        to_multiset(
            [
                (1, "passed", at_hour(0)),
                (2, "passed", at_hour(0)),
                (3, "released", at_hour(48)),
            ]
        ),
        to_multiset(
            [(None, "rejected", None), (4, "expired", None), (5, "expired", None)]
        ),
        to_multiset([(6, "waiting", None)]),
    ]
    with pytest.raises(ValueError, match="already admitted"):
        holding.admit_orders(warehouse, *sources, at_hour(50))


def test_incremental_and_repeated_restores_match_single_restore(warehouse, inputs):
    warehouse.table("silver.orders").adopt(inputs.path("silver_orders"))
    for day in (9, 5, 5):
        history_df = restore_history(warehouse, "silver.orders", date(2026, 2, day))
    actual_df = history_df.select(*ORDER_VERSION_COLUMNS)
    assert_matches_sql(actual_df, restore_silver_history, inputs.folder)


def test_backfill_reprocesses_rolled_back_days(warehouse, inputs):
    def run_backfill():
        date_range = FIRST_OPEN_DAY, BUSINESS_DAY
        history_df = merge_days(
            warehouse, inputs["bronze_orders"], *date_range, RUN_TIME
        )
        return to_multiset(history_df.select(*ORDER_VERSION_COLUMNS))

    merged_rows = run_backfill()
    assert (
        restore_history(warehouse, "silver.orders", date(2026, 2, 22)).count()
        < merged_rows.total()
    )
    assert run_backfill() == merged_rows
