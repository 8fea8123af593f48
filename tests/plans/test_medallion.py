from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    to_multiset,
    create_df,
    reopen_warehouse,
    stopping_before,
)
from tierforge.operators.history import current, find_integrity_violations
from tierforge.plans.defaults import BUSINESS_DAY, FIRST_OPEN_DAY, RUN_TIME
from tierforge.plans.fan_out import union_all
from tierforge.plans.gold.sales import aggregate_sales_by_month
from tierforge.plans.medallion import backfill
from tierforge.plans.medallion.daily import daily_orders_medallion, run_day
from tierforge.plans.medallion.progressive import promote_loads
from tierforge.plans.medallion.rebuild import rebuild_gold, rebuild_silver
from tierforge.plans.orders import ORDER_COLUMNS, ORDER_VERSION_COLUMNS
from tierforge.plans.warehouse import MERGED_THROUGH, Warehouse, filter_loaded_on

RUN_LOG_SCHEMA = "table_name string, metric_date timestamp_ntz, total_rows long"
NOON = datetime(2026, 2, 26, 12)


@pytest.fixture
def stocked(warehouse, inputs):
    batch_df = filter_loaded_on(inputs["bronze_orders"], BUSINESS_DAY)
    warehouse.append_only("bronze.orders_raw").append(batch_df)
    warehouse.table("silver.orders").adopt(inputs.path("silver_orders"))
    return warehouse


def run_nightly_load(warehouse, inputs, run_log_df=None):
    run_log_df = inputs["load_audit"] if run_log_df is None else run_log_df
    source_df = inputs["source_orders"]
    discounts_df = inputs["dim_discounts"]
    return run_day(
        reopen_warehouse(warehouse),
        source_df,
        discounts_df,
        run_log_df,
        BUSINESS_DAY,
        RUN_TIME,
    )


def test_rerun_after_failure_at_each_layer_matches_clean_run(stocked, inputs):
    for table in (
        "silver.orders",
        MERGED_THROUGH,
        "gold.fact_orders",
        "gold.agg_monthly_sales",
    ):
        with stopping_before(table):
            run_nightly_load(stocked, inputs)
    report = run_nightly_load(stocked, inputs)
    assert run_nightly_load(stocked, inputs) == report

    facts_df = stocked.read("gold.fact_orders")
    orders_df = current(stocked.read("silver.orders"))
    assert_matches_sql(facts_df, daily_orders_medallion, inputs.folder)
    assert to_multiset(stocked.read("gold.agg_monthly_sales")) == to_multiset(
        aggregate_sales_by_month(orders_df)
    )
    preloaded_count = filter_loaded_on(inputs["bronze_orders"], BUSINESS_DAY).count()
    extracted_count = (
        inputs["source_orders"].filter(col("order_date") == BUSINESS_DAY).count()
    )
    assert (
        report.bronze_rows
        == stocked.read("bronze.orders_raw").count()
        == preloaded_count + extracted_count
    )
    assert (report.silver_rows, report.gold_rows) == (
        orders_df.count(),
        facts_df.count(),
    )


@pytest.mark.parametrize("layer", ["bronze.orders_raw", "silver.orders"])
def test_failed_volume_check_leaves_silver_and_gold_unchanged(
    spark, stocked, inputs, layer
):
    run_log_df = create_df(
        spark, RUN_LOG_SCHEMA, [(layer, datetime(2026, 2, 25), 10**6)]
    )
    report = run_nightly_load(stocked, inputs, run_log_df)
    assert report.stopped_by.table_name == layer
    assert to_multiset(stocked.read("silver.orders")) == to_multiset(
        inputs["silver_orders"]
    )
    assert not stocked.table("gold.fact_orders").exists()
    assert to_multiset(stocked.audit.alerts.read().select("table_name")) == to_multiset(
        [(layer,)]
    )


def test_rerun_after_failed_volume_check_loads_corrected_source(spark, stocked, inputs):
    high_baseline_df = create_df(
        spark, RUN_LOG_SCHEMA, [("bronze.orders_raw", datetime(2026, 2, 25), 10**6)]
    )
    partial_df = inputs["source_orders"].filter("order_id % 2 = 0")
    failed_report = run_day(
        stocked,
        partial_df,
        inputs["dim_discounts"],
        high_baseline_df,
        BUSINESS_DAY,
        RUN_TIME,
    )
    missing_df = (
        inputs["source_orders"]
        .exceptAll(partial_df)
        .filter(col("order_date") == BUSINESS_DAY)
    )
    assert (
        run_nightly_load(stocked, inputs).bronze_rows
        == failed_report.bronze_rows + missing_df.count()
    )
    facts_df = stocked.read("gold.fact_orders")
    assert_matches_sql(facts_df, daily_orders_medallion, inputs.folder)


def test_backfill_resumes_from_first_uncommitted_day(stocked, inputs, monkeypatch):
    def run_backfill(days_per_commit):
        date_range = FIRST_OPEN_DAY, BUSINESS_DAY
        bronze_df = inputs["bronze_orders"]
        return backfill.merge_days(
            reopen_warehouse(stocked), bronze_df, *date_range, RUN_TIME, days_per_commit
        )

    original_stage_scd2 = backfill.stage_scd2
    silver_table = stocked.table("silver.orders")

    def fail_on_third_day(*args, **kwargs):
        if stocked.progress(MERGED_THROUGH).get() == date(2026, 2, 14):
            raise SimulatedJobFailure
        return original_stage_scd2(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(backfill, "stage_scd2", fail_on_third_day)
        run_backfill(days_per_commit=1)
    history_df = run_backfill(30).select(*ORDER_VERSION_COLUMNS)
    assert_matches_sql(history_df, backfill.backfill_missed_days, inputs.folder)
    base_before_rerun = silver_table.base()
    run_backfill(30)
    assert silver_table.base() == base_before_rerun


def test_backfill_rejects_date_gaps(stocked, inputs):
    backfill.merge_days(
        stocked, inputs["bronze_orders"], FIRST_OPEN_DAY, FIRST_OPEN_DAY, RUN_TIME
    )
    with pytest.raises(ValueError, match="backfill from 2026-02-14"):
        backfill.merge_days(
            stocked, inputs["bronze_orders"], BUSINESS_DAY, BUSINESS_DAY, RUN_TIME
        )


def test_backfill_rejects_incomplete_day(stocked, inputs):
    with pytest.raises(ValueError, match="2026-02-26 has not ended"):
        backfill.merge_days(
            stocked, inputs["bronze_orders"], BUSINESS_DAY, BUSINESS_DAY, NOON
        )


def test_intraday_rebuild_does_not_change_nightly_load_result(spark, inputs):
    # The afternoon load retracts the only version of an order, which was loaded that morning.
    retracted_order_rows = [
        (2**60 + hour, -1, Decimal(12 - hour), NOON.replace(hour=hour))
        for hour in (9, 15)
    ]
    schema = "row_seq long, order_id long, order_amount decimal(10,2), loaded_at timestamp_ntz"
    bronze_df = union_all(
        [inputs["bronze_orders"], create_df(spark, schema, retracted_order_rows)]
    )
    results = []
    for rebuilt_at in (NOON.replace(hour=0), NOON):
        warehouse = Warehouse.scratch(spark)
        rebuild_silver(
            warehouse, bronze_df.filter(f"loaded_at < '{rebuilt_at}'"), rebuilt_at
        )
        rebuild_gold(warehouse, inputs["bronze_customers"], inputs["dim_discounts"])
        warehouse.append_only("bronze.orders_raw").append(
            filter_loaded_on(bronze_df, BUSINESS_DAY)
        )
        report = run_nightly_load(warehouse, inputs, warehouse.runs.read())
        history_df = warehouse.read("silver.orders").select(*ORDER_VERSION_COLUMNS)
        results.append(
            (
                report,
                to_multiset(history_df),
                to_multiset(warehouse.read("gold.fact_orders")),
            )
        )
    assert results[0] == results[1] and report.gold_rows


def test_rebuild_is_idempotent_and_writes_consistent_layers(warehouse, inputs):
    table_names = (
        "quarantine.orders",
        "silver.orders",
        "gold.fact_orders",
        "gold.dim_customers",
    )
    snapshots = []
    for _ in range(2):
        rebuild_silver(warehouse, inputs["bronze_orders"], RUN_TIME)
        rebuild_gold(warehouse, inputs["bronze_customers"], inputs["dim_discounts"])
        snapshots.append([to_multiset(warehouse.read(name)) for name in table_names])
    assert snapshots[0] == snapshots[1] and all(snapshots[0])

    silver_df = warehouse.read("silver.orders")
    assert find_integrity_violations(silver_df, ["order_id"]).isEmpty()
    assert warehouse.read("quarantine.orders").filter("reasons IS NULL").isEmpty()
    facts_df = warehouse.read("gold.fact_orders")
    assert to_multiset(facts_df.select(*ORDER_COLUMNS)) == to_multiset(
        current(silver_df).select(*ORDER_COLUMNS)
    )


@pytest.fixture
def graded_loads(spark):
    """Return five daily 100-row loads: one valid, then four that fail at gold, silver (twice) and bronze."""
    return spark.sql("""
        SELECT id AS row_seq, id AS order_id,
               if(day = 3 OR day = 4 AND n >= 50, 9L, 1L) AS customer_id,
               DATE '2026-01-01' AS order_date,
               CAST(if(day = 2 AND n < 1, NULL, 5) AS DECIMAL(10, 2)) AS order_amount,
               if(day IN (2, 4) AND n < 2 OR day = 5 AND n < 3, NULL, 'pending') AS status,
               make_timestamp_ntz(2026, 2, day, 0, 0, 0) AS loaded_at
        FROM (SELECT id, CAST(id DIV 100 + 1 AS INT) AS day, id % 100 AS n FROM range(500))
    """)


def test_each_load_stops_at_first_failed_quality_gate(spark, warehouse, graded_loads):
    customers_df = create_df(spark, "cust_id long", [(1,)])
    outcomes_df = promote_loads(warehouse, graded_loads, customers_df, RUN_TIME)
    assert [tuple(row)[2:] for row in outcomes_df.orderBy("load_date").collect()] == [
        (100, 100, None),
        (100, 0, "gold"),
        (0, 0, "silver"),
        (50, 0, "silver"),
        (None, 0, "bronze"),
    ]
    published_counts_df = (
        warehouse.read("gold.validated_orders").groupBy("load_date").count()
    )
    assert to_multiset(published_counts_df) == to_multiset([(date(2026, 2, 1), 100)])
    assert warehouse.audit.alerts.read().count() == 4


def test_load_missing_required_column_stops_at_bronze(spark, warehouse, graded_loads):
    customers_df = create_df(spark, "cust_id long", [(1,)])
    outcomes_df = promote_loads(
        warehouse, graded_loads.drop("status"), customers_df, RUN_TIME
    )
    assert to_multiset(outcomes_df.select("stopped_at")) == to_multiset(
        [("bronze",)] * 5
    )
