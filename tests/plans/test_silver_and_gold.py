from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, count, count_if, lit

from tests.support import (
    assert_matches_sql,
    to_multiset,
    reopen_warehouse,
    stopping_before,
)
from tierforge.operators.history import current
from tierforge.plans.defaults import BUSINESS_DAY, RUN_TIME, SILVER_DAY
from tierforge.plans.gold.customers import publish_role_views
from tierforge.plans.gold.facts import upsert_recent_facts
from tierforge.plans.gold.publishing import validate_and_publish_facts
from tierforge.plans.orders import ORDER_COLUMNS
from tierforge.plans.silver import customer_history, latest_state, order_history
from tierforge.plans.silver.cleansing import load_enriched_orders
from tierforge.plans.silver.validated_merge import apply_batch_with_volume_check

AFTERNOON_WINDOW = datetime(2026, 2, 13, 12), datetime(2026, 2, 14)

# Each case is (merge job, target history table, source dataset, extra arguments).
MERGE_CASES = [
    (order_history.merge_source_changes, "orders", "source_orders", [RUN_TIME]),
    (order_history.merge_intraday_load, "orders", "bronze_orders", AFTERNOON_WINDOW),
    *(
        (job, "customers", "bronze_customers", [BUSINESS_DAY, RUN_TIME])
        for job in (
            customer_history.merge_customer_extract,
            customer_history.correct_customers,
        )
    ),
]


@pytest.mark.parametrize(("job", "name", "dataset", "arguments"), MERGE_CASES)
def test_merge_is_atomic_and_idempotent(
    warehouse, inputs, job, name, dataset, arguments
):
    table = warehouse.table(f"silver.{name}")
    original_df = inputs[f"silver_{name}"]
    table.adopt(inputs.path(f"silver_{name}"))
    with stopping_before(f"silver.{name}"):
        job(warehouse, inputs[dataset], *arguments)
    assert to_multiset(table.read()) == to_multiset(original_df)
    merged_rows = to_multiset(
        job(reopen_warehouse(warehouse), inputs[dataset], *arguments)
    )
    assert to_multiset(table.read().select(*original_df.columns)) != to_multiset(
        original_df
    )
    assert (
        to_multiset(job(reopen_warehouse(warehouse), inputs[dataset], *arguments))
        == merged_rows
    )


def test_merge_rejects_out_of_order_extract(warehouse, inputs):
    bronze_df = inputs["bronze_customers"]
    customer_history.merge_customer_extract(
        warehouse, bronze_df, BUSINESS_DAY, RUN_TIME
    )
    with pytest.raises(ValueError, match="already has 2026-02-26"):
        customer_history.merge_customer_extract(
            warehouse, bronze_df, date(2026, 2, 13), RUN_TIME
        )


def test_incremental_intraday_price_updates_match_full_load(warehouse, inputs):
    for day in (13, 15, 15, 14, 20, 27):
        run_time = datetime(2026, 2, day, 12)
        prices_df = latest_state.update_prices(
            warehouse, inputs["product_prices"], run_time
        )
    assert_matches_sql(prices_df, latest_state.price_history_scd3, inputs.folder)


def test_history_by_change_time_handles_out_of_order_and_duplicate_loads(
    warehouse, inputs
):
    for batch_index in (2, 0, 2, 1):
        batch_df = inputs["bronze_orders"].filter(col("row_seq") % 3 == batch_index)
        history_df = order_history.apply_by_change_time(warehouse, batch_df)
    assert_matches_sql(history_df, order_history.scd2_backdated_changes, inputs.folder)


def test_enrichment_quarantines_rejected_rows(warehouse, inputs):
    dataset_names = (
        "source_orders",
        "bronze_customers",
        "product_prices",
        "pricing_master",
    )
    enriched_df = load_enriched_orders(
        warehouse, *(inputs[name] for name in dataset_names), BUSINESS_DAY
    )
    quarantined_df = warehouse.read("quarantine.source_orders").filter(
        "reasons IS NOT NULL"
    )
    processed_ids = to_multiset(enriched_df.select("order_id")) + to_multiset(
        quarantined_df.select("order_id")
    )
    assert quarantined_df.count() and processed_ids == to_multiset(
        inputs["source_orders"].select("order_id")
    )


def test_merge_below_volume_baseline_is_not_published(warehouse, inputs):
    warehouse.table("silver.orders").adopt(inputs.path("silver_orders"))
    bronze_df = inputs["bronze_orders"]
    assert not apply_batch_with_volume_check(
        warehouse, bronze_df, 10**6, BUSINESS_DAY, RUN_TIME
    ).passed
    assert to_multiset(warehouse.read("silver.orders")) == to_multiset(
        inputs["silver_orders"]
    )


def test_fact_upsert_is_idempotent(warehouse, inputs):
    args = inputs["silver_orders"], inputs["dim_discounts"], SILVER_DAY
    first_run_rows = to_multiset(upsert_recent_facts(warehouse, *args))
    assert (
        first_run_rows
        and to_multiset(upsert_recent_facts(warehouse, *args)) == first_run_rows
    )


def test_invalid_facts_do_not_overwrite_published_facts(warehouse, inputs):
    source_df = inputs["source_orders"].select(*ORDER_COLUMNS).dropna()
    candidates = {
        (): source_df,
        ("grain", "sum_matches_source"): source_df.union(source_df),
        ("complete",): source_df.withColumn("status", lit(None).cast("string")),
    }
    for expected_failures, candidate_df in candidates.items():
        report = validate_and_publish_facts(
            warehouse, candidate_df, source_df, BUSINESS_DAY, RUN_TIME
        )
        assert (
            tuple(result.check_name for result in report.failures) == expected_failures
        )
    assert to_multiset(warehouse.read("gold.fact_orders")) == to_multiset(source_df)


def test_role_views_reflect_updates_and_leave_base_table_unmasked(warehouse, inputs):
    customers_table = warehouse.table("silver.customers")
    customers_table.adopt(inputs.path("silver_customers"))
    publish_role_views(warehouse)
    customers_table.replace(current(customers_table.read()))
    masked_count_expr = count_if(col("email").startswith("MASKED: "))
    email_count, table_masked_count = (
        customers_table.read().agg(count("email"), masked_count_expr).first()
    )
    assert (
        warehouse.read("gold.customers_analyst").agg(masked_count_expr).first()[0]
        == email_count
    )
    assert table_masked_count == 0
