from datetime import date, datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from tests.support import (
    to_multiset,
    local_path,
    reopen_warehouse,
    get_query_plan,
    settings,
)
from tierforge.operators.layout import get_storage_stats
from tierforge.plans.defaults import FIRST_OPEN_DAY, RUN_TIME
from tierforge.plans.inputs import Inputs
from tierforge.plans.monitoring.load_runs import capture_metrics, load_and_log
from tierforge.plans.monitoring.silver_suite import check_silver_orders
from tierforge.plans.orders import ORDER_COLUMNS, ORDER_VERSION_COLUMNS
from tierforge.plans.upkeep import copies, layout, retention
from tierforge.plans.warehouse import BY_LOAD_YEAR


def list_data_files(warehouse):
    return set(local_path(warehouse.storage.root).rglob("part-*.parquet"))


def test_clustered_files_have_contiguous_key_ranges(spark, awkward_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        clustered_df = layout.cluster_silver_orders(spark, awkward_dir)
    original_df = Inputs(spark, awkward_dir)["silver_orders"].select(
        *ORDER_VERSION_COLUMNS
    )
    assert to_multiset(clustered_df.drop("file_no")) == to_multiset(original_df)
    sorted_rows = clustered_df.orderBy(
        "customer_id", "effective_date", "file_no"
    ).collect()
    assert {b.file_no - a.file_no for a, b in pairwise(sorted_rows)} == {0, 1}
    assert sorted_rows[0].file_no == 1


def test_partitioned_table_is_clustered_within_partitions(warehouse, inputs):
    fact_table = warehouse.table("gold.fact_orders")
    fact_table.replace(inputs["source_orders"].dropna(subset="customer_id"))
    for file in layout.recluster(fact_table, ["customer_id"]).inputFiles():
        customer_ids = (
            pq.ParquetFile(local_path(file)).read()["customer_id"].to_pylist()
        )
        assert customer_ids == sorted(customer_ids)


def test_recent_scan_uses_partition_pruning_and_predicate_pushdown(spark, sample_dir):
    recent_df = layout.scan_recent_partitions(spark, sample_dir)
    partition_dirs = {local_path(file).parent.name for file in recent_df.inputFiles()}
    assert partition_dirs == {"load_date=2026-02-25", "load_date=2026-02-26"}
    assert "GreaterThan(order_amount,1000.00)" in get_query_plan(recent_df)


def test_storage_stats_match_files_on_disk(warehouse, inputs):
    archive_table = warehouse.partitioned("bronze.archive", BY_LOAD_YEAR)
    archive_table.replace_partitions(inputs["bronze_orders"].repartition(3))
    for stats in get_storage_stats(archive_table.read(), ["load_year"]).collect():
        files = [
            path
            for path in list_data_files(warehouse)
            if f"={stats.load_year}/" in str(path)
        ]
        assert stats.file_count == len(files)
        assert (
            stats.size_bytes
            == sum(path.stat().st_size for path in files)
            == stats.size_gb * 2**30
        )


def test_storage_footprint_counts_rows_by_load_year(spark, inputs):
    counts_df = layout.storage_footprint(spark, inputs.folder).select(
        "load_year", "row_count"
    )
    assert to_multiset(counts_df) == to_multiset(
        inputs["bronze_orders"].groupBy(year("loaded_at")).count()
    )


def test_retention_deletes_or_reports_only_expired_partitions(warehouse, inputs):
    bronze_table = warehouse.append_only("bronze.orders_raw")
    bronze_table.append(inputs["bronze_orders"].filter("loaded_at >= '2026-02-23'"))
    original_files = list_data_files(warehouse)
    assert retention.expire_loads(bronze_table, date(2026, 2, 24)) == [
        date(2026, 2, 23)
    ]
    assert retention.expire_loads(bronze_table, date(2026, 2, 24)) == []

    reopened_warehouse = reopen_warehouse(warehouse)
    retention.expire_loads(
        reopened_warehouse.append_only("bronze.orders_raw"), date(2026, 2, 25)
    )
    assert list_data_files(warehouse) == {
        path for path in original_files if "2026-02-23" not in str(path)
    }
    assert [
        partition_dir[-10:] for partition_dir in reopened_warehouse.storage.retired
    ] == ["2026-02-24"]
    assert bronze_table.read().agg(F.min("load_date")).first()[0] == date(2026, 2, 25)


def test_retention_cutoff_handles_leap_day():
    assert retention.years_before(date(2028, 2, 29), 2) == date(2026, 2, 28)


def test_snapshot_is_independent_of_source_table(warehouse, inputs):
    prices_table = warehouse.append_only("audit.prices")
    as_of = datetime(2026, 2, 20)
    prices_table.append(inputs["product_prices"])
    copies.take_snapshot(
        warehouse,
        {"prices": copies.filter_as_of_load_time(prices_table.read(), as_of)},
        as_of,
    )
    prices_table.append(inputs["product_prices"])
    snapshot_table = warehouse.table(f"{copies.get_snapshot_namespace(as_of)}.prices")
    assert (
        snapshot_table.read().count()
        == copies.filter_as_of_load_time(inputs["product_prices"], as_of).count()
    )
    copies.drop_snapshot(warehouse, ["prices"], as_of)
    assert not snapshot_table.exists()
    assert prices_table.read().count() == 2 * inputs["product_prices"].count()


def test_captured_metrics_equal_direct_counts(spark, inputs):
    log_entries = capture_metrics(spark, inputs.folder).collect()
    assert len(log_entries) == 3
    for entry in log_entries:
        rows = inputs[entry.table_name].select(*ORDER_COLUMNS).collect()
        null_rates = [
            sum(row[name] is None for row in rows) / len(rows) for name in ORDER_COLUMNS
        ]
        assert list(entry[1:8]) == pytest.approx(
            [len(rows), *null_rates, sum(null_rates) / 5]
        )
        assert entry.validation_passed == (max(null_rates) <= 0.02)
        assert entry.load_duration_minutes > 0


def test_empty_load_is_appended_to_run_log_as_failed(spark, warehouse):
    for row_count in (3, 0):
        load_and_log(warehouse, {"things": spark.range(row_count)}, ["id"])
    run_log_df = warehouse.read("audit.load_runs").select(
        "total_rows", "null_pct", "validation_passed"
    )
    assert to_multiset(run_log_df) == to_multiset([(3, 0.0, True), (0, None, False)])


def test_silver_suite_reports_all_results_when_column_is_missing(warehouse, inputs):
    suite_args = (
        inputs["silver_customers"],
        inputs["load_audit"],
        FIRST_OPEN_DAY,
        RUN_TIME,
    )
    report = check_silver_orders(
        warehouse, inputs["silver_orders"].drop("end_date"), *suite_args
    )
    assert not report["schema"].passed and report["status_present"].passed
    assert warehouse.audit.results.read().count() == 10
