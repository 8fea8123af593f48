import json
import os
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, to_multiset
from tierforge.cli import EXIT_CHECK_FAILED, main
from tierforge.plans.defaults import RUN_TIME
from tierforge.plans.gold.sales import pivot_sales_by_status
from tierforge.plans.medallion.backfill import backfill_missed_days
from tierforge.plans.medallion.daily import daily_orders_medallion
from tierforge.plans.orders import ORDER_VERSION_COLUMNS
from tierforge.quality.loads import baseline_rows
from tierforge.streaming.change_log import stream_dedup
from tierforge.streaming.medallion import stream_medallion


@pytest.fixture
def run(warehouse, sample_dir):
    def run_command(command):
        options = {"warehouse": warehouse.storage.root, "prefix": warehouse.prefix}
        options |= {"inputs": sample_dir, "now": "2026-02-27T03:00+01:00"}
        return main(
            [
                *shlex.split(command),
                *(f"--{name}={value}" for name, value in options.items()),
            ]
        )

    return run_command


@pytest.mark.parametrize(
    ("commands", "table", "query"),
    [
        ("init; daily --day 2026-02-26", "gold.fact_orders", daily_orders_medallion),
        ("stream-layers --drain", "gold.fact_orders", stream_medallion),
        ("stream-changes --drain", "silver.order_events", stream_dedup),
    ],
)
def test_command_output_matches_reference_sql(
    run, warehouse, sample_dir, commands, table, query
):
    assert {run(command) for command in commands.split(";")} == {0}
    assert_matches_sql(warehouse.read(table).drop("batch_id"), query, sample_dir)


def test_table_maintenance_preserves_backfill_progress(run, warehouse, sample_dir):
    for command in (
        "init",
        "backfill --first-day 2026-02-13 --last-day 2026-02-19",
        "rewrite --table silver.orders --cluster-by customer_id",
        "rewrite --table silver.orders",
        "expire-bronze",
        "init",
        "backfill --first-day 2026-02-13 --last-day 2026-02-26",
    ):
        assert run(command) == 0
    history_df = warehouse.read("silver.orders").select(*ORDER_VERSION_COLUMNS)
    assert_matches_sql(history_df, backfill_missed_days, sample_dir)
    baseline = baseline_rows(warehouse.runs.read(), "silver.orders", RUN_TIME.date())
    assert baseline == history_df.filter("is_current").count()
    assert (
        warehouse.read("audit.retired_folders")
        .filter("folder LIKE '%load_date=2023%'")
        .count()
    )


def test_quality_gates_report_invalid_data_through_exit_code(run, warehouse):
    run("init")
    run("export --source legacy_orders --name legacy")
    run(
        "extract --source silver.orders --where 'status IS NULL' --target silver.orders"
    )
    for command in (
        "validate-loads --first-day 2026-02-13 --last-day 2026-02-26",
        "publish-facts --day 2026-02-26",
        "merge-validated --day 2026-02-26 --reload",
        f"sign-off --legacy-folder {warehouse.table('export.legacy').folder()}",
    ):
        assert run(command) == EXIT_CHECK_FAILED, command


def test_failed_checks_set_exit_code_and_are_logged(run, caplog):
    run("init")
    assert run("check-silver --day 2026-02-13") == EXIT_CHECK_FAILED
    assert "customer_exists" in caplog.text and "status_present" not in caplog.text


def test_extract_accepts_source_filter_columns_and_target(run, warehouse):
    options = "--where 'pricing_id = 1' --columns 'pricing_id + 1 AS next' --target silver.small"
    assert run(f"extract --source pricing_master {options}") == 0
    assert to_multiset(warehouse.read("silver.small")) == to_multiset([(2,)])


def test_query_writes_result_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    args = [
        "query",
        "pivot_sales_by_status",
        "--inputs",
        sample_dir,
        "--output",
        output_dir,
    ]
    assert main(args) == 0
    with pytest.raises(Exception, match="already exists"):
        main(args)
    assert_matches_sql(
        spark.read.parquet(output_dir), pivot_sales_by_status, sample_dir
    )


def test_new_process_resumes_from_published_state(sample_dir, tmp_path):
    def run_backfill(day):
        command = f"backfill --bronze bronze_orders --first-day {day} --last-day 2026-02-22".split()
        return subprocess.run(
            [
                sys.executable,
                "-m",
                "tierforge",
                *command,
                "--inputs",
                sample_dir,
                "--warehouse=wh",
            ],
            cwd=tmp_path,
            env={**os.environ, "PYTHONPATH": str(Path(__file__).parents[1])},
            capture_output=True,
            text=True,
            timeout=300,
        )

    assert run_backfill("2026-02-08").returncode == 0
    assert "backfill from 2026-02-23" in run_backfill("2026-02-25").stderr
