from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import to_multiset, create_df, get_query_plan
from tierforge.quality import checks
from tierforge.quality.gates import (
    QualityError,
    run_suite,
    run_suite_by_day,
    publish_or_discard,
)

DAY, NOW = date(2026, 2, 1), datetime(2026, 2, 2)

# Each case is (check factory, passing boundary values, failing boundary values).
BOUNDARY_CASES = {
    "not_empty": (lambda: checks.not_empty(["n"]), [None, 1], [None]),
    "no_rows": (checks.not_empty, [None], []),
    "not_null": (lambda: checks.not_null(["n"]), [], [1, None]),
    "complete": (lambda: checks.complete(["n"], 0.07, "c"), [1] * 7 + [None] * 93, []),
    "strictly": (
        lambda: checks.complete(["n"], 0.5, "c", strictly=True),
        [1, 1, None],
        [1, None],
    ),
    "in_range": (lambda: checks.in_range("n", "c", 0, 1), [0, 1, None], [2]),
    "positive": (lambda: checks.positive("n", "c"), [1, None], [0]),
    "allowed": (lambda: checks.allowed_values("n", [1, 2], "c"), [1, None], [3]),
    "present": (lambda: checks.values_present("n", [1, 2], "c"), [1, 2, 3], [1]),
    "volume": (lambda: checks.volume(100), [1] * 80, [1] * 79),
    "sum": (lambda: checks.sums_to("n", Decimal(3), "c"), [1, 2, None], [1, 1]),
    "unique": (lambda: checks.unique(["n"]), [1, None], [None, None]),
}


def numbers(spark, values):
    return create_df(spark, "n long", [(value,) for value in values])


@pytest.mark.parametrize(
    ("make", "passing", "failing"), BOUNDARY_CASES.values(), ids=BOUNDARY_CASES
)
def test_check_passes_and_fails_at_boundary(spark, make, passing, failing):
    assert run_suite(numbers(spark, passing), [make()], "things", DAY).passed
    assert not run_suite(numbers(spark, failing), [make()], "things", DAY).passed


def test_volume_passes_without_baseline(spark):
    assert run_suite(numbers(spark, []), [checks.volume(None)], "things", DAY).passed


def test_volume_failure_reports_required_row_count(spark):
    result = run_suite(numbers(spark, [1]), [checks.volume(11)], "things", DAY)
    assert str(result).endswith("volume (violations: 1, checked: 1, threshold: 9.0)")


def test_null_foreign_key_does_not_match_null_parent_key(spark):
    parent_df = numbers(spark, [1, 1, None])
    suite = [
        checks.has_parent("n", parent_df, "rows"),
        checks.has_parent("n", parent_df, "keys", True),
    ]
    result = run_suite(numbers(spark, [1, 2, 2, None]), suite, "things", DAY)
    assert (result["rows"].violations, result["keys"].violations) == (3, 2)


def test_row_checks_share_one_scan(inputs):
    suite = [
        checks.not_null(["status"]),
        checks.positive("order_amount", "a"),
        checks.volume(1),
    ]
    plan = get_query_plan(checks.run_checks(inputs["source_orders"], suite), "simple")
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<order_amount:decimal(10,2),status:string>" in plan


def test_reports_all_failures_when_column_is_missing(spark):
    df = numbers(spark, [0])
    suite = [
        checks.has_schema(df.schema, StructType.fromDDL("n long, absent long")),
        checks.positive("absent", "needs_absent"),
        checks.positive("n", "positive"),
        checks.not_empty(),
    ]
    with pytest.raises(
        QualityError, match=r"needs_absent .* positive .* schema"
    ) as exc_info:
        run_suite(df, suite, "things", DAY).raise_if_failed()
    assert "not_empty" not in str(exc_info.value)


def test_expected_day_without_rows_is_validated(spark):
    df = numbers(spark, [1]).withColumn("day", lit(DAY))
    empty_day = date(2026, 2, 2)
    results = run_suite_by_day(
        df, [checks.not_empty()], "things", "day", expected=[DAY, empty_day]
    )
    assert {day: result.passed for day, result in results.items()} == {
        DAY: True,
        empty_day: False,
    }


def test_invalid_staged_write_is_logged_alerted_and_not_published(spark, warehouse):
    table = warehouse.table("gold.things")
    for values in ([1], [0]):
        staged = table.stage_replace(numbers(spark, values))
        result = run_suite(
            staged.read(), [checks.positive("n", "positive")], "gold.things", DAY
        )
        publish_or_discard(staged, result, warehouse.audit, NOW)
    assert to_multiset(table.read()) == to_multiset([(1,)])
    assert to_multiset(warehouse.audit.results.read().select("passed")) == to_multiset(
        [(True,), (False,)]
    )
    assert to_multiset(warehouse.audit.alerts.read().select("severity")) == to_multiset(
        [("critical",)]
    )
