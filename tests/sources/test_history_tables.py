import pytest

from tests.operators.test_dimensions import (
    DAILY_SCHEMA,
    NOW,
    HISTORY_SCHEMA,
    day,
    merge_scd2_reference,
    generate_daily_updates,
    shown,
)
from tests.support import create_df, get_query_plan, count_scanned_rows
from tierforge.operators.history import current
from tierforge.operators.merges import stage_scd2
from tierforge.sources.history_tables import HistoryTable

INITIAL_HISTORY = [
    (1, "old", day(-9), day(-5), False),
    (1, "a", day(-4), None, True),
    (2, "unflagged", day(0), None, None),
]


@pytest.fixture
def table(spark, warehouse):
    history_table = HistoryTable(
        warehouse.storage, warehouse.catalog_name("silver.things"), ["id"]
    )
    history_table.replace(create_df(spark, HISTORY_SCHEMA, INITIAL_HISTORY))
    return history_table


def stage(table, updates, first, last):
    updates_df = create_df(table.spark, DAILY_SCHEMA, updates)
    return stage_scd2(table, updates_df, ["value"], (day(first), day(last)), NOW)


def test_interrupted_repeated_and_late_merges_match_merging_each_day_once(table):
    loads = [generate_daily_updates(offset, [offset]) for offset in range(4)]
    stage(table, loads[0] + loads[1], 0, 1).publish()
    stage(table, generate_daily_updates(9, [2]), 2, 2)
    assert shown(table.read()) == merge_scd2_reference(
        INITIAL_HISTORY, loads[0] + loads[1]
    )
    for _ in range(2):
        stage(table, loads[3], 3, 3).publish()
    late_merge = stage(table, loads[1] + loads[2] + loads[3], 1, 3)
    assert shown(table.read()) == merge_scd2_reference(
        INITIAL_HISTORY, loads[0] + loads[1] + loads[3]
    )
    assert shown(late_merge.publish().read()) == merge_scd2_reference(
        INITIAL_HISTORY, sum(loads, [])
    )


def test_merges_and_current_row_reads_skip_closed_versions(spark, table):
    table.replace(
        create_df(spark, HISTORY_SCHEMA, INITIAL_HISTORY + INITIAL_HISTORY[:1] * 50_000)
    )
    for offset in (1, 2):
        stage(table, [(1, str(offset), day(offset))], offset, offset).publish()
    closed_files = set(table.closed.read().inputFiles())
    assert (
        count_scanned_rows(
            spark, lambda: stage(table, [(1, "3", day(3))], 3, 3).publish()
        )
        < 100
    )
    assert closed_files < set(table.read().inputFiles())
    assert count_scanned_rows(spark, current(table.read()).collect) < 10
    assert table.read().count() == 50_006
    assert "Join" not in get_query_plan(
        table.read()
    ) and "Exchange" not in get_query_plan(table.read())
