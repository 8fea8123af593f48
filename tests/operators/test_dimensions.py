import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import to_multiset, create_df
from tierforge.operators import history, scd1, scd2, scd3
from tierforge.sources.scratch import materialize

HISTORY_SCHEMA = (
    "id long, value string, effective_date date, end_date date, is_current boolean"
)
DAILY_SCHEMA = "id long, value string, effective_date date"
NOW = datetime(2026, 3, 1)


def day(number):
    return date(2026, 1, 1) + timedelta(days=number)


def merge(target_df, updates_df):
    return materialize(scd2.merge(target_df, updates_df, ["id"], ["value"], NOW))


def shown(history_df):
    return to_multiset(history_df.select("id", "value", *scd2.VALIDITY_COLUMNS))


def merge_scd2_reference(target_rows, updates):
    """Apply an SCD Type 2 merge row by row as a reference implementation."""
    rows = [list(row) for row in target_rows]
    for key, value, effective_date in sorted(updates, key=lambda row: row[2]):
        for row in rows:
            if row[0] == key and row[4] and row[1] != value:
                row[3:] = effective_date - timedelta(days=1), False
        if not any(row[0] == key and row[4] for row in rows):
            rows.append([key, value, effective_date, None, True])
    return to_multiset(rows)


@pytest.fixture(scope="module")
def faulty_history():
    rng = random.Random(1)
    return [
        (
            rng.randrange(300),
            rng.choice(["a", "b", None]),
            day(rng.randint(-3, 3)),
            rng.choice([None, day(-2)]),
            rng.choice([True, True, False, None]),
        )
        for _ in range(500)
    ]


def generate_daily_updates(seed, day_offsets):
    rng = random.Random(seed)
    key_day_pairs = [
        (key, offset)
        for key in range(300)
        for offset in day_offsets
        if rng.random() < 0.6
    ]
    return [
        (key, rng.choice(["a", "b", None]), day(offset))
        for key, offset in key_day_pairs
    ]


def test_scd2_change_closes_old_version_and_inserts_new_version(spark):
    # The addresses are synthetic test data.
    target_df = create_df(
        spark, HISTORY_SCHEMA, [(1, "4 Mill Lane", day(0), None, True)]
    )
    merged_df = merge(
        target_df, create_df(spark, DAILY_SCHEMA, [(1, "9 Quay Road", day(40))])
    )
    assert shown(merged_df) == to_multiset(
        [
            (1, "4 Mill Lane", day(0), day(39), False),
            (1, "9 Quay Road", day(40), None, True),
        ]
    )


def test_scd2_multi_day_merge_matches_sequential_merges(spark, faulty_history):
    updates = generate_daily_updates(2, range(5))
    merged_df = merge(
        create_df(spark, HISTORY_SCHEMA, faulty_history),
        create_df(spark, DAILY_SCHEMA, updates),
    )
    assert shown(merged_df) == merge_scd2_reference(faulty_history, updates)


def test_scd2_later_batch_overwrites_same_day_updates(spark, faulty_history):
    batches = [
        generate_daily_updates(3, range(3)),
        generate_daily_updates(4, [2]),
        generate_daily_updates(5, [2, 3]),
    ]
    merged_df = create_df(spark, HISTORY_SCHEMA, faulty_history)
    for batch in batches:
        merged_df = merge(merged_df, create_df(spark, DAILY_SCHEMA, batch))
    latest_updates = {(row[0], row[2]): row for batch in batches for row in batch}
    assert shown(merged_df) == merge_scd2_reference(
        faulty_history, latest_updates.values()
    )


def test_scd2_merge_is_idempotent(spark, faulty_history):
    updates_df = create_df(spark, DAILY_SCHEMA, generate_daily_updates(6, range(3)))
    merged_df = merge(create_df(spark, HISTORY_SCHEMA, faulty_history), updates_df)
    assert shown(merge(merged_df, updates_df)) == shown(merged_df)


def test_scd2_build_history_matches_reference_and_has_no_integrity_violations(spark):
    updates = generate_daily_updates(7, range(6))
    history_df = scd2.build_history(
        create_df(spark, DAILY_SCHEMA, updates), ["id"], ["value"]
    )
    assert shown(history_df) == merge_scd2_reference([], updates)
    assert history.find_integrity_violations(history_df, ["id"]).isEmpty()


def test_scd2_rollback_restores_earlier_history(spark, faulty_history):
    early = generate_daily_updates(8, range(3))
    late = generate_daily_updates(9, [3, 4])
    merged_df = merge(
        create_df(spark, HISTORY_SCHEMA, faulty_history),
        create_df(spark, DAILY_SCHEMA, early + late),
    )
    assert shown(scd2.roll_back(merged_df, lit(day(3)))) == merge_scd2_reference(
        faulty_history, early
    )
    assert shown(scd2.roll_back(merged_df, lit(day(0)))) == to_multiset(faulty_history)


def test_as_of_lookup_falls_back_to_older_version_still_in_effect(spark):
    versions = [
        (1, "long", day(0), day(9), False),
        (1, "short", day(2), day(3), False),
        (1, "after a gap", day(12), None, True),
    ]
    dates_df = create_df(
        spark, "id long, at date", [(1, day(offset)) for offset in (-1, 3, 4, 10, 12)]
    )
    result_df = history.lookup_as_of(
        dates_df, create_df(spark, HISTORY_SCHEMA, versions), ["id"], "at", ["value"]
    )
    values = [row.value for row in result_df.orderBy("at").collect()]
    assert values == [None, "short", "long", None, "after a gap"]


def test_scd1_overwrites_listed_columns_even_with_null(spark):
    schema = "id long, email string, segment string"
    target_df = create_df(
        spark, schema, [(1, "a", "old"), (1, "b", "older"), (2, "c", "old")]
    )
    source_df = create_df(spark, schema, [(1, None, "new"), (3, "d", "new")])
    assert to_multiset(
        scd1.upsert(target_df, source_df, ["id"], ["email"])
    ) == to_multiset(
        [(1, None, "old"), (1, None, "older"), (2, "c", "old"), (3, "d", "new")]
    )


def test_scd3_updates_previous_value_only_on_change(spark):
    columns = scd3.PairedColumns("price", "before", "since")
    schema = "id long, price decimal(10,2), before decimal(10,2), since date"
    five, six, seven = map(Decimal, (5, 6, 7))
    target_df = create_df(
        spark, schema, [(1, six, five, day(0)), (2, six, five, day(0))]
    )
    price_updates = [(1, seven), (2, six), (3, five)]
    updates_df = create_df(
        spark, "id long, price decimal(10,2)", price_updates
    ).withColumn("since", lit(day(1)))
    assert to_multiset(
        scd3.update(target_df, updates_df, ["id"], columns)
    ) == to_multiset(
        [(1, seven, six, day(1)), (2, six, five, day(0)), (3, five, None, day(1))]
    )
