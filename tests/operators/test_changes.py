import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import to_multiset, create_df
from tierforge.operators import cdc, incremental
from tierforge.plans.orders import ORDER_ENVELOPE

NOON = datetime(2026, 2, 1, 12)
DAY_MS = 86_400_000


def make_cdc_changes(spark, *events):
    """Build a CDC log for order 1 from (op, ts_ms, amount) events and return its valid changes."""
    log = []
    for log_seq, (op, ts_ms, amount) in enumerate(events):
        image_field = "before" if op == "d" else "after"
        message = {
            image_field: {"order_id": 1, "amount": amount},
            "op": op,
            "ts_ms": ts_ms,
        }
        log.append((log_seq, json.dumps(message)))
    parsed_df = cdc.parse_messages(
        create_df(spark, "log_seq long, payload string", log), ORDER_ENVELOPE
    )
    return cdc.extract_valid_changes(parsed_df, ORDER_ENVELOPE)


@pytest.mark.parametrize(
    ("events", "amounts"),
    [
        ([("d", 5, 1), ("u", 4, 2)], []),
        ([("d", 5, 1), ("c", 6, 2)], [2]),
        ([("u", 5, 3), ("u", 5, 2)], [2]),
        ([("U", 5, 3), ("u", None, 2)], [9]),
    ],
)
def test_applies_latest_valid_change(spark, events, amounts):
    snapshot_df = create_df(
        spark, "order_id long, amount decimal(10,2)", [(1, Decimal(9))]
    )
    latest_changes_df = cdc.get_latest_changes(
        make_cdc_changes(spark, *events), ORDER_ENVELOPE
    )
    result_df = cdc.apply_changes(snapshot_df, latest_changes_df, "order_id")
    assert [row.amount for row in result_df.collect()] == amounts


def test_delete_leaves_gap_in_scd2_history(spark):
    changes_df = make_cdc_changes(
        spark, ("c", 0, 1), ("d", 2 * DAY_MS, 1), ("c", 4 * DAY_MS, 1)
    )
    assert to_multiset(
        cdc.build_scd2_from_changes(changes_df, "order_id", ["amount"])
    ) == to_multiset(
        [
            (1, 1, date(1970, 1, 1), date(1970, 1, 2), False),
            (1, 1, date(1970, 1, 5), None, True),
        ]
    )


def test_applying_diff_to_old_snapshot_reproduces_new_snapshot(spark):
    rng = random.Random(0)
    old, new = (
        {key: rng.choice([None, "", "a"]) for key in rng.sample([None, *range(99)], 70)}
        for _ in range(2)
    )
    snapshots = (
        create_df(spark, "id long, value string", snapshot.items())
        for snapshot in (old, new)
    )
    for change in incremental.diff_snapshots(*snapshots, ["id"], NOON).collect():
        assert change.is_update == (change.id in old and change.id in new)
        if change.change_action == "DELETE":
            assert old.pop(change.id) == change.value
        else:
            old[change.id] = change.value
    assert old == new


def test_hash_diff_detects_value_moved_to_adjacent_column(spark):
    schema = "id long, a string, b string"
    target_df = create_df(
        spark, schema, [(1, "x", None), (2, "x", None), (2, "y", None)]
    )
    source_df = create_df(
        spark, schema, [(1, None, "x"), (2, "y", None), (3, None, None)]
    )
    changes_df = incremental.diff_by_hash(source_df, target_df, ["id"]).select(
        "id", "change_type"
    )
    assert to_multiset(changes_df) == to_multiset([(1, "changed"), (3, "new")])


def test_watermarks_are_exclusive_and_intervals_are_half_open(spark):
    epsilon = timedelta(microseconds=1)
    df = create_df(
        spark, "at timestamp_ntz", [(NOON - epsilon,), (NOON,), (NOON + epsilon,)]
    )
    for hint in (None, NOON, datetime.max):
        assert (
            incremental.get_high_watermark(df, "at", likely_above=hint)
            == NOON + epsilon
        )
    assert incremental.get_high_watermark(df.limit(0), "at", default=NOON) == NOON
    assert to_multiset(
        incremental.filter_after_watermark(df, "at", NOON)
    ) == to_multiset([(NOON + epsilon,)])
    assert incremental.filter_after_watermark(df, "at", None).count() == 3
    assert to_multiset(
        incremental.filter_interval(df, "at", NOON, NOON + epsilon)
    ) == to_multiset([(NOON,)])


@pytest.mark.parametrize(
    ("target", "count"), [(NOON, 0), (datetime(2026, 1, 1), 1), (None, 1)]
)
def test_lookback_is_empty_when_target_is_up_to_date(spark, target, count):
    source_df = create_df(
        spark, "at timestamp_ntz", [(NOON,), (datetime(2026, 2, 1, 10),)]
    )
    target_df = create_df(spark, "at timestamp_ntz", [(target,)])
    recent_df = incremental.get_recent_if_source_newer(
        source_df, "at", target_df, "at", NOON, timedelta(hours=1)
    )
    assert recent_df.count() == count
