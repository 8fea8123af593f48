from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_distinct

from tests.support import evaluate_expression, create_df
from tierforge.functions import times
from tierforge.functions.hashing import plain_hash, safe_hash
from tierforge.functions.numbers import rounded_mean


@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(1, 10**12)), min_size=20
    )
)
@example([(1, 2), (-1, 2), (49_999_999, 100_000_000)])
def test_mean_rounds_half_up_without_double_rounding(spark, groups):
    totals = [(Decimal(cents).scaleb(-2), count) for cents, count in groups]
    means_df = create_df(spark, "total decimal(20,2), n long", totals).select(
        rounded_mean(col("total"), col("n"))
    )
    expected = [
        (total / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for total, n in totals
    ]
    assert [row[0] for row in means_df.collect()] == expected


def test_only_safe_hash_avoids_null_and_delimiter_collisions(spark):
    pairs = [("a", None), (None, "a"), ("a|b", "c"), ("a", "b|c"), ("N", "a")]
    hash_counts_df = create_df(spark, "x string, y string", pairs).agg(
        count_distinct(plain_hash(["x", "y"])), count_distinct(safe_hash(["x", "y"]))
    )
    assert hash_counts_df.first() == (3, 5)


def test_local_to_utc_matches_zoneinfo_for_full_year(spark):
    zones = [
        "Europe/Berlin",
        "America/New_York",
        "Australia/Lord_Howe",
        "Asia/Kolkata",
        "UTC",
    ]
    timestamps = [
        datetime(2025, 1, 1, 0, 45) + timedelta(hours=hour) for hour in range(365 * 24)
    ]
    df = create_df(
        spark,
        "at timestamp_ntz, zone string",
        [(local_ts, zone) for zone in zones for local_ts in timestamps],
    )
    for local_ts, zone, utc_ts in df.select(
        "*", times.local_to_utc(spark, "at", "zone")
    ).collect():
        assert utc_ts == local_ts.replace(tzinfo=ZoneInfo(zone)).astimezone(
            UTC
        ).replace(tzinfo=None)


def test_local_to_utc_returns_null_for_invalid_zone_names(spark):
    zones = [
        None,
        "",
        "utc",
        " UTC",
        "+01:00",
        "UTC+1",
        "Z",
        "PST",
        "Europe/berlin",
        "EST",
    ]
    df = create_df(
        spark,
        "at timestamp_ntz, zone string",
        [(datetime(2026, 7, 1), zone) for zone in zones],
    )
    actual = [
        row[0] for row in df.select(times.local_to_utc(spark, "at", "zone")).collect()
    ]
    assert actual == [None] * 9 + [datetime(2026, 7, 1, 5)]


def test_epoch_conversions_round_down_and_handle_overflow(spark):
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 0, 1999),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    assert evaluate_expression(
        spark, times.epoch_millis, "timestamp_ntz", timestamps
    ) == [1, -1]
    dates = evaluate_expression(
        spark, times.date_of_epoch_millis, "long", [-1, 86_399_999, 2**63 - 1]
    )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), None]
