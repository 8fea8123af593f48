"""Test the as-of lookup against a reference implementation and check its shuffle volume."""

import random

from pyspark.sql.functions import col, date_add, lit, when

from tests.operators.test_dimensions import HISTORY_SCHEMA, day
from tests.operators.test_hot_keys import LARGE_TABLE_CONF
from tests.support import (
    to_multiset,
    create_df,
    get_query_plan,
    count_shuffled_rows,
    settings,
)
from tierforge.operators.history import lookup_as_of

ROW_SCHEMA = "id long, at date"


def lookup_as_of_reference(rows, versions):
    for key, as_of in rows:
        matching_versions = [
            (start, value is not None, value)
            for version_key, value, start, end, _ in versions
            if None not in (key, as_of, start)
            and version_key == key
            and start <= as_of <= (end or as_of)
        ]
        start, _, value = max(matching_versions, default=(None, None, None))
        yield key, as_of, value, start


def test_matches_reference_for_valid_invalid_and_long_histories(spark):
    rng = random.Random(1)
    keys = [None, *range(200)]
    dates = [None, None, *map(day, range(12))]
    versions = [
        (rng.choice(keys), rng.choice(["a", "b", None]), *rng.choices(dates, k=2), None)
        for _ in range(600)
    ]
    versions += versions[:50] + [
        (-1, str(n), day(2 * n), day(2 * n), False) for n in range(200)
    ]
    rows = [(key, as_of) for key in (*keys, 999) for as_of in dates] + [
        (-1, day(n)) for n in range(410)
    ]
    for case_rows, case_versions in (rows * 2, versions), (rows, []), ([], versions):
        input_dfs = create_df(spark, ROW_SCHEMA, case_rows), create_df(
            spark, HISTORY_SCHEMA, case_versions
        )
        result_df = lookup_as_of(*input_dfs, ["id"], "at", ["value"])
        assert to_multiset(result_df) == to_multiset(
            lookup_as_of_reference(case_rows, case_versions)
        )


def test_rows_with_valid_history_are_resolved_by_single_skew_join(spark):
    row_id = col("id")
    df = spark.range(30_000, numPartitions=16).select(
        when(row_id % 3 == 0, 7).otherwise(row_id % 100).alias("id"),
        date_add(lit(day(0)), (row_id / 10).cast("int")).alias("at"),
    )
    periods = [("old", day(0), day(99), False), ("new", day(100), None, True)]
    history_df = create_df(
        spark,
        HISTORY_SCHEMA,
        [(key, *period) for key in range(100) for period in periods],
    )
    with settings(spark, LARGE_TABLE_CONF):
        result_df = lookup_as_of(df, history_df, ["id"], "at", ["value"])
        assert count_shuffled_rows(spark, result_df.collect) < 2.1 * 30_000
        assert "ShuffledHashJoin(skew=true)" in get_query_plan(result_df, "simple")
