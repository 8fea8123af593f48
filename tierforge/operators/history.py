"""Queries over SCD Type 2 history. None assumes the history is free of integrity violations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    desc_nulls_first,
    explode,
    floor,
    isnull,
    lag,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from tierforge.functions.logic import all_of, any_of, is_true
from tierforge.operators.dedup import keep_latest
from tierforge.operators.joins import null_safe_join, lookup, drop_null_keys
from tierforge.operators.ordering import sort_within_keys

# Range join bucket sizes: about a month, about three years, and more than the entire date range.
_TIME_BUCKET_DAYS = (32, 1024, 2**32)

# Maximum number of versions a row is compared with when joining on the key alone.
_MAX_DIRECT_JOIN_VERSIONS = 128


def current(history: DataFrame) -> DataFrame:
    """Return the rows flagged as current. A null flag is treated as not current."""
    return history.filter("is_current")


def valid_on(as_of_date: Column) -> Column:
    """Return whether a version's validity period includes ``as_of_date``."""
    return (col("effective_date") <= as_of_date) & (
        isnull("end_date") | (col("end_date") >= as_of_date)
    )


def as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return a point-in-time snapshot of the table on ``as_of_date``."""
    return history.filter(valid_on(lit(as_of_date)))


def drop_expired_versions(history: DataFrame, cutoff: date) -> DataFrame:
    """Drop versions that are flagged as closed and ended before ``cutoff``."""
    return history.filter(~is_true(~col("is_current") & (col("end_date") < cutoff)))


def join_current_versions(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join the current rows of both tables, adding the columns only ``right`` has."""
    extra_columns = [name for name in right.columns if name not in left.columns]
    right_current = drop_null_keys(current(right), keys).select(*keys, *extra_columns)
    return null_safe_join(current(left), right_current, keys, "inner")


def orphans(children: DataFrame, parents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the child rows that have no current parent, with a ``reason`` column."""
    parent_keys = parents.groupBy(*keys).agg(
        bool_or(is_true("is_current")).alias("_has_current")
    )
    reason = (
        when(any_of(isnull(key) for key in keys), "null_key")
        .when(isnull("_has_current"), "unknown")
        .otherwise("not_current")
    )
    unmatched = lookup(children, parent_keys, keys).filter(~is_true("_has_current"))
    return unmatched.select(*children.columns, reason.alias("reason"))


def lookup_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` and effective_date from the version valid on each row's ``date_column``.

    If versions overlap, the one with the greatest (effective_date, *columns) is used. Keys with few
    versions and no overlaps are resolved by a direct join on the key. Other keys are flagged as
    ``_tangled``, and only their rows fall back to a range join by date.
    """
    versions = _with_range_join_flag(
        _get_candidate_versions(history, keys, columns), keys
    )
    needs_range_join = col("_tangled")
    added_columns = [*columns, "effective_date"]

    # Keep only the latest version of a range join key, so each of its rows is flagged exactly once.
    candidates = versions.filter(~needs_range_join | isnull("_next_start")).select(
        *(col(name).alias(f"_offer_{name}") for name in (*keys, "end_date")),
        *added_columns,
        needs_range_join,
    )
    # Use null-safe equality, as in null_safe_join, so that AQE can split a hot key.
    keys_match = all_of(col(key).eqNullSafe(col(f"_offer_{key}")) for key in keys)
    in_range = col(date_column).between(
        col("effective_date"), coalesce("_offer_end_date", date_column)
    )
    # Candidates are few per key, so they are not skewed. A hash join avoids sorting hot key rows.
    joined = df.join(
        candidates.hint("shuffle_hash"),
        keys_match & (needs_range_join | in_range),
        "left",
    )

    resolved = joined.filter(~is_true(needs_range_join)).select(
        *df.columns, *added_columns
    )
    unresolved = joined.filter(needs_range_join).select(*df.columns)
    return resolved.unionByName(
        _lookup_by_day(
            unresolved, versions.filter(needs_range_join), keys, date_column, columns
        )
    )


def _lookup_by_day(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    date_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Range join the distinct (key, date) pairs to the versions, then equi-join back to ``df``."""
    key_dates = df.select(*keys, date_column).distinct()
    matches = range_join_versions(key_dates, versions, keys, date_column)
    matches = matches.select(*keys, date_column, *columns, "effective_date")
    latest_matches = keep_latest(
        matches, [*keys, date_column], ["effective_date", *columns]
    )
    return lookup(df, latest_matches, [*keys, date_column])


def range_join_versions(
    key_dates: DataFrame, versions: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Join each key and date to the versions valid on that date, via an equi-join on time buckets.

    A version is assigned to one or two buckets of the smallest size that exceeds its duration, and
    each date probes one bucket of each size. A date is therefore compared with few versions however
    many its key has, and a key with a long history is distributed across many tasks.
    """

    def build_bucket(size: int, date_expr: Column) -> Column:
        index = floor(unix_date(date_expr) / size)
        return struct(lit(size).cast("long").alias("length"), index.alias("number"))

    start = col("effective_date")
    end = coalesce("end_date", lit(date.max))
    version_buckets = [
        when(
            datediff(end, start) < size,
            array(build_bucket(size, start), build_bucket(size, end)),
        )
        for size in _TIME_BUCKET_DAYS
    ]
    probe_buckets = array(
        *(build_bucket(size, col(date_column)) for size in _TIME_BUCKET_DAYS)
    )
    versions = versions.withColumn(
        "_stretch", explode(array_distinct(coalesce(*version_buckets)))
    )
    joined = key_dates.withColumn("_stretch", explode(probe_buckets)).join(
        versions, [*keys, "_stretch"]
    )
    return joined.filter(valid_on(col(date_column))).drop("_stretch")


def _get_candidate_versions(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the versions a lookup can select, truncated where a later open-ended one starts."""
    period_keys = [*keys, "effective_date", "end_date"]
    versions = drop_null_keys(history, [*keys, "effective_date"]).select(
        *period_keys, *columns
    )
    periods = keep_latest(versions, period_keys, columns).repartition(*keys)

    longest_first = Window.partitionBy(*keys, "effective_date").orderBy(
        desc_nulls_first("end_date")
    )
    priority = struct(*columns)
    preceding_max = F.max(priority).over(
        longest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = periods.withColumn(
        "_wins", ~is_true(preceding_max >= priority)
    ).filter("_wins")

    with_start = candidates.withColumn("_start", unix_date("effective_date"))
    later_window = _latest_first_window(keys).rangeBetween(
        Window.unboundedPreceding, -1
    )
    superseded_on = F.min(when(isnull("end_date"), col("effective_date"))).over(
        later_window
    )
    return with_start.withColumn(
        "end_date", least("end_date", date_sub(superseded_on, 1))
    )


def _with_range_join_flag(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag the keys that need a range join because they have too many or overlapping versions."""
    by_start = _latest_first_window(keys)
    key_window = by_start.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_overlap = bool_or(is_true(valid_on(col("_next_start")))).over(key_window)
    with_next = candidates.withColumn(
        "_next_start", lag("effective_date").over(by_start)
    )
    return with_next.withColumn(
        "_tangled",
        has_overlap | (count("*").over(key_window) > _MAX_DIRECT_JOIN_VERSIONS),
    )


def _latest_first_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(desc("_start"))


def build_timeline(
    history: DataFrame, keys: Sequence[str], column: str, today: date
) -> DataFrame:
    """Number each key's distinct versions of ``column``, adding the previous value and duration."""
    order_by = ["effective_date", "end_date", column]
    versions = history.select(*keys, *order_by).distinct()
    previous_column = f"previous_{column}"
    numbered = (
        sort_within_keys(versions, keys, [asc_nulls_last(name) for name in order_by])
        .with_lookback(1, lambda window: {previous_column: lag(column).over(window)})
        .with_row_number("version_no")
    )
    days_valid = datediff(coalesce("end_date", lit(today)), "effective_date") + 1
    return numbered.rows().select(
        *keys,
        col("version_no").cast("int"),
        column,
        "effective_date",
        "end_date",
        previous_column,
        days_valid.alias("days_valid"),
    )


def find_transitions(history: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return changes in ``column`` between consecutive versions, as from_<column> and to_<column>.

    Versions with the same effective date are collapsed into one, keeping the maximum value.
    """
    daily = history.groupBy(*keys, "effective_date").agg(F.max(column).alias(column))
    previous = lag(struct(column)).over(
        Window.partitionBy(*keys).orderBy("effective_date")
    )
    transitions = daily.withColumn("_before", previous).filter(
        col("_before") != struct(column)
    )
    return transitions.select(
        *keys,
        "effective_date",
        col("_before")[column].alias(f"from_{column}"),
        col(column).alias(f"to_{column}"),
    )


def find_integrity_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with invalid history, with a row count for each type of violation.

    A row overlaps if another row starts during its validity period. Comparing each distinct period
    with the next start date is sufficient, so no self-join is needed. Gaps are allowed.
    """
    start = col("effective_date")
    end = col("end_date")
    is_current = col("is_current")
    periods = history.groupBy(*keys, start, end, is_current).agg(
        count("*").alias("copies")
    )
    latest_first = Window.partitionBy(*keys).orderBy(unix_date(start).desc())
    periods = periods.withColumns(
        {
            "same_start": F.sum("copies").over(latest_first.rangeBetween(0, 0)),
            "next_start": F.min(start).over(
                latest_first.rangeBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    has_overlap = (col("same_start") > 1) | valid_on(col("next_start"))
    violations = {
        "unflagged_rows": is_current.isNull(),
        "current_with_end": is_current & end.isNotNull(),
        "closed_without_end": ~is_current & end.isNull(),
        "end_before_start": end < start,
        "overlapping_rows": valid_on(start) & has_overlap,
    }
    counts = [
        F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
        for name, condition in {"current_rows": is_current, **violations}.items()
    ]
    is_invalid = (col("current_rows") != 1) | any_of(
        col(name) > 0 for name in violations
    )
    return periods.groupBy(*keys).agg(*counts).filter(is_invalid)
