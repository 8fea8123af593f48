"""Date and time arithmetic on UTC values stored as TIMESTAMP_NTZ.

All functions are independent of the session and system time zones.
"""

from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    timestamp_millis,
    trunc,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1)
_MILLIS_PER_DAY = 86_400_000
_CALENDAR_END_MILLIS = (datetime.max - EPOCH) // timedelta(milliseconds=1)

# IANA time zone names that the JVM only recognizes under another name.
_TIMEZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "GMT",
    "GMT-0": "GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(moment: datetime | date) -> Column:
    """Create a TIMESTAMP_NTZ literal. Dates are treated as midnight."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return lit(moment.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Create a day-time interval literal."""
    seconds = duration.seconds + Decimal(duration.microseconds).scaleb(-6)
    return make_dt_interval(days=lit(duration.days), secs=lit(seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_millis(moment: Column) -> Column:
    """Convert a UTC timestamp to whole milliseconds since the Unix epoch."""
    return floor(seconds_between(timestamp(EPOCH), moment) * 1000).cast("long")


def date_of_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, returning null if out of range."""
    epoch_days = floor(millis.cast("decimal(19,0)") / _MILLIS_PER_DAY)
    return date_from_unix_date(epoch_days.try_cast("int"))


def epoch_millis_to_instant(millis: Column) -> Column:
    """Convert epoch milliseconds to a timezone-aware TIMESTAMP, clamping out-of-range values."""
    limit = lit(_CALENDAR_END_MILLIS)
    return timestamp_millis(
        when(millis > limit, limit).when(millis < -limit, -limit).otherwise(millis)
    )


def utc_to_instant(moment: Column) -> Column:
    """Convert UTC to the timezone-aware TIMESTAMP that watermarks need, at millisecond precision."""
    return timestamp_millis(epoch_millis(moment))


def instant_to_utc(instant: Column) -> Column:
    """Convert a timezone-aware TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return timestamp(EPOCH) + unix_micros(instant) * interval(timedelta(microseconds=1))


def start_of_day(moment: Column) -> Column:
    """Truncate a timestamp to midnight."""
    return moment.cast("date").cast("timestamp_ntz")


def start_of_hour(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(moment) + make_dt_interval(hours=hour(moment))


def start_of_month(day: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(day, "month")


def local_to_utc(spark: SparkSession, local_time_col: str, zone_col: str) -> Column:
    """Convert ``local_time_col`` to UTC using the IANA time zone name in ``zone_col``.

    Ambiguous times resolve to the earlier instant, and nonexistent times use the offset before the
    transition. Anything other than an exact zone name returns null, including the offsets and
    abbreviations that Spark would accept, because they carry no daylight saving rules.
    """
    zone_ids = spark._jvm.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zone_ids_sql = ", ".join(
        f"'{name}'" for name in sorted(zone_ids) if not name.startswith("SystemV/")
    )
    resolved_zone = when(expr(f"`{zone_col}` IN ({zone_ids_sql})"), col(zone_col))
    for alias, zone_id in _TIMEZONE_ALIASES.items():
        resolved_zone = resolved_zone.when(col(zone_col) == alias, zone_id)
    return convert_timezone(resolved_zone, lit("UTC"), local_time_col)
