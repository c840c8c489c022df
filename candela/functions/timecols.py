"""Wall-clock time columns.

Every trade time is a ``timestamp_ntz`` (a wall-clock value with no zone), so
buckets and keys are built from calendar fields rather than from instants: the
result does not depend on the session time zone, and no DST rule can move a
bucket.  All of these are plain built-in expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
MICROS_PER_DAY = 86_400_000_000

# Strict ISO-8601 local date-time as the intake accepts it: upper-case T,
# minutes required, seconds optional, 1-9 fraction digits only after seconds,
# no zone or offset.
ISO_LOCAL_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_local(text: Column | str) -> Column:
    """Parse strict ISO local date-time text to ``timestamp_ntz``; null when invalid.

    The regex enforces the shape, which the SQL cast alone would not (it takes
    a space, a zone or a bare date); the cast then rejects impossible dates and
    times such as February 30 or hour 25 and keeps six fraction digits.
    """
    t = _c(text)
    return F.when(t.rlike(ISO_LOCAL_DATE_TIME), t.try_cast("timestamp_ntz"))


def minute_start(ts: Column | str) -> Column:
    """Start of the minute holding ``ts`` (seconds and fraction dropped)."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour holding ``ts``."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_start(ts: Column | str) -> Column:
    """Midnight starting the day of ``ts``."""
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def bucket_start(ts: Column | str, width: str = "minute") -> Column:
    """Start of the bar holding ``ts`` for a bar width of minute, hour or day."""
    if width == "minute":
        return minute_start(ts)
    if width == "hour":
        return hour_start(ts)
    if width == "day":
        return day_start(ts)
    raise ValueError(f"unsupported bar width {width!r}; use minute, hour or day")


def time_id(ts: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 of the minute holding ``ts``."""
    t = _c(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * MINUTES_PER_DAY
        + F.hour(t).cast("bigint") * 60
        + F.minute(t).cast("bigint")
    )


def ts_of_time_id(tid: Column | str) -> Column:
    """Minute start of a time key (the inverse of :func:`time_id`)."""
    k = _c(tid).cast("bigint")
    days = F.floor(k / MINUTES_PER_DAY)
    mins = (k - days * MINUTES_PER_DAY).cast("int")
    d = F.date_from_unix_date(days.cast("int"))
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.floor(mins / 60).cast("int"), mins % 60, F.lit(0))


def calendar_parts(ts: Column | str) -> list[Column]:
    """The time dimension's calendar columns of a minute start."""
    t = _c(ts)
    return [
        F.minute(t).alias("minute_of_hour"),
        F.hour(t).alias("hour_of_day"),
        F.dayofmonth(t).alias("day_of_month"),
        F.month(t).alias("month_of_year"),
        F.year(t).alias("year"),
    ]


def wallclock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock value, zone-free."""
    t = _c(ts)
    day = F.unix_date(F.to_date(t)).cast("bigint") * MICROS_PER_DAY
    hm = (F.hour(t).cast("bigint") * 3600 + F.minute(t).cast("bigint") * 60) * 1_000_000
    # date_part SECOND is seconds with six fraction digits, as a decimal
    sec = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    return day + hm + sec


def instant_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of an instant (``timestamp``), zone-free.

    Equal to :func:`wallclock_micros` of the instant's UTC wall clock.
    """
    return F.unix_micros(_c(ts))


def millis_between(start_micros: Column, end_micros: Column) -> Column:
    """Whole milliseconds from one microsecond count to another, cut toward zero."""
    diff = end_micros - start_micros
    return F.when(diff >= 0, F.floor(diff / 1000)).otherwise(-F.floor(-diff / 1000)).cast("bigint")
