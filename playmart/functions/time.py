"""UTC calendar parts of epoch-millisecond event times.

The parts come from integer arithmetic on the epoch value, so they are UTC
whatever the session time zone is, and a timestamp is never rounded through a
double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ms_to_timestamp(ts: str | Column = "ts") -> Column:
    """Epoch milliseconds to a timestamp, exact to the millisecond."""
    return F.timestamp_millis(_c(ts))


def utc_date(ts: str | Column = "ts") -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_c(ts) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column = "ts") -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(_c(ts), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def utc_year(ts: str | Column = "ts") -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: str | Column = "ts") -> Column:
    return F.month(utc_date(ts))


def calendar_parts(ts: str | Column = "ts", hour_from: str = "timestamp") -> dict[str, Column]:
    """hour, day, ISO week, month, calendar year and weekday (Sunday=1) in UTC.

    ``hour_from="date"`` takes the hour of the calendar date, which is always 0;
    that reproduces time tables built by taking the hour of a date.
    """
    d = utc_date(ts)
    hour = utc_hour(ts) if hour_from == "timestamp" else F.when(_c(ts).isNotNull(), F.lit(0))
    return {
        "hour": hour,
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "month": F.month(d),
        "year": F.year(d),
        "weekday": F.dayofweek(d),
    }


def file_date(path: str | Column = "source_file") -> Column:
    """The YYYY-MM-DD date in a path's last segment, or null when there is none."""
    last = F.element_at(F.split(_c(path), "/"), -1)
    text = F.regexp_extract(last, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != F.lit(""), F.try_to_date(text, "yyyy-MM-dd"))


def monday_of(date: Column) -> Column:
    """Monday of the ISO week containing ``date``."""
    return F.date_sub(date, F.pmod(F.dayofweek(date) + F.lit(5), F.lit(7)).cast("int"))
