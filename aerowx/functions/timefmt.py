"""Event-time parsing and the report windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerowx.functions.json_values import as_text, kind

# yyyy-MM-dd HH:mm:ss with a space or T, an optional fraction and an optional
# UTC offset (Z, +hh, +hhmm or +hh:mm).  Text without an offset is UTC.
_TIME_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"
)


def parse_time_text(text: Column) -> Column:
    """Timestamp text to an instant; NULL when it does not have the expected shape."""
    date_part = F.regexp_extract(text, _TIME_TEXT, 1)
    clock = F.regexp_extract(text, _TIME_TEXT, 2)
    zone = F.regexp_extract(text, _TIME_TEXT, 3)
    iso = F.concat(date_part, F.lit("T"), clock, F.when(zone == "", F.lit("Z")).otherwise(zone))
    return F.when(text.rlike(_TIME_TEXT), iso.try_cast("timestamp"))


def event_time(v: Column) -> Column:
    """A document's ``time`` value (VARIANT) as an instant; NULL for JSON null or bad text."""
    return F.when(kind(v) == "STRING", parse_time_text(as_text(v)))



def to_instant(value) -> dt.datetime:
    """A Python datetime or ISO text, read as UTC when it carries no zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_literal(value) -> Column:
    """An instant as a TIMESTAMP literal, independent of the session time zone."""
    instant = to_instant(value)
    return F.lit(instant.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def month_start(value) -> dt.datetime:
    instant = to_instant(value)
    return instant.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def previous_month_bounds(as_of) -> tuple[dt.datetime, dt.datetime]:
    """First instant of the month before ``as_of``'s month, and of ``as_of``'s month (UTC)."""
    end = month_start(as_of)
    start = (end - dt.timedelta(days=1)).replace(day=1)
    return start, end


def minus_months(value, months: int) -> dt.datetime:
    """Calendar-month subtraction with the day clamped to the month's end."""
    instant = to_instant(value)
    year, month = divmod(instant.year * 12 + instant.month - 1 - months, 12)
    month += 1
    next_first = dt.datetime(year + month // 12, month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    last_day = (next_first - dt.timedelta(days=1)).day
    return instant.replace(year=year, month=month, day=min(instant.day, last_day))


def in_range(col: Column, start, end, closed: str = "both") -> Column:
    """``start <= col <= end`` (``closed='left'`` excludes the end).

    Meant for ``where``: a NULL time gives NULL, which never matches, and the
    plain comparisons reach the Parquet scan as pushed filters.
    """
    lower = col >= ts_literal(start)
    upper = col <= ts_literal(end) if closed == "both" else col < ts_literal(end)
    return lower & upper


def date_span(date_col: Column, start, end) -> Column:
    """Partition predicate on a UTC date column matching the instants in [start, end]."""
    return (date_col >= F.lit(to_instant(start).date())) & (date_col <= F.lit(to_instant(end).date()))
