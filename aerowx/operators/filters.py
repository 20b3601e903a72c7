"""Row selections over stored readings: model, tag and time windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions import json_values as J
from aerowx.functions.timefmt import date_span, in_range, previous_month_bounds, to_instant

# Outdoor 3-in-1 weather stations, as the reports select them.
OUTDOOR = "%3n1%"


def like(text: Column, pattern: str) -> Column:
    """LIKE where % is any run, _ one character and everything else, backslashes too, itself."""
    return text.like(pattern.replace("\\", "\\\\"))


def measurement_like(pattern: str) -> Column:
    """LIKE on the device model, case-sensitive (NULL never matches)."""
    return like(F.col("measurement"), pattern)


def tag_text(key: str) -> Column:
    """A tag's text (numbers by their JSON text); channel falls back to the field."""
    tags = J.parse_json(F.col("tags"))
    value = J.as_text(J.member(tags, key))
    if key == "channel":
        value = F.coalesce(value, J.as_text(J.member(J.parse_json(F.col("fields")), "channel")))
    return value


def within(readings: DataFrame, start, end, closed: str = "both") -> DataFrame:
    """Readings whose time is in [start, end] (or [start, end) with closed='left').

    When the input carries the ``event_date`` partition column the same bounds
    are applied to it, so a partitioned table is pruned at the scan.
    """
    cond = in_range(F.col("time"), start, end, closed)
    if "event_date" in readings.columns:
        cond = date_span(F.col("event_date"), start, end) & cond
    return readings.where(cond)


def previous_month(readings: DataFrame, as_of, closed: str = "both") -> DataFrame:
    """Readings of the calendar month before ``as_of``; the first instant of
    ``as_of``'s month is included unless ``closed='left'``."""
    start, end = previous_month_bounds(as_of)
    return within(readings, start, end, closed)


def trailing(readings: DataFrame, as_of, back: dt.timedelta, until: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Readings with ``as_of - back <= time <= as_of - until``."""
    end = to_instant(as_of)
    return within(readings, end - back, end - until)


def filter_measurement(readings: DataFrame, pattern: str = OUTDOOR) -> DataFrame:
    return readings.where(measurement_like(pattern)).select("id", "measurement")


def filter_tag(readings: DataFrame, key: str = "channel", pattern: str = "C") -> DataFrame:
    value = tag_text(key)
    return (
        readings.select("id", value.alias("value"))
        .where(like(F.col("value"), pattern))
    )


def readings_in_range(readings: DataFrame, start, end) -> DataFrame:
    return within(readings, start, end).select("id", "time")


def previous_month_readings(readings: DataFrame, as_of, closed: str = "both") -> DataFrame:
    return previous_month(readings, as_of, closed).select("id", "time")


def trailing_window_readings(readings: DataFrame, as_of, back=dt.timedelta(days=5), until=dt.timedelta(0)) -> DataFrame:
    return trailing(readings, as_of, back, until).select("id", "time")
