"""Aircraft tracks: numbered positions, next positions and line segments.

Numbering every position of an aircraft in arrival order is a window over
the aircraft, but one aircraft (an airport vehicle, say) may send a large
share of all messages.  The work is therefore split by minute:

1. one aggregate per (aircraft, minute) gives the minute's position count
   and its first position;
2. a window over those small rows gives each minute's offset (positions in
   earlier minutes) and the first position of the aircraft's next minute;
3. positions are numbered within their minute, where ``lead`` gives the next
   position and the minute's last row takes the next minute's first.

A transponder sends a few position messages per second, so a minute bounds
the rows one window partition holds, whatever the table size or the share
of one aircraft.  Positions without an arrival time come last and are
ordered by longitude, so their bucket is split by whole degrees of
longitude, which keeps that order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.geometry import SRID, coordinate_pair, line_wkt
from aerowx.operators.aircraft import DEFAULT_SLACK, locations, position_order

BUCKET = "minute"
# Silence after which an aircraft's next position starts a new flight.
FLIGHT_GAP = dt.timedelta(minutes=30)
_FIELDS = ("parsed_time", "lon", "lat", "altitude")


def _order_key() -> Column:
    """Struct whose ordering is arrival order with NULLs last in each field."""
    parts = []
    for c in _FIELDS:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    return F.struct(*parts)


def _buckets(loc: DataFrame) -> DataFrame:
    """Per (aircraft, bucket): offset of its first number and the next bucket's first position."""
    per_bucket = loc.groupBy("hex_ident", "_bucket", "_sub").agg(
        F.count(F.lit(1)).alias("_n"), F.min(_order_key()).alias("_first")
    )
    in_order = Window.partitionBy("hex_ident").orderBy(F.asc_nulls_last("_bucket"), F.asc_nulls_last("_sub"))
    return per_bucket.select(
        F.col("hex_ident").alias("_hex"),
        F.col("_bucket").alias("_b"),
        F.col("_sub").alias("_s"),
        "_n",
        F.coalesce(F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first").over(in_order).alias("_next_first"),
    )


def _numbered(messages: DataFrame, bucket: str) -> DataFrame:
    loc = locations(messages).select(
        "*",
        F.date_trunc(bucket, "parsed_time").alias("_bucket"),
        F.when(F.col("parsed_time").isNull(), F.floor("lon")).alias("_sub"),
    )
    joined = loc.join(
        _buckets(loc),
        F.col("hex_ident").eqNullSafe(F.col("_hex"))
        & F.col("_bucket").eqNullSafe(F.col("_b"))
        & F.col("_sub").eqNullSafe(F.col("_s")),
        "inner",
    )
    within = Window.partitionBy("hex_ident", "_bucket", "_sub").orderBy(*position_order())
    rank = F.row_number().over(within)
    last_in_hour = rank == F.col("_n")
    nexts = [
        F.when(last_in_hour, F.col("_next_first")[c]).otherwise(F.lead(c).over(within)).alias(f"next_{c}")
        for c in _FIELDS
    ]
    return joined.select(
        "hex_ident", (F.col("_offset") + rank).alias("num"), *_FIELDS, *nexts, "_bucket", "_sub",
    )


def number_positions(messages: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """hex_ident, num (1, 2, ... in arrival order per aircraft), parsed_time, lon, lat, altitude."""
    return _numbered(messages, bucket).select("hex_ident", "num", *_FIELDS)


def next_position(messages: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """Each position with the same aircraft's following one (NULLs for the last)."""
    return _numbered(messages, bucket).select(
        "hex_ident", "num", "parsed_time", "next_parsed_time", "next_lon", "next_lat", "next_altitude",
        "lon", "lat",
    )


def track_segments(messages: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """LINESTRING from each position to the next, for positions whose next point exists."""
    return (
        next_position(messages, bucket)
        .where(coordinate_pair(F.col("next_lon"), F.col("next_lat")).isNotNull())
        .select(
            "hex_ident",
            "num",
            line_wkt(F.col("lon"), F.col("lat"), F.col("next_lon"), F.col("next_lat")).alias("segment"),
            F.lit(SRID).alias("srid"),
        )
    )


def flight_sessions(messages: DataFrame, gap: dt.timedelta = FLIGHT_GAP) -> DataFrame:
    """Each aircraft's track broken into flights wherever it is silent for more than ``gap``.

    Two positions within one span of length ``gap`` never lie further apart, so
    flights can only break between spans.  One aggregate per (aircraft, span)
    therefore holds all that is needed, and the windows run over those small
    rows.  Positions without an arrival time belong to no flight.

    Columns: hex_ident, flight, first_time, last_time, positions, min_altitude, max_altitude.
    """
    gap_us = gap // dt.timedelta(microseconds=1)
    spans = (
        locations(messages)
        .where(F.col("parsed_time").isNotNull())
        .groupBy("hex_ident", F.floor(F.unix_micros("parsed_time") / gap_us).alias("_span"))
        .agg(
            F.min("parsed_time").alias("first_time"),
            F.max("parsed_time").alias("last_time"),
            F.count(F.lit(1)).alias("positions"),
            F.min("altitude").alias("min_altitude"),
            F.max("altitude").alias("max_altitude"),
        )
    )
    in_order = Window.partitionBy("hex_ident").orderBy("_span")
    silence = F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(in_order))
    return (
        spans.withColumn("_starts", F.coalesce((silence > gap_us).cast("int"), F.lit(1)))
        .withColumn("flight", F.sum("_starts").over(in_order))
        .groupBy("hex_ident", "flight")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("positions").alias("positions"),
            F.min("min_altitude").alias("min_altitude"),
            F.max("max_altitude").alias("max_altitude"),
        )
    )


def flight_callsign_sessions(
    messages: DataFrame, gap: dt.timedelta = FLIGHT_GAP, slack: dt.timedelta = DEFAULT_SLACK
) -> DataFrame:
    """Each flight with every callsign its aircraft sent from ``slack`` before it to ``slack`` after it.

    Flights without a callsign are left out, as are aircraft without an address.
    Flights and callsign messages meet on (aircraft, hour), so that an aircraft
    that is always on the air is spread over its hours.
    """
    pad = F.make_dt_interval(secs=F.lit(slack.total_seconds()))
    flights = (
        flight_sessions(messages, gap)
        .where(F.col("hex_ident").isNotNull())
        .withColumns({"_from": F.col("first_time") - pad, "_to": F.col("last_time") + pad})
        .withColumn("_hour", F.explode(F.expr("sequence(date_trunc('hour', _from), date_trunc('hour', _to), interval 1 hour)")))
    )
    heard = messages.where((F.col("callsign") != "") & F.col("parsed_time").isNotNull()).select(
        "hex_ident", "callsign", F.col("parsed_time").alias("_heard"), F.date_trunc("hour", "parsed_time").alias("_hour")
    )
    flight = {"first_time": "flight_start", "last_time": "flight_end"}
    return (
        flights.join(heard, ["hex_ident", "_hour"])
        .where(F.col("_heard").between(F.col("_from"), F.col("_to")))
        .withColumnsRenamed(flight)
        .groupBy("hex_ident", "flight_start", "flight_end", "callsign", "positions", "min_altitude", "max_altitude")
        .agg(F.min("_heard").alias("first_heard"), F.max("_heard").alias("last_heard"))
        .select(
            "hex_ident", "flight_start", "flight_end", "callsign", "positions", "min_altitude", "max_altitude",
            "first_heard", "last_heard",
        )
    )
