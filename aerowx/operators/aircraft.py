"""Aircraft message views and lookups: positions, callsigns, flights, previews.

``locations`` and ``callsigns`` are the two base views of the message table;
``flights`` attaches callsigns to positions by an interval join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.operators.filters import like
from aerowx.functions.geometry import SRID, point_wkt
from aerowx.functions.timefmt import date_span, in_range, previous_month_bounds, to_instant
from aerowx.schemas import MESSAGE_COLUMN_NAMES

POSITION_COLUMNS = ("hex_ident", "parsed_time", "lon", "lat", "altitude")
CALLSIGN_COLUMNS = ("callsign", "hex_ident", "date_seen", "first_seen", "last_seen")
DEFAULT_SLACK = dt.timedelta(minutes=10)

# SBS-1 record kinds and transmission types, with their names.
MESSAGE_NAMES = {
    "SEL": "SELECTION_CHANGE",
    "ID": "NEW_ID",
    "AIR": "NEW_AIRCRAFT",
    "STA": "STATUS_AIRCRAFT",
    "CLK": "CLICK",
    "MSG": "TRANSMISSION",
}
TRANSMISSION_NAMES = {
    1: "ES_IDENT_AND_CATEGORY",
    2: "ES_SURFACE_POS",
    3: "ES_AIRBORNE_POS",
    4: "ES_AIRBORNE_VEL",
    5: "SURVEILLANCE_ALT",
    6: "SURVEILLANCE_ID",
    7: "AIR_TO_AIR",
    8: "ALL_CALL_REPLY",
}


def _lookup(mapping: dict, key: Column) -> Column:
    table = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(table, key)


def arrival_window(messages: DataFrame, start, end) -> Column:
    """``start <= parsed_time <= end``, plus the same bounds on the ``parsed_date``
    partition column when the messages come from the partitioned table."""
    cond = in_range(F.col("parsed_time"), start, end)
    if "parsed_date" in messages.columns:
        cond = date_span(F.col("parsed_date"), start, end) & cond
    return cond


def label_message_types(messages: DataFrame) -> DataFrame:
    """Row count per (message_type, transmission_type) with their names."""
    return (
        messages.groupBy("message_type", "transmission_type")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            "message_type",
            "transmission_type",
            _lookup(MESSAGE_NAMES, F.col("message_type")).alias("message_name"),
            _lookup(TRANSMISSION_NAMES, F.col("transmission_type")).alias("transmission_name"),
            "messages",
        )
    )


def locations(messages: DataFrame) -> DataFrame:
    """Every message carrying a latitude (longitude is not checked)."""
    return messages.where(F.col("lat").isNotNull()).select(*POSITION_COLUMNS)


def callsigns(messages: DataFrame) -> DataFrame:
    """First and last arrival of each callsign per aircraft and UTC day.

    Callsigns are compared exactly (padding kept); NULL and empty ones are
    left out.  Map-side partial aggregation keeps a chatty aircraft from
    loading one reducer.
    """
    return (
        messages.where(F.col("callsign") != "")
        .groupBy("callsign", "hex_ident", F.to_date("parsed_time").alias("date_seen"))
        .agg(F.min("parsed_time").alias("first_seen"), F.max("parsed_time").alias("last_seen"))
    )


def flights(messages: DataFrame, slack: dt.timedelta = DEFAULT_SLACK) -> DataFrame:
    """Positions with every callsign their aircraft used within ``slack`` of them.

    A position matches a callsign row of the same aircraft when
    ``first_seen - slack <= parsed_time <= last_seen + slack``.  The join is an
    equi-join on (aircraft, day): each callsign row is listed under the (at most
    three) days its widened interval touches, so one busy aircraft is spread
    over its days instead of meeting all of its callsign rows in one task.
    """
    pad = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(slack.total_seconds()))
    cs = (
        callsigns(messages)
        .where(F.col("first_seen").isNotNull() & F.col("hex_ident").isNotNull())
        .select(
            "hex_ident",
            "callsign",
            (F.col("first_seen") - pad).alias("_lo"),
            (F.col("last_seen") + pad).alias("_hi"),
        )
        .withColumn("_day", F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"))))
    )
    pos = (
        locations(messages)
        .where(F.col("parsed_time").isNotNull() & F.col("hex_ident").isNotNull())
        .withColumn("_day", F.to_date("parsed_time"))
    )
    return (
        pos.join(cs, ["hex_ident", "_day"], "inner")
        .where(F.col("parsed_time").between(F.col("_lo"), F.col("_hi")))
        .select(*POSITION_COLUMNS, "callsign")
        .distinct()
    )


def flight_tracks(messages: DataFrame, slack: dt.timedelta = DEFAULT_SLACK) -> DataFrame:
    """Per (callsign, aircraft): number of flight positions, time span, altitude span."""
    return (
        flights(messages, slack)
        .groupBy("callsign", "hex_ident")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.min("parsed_time").alias("first_time"),
            F.max("parsed_time").alias("last_time"),
            F.min("altitude").alias("min_altitude"),
            F.max("altitude").alias("max_altitude"),
        )
    )


def find_callsigns(messages: DataFrame, pattern: str = "QXA%", n: int = 5) -> DataFrame:
    """The first ``n`` callsign rows matching a LIKE pattern, earliest first."""
    return (
        callsigns(messages)
        .where(like(F.col("callsign"), pattern))
        .orderBy(
            F.asc_nulls_last("first_seen"), F.asc_nulls_last("callsign"), F.asc_nulls_last("hex_ident"),
            F.asc_nulls_last("date_seen"), F.asc_nulls_last("last_seen"),
        )
        .limit(n)
    )


def position_order() -> list[Column]:
    """Arrival order of positions; ties broken by coordinates and altitude."""
    return [F.asc_nulls_last(c) for c in ("parsed_time", "lon", "lat", "altitude")]


def aircraft_track(messages: DataFrame, hex_ident: str = "F3A9C0", n: int = 10) -> DataFrame:
    """The first ``n`` positions of one aircraft in arrival order."""
    return (
        locations(messages)
        .where(F.col("hex_ident") == F.lit(hex_ident))
        .orderBy(*position_order())
        .limit(n)
    )


def recent_points(messages: DataFrame, as_of, back: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Map points (WKT, SRID 4326) of all positions heard in ``[as_of - back, as_of]``."""
    end = to_instant(as_of)
    return (
        messages.where(arrival_window(messages, end - back, end) & F.col("lat").isNotNull())
        .select(
            "hex_ident",
            point_wkt(F.col("lon"), F.col("lat")).alias("point"),
            F.lit(SRID).alias("srid"),
        )
    )


def latest_messages(messages: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently arrived messages, with a total order among ties."""
    others = [F.asc_nulls_last(c) for c in MESSAGE_COLUMN_NAMES if c != "parsed_time"]
    return (
        messages.select(*MESSAGE_COLUMN_NAMES)
        .orderBy(F.desc_nulls_last("parsed_time"), *others)
        .limit(n)
    )


def daily_message_counts(messages: DataFrame, as_of) -> DataFrame:
    """Messages per arrival day in the previous calendar month (both ends
    included), counting rows that have a transmission type."""
    start, end = previous_month_bounds(as_of)
    return (
        messages.where(arrival_window(messages, start, end))
        .groupBy(F.to_date("parsed_time").alias("day"))
        .agg(F.count("transmission_type").alias("messages"))
        .orderBy("day")
    )
