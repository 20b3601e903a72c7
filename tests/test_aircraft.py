"""Aircraft views: callsign days, the flights interval join, previews and points."""

import datetime as dt

from pyspark.sql import functions as F

from aerowx.operators import aircraft
from aerowx.schemas import MESSAGES_SCHEMA


def _messages(spark, rows):
    """rows: dicts of message columns; the rest are NULL."""
    names = [f.name for f in MESSAGES_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], MESSAGES_SCHEMA)


def t(h, m, s=0, us=0, day=3):
    return dt.datetime(2026, 11, day, h, m, s, us)


def sighting(hex_ident, callsign, when):
    return {"message_type": "MSG", "transmission_type": 1, "hex_ident": hex_ident, "callsign": callsign, "parsed_time": when}


def position(hex_ident, when, lat=44.5, lon=-93.2, alt=1000):
    return {"message_type": "MSG", "transmission_type": 3, "hex_ident": hex_ident, "lat": lat, "lon": lon, "altitude": alt, "parsed_time": when}


def test_callsigns_split_at_midnight_and_keep_padding(spark):
    m = _messages(spark, [
        sighting("A1", "QXA1    ", t(23, 58, day=3)),
        sighting("A1", "QXA1    ", t(0, 2, day=4)),
        sighting("A1", "        ", t(1, 0, day=4)),
        sighting("A1", "", t(1, 0, day=4)),
        sighting("A1", None, t(1, 0, day=4)),
        sighting("A2", "QXA2    ", None),
    ])
    rows = {(r["callsign"], r["date_seen"]) for r in aircraft.callsigns(m).collect()}
    assert rows == {
        ("QXA1    ", dt.date(2026, 11, 3)), ("QXA1    ", dt.date(2026, 11, 4)),
        ("        ", dt.date(2026, 11, 4)), ("QXA2    ", None),
    }


def test_flights_slack_boundaries(spark):
    m = _messages(spark, [
        sighting("A1", "QXA1    ", t(12, 0)),
        sighting("A1", "QXA1    ", t(12, 30)),
        position("A1", t(11, 50)),                 # exactly 10 minutes before: matched
        position("A1", t(11, 49, 59, 999999)),     # 1 microsecond more: not matched
        position("A1", t(12, 40)),                 # exactly 10 minutes after: matched
        position("A1", t(12, 40, 0, 1)),
        position("A2", t(12, 10)),                 # other aircraft: not matched
        position("A1", None),
    ])
    times = sorted(r["parsed_time"] for r in aircraft.flights(m).collect())
    assert times == [t(11, 50), t(12, 40)]


def test_flights_overlapping_and_midnight(spark):
    m = _messages(spark, [
        sighting("A1", "QXA1    ", t(23, 58, day=3)),
        sighting("A1", "QXA1    ", t(0, 2, day=4)),
        sighting("A1", "QXB2    ", t(0, 1, day=4)),
        position("A1", t(0, 0, day=4)),
    ])
    rows = sorted(r["callsign"] for r in aircraft.flights(m).collect())
    assert rows == ["QXA1    ", "QXB2    "]


def test_flights_match_brute_force_on_table(spark, odd):
    import os

    m = spark.read.parquet(os.path.join(odd, "adsb_messages.parquet"))
    loc = aircraft.locations(m).alias("l")
    cs = aircraft.callsigns(m).alias("c")
    pad = F.expr("INTERVAL 10 MINUTES")
    brute = (
        loc.crossJoin(cs)
        .where((F.col("l.hex_ident") == F.col("c.hex_ident"))
               & (F.col("l.parsed_time") >= F.col("c.first_seen") - pad)
               & (F.col("l.parsed_time") <= F.col("c.last_seen") + pad))
        .select("l.hex_ident", "l.parsed_time", "l.lon", "l.lat", "l.altitude", "c.callsign")
        .distinct()
    )
    got = aircraft.flights(m)
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_latest_messages_order_is_total(spark):
    m = _messages(spark, [
        position("B", t(12, 0)), position("A", t(12, 0)), position("A", t(12, 0), lat=1.0),
        position("C", None), position("D", t(11, 0)),
    ])
    first = [(r["hex_ident"], r["lat"]) for r in aircraft.latest_messages(m, 4).collect()]
    assert first == [("A", 1.0), ("A", 44.5), ("B", 44.5), ("D", 44.5)]


def test_recent_points_format(spark):
    m = _messages(spark, [
        position("A", t(12, 0), lat=44.88218, lon=-93.21612),
        position("A", t(12, 0), lat=5.0, lon=None),
        position("A", t(12, 0), lat=5.0, lon=7.0),
    ])
    pts = sorted((r["point"] or "") for r in aircraft.recent_points(m, dt.datetime(2026, 11, 4, tzinfo=dt.timezone.utc)).collect())
    assert pts == ["", "POINT(-93.21612 44.88218)", "POINT(7.00000 5.00000)"]
