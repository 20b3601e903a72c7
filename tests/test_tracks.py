"""Track numbering against a plain window, and segment rules."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from aerowx.operators import aircraft, tracks
from tests.test_aircraft import _messages, position, t


def test_numbering_matches_single_window(spark, odd):
    m = spark.read.parquet(os.path.join(odd, "adsb_messages.parquet"))
    w = Window.partitionBy("hex_ident").orderBy(*aircraft.position_order())
    plain = aircraft.locations(m).withColumn("num", F.row_number().over(w))
    got = tracks.number_positions(m)
    cols = ["hex_ident", "num", "parsed_time", "lon", "lat", "altitude"]
    assert got.select(*cols).exceptAll(plain.select(*cols)).count() == 0
    assert plain.count() == got.count()


def test_single_position_and_day_gap(spark):
    m = _messages(spark, [
        position("ONE", t(12, 0)),
        position("GAP", t(12, 0, day=3), lon=1.0),
        position("GAP", t(12, 5, day=3), lon=2.0),
        position("GAP", t(12, 5, day=5), lon=3.0),
        position("GAP", t(13, 0, day=5), lat=44.5, lon=None),
    ])
    segs = {(r["hex_ident"], r["num"]): r["segment"] for r in tracks.track_segments(m).collect()}
    assert segs == {
        ("GAP", 1): "LINESTRING(1.00000 44.50000, 2.00000 44.50000)",
        ("GAP", 2): "LINESTRING(2.00000 44.50000, 3.00000 44.50000)",
    }
    nxt = {(r["hex_ident"], r["num"]): r["next_parsed_time"] for r in tracks.next_position(m).collect()}
    assert nxt[("ONE", 1)] is None and nxt[("GAP", 3)] == t(13, 0, day=5) and nxt[("GAP", 4)] is None


def test_numbering_spans_hours_and_null_times(spark):
    rows = [position("A", dt.datetime(2026, 11, 3, h, 59)) for h in range(5)]
    rows.append(position("A", None))
    nums = {r["num"]: r["parsed_time"] for r in tracks.number_positions(_messages(spark, rows)).collect()}
    assert sorted(nums) == [1, 2, 3, 4, 5, 6] and nums[6] is None and nums[1].hour == 0


def test_numbering_same_for_any_bucket(spark, sf001):
    m = spark.read.parquet(os.path.join(sf001, "adsb_messages.parquet"))
    by_minute = tracks.next_position(m, "minute")
    by_day = tracks.next_position(m, "day")
    assert by_minute.exceptAll(by_day).count() == 0 and by_day.exceptAll(by_minute).count() == 0


def test_flight_sessions_match_plain_window(spark, odd):
    m = spark.read.parquet(os.path.join(odd, "adsb_messages.parquet"))
    w = Window.partitionBy("hex_ident").orderBy(*aircraft.position_order())
    loc = aircraft.locations(m).where(F.col("parsed_time").isNotNull())
    gap = F.coalesce((F.unix_micros("parsed_time") - F.unix_micros(F.lag("parsed_time").over(w)) > 30 * 60 * 1_000_000).cast("int"), F.lit(0))
    plain = (
        loc.withColumn("_start", gap)
        .withColumn("flight", 1 + F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("hex_ident", "flight")
        .agg(F.min("parsed_time").alias("first_time"), F.max("parsed_time").alias("last_time"),
             F.count(F.lit(1)).alias("positions"), F.min("altitude").alias("min_altitude"), F.max("altitude").alias("max_altitude"))
    )
    got = tracks.flight_sessions(m)
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0
    assert got.count() > got.select("hex_ident").distinct().count()


def test_flight_sessions_break_at_gaps(spark):
    m = _messages(spark, [
        position("A", t(12, 0)), position("A", t(12, 20)), position("A", t(13, 0)),
        position("A", t(13, 30)), position("A", None),
    ])
    got = sorted((r["flight"], r["positions"]) for r in tracks.flight_sessions(m).collect())
    assert got == [(1, 2), (2, 2)]


def test_untimed_positions_split_by_longitude_keep_order(spark):
    rows = [position("A", t(12, 0), lon=5.5)]
    rows += [position("A", None, lon=lon) for lon in (3.2, -1.5, 3.1, 10.0)]
    rows += [position("A", None, lon=None)]
    got = [(r["num"], None if r["lon"] is None else round(r["lon"], 3)) for r in tracks.number_positions(_messages(spark, rows)).orderBy("num").collect()]
    assert [lon for _, lon in got] == [5.5, -1.5, 3.1, 3.2, 10.0, None]
    assert [n for n, _ in got] == [1, 2, 3, 4, 5, 6]
    nxt = {r["num"]: None if r["next_lon"] is None else round(r["next_lon"], 3) for r in tracks.next_position(_messages(spark, rows)).collect()}
    assert [nxt[n] for n in range(1, 7)] == [-1.5, 3.1, 3.2, 10.0, None, None]
