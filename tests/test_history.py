"""Whole-history jobs on small made-up rows: boundaries, restarts and missing values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from aerowx.operators import climate, outages, positions, reports, tracks
from aerowx.schemas import MESSAGES_SCHEMA

NOON = dt.datetime(2026, 10, 31, 12, tzinfo=dt.timezone.utc)
READINGS = (
    "measurement string, device_id string, time timestamp, temperature_F decimal(18,6), humidity decimal(18,6), "
    "wind_speed_mph decimal(18,6), fields string"
)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def messages(spark, *rows: dict):
    return spark.createDataFrame([tuple(r.get(f.name) for f in MESSAGES_SCHEMA) for r in rows], MESSAGES_SCHEMA)


def reading(minutes: float | None, fields: str = "{}", temperature=None, device="7", measurement="Acurite 3n1 sensor"):
    return (measurement, device, None if minutes is None else at(minutes), temperature, None, None, fields)


def test_positions_take_the_last_value_of_ten_minutes(spark):
    position = {"hex_ident": "A", "lat": 1.0, "lon": 2.0}
    m = messages(
        spark,
        {"hex_ident": "A", "parsed_time": at(-5), "squawk": "0001", "callsign": "OLD"},
        {"hex_ident": "A", "parsed_time": at(-5), "squawk": "0002", "callsign": ""},
        position | {"parsed_time": at(5)},  # exactly ten minutes later, in the next hour
        position | {"parsed_time": at(5.1)},
        position | {"parsed_time": at(5), "squawk": "7700"},
        {"lat": 1.0, "parsed_time": at(5)},
        {"hex_ident": None, "parsed_time": at(4), "squawk": "0003"},
    )
    found = positions.complete_positions(m).collect()
    # The message of minute 5 that sends a squawk also tells it to the other positions from then on.
    assert sorted(((r["hex_ident"], r["squawk"], r["callsign"]) for r in found), key=repr) == [
        ("A", "7700", "OLD"), ("A", "7700", "OLD"), ("A", "7700", None), (None, None, None)
    ]


def test_cells_are_named_by_their_south_west_corner(spark):
    m = messages(
        spark,
        {"hex_ident": "A", "lat": -93.2, "lon": 0.125, "altitude": 5},
        {"hex_ident": "A", "lat": -93.25, "lon": 0.2},
        {"lat": -93.2, "lon": 0.2},
        {"hex_ident": "B", "lat": float("nan"), "lon": 0.2},
        {"hex_ident": "B", "lat": 1.0},
    )
    assert [tuple(r) for r in positions.traffic_density(m).collect()] == [(-93.25, 0.125, 3, 1, 5, 5)]


def test_a_flight_ends_after_more_than_thirty_minutes(spark):
    m = messages(
        spark,
        *({"hex_ident": "A", "lat": 1.0, "parsed_time": at(t)} for t in (0, 30, 60.5)),
        {"hex_ident": "A", "callsign": "ONE", "parsed_time": at(-10)},
        {"hex_ident": "A", "callsign": "TWO", "parsed_time": at(70.6)},
    )
    found = tracks.flight_callsign_sessions(m).collect()
    assert [(r["callsign"], r["positions"]) for r in found] == [("ONE", 2)]


def test_rain_counters_may_restart(spark):
    totals = [(0, 5), (1, 7), (1, 7), (2, 1), (13 * 60, 1.5), (14 * 60, 0.25)]
    rows = [reading(t, f'{{"rain_total":{v}}}') for t, v in totals] + [reading(3, '{"rain_total":true}'), reading(None, '{"rain_total":99}')]
    found = climate.daily_rainfall(spark.createDataFrame(rows, READINGS)).orderBy("day").collect()
    assert [r["rain"] for r in found] == [Decimal("3"), Decimal("0.75")]


def test_celsius_counts_where_fahrenheit_is_missing(spark):
    rows = [reading(0, '{"temperature_C":"10"}'), reading(1, '{"temperature_C":90}', Decimal(70)), reading(2), reading(None, temperature=Decimal(1))]
    (found,) = climate.hourly_climate_rollup(spark.createDataFrame(rows, READINGS)).collect()
    assert (found["readings"], found["min_temp"], found["max_temp"], found["avg_temp"]) == (2, 50, 70, 60.0)


def test_exactly_an_hour_is_no_outage(spark):
    rows = [("f", at(t)) for t in (0, 0, 60, 121)] + [("f", None), ("g", at(500))]
    found = outages.feed_outages(spark.createDataFrame(rows, "feed string, time timestamp")).collect()
    assert [(r["feed"], r["seconds"]) for r in found] == [("f", 3660.0)]


def test_first_instant_of_a_month_counts_in_both_reports(spark):
    rows = [reading(0, temperature=Decimal(50)), reading(12 * 60, temperature=Decimal(90))]
    m = messages(spark, {"parsed_time": at(12 * 60), "transmission_type": 3}, {"transmission_type": 3})
    found = reports.monthly_figures(spark.createDataFrame(rows, READINGS), m).orderBy("month").collect()
    assert [(r["monthly_high"], r["hot_days"], r["freezing_days"], r["messages"]) for r in found] == [(50, 1, 0, 1), (90, 1, 0, 1)]


def test_empty_tables_give_empty_results(spark):
    none, silent = spark.createDataFrame([], READINGS), messages(spark)
    for result in (
        climate.daily_rainfall(none), climate.hourly_climate_rollup(none), reports.monthly_figures(none, silent),
        positions.complete_positions(silent), positions.traffic_density(silent), tracks.flight_callsign_sessions(silent),
    ):
        assert result.collect() == []
