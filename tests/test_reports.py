"""Monthly report rules: month range ends, thresholds, empty counts, rooms."""

import datetime as dt
import decimal
import json

from aerowx.operators import documents, reports

AS_OF = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)


def _readings(spark, rows):
    docs = [
        (i, "", json.dumps({"measurement": m, "time": when, "tags": {"id": dev}, "fields": {"temperature_F": temp, "humidity": 50, "wind_speed_mph": 3}}))
        for i, (m, when, dev, temp) in enumerate(rows)
    ]
    return documents.import_weather_docs(spark.createDataFrame(docs, "id bigint, info string, data string"))


def test_month_range_includes_first_instant_of_next_month(spark):
    r = _readings(spark, [
        ("Acurite 3n1 sensor", "2024-01-10 12:00:00", 1, 50.0),
        ("Acurite 3n1 sensor", "2024-02-01 00:00:00", 1, 60.0),
        ("Acurite 3n1 sensor", "2024-02-01 00:00:01", 1, 99.0),
        ("Acurite 3n1 sensor", "2023-12-31 23:59:59", 1, 99.0),
    ])
    days = {row["day"]: row["daily_high"] for row in reports.daily_outdoor_stats(r, AS_OF).collect()}
    assert days == {dt.date(2024, 1, 10): decimal.Decimal("50"), dt.date(2024, 2, 1): decimal.Decimal("60")}
    summary = reports.monthly_outdoor_summary(r, AS_OF).collect()
    assert len(summary) == 1 and summary[0]["month"] == dt.date(2024, 1, 1)
    assert summary[0]["monthly_high"] == decimal.Decimal("50")


def test_thresholds_are_strict(spark):
    r = _readings(spark, [
        ("Acurite 3n1 sensor", "2024-01-02 12:00:00", 1, 89.0),
        ("Acurite 3n1 sensor", "2024-01-03 12:00:00", 1, 89.1),
        ("Acurite 3n1 sensor", "2024-01-04 12:00:00", 1, 33.0),
        ("Acurite 3n1 sensor", "2024-01-05 12:00:00", 1, 32.9),
    ])
    assert [row["day"].day for row in reports.hot_days(r, AS_OF).collect()] == [3]
    assert [row["day"].day for row in reports.freezing_days(r, AS_OF).collect()] == [5]
    assert reports.hot_day_count(r, AS_OF).collect()[0]["hot_days"] == 1


def test_counts_are_one_row_when_empty(spark):
    r = _readings(spark, [("Acurite tower sensor", "2024-01-02 12:00:00", 1, 95.0)])
    assert [row["hot_days"] for row in reports.hot_day_count(r, AS_OF).collect()] == [0]
    assert [row["freezing_days"] for row in reports.freezing_day_count(r, AS_OF).collect()] == [0]
    assert reports.monthly_outdoor_summary(r, AS_OF).count() == 0


def test_rooms_in_one_pass_and_average_rounding(spark):
    r = _readings(spark, [
        ("Acurite tower sensor", "2024-01-02 12:00:00", 4127, 70.00005),
        ("Acurite tower sensor", "2024-01-02 13:00:00", 4127, 70.0),
        ("Other model", "2024-01-02 13:00:00", "731", 40.0),
        ("Acurite tower sensor", "2024-01-02 13:00:00", 9999, 40.0),
    ])
    rooms = {row["room"]: row for row in reports.monthly_room_climate(r, AS_OF).collect()}
    assert set(rooms) == {"Living Room", "Shed"}
    assert rooms["Living Room"]["average_temp"] == decimal.Decimal("70.0000")
    assert rooms["Living Room"]["avg_humidity"] == decimal.Decimal("50.0000")
