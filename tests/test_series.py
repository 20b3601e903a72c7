"""Dashboard panels: one-pass labelled series, bands, legends and latest values."""

import datetime as dt
import decimal
import json

from aerowx.operators import documents, series

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
END = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def _readings(spark, rows):
    docs = []
    for i, (model, when, channel, temp, where) in enumerate(rows):
        tags, fields = {"id": i}, {"rssi": -float(i), "wind_speed_mph": 1}
        if temp is not None:
            fields["temperature_F"] = temp
        (tags if where == "tag" else fields)["channel"] = channel
        docs.append((i, "", json.dumps({"measurement": model, "time": when, "tags": tags, "fields": fields})))
    return documents.import_weather_docs(spark.createDataFrame(docs, "id bigint, info string, data string"))


ROWS = [
    ("Acurite 3n1 sensor", "2024-01-01 10:00:00", "A", 10, "field"),
    ("Acurite 3n1 sensor", "2024-01-01 11:00:00", "A", None, "field"),
    ("Acurite 3n1 sensor", "2024-01-01 11:00:00", "A", 20, "field"),
    ("Acurite tower sensor", "2024-01-01 09:00:00", "A", 31, "tag"),
    ("Acurite tower sensor", "2024-01-01 09:00:00", "A", 75, "field"),
    ("Acurite tower sensor", "2024-01-01 09:00:00", "C", 32, "field"),
    ("Acurite tower sensor", "2024-01-01 09:00:00", "B", 50, "field"),
    ("LaCrosse TX141-Bv2 sensor", "2024-01-01 09:00:00", None, 50, "field"),
    ("Acurite 3n1 sensor", "2024-01-03 10:00:00", "A", 99, "field"),
]


def test_combined_equals_union_of_single_series(spark):
    r = _readings(spark, ROWS)
    combined = series.combined_temperature_series(r, START, END)
    union = None
    for label in ("Yard Sensor", "Tower Sensor", "Garage Sensor"):
        one = series.temperature_series(r, START, END, label)
        union = one if union is None else union.unionByName(one)
    assert combined.exceptAll(union).count() == 0 and union.exceptAll(combined).count() == 0
    labels = sorted((row["series"], row["id"]) for row in combined.collect())
    assert labels == [("Garage Sensor", 5), ("Tower Sensor", 3), ("Tower Sensor", 4),
                      ("Yard Sensor", 0), ("Yard Sensor", 1), ("Yard Sensor", 2)]
    signals = {row["series"] for row in series.combined_signal_series(r, START, END).collect()}
    assert signals == {"LaCrosse", "Wind Sensor", "Tower Sensor", "Garage Sensor"}


def test_bands_summary_and_latest(spark):
    r = _readings(spark, ROWS)
    combined = series.combined_temperature_series(r, START, END)
    bands = {row["id"]: row["band"] for row in series.threshold_bands(combined).collect()}
    assert bands == {0: 0, 1: None, 2: 0, 3: 0, 4: 2, 5: 1}
    summary = {row["series"]: row for row in series.series_summary(combined).collect()}
    yard = summary["Yard Sensor"]
    assert yard["avg_value"] == 15.0 and yard["current_value"] == decimal.Decimal(20)
    assert summary["Tower Sensor"]["current_value"] == decimal.Decimal(75)
    zero = {row["series"]: row for row in series.series_summary(combined, null_as_zero=True).collect()}
    assert zero["Yard Sensor"]["avg_value"] == 10.0 and zero["Yard Sensor"]["min_value"] == 0
    latest = {row["series"]: (row["time"], row["value"]) for row in series.latest_value(combined).collect()}
    assert latest["Yard Sensor"] == (dt.datetime(2024, 1, 1, 11), decimal.Decimal(20))


def test_signal_order_puts_null_last(spark):
    r = _readings(spark, ROWS)
    got = [row["id"] for row in series.signal_series(r, START, END, "Wind Sensor").collect()]
    assert got == [0, 2, 1]
