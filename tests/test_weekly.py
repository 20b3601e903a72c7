"""Weekly report: battery flags and the anomaly statistics."""

import datetime as dt
import decimal
import json

from aerowx.operators import anomalies, documents

AS_OF = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)


def _sample(spark, values):
    rows = [(i, dt.datetime(2024, 1, 30, 12, i), None if v is None else decimal.Decimal(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id bigint, time timestamp, value decimal(18,6)")


def test_one_outlier(spark):
    s = _sample(spark, [10, 10, 10, 10, 20])
    report = anomalies.anomaly_report(s).collect()
    assert len(report) == 1 and float(report[0]["value"]) == 20
    assert round(report[0]["zscore"], 6) == 1.788854
    assert report[0]["is_anomaly"] and report[0]["zscore_anomaly"]
    z = {r["id"]: r["zscore"] for r in anomalies.reading_zscores(s).collect()}
    assert round(z[4], 6) == 1.788854


def test_constant_single_and_empty_samples(spark):
    for values in ([10, 10, 10], [10], []):
        s = _sample(spark, values)
        assert anomalies.anomaly_report(s).count() == 0
        bounds = anomalies.sigma_bounds(s).collect()
        assert len(bounds) == 1
    const = anomalies.reading_zscores(_sample(spark, [10, 10, 10])).collect()
    assert all(r["zscore"] is None for r in const)
    nulls = _sample(spark, [None, 10, 20])
    assert anomalies.reading_zscores(nulls).count() == 2


def test_battery_flags(spark):
    flags = {1: 1, 2: True, 3: 0, 4: None, 5: "Yes ", 6: "0", 7: False, 8: "on"}
    docs = []
    for i, flag in flags.items():
        tags = {"id": i} if flag is None else {"id": i, "battery_low": flag}
        docs.append((i, "", json.dumps({"measurement": "m", "time": "2024-01-29 00:00:00", "tags": tags, "fields": {"battery_ok": 0}})))
    docs.append((9, "", json.dumps({"measurement": "m", "time": "2024-01-20 00:00:00", "tags": {"id": 9, "battery_low": 1}, "fields": {"rssi": 1}})))
    docs.append((10, "", json.dumps({"measurement": "m", "time": "2024-01-29 00:00:00", "tags": {"battery_low": 1}, "fields": {"rssi": 1}})))
    r = documents.import_weather_docs(spark.createDataFrame(docs, "id bigint, info string, data string"))
    got = {row["device_id"] for row in anomalies.low_battery_devices(r, AS_OF).collect()}
    assert got == {"1", "2", "5", "8", None}


def test_recent_sample_window_and_order(spark):
    docs = []
    for i, when in enumerate(["2024-01-30 00:00:00", "2024-01-30 12:00:00", "2024-01-30 12:00:01", "2024-01-29 23:59:59", "2024-01-30 11:30:00", "2024-01-30 11:10:00"]):
        docs.append((i, "", json.dumps({"measurement": "Acurite 3n1 sensor", "time": when, "tags": {}, "fields": {"temperature_F": i}})))
    r = documents.import_weather_docs(spark.createDataFrame(docs, "id bigint, info string, data string"))
    ids = [row["id"] for row in anomalies.recent_sample(r, AS_OF).collect()]
    assert ids == [1, 4, 5, 0]


def test_device_daily_health(spark):
    docs = []
    for i, (dev, when, low, rssi) in enumerate([
        (1, "2024-01-29 01:00:00", 1, -3.0), (1, "2024-01-29 02:00:00", 0, -5.0),
        (1, "2024-01-29 03:00:00", "yes", -4.0), (1, "2024-01-30 01:00:00", 0, -9.0), (2, None, 1, -1.0),
    ]):
        docs.append((i, "", json.dumps({"measurement": "m", "time": when, "tags": {"id": dev, "battery_low": low}, "fields": {"rssi": rssi}})))
    r = documents.import_weather_docs(spark.createDataFrame(docs, "id bigint, info string, data string"))
    rows = {(row["device_id"], row["day"].day): row for row in anomalies.device_daily_health(r).collect()}
    assert set(rows) == {("1", 29), ("1", 30)}
    day = rows[("1", 29)]
    assert (day["readings"], day["low_battery_readings"], day["median_rssi"], day["min_rssi"]) == (3, 2, -4.0, -5.0)
