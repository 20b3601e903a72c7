"""Import of stored sensor documents: time formats, numbers, tags and rejects."""

import datetime as dt
import decimal
import json

from aerowx.operators import documents

SCHEMA = "id bigint, info string, data string"


def _doc(time="2026-11-03 10:00:00", measurement="Acurite tower sensor", tags=None, fields=None, **extra):
    body = {"measurement": measurement, "time": time, "tags": tags or {"id": 4127}, "fields": fields or {"temperature_F": 70.5}}
    body.update(extra)
    return json.dumps(body)


def _import(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    readings = {r["id"]: r for r in documents.import_weather_docs(docs).collect()}
    rejects = {r["id"]: r["reason"] for r in documents.weather_doc_rejects(docs).collect()}
    return readings, rejects


def test_time_formats_and_offsets(spark):
    # Made-up documents, including unreadable times.
    readings, rejects = _import(spark, [
        (1, "", _doc("2026-11-03 10:00:00")),
        (2, "", _doc("2026-11-03T10:00:00.250000")),
        (3, "", _doc("2026-11-03 05:00:00-05:00")),
        (4, "", _doc("2026-11-03 10:00:00+00:00")),
        (5, "", _doc(None)),
        (6, "", _doc("soon")),
        (7, "", _doc(1767225600)),
        (8, "", _doc("2026-13-45 10:00:00")),
    ])
    ten = dt.datetime(2026, 11, 3, 10, 0)
    assert readings[1]["time"] == ten
    assert readings[2]["time"] == ten.replace(microsecond=250000)
    assert readings[3]["time"] == ten  # -05:00 offset read as an instant
    assert readings[4]["time"] == ten
    assert readings[5]["time"] is None and readings[5]["event_date"] is None
    assert rejects == {6: "bad_time", 7: "bad_time", 8: "bad_time"}
    assert readings[1]["event_date"] == dt.date(2026, 11, 3)


def test_numbers_quoted_and_invalid(spark):
    values = {1: 71.5, 2: "71.5", 3: " 72.25 ", 4: "warm", 5: True, 6: "", 7: None, 8: 12.00}
    readings, _ = _import(spark, [(i, "", _doc(fields={"temperature_F": v, "rssi": v})) for i, v in values.items()])
    temps = {i: r["temperature_F"] for i, r in readings.items()}
    assert temps[1] == decimal.Decimal("71.5")
    assert temps[2] == decimal.Decimal("71.5")
    assert temps[3] == decimal.Decimal("72.25")
    assert temps[4] is None and temps[5] is None and temps[6] is None and temps[7] is None
    assert temps[8] == decimal.Decimal("12")
    assert abs(readings[2]["rssi"] - 71.5) < 1e-6


def test_device_id_and_channel(spark):
    readings, _ = _import(spark, [
        (1, "", _doc(tags={"id": 4127, "channel": "A"}, fields={"temperature_F": 1})),
        (2, "", _doc(tags={"id": "4127"}, fields={"temperature_F": 1, "channel": "C"})),
        (3, "", _doc(tags={"noise": 1}, fields={"temperature_F": 1})),
    ])
    assert readings[1]["device_id"] == "4127" and readings[2]["device_id"] == "4127"
    assert readings[3]["device_id"] is None
    assert readings[1]["channel"] == "A" and readings[2]["channel"] == "C"


def test_rejects_reasons(spark):
    # Made-up broken documents.
    readings, rejects = _import(spark, [
        (1, "", '{"measurement": "x", "time": "2026-11-03 10:00:00"'),
        (2, "", "[1, 2]"),
        (3, "", json.dumps({"time": "2026-11-03 10:00:00", "tags": {}, "fields": {}})),
        (4, "", None),
        (5, "", _doc(measurement=None)),
    ])
    assert rejects == {1: "not_json", 2: "not_object", 3: "no_measurement", 4: "not_json"}
    assert 5 in readings and readings[5]["measurement"] is None


def test_tags_fields_are_normalised_json(spark):
    readings, _ = _import(spark, [(1, "", '{"fields": {"temperature_F": 70.50, "mic": "CRC"}, "tags": {"label": "l\\u00e4b\'s ", "id": 1}, "measurement": "m", "time": null}')])
    r = readings[1]
    assert json.loads(r["tags"]) == {"label": "läb's ", "id": 1}
    assert json.loads(r["fields"]) == {"temperature_F": 70.5, "mic": "CRC"}


def test_export_round_trip(spark):
    rows = [
        (1, "", _doc("2026-11-03T10:00:00.000001")),
        (2, "", _doc(None, tags={"label": "温室"})),
        (3, "", _doc("2026-11-03 10:00:00-05:00")),
    ]
    readings = documents.import_weather_docs(spark.createDataFrame(rows, SCHEMA))
    docs = {r["id"]: json.loads(r["doc"]) for r in documents.export_documents(readings).collect()}
    assert set(docs[1]) == {"measurement", "time", "tags", "fields"}
    assert docs[1]["time"] == "2026-11-03 10:00:00.000001"
    assert docs[2]["time"] is None and docs[2]["tags"] == {"label": "温室"}
    assert docs[3]["time"] == "2026-11-03 15:00:00"
