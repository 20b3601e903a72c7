"""Raw sensor lines: reasons in order, field conversions, and a check against Python's JSON parser."""

import datetime as dt
import json
import os

import pytest

from aerowx.operators import sensor_ingest
from aerowx.schemas import FIELD_KEYS

AS_OF = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)
SCHEMA = "file_name string, line_no bigint, landed_at timestamp, line string"


def _lines(spark, lines):
    return spark.createDataFrame([("f", i + 1, None, line) for i, line in enumerate(lines)], SCHEMA)


def _run(spark, lines):
    df = _lines(spark, lines)
    stored = {r["line_no"]: r for r in sensor_ingest.ingest_sensor_lines(df, AS_OF).collect()}
    rejected = {r["line_no"]: r["reason"] for r in sensor_ingest.sensor_line_rejects(df, AS_OF).collect()}
    return stored, rejected


def test_reasons_in_order(spark):
    # Made-up decoder lines, including broken ones.
    stored, rejected = _run(spark, [
        "",
        '{"model": "a", "temperature_F": 1',
        "5",
        "[1]",
        "null",
        '{"model": "a", "temperature_F": NaN}',
        '{"model": "a", "temperature_F": 1} trailing',
        '{"id": 1, "temperature_F": 1}',
        '{"model": "a", "id": 7}',
        '{"model": "a", "time": "soon", "temperature_F": 1}',
        '{"model": "a", "time": "soon"}',
        '{"model": null, "temperature_F": 1}',
    ])
    assert rejected == {
        1: "not_json", 2: "not_json", 3: "not_object", 4: "not_object", 5: "not_object",
        6: "not_json", 7: "not_json", 8: "no_model", 9: "no_fields", 10: "bad_time", 11: "bad_time",
    }
    assert set(stored) == {12} and stored[12]["measurement"] is None


def test_time_defaults(spark):
    stored, _ = _run(spark, [
        '{"model": "a", "temperature_F": 1}',
        '{"model": "a", "time": null, "temperature_F": 1}',
        '{"model": "a", "time": "2026-10-01 08:00:00", "temperature_F": 1}',
    ])
    assert stored[1]["time"] == dt.datetime(2026, 12, 15)
    assert stored[2]["time"] is None
    assert stored[3]["time"] == dt.datetime(2026, 10, 1, 8)


def test_hex_and_text_conversions(spark):
    # Made-up flag values, including unreadable hex.
    values = ['10', '"1f"', '"0x1F"', '"-a"', '"zz"', '"1G"', '10.0', 'null']
    stored, rejected = _run(spark, [f'{{"model": "a", "flags": {v}}}' for v in values] + ['{"model": "a", "event": "ff", "tristate": 12, "rssi": 1}'])
    flags = {n: json.loads(r["fields"]).get("flags") for n, r in stored.items()}
    assert flags == {1: 16, 2: 31, 3: 31, 4: -10, 9: None}
    assert rejected == {5: "no_fields", 6: "no_fields", 7: "no_fields", 8: "no_fields"}
    assert json.loads(stored[9]["fields"]) == {"event": 255, "tristate": "12", "rssi": 1}


def test_tags_fields_split_and_repeats(spark):
    line = '{"time": "2026-10-01 08:00:00", "model": "It\'s a sensor", "id": 3, "id": "9", "channel": "C", "battery_low": 1, "temperature_F": 41.5, "label": "x"}'
    stored, _ = _run(spark, [line, line])
    assert set(stored) == {1, 2}
    r = stored[1]
    assert r["measurement"] == "It's a sensor"
    assert r["device_id"] == "9"
    assert json.loads(r["tags"]) == {"id": "9", "battery_low": 1, "label": "x"}
    assert json.loads(r["fields"]) == {"channel": "C", "temperature_F": 41.5}


def _python_reading(line):
    """Brute-force reading of one line with Python's json module (NaN refused)."""
    def refuse(_):
        raise ValueError
    try:
        doc = json.loads(line, parse_constant=refuse)
    except ValueError:
        return None
    if not isinstance(doc, dict) or "model" not in doc:
        return None
    fields, tags = {}, {}
    for k, v in doc.items():
        if k in ("model", "time"):
            continue
        if k in FIELD_KEYS:
            if k in ("flags", "event"):
                try:
                    v = int(str(v), 16) if not isinstance(v, (bool, float)) and v is not None else None
                except ValueError:
                    v = None
                if v is None:
                    continue
            elif k == "tristate" and isinstance(v, (int, str)):
                v = str(v)
            fields[k] = v
        else:
            tags[k] = v
    if not fields:
        return None
    ident = tags.get("id")
    return doc["model"], None if ident is None else str(ident), tags, fields


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_python_parser_on_table(spark, request, folder):
    lines = spark.read.parquet(os.path.join(request.getfixturevalue(folder), "sensor_lines.parquet"))
    stored = {(r["file_name"], r["line_no"]): r for r in sensor_ingest.ingest_sensor_lines(lines, AS_OF).collect()}
    rejected = {(r["file_name"], r["line_no"]) for r in sensor_ingest.sensor_line_rejects(lines, AS_OF).collect()}
    total = lines.count()
    assert len(stored) + len(rejected) == total and not (set(stored) & rejected)
    for row in lines.collect():
        key = (row["file_name"], row["line_no"])
        want = _python_reading(row["line"])
        if want is None:
            assert key in rejected, row["line"]
            continue
        if key in rejected:
            assert '"time"' in row["line"], row["line"]
            continue
        got = stored[key]
        assert (got["measurement"], got["device_id"]) == want[:2], row["line"]
        assert json.loads(got["tags"]) == want[2], row["line"]
        assert json.loads(got["fields"]) == want[3], row["line"]
