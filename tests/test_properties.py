"""Properties over generated input: every line has one outcome, maps stay disjoint, jobs are idempotent."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerowx.operators import maintenance, sensor_ingest, tracks
from aerowx.schemas import FIELD_KEYS
from tests.test_aircraft import _messages, position

AS_OF = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["model", "time", "id", "flags", "event", "tristate", "temperature_F", "channel", "label", "rssi"])
values = st.one_of(
    st.none(), st.booleans(), st.integers(-300, 300), st.floats(-100, 100, allow_nan=False),
    st.sampled_from(["1f", "0x1F", "-a", "zz", "2026-11-03 10:00:00", "soon", "warm", "71.5", ""]),
)
records = st.dictionaries(keys, values, max_size=6).map(json.dumps)
junk = st.sampled_from(["", "5", "[1]", "null", '{"model": "a"', "{} x", '{"model": "a", "rssi": NaN}'])
lines = st.lists(st.one_of(records, junk), min_size=1, max_size=25)


@SETTINGS
@given(lines)
def test_every_line_stored_or_rejected_once(spark, batch):
    # Made-up decoder lines.
    df = spark.createDataFrame([("f", i + 1, None, line) for i, line in enumerate(batch)], "file_name string, line_no bigint, landed_at timestamp, line string")
    rows = sensor_ingest.classify_sensor_lines(df, AS_OF).collect()
    assert len(rows) == len(batch)
    for r in rows:
        if r["reason"] is None:
            tags, fields = json.loads(r["tags"]), json.loads(r["fields"])
            assert not set(tags) & set(fields)
            assert set(fields) <= set(FIELD_KEYS) and fields
            assert "model" not in tags and "time" not in tags


docs = st.lists(
    st.tuples(st.integers(0, 10_000), st.one_of(st.none(), records, st.sampled_from(["x", "{}", '{"a": 1.0}', '{"a": 1}']))),
    min_size=1, max_size=20, unique_by=lambda t: t[0],
)


@SETTINGS
@given(docs)
def test_dedup_is_idempotent_and_keeps_input_ids(spark, rows):
    df = spark.createDataFrame([(i, "", d) for i, d in rows], "id bigint, info string, data string")
    once = maintenance.dedup_documents(df)
    twice = maintenance.dedup_documents(once)
    assert sorted(r["id"] for r in once.collect()) == sorted(r["id"] for r in twice.collect())
    assert {r["id"] for r in once.collect()} <= {i for i, _ in rows}


times = st.lists(st.integers(0, 3 * 24 * 60), min_size=1, max_size=30, unique=True)


@SETTINGS
@given(times)
def test_n_positions_give_n_minus_one_segments(spark, minutes):
    base = dt.datetime(2026, 11, 1)
    m = _messages(spark, [dict(position("A", base + dt.timedelta(minutes=x)), transmission_type=t) for x, t in zip(minutes, [3, 7, 8] * 20)])
    assert tracks.track_segments(m).count() == len(minutes) - 1
    kept = maintenance.apply_retention(m, AS_OF)
    assert maintenance.apply_retention(kept, AS_OF).count() == kept.count()


sbs_values = st.one_of(
    st.just(""), st.sampled_from(["MSG", "STA", "3", "+7", "-1", "288.6", "44.5", "2026/11/03", "2026/13/45", "99999999999", "QXA1    ", "\r"]),
    st.text(alphabet="0123456789abcdef.,-", max_size=6),
)
sbs_lines = st.lists(st.lists(sbs_values, min_size=18, max_size=25).map(",".join), min_size=1, max_size=25)


@SETTINGS
@given(sbs_lines)
def test_every_sbs_line_has_one_outcome(spark, batch):
    from aerowx.operators import sbs_ingest

    # Made-up capture lines.
    df = spark.createDataFrame([("c", i + 1, dt.datetime(2026, 11, 3), line) for i, line in enumerate(batch)],
                               "capture_file string, line_no bigint, received_at timestamp, line string")
    rows = sbs_ingest.classify_sbs_lines(df).collect()
    assert len(rows) == len(batch)
    for r in rows:
        values = r["line"].strip("\r").split(",")
        if r["reason"] is None:
            assert len(values) == 22
        else:
            assert r["reason"] == ("wrong_count" if len(values) != 22 else "bad_value")
