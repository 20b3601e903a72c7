"""Streaming ingest and live aggregates equal the batch jobs, across restarts and replays."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from aerowx.operators import sbs_ingest, sensor_ingest
from aerowx.schemas import SBS_LINES_SCHEMA, SENSOR_LINES_SCHEMA
from aerowx.sources.outcomes import REJECTED, STORED, read_outcome
from aerowx.streaming import ingest, state
from aerowx.streaming.sources import capture_text_stream, joined_capture_stream, landing_stream, read_spool_text, spool_text_stream, with_line_numbers

AS_OF = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)


def _land(df, landing, file_col, files):
    """Write the lines of the given files into the landing folder as new files."""
    df.where(F.col(file_col).isin(*files)).repartition(1).write.mode("append").parquet(landing)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sensor_stream_equals_batch_across_restart_and_replay(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "sensor_lines.parquet"))
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    base = tempfile.mkdtemp(prefix="run-")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    half = len(files) // 2
    _land(lines, landing, "file_name", files[:half])
    ingest.start_sensor_ingest(landing_stream(spark, landing, SENSOR_LINES_SCHEMA, 1), out, ckpt, AS_OF, "availableNow").awaitTermination()
    _land(lines, landing, "file_name", files[half:])
    ingest.start_sensor_ingest(landing_stream(spark, landing, SENSOR_LINES_SCHEMA, 1), out, ckpt, AS_OF, "availableNow").awaitTermination()
    # Replay the last micro-batch, as after a failure between writing and committing it.
    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    ingest.start_sensor_ingest(landing_stream(spark, landing, SENSOR_LINES_SCHEMA, 1), out, ckpt, AS_OF, "availableNow").awaitTermination()

    stored = read_outcome(spark, out, STORED).select(*sensor_ingest.STORED_COLUMNS)
    rejected = read_outcome(spark, out, REJECTED).select(*sensor_ingest.REJECT_COLUMNS)
    assert _same(stored, sensor_ingest.ingest_sensor_lines(lines, AS_OF))
    assert _same(rejected, sensor_ingest.sensor_line_rejects(lines, AS_OF))
    ids = read_outcome(spark, out, STORED).select("id")
    assert ids.distinct().count() == ids.count()


def test_sbs_stream_state_equals_batch(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "sbs_lines.parquet"))
    files = sorted(r[0] for r in lines.select("capture_file").distinct().collect())
    base = tempfile.mkdtemp(prefix="run-")
    landing = f"{base}/landing"
    counts_out, counts_ckpt = f"{base}/counts", f"{base}/counts_ckpt"
    calls_out, calls_ckpt = f"{base}/calls", f"{base}/calls_ckpt"

    def run():
        stream = landing_stream(spark, landing, SBS_LINES_SCHEMA, 1)
        messages = state.classified_messages(stream)
        state.start_state(state.daily_message_counts(messages), counts_out, counts_ckpt, "availableNow").awaitTermination()
        stream = landing_stream(spark, landing, SBS_LINES_SCHEMA, 1)
        state.start_state(state.callsign_sightings(state.classified_messages(stream)), calls_out, calls_ckpt, "availableNow").awaitTermination()

    third = len(files) // 3
    for chunk in (files[:third], files[third:2 * third], files[2 * third:]):
        _land(lines, landing, "capture_file", chunk)
        run()
    batch = sbs_ingest.ingest_sbs_lines(lines)
    want_counts = (
        batch.where(F.col("parsed_time").isNotNull())
        .groupBy(F.to_date("parsed_time").alias("day")).agg(F.count("transmission_type").alias("messages"))
    )
    got_counts = state.current_state(spark, counts_out, ["day"], ["messages"])
    assert _same(got_counts, want_counts)
    want_calls = (
        batch.where(F.col("callsign") != "")
        .groupBy("callsign", "hex_ident", F.to_date("parsed_time").alias("date_seen"))
        .agg(F.min("parsed_time").alias("first_seen"), F.max("parsed_time").alias("last_seen"))
    )
    got_calls = state.current_state(spark, calls_out, ["callsign", "hex_ident", "date_seen"], ["first_seen", "last_seen"])
    assert _same(got_calls, want_calls)


def test_spool_text_files_number_their_lines(spark):
    base = tempfile.mkdtemp(prefix="run-")
    landing = f"{base}/spool"
    os.makedirs(landing)
    # Made-up decoder output, including a blank line and a CRLF ending.
    with open(f"{landing}/2026-11-03.jsonl", "w", newline="") as f:
        f.write('{"model": "a", "rssi": 1}\n\n{"model": "b", "rssi": 2}\r\n')
    with open(f"{landing}/2026-11-04.jsonl", "w") as f:
        f.write('{"model": "c", "rssi": 3}')
    out = []
    q = (
        spool_text_stream(spark, landing)
        .writeStream.foreachBatch(lambda df, _: out.extend(with_line_numbers(df, "file_name").collect()))
        .trigger(availableNow=True)
        .option("checkpointLocation", f"{base}/ckpt")
        .start()
    )
    q.awaitTermination()
    got = sorted((os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in out)
    assert got == [
        ("2026-11-03.jsonl", 1, '{"model": "a", "rssi": 1}'),
        ("2026-11-03.jsonl", 2, ""),
        ("2026-11-03.jsonl", 3, '{"model": "b", "rssi": 2}\r'),
        ("2026-11-04.jsonl", 1, '{"model": "c", "rssi": 3}'),
    ]
    assert all(r["landed_at"] is not None for r in out)


def test_sensor_state_equals_batch(spark, sf001):
    from aerowx.functions import json_values as J

    lines = spark.read.parquet(os.path.join(sf001, "sensor_lines.parquet"))
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    base = tempfile.mkdtemp(prefix="run-")
    landing = f"{base}/landing"
    outs = {name: (f"{base}/{name}", f"{base}/{name}_ckpt") for name in ("count", "latest", "low")}
    builds = {"count": state.reading_count, "latest": state.latest_temperatures, "low": state.low_battery_devices}
    half = len(files) // 2
    for chunk in (files[:half], files[half:]):
        _land(lines, landing, "file_name", chunk)
        for name, build in builds.items():
            stream = state.classified_readings(landing_stream(spark, landing, SENSOR_LINES_SCHEMA, 1), AS_OF)
            state.start_state(build(stream), *outs[name], "availableNow").awaitTermination()
    stored = sensor_ingest.classify_sensor_lines(lines, AS_OF).where("reason IS NULL")
    assert state.current_state(spark, outs["count"][0], [], ["readings"]).first()["readings"] == stored.count()
    want_latest = (
        stored.where("time IS NOT NULL AND temperature_F IS NOT NULL")
        .groupBy("measurement", "device_id")
        .agg(F.max(F.struct("time", F.col("temperature_F").alias("value"))).alias("l"))
        .select("measurement", "device_id", "l.time", "l.value")
    )
    assert _same(state.current_state(spark, outs["latest"][0], ["measurement", "device_id"], ["time", "value"]), want_latest)
    low = J.is_true_flag(J.member(J.parse_json(F.col("tags")), "battery_low"))
    want_low = stored.where(low).groupBy("device_id", "measurement").agg(F.min("time").alias("first_low_time"))
    assert _same(state.current_state(spark, outs["low"][0], ["device_id", "measurement"], ["first_low_time"]), want_low)


def test_two_checkpoints_share_one_output(spark, tmp_path):
    """A stream begun anew adds its rows to those stored, with ids of their own, and times of only nulls keep their type."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Made-up decoder lines.
    rows = [(f"f{i % 3}", i, AS_OF, '{"model": "m", "time": null, "rssi": %d}' % i) for i in range(30)]
    for name in ("f0", "f1", "f2"):
        _land(spark.createDataFrame(rows, SENSOR_LINES_SCHEMA), landing, "file_name", [name])
    for checkpoint in ("one", "two", "two"):
        stream = landing_stream(spark, landing, SENSOR_LINES_SCHEMA, 1)
        ingest.start_sensor_ingest(stream, out, str(tmp_path / checkpoint), AS_OF, "availableNow").awaitTermination()
    stored = read_outcome(spark, out, STORED)
    assert stored.count() == 60 and dict(stored.dtypes)["event_date"] == "date"
    assert sorted(r["id"] for r in stored.select("id").collect()) == list(range(60))


def test_a_large_text_file_is_split_and_numbered(spark, tmp_path):
    """Made-up lines of different lengths, some blank, read in blocks of a few kilobytes."""
    lines = ["x" * (i * 37 % 300) for i in range(5000)]
    (tmp_path / "spool").mkdir()
    for name, ending in (("a.jsonl", "\n"), ("b.jsonl", "")):
        (tmp_path / "spool" / name).write_text("\n".join(lines) + ending)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = read_spool_text(spark, str(tmp_path / "spool"))
        assert read.select(F.spark_partition_id()).distinct().count() > 1
        found = sorted((os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert found == [(name, i, line) for name in ("a.jsonl", "b.jsonl") for i, line in enumerate(lines, 1)]


def test_aircraft_pictures_whatever_the_order_of_files(spark, tmp_path):
    """Made-up captures: partial messages, ties in time, a refused line, and a file that arrives late."""
    message = lambda kind, hex_ident, **values: ",".join(
        ["MSG", str(kind), "1", "1", hex_ident, "1", "2026/11/03", "10:00:00.000", "2026/11/03", "10:00:00.000"]
        + [str(values.get(c, "")) for c in ("callsign", "alt", "speed", "track", "lat", "lon", "climb", "squawk", "a", "e", "s", "ground")]
    )
    at = lambda second, line: f"2026-11-03 10:00:{second:02}.500000\t{line}"
    captures = {
        "b": [at(5, message(1, "AA", callsign="LATE")), at(5, message(1, "AA", callsign="LAST")), at(9, "noise")],
        "a": [at(5, message(1, "AA", callsign="EARLY")), at(7, message(3, "AA", lat=1.5, alt=100)), at(8, message(6, "BB", squawk="0001"))],
        "c": [at(1, message(3, "AA", lat=2.5, lon=3.5, alt=50)), at(2, message(8, ""))],
    }
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "out", "ckpt"))
    for name, lines in captures.items():
        folder = tmp_path / "landing" / f"capture_file={name}"
        folder.mkdir(parents=True)
        (folder / "lines.sbs").write_text("\n".join(lines) + "\n")
        pictures = state.aircraft_pictures(state.classified_messages(capture_text_stream(spark, landing)))
        state.start_state(pictures, out, ckpt, "availableNow").awaitTermination()
    values = ["messages", "callsign", "squawk", "altitude", "lat", "lon"]
    found = {r["hex_ident"]: tuple(r[v] for v in values) for r in state.current_state(spark, out, ["hex_ident"], values).collect()}
    assert found == {"AA": (5, "LAST", None, 100, 2.5, 3.5), "BB": (1, None, "0001", None, None, None)}


def test_raw_captures_are_ingested_with_their_line_numbers(spark, tmp_path):
    folder = tmp_path / "landing" / "capture_file=capture%2Fx"
    folder.mkdir(parents=True)
    (folder / "lines.sbs").write_text("2026-11-03 10:00:00\tnoise\n2026-11-03 10:00:01\t\n")  # made up
    stream = capture_text_stream(spark, str(tmp_path / "landing"))
    ingest.start_sbs_ingest(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), "availableNow").awaitTermination()
    refused = read_outcome(spark, str(tmp_path / "out"), REJECTED).select("capture_file", "line_no", "line").collect()
    assert sorted(map(tuple, refused)) == [("capture/x", 1, "noise"), ("capture/x", 2, "")]


def test_joined_captures_keep_their_names_and_line_numbers(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    # Made up: two captures in one file, one with a tab and a space in its name.
    lines = ["a%09+b\t2026-11-03 10:00:00\tnoise", "a%09+b\t2026-11-03 10:00:01\tx\ty", "c\t2026-11-03 10:00:02\t"]
    (tmp_path / "landing" / "lines.sbs").write_text("\n".join(lines) + "\n")
    stream = joined_capture_stream(spark, str(tmp_path / "landing"))
    ingest.start_sbs_ingest(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), "availableNow").awaitTermination()
    refused = read_outcome(spark, str(tmp_path / "out"), REJECTED).select("capture_file", "line_no", "line").collect()
    assert sorted(map(tuple, refused)) == [("a\t b", 1, "noise"), ("a\t b", 2, "x\ty"), ("c", 1, "")]
