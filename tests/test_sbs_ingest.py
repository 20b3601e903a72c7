"""Captured SBS-1 lines: value counts, carriage returns, types and untouched text."""

import datetime as dt

from pyspark.sql import functions as F

from aerowx.operators import sbs_ingest

SCHEMA = "capture_file string, line_no bigint, received_at timestamp, line string"
AT = dt.datetime(2026, 11, 3, 12, 0, 0, 500000)

# Made-up SBS-1 lines for the tests (invented aircraft and times).
GOOD = "MSG,1,1,1,A00001,1,2026/11/03,12:00:00.000,2026/11/03,12:00:00.000,QXA102  ,,,,,,,0042,,,,0"
POSITION = "MSG,3,1,1,a00001,1,2026/11/03,12:01:00.000,2026/11/03,12:01:00.000,,12000,,,40.25,-76.5,,,0,0,0,-1"


def _run(spark, lines):
    df = spark.createDataFrame([("c", i + 1, AT, line) for i, line in enumerate(lines)], SCHEMA)
    stored = {r["line_no"]: r for r in sbs_ingest.ingest_sbs_lines(df).collect()}
    rejected = {r["line_no"]: (r["reason"], r["line"]) for r in sbs_ingest.sbs_line_rejects(df).collect()}
    return stored, rejected


def test_counts_and_carriage_returns(spark):
    stored, rejected = _run(spark, [
        GOOD,
        GOOD + "\r",
        "\r" + POSITION,
        GOOD.rsplit(",", 1)[0],
        GOOD + ",0",
        "STA,,1,153,40000F,153,2026/11/20,07:32:10.153,2026/11/20,07:32:10.153,RM",
        "",
        GOOD + "\r\n",
    ])
    assert set(stored) == {1, 2, 3}
    assert {n: r for n, (r, _) in rejected.items()} == {4: "wrong_count", 5: "wrong_count", 6: "wrong_count", 7: "wrong_count", 8: "bad_value"}
    assert rejected[8][1] == GOOD + "\r\n"
    assert stored[2]["is_on_ground"] == 0


def test_types_reject_bad_values(spark):
    # Deliberately corrupted values, made up for the test.
    parts = GOOD.split(",")

    def with_value(i, v):
        p = list(parts)
        p[i] = v
        return ",".join(p)

    stored, rejected = _run(spark, [
        with_value(12, "250.5"),
        with_value(11, "99999999999"),
        with_value(6, "2026/13/45"),
        with_value(6, "2026/02/30"),
        with_value(11, "+350"),
        with_value(14, "-.5"),
    ])
    assert {n: r for n, (r, _) in rejected.items()} == {1: "bad_value", 2: "bad_value", 3: "bad_value", 4: "bad_value"}
    assert stored[5]["altitude"] == 350
    assert stored[6]["lat"] == -0.5


def test_text_is_kept_as_is(spark):
    stored, _ = _run(spark, [GOOD, POSITION])
    assert stored[1]["callsign"] == "QXA102  "
    assert stored[1]["squawk"] == "0042"
    assert stored[1]["altitude"] is None and stored[1]["lat"] is None
    assert stored[2]["hex_ident"] == "a00001"
    assert stored[2]["generated_date"] == dt.date(2026, 11, 3)
    assert stored[2]["parsed_time"] == AT


def test_capture_files_read_in_batch(spark):
    import os
    import tempfile

    from aerowx.streaming.sources import read_spool_text

    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "2026110312.sbs"), "w", newline="") as f:
        f.write(GOOD + "\r\n" + POSITION + "\r\n" + "CLK,,496,-1,,-1,2026/11/03,12:00:01.000,2026/11/03,12:00:01.000\r\n")
    lines = read_spool_text(spark, folder, "capture_file", "received_at")
    assert sorted(r["line_no"] for r in lines.collect()) == [1, 2, 3]
    stored = sbs_ingest.ingest_sbs_lines(lines).collect()
    assert len(stored) == 2 and all(r["parsed_time"] is not None for r in stored)
    live = sbs_ingest.classify_sbs_lines(lines, received_at=F.current_timestamp())
    assert live.where("reason IS NULL").count() == 2
