"""The station cycle: files load once, stopped loads are undone, and clean-ups touch only what changes."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from aerowx.operators import aircraft, maintenance, reports, sbs_ingest, sensor_ingest
from aerowx.plans import defaults as D
from aerowx.plans import station
from aerowx.sources import loads, partitions
from aerowx.sources.tables import read_table


@pytest.fixture
def database(spark):
    return f"station_test_{uuid.uuid4().hex[:8]}"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def feeds(spark, folder):
    return [read_table(spark, folder, name) for name in ("sensor_lines", "sbs_lines")]


def test_cycle_equals_one_pass_over_all_lines(spark, sf0001, database):
    lines, captures = feeds(spark, sf0001)
    readings = sensor_ingest.classify_sensor_lines(lines, D.MONTHLY_AS_OF).where("reason is null").checkpoint()
    different = readings.dropDuplicates(["measurement", "time", "tags", "fields"])
    messages = maintenance.apply_retention(sbs_ingest.ingest_sbs_lines(captures), D.MONTHLY_AS_OF)
    days = reports.daily_outdoor_stats(different, D.MONTHLY_AS_OF)
    want = days.join(aircraft.daily_message_counts(messages, D.MONTHLY_AS_OF), "day", "full").fillna(0, ["messages"])

    cycle = lambda name, pause: station.run_cycle(spark, name, lines, captures, pause, D.MONTHLY_AS_OF)
    found = rows_of(cycle(database, D.CLEAN_UP_AT))
    assert found == rows_of(want)
    stored = {name: spark.table(f"{database}.{name}").count() for name in ("readings", "messages", "loads", "loaded_files")}
    assert stored["readings"] == different.count() and stored["messages"] == messages.count()
    assert spark.table(f"{database}.readings").select("id").distinct().count() == stored["readings"]
    refused = spark.table(f"{database}.refused_readings").count() + spark.table(f"{database}.refused_messages").count()
    assert refused == lines.count() - readings.count() + captures.count() - sbs_ingest.ingest_sbs_lines(captures).count()

    assert rows_of(cycle(database, D.CLEAN_UP_AT)) == found
    assert stored == {name: spark.table(f"{database}.{name}").count() for name in stored}
    assert rows_of(cycle(f"{database}_early", dt.datetime(2026, 9, 20, tzinfo=dt.timezone.utc))) == found


def test_a_stopped_load_is_undone(spark, database):
    """The store step fails after it has written rows, as a lost cluster would leave them; lines are made up."""
    station.ensure_station(spark, database)
    line = '{"time": "2026-11-03 10:00:00", "model": "m", "rssi": %d}'
    landed = dt.datetime(2026, 11, 4)
    rows = [(f"f{i}", 1, landed, line % i) for i in range(3)] + [("f0", 2, landed, "not json")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp, line string")
    station.load_sensor_lines(lines.where("file_name = 'f0'"), database, D.INGEST_AS_OF)
    loads.note(spark, database, 2, station.SENSORS, loads.BEGUN)
    for name in ("readings", "refused_readings"):
        table = spark.table(f"{database}.{name}")
        station._append(table.withColumn("load", F.lit(2).cast("bigint")).checkpoint(), f"{database}.{name}")
    assert station.load_sensor_lines(lines, database, D.INGEST_AS_OF) == 3
    assert sorted(r[0] for r in spark.table(f"{database}.readings").select("file_name").collect()) == ["f0", "f1", "f2"]
    assert spark.table(f"{database}.refused_readings").count() == 1
    assert station.load_sensor_lines(lines, database, D.INGEST_AS_OF) == 0


def files_of(spark, table):
    found = spark.table(table).select("day", "_metadata.file_path").distinct().collect()
    return {day: {r[1] for r in found if r[0] == day} for day in {r[0] for r in found}}


def test_only_changed_partitions_are_rewritten(spark):
    table = f"parts_{uuid.uuid4().hex[:8]}"
    rows = [(i, day) for i in range(40) for day in ("2026-11-01", "2026-11-02", None)]
    days = spark.createDataFrame(rows, "n int, day string").withColumn("day", F.col("day").cast("date"))
    days.repartition(5).write.partitionBy("day").saveAsTable(table)
    before = files_of(spark, table)
    first, second = dt.date(2026, 11, 1), dt.date(2026, 11, 2)

    done = partitions.remove_rows(spark, table, (F.col("day") == "2026-11-01") & (F.col("n") < 30) | F.col("day").isNull())
    after = files_of(spark, table)
    assert (done["removed"], done["partitions"]) == (70, 2)
    assert spark.table(table).groupBy("day").count().collect() and set(after) == {first, second}
    assert after[second] == before[second] and not after[first] & before[first]
    assert len(done["replaced"]) == 2

    packed = partitions.compact_partitions(spark, table)
    assert packed["partitions"] == 1 and len(files_of(spark, table)[second]) < len(before[second])
    assert rows_of(spark.table(table).groupBy("day").count()) == [(first, 10), (second, 40)]
    days.limit(1).select("n", F.lit(first).alias("day")).write.insertInto(table)
    assert spark.table(table).where(F.col("day") == first).count() == 11

    wrong = spark.createDataFrame([(first, 3)], "day date, rows bigint")
    with pytest.raises(RuntimeError):
        partitions.rewrite_partitions(spark, table, lambda r: r, wrong)
    assert spark.table(table).count() == 51
