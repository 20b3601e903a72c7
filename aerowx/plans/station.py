"""The station's lasting tables: load both feeds, clean them up, report from them.

A station is a catalog database:

``readings``          stored sensor readings, by ``event_date``
``messages``          stored aircraft messages, by ``parsed_date``
``refused_readings``  raw sensor lines that were refused, with the reason, by load
``refused_messages``  raw aircraft lines that were refused, with the reason, by load
``loads``, ``loaded_files``  the ledger of what was loaded (``aerowx.sources.loads``)

Loads append, and clean-ups rewrite only the dates that change.  Neither may run
while the other does.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions.json_values import canonical_json
from aerowx.operators import aircraft, maintenance, reports
from aerowx.plans import defaults as D
from aerowx.plans.ingest import run_ingest_sbs_lines, run_ingest_sensor_lines
from aerowx.schemas import MESSAGE_COLUMNS
from aerowx.session import ensure_checkpoint_dir, work_dir
from aerowx.sources import loads
from aerowx.sources.outcomes import REJECTED, STORED, read_outcome
from aerowx.sources.partitions import among, remove_rows, rewrite_partitions
from aerowx.sources.tables import read_table, spread

SENSORS, AIRCRAFT = "sensors", "aircraft"
_READING_COLUMNS = """id bigint, file_name string, line_no bigint, measurement string, time timestamp, device_id string,
    channel string, temperature_F decimal(18,6), humidity decimal(18,6), wind_speed_mph decimal(18,6), rssi float,
    tags string, fields string, load bigint, event_date date"""
_MESSAGE_COLUMNS = ", ".join(
    ["capture_file string", "line_no bigint", *(f"{name} {kind}" for name, kind in MESSAGE_COLUMNS), "load bigint", "parsed_date date"]
)


def ensure_station(spark: SparkSession, database: str) -> None:
    """Create the station's tables where they are missing."""
    ensure_checkpoint_dir(spark)
    loads.ensure_ledger(spark, database)
    for table, columns, parted_by in (
        ("readings", _READING_COLUMNS, "event_date"),
        ("messages", _MESSAGE_COLUMNS, "parsed_date"),
        ("refused_readings", "file_name string, line_no bigint, line string, reason string, load bigint", "load"),
        ("refused_messages", "capture_file string, line_no bigint, line string, reason string, load bigint", "load"),
    ):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}) USING parquet PARTITIONED BY ({parted_by})")


def _append(rows: DataFrame, table: str) -> None:
    """Append by column name; the rows of a partition go to few files."""
    columns = rows.sparkSession.table(table).columns
    rows.select(*columns).hint("rebalance", columns[-1]).write.insertInto(table)


def load_sensor_lines(lines: DataFrame, database: str, as_of) -> int:
    """Load the sensor files that are new to the station; returns the load's number (0: none is new)."""
    spark = lines.sparkSession
    tables = [f"{database}.readings", f"{database}.refused_readings"]

    def store(new: DataFrame, load: int, first_id: int) -> int:
        path = work_dir(spark, "sensor_load")
        run_ingest_sensor_lines(spark, spread(new), path, as_of)
        for table, outcome in zip(tables, (STORED, REJECTED)):
            rows = read_outcome(spark, path, outcome).withColumns({"load": F.lit(load).cast("bigint"), "id": F.col("id") + first_id})
            _append(rows, table)
        return first_id + read_outcome(spark, path, STORED).agg(F.coalesce(F.max("id") + 1, F.lit(0))).first()[0]

    return loads.load_new_files(lines, database, SENSORS, "file_name", tables, store)


def load_sbs_lines(lines: DataFrame, database: str) -> int:
    """Load the capture files that are new to the station; returns the load's number (0: none is new)."""
    spark = lines.sparkSession
    tables = [f"{database}.messages", f"{database}.refused_messages"]

    def store(new: DataFrame, load: int, first_id: int) -> int:
        path = work_dir(spark, "sbs_load")
        run_ingest_sbs_lines(spark, spread(new), path)
        for table, outcome in zip(tables, (STORED, REJECTED)):
            _append(read_outcome(spark, path, outcome).withColumn("load", F.lit(load).cast("bigint")), table)
        return first_id

    return loads.load_new_files(lines, database, AIRCRAFT, "capture_file", tables, store)


def _reading_key() -> Column:
    """Digest that readings share if they are equal in measurement, time, tags and fields."""
    by_value = lambda c: F.coalesce(canonical_json(F.col(c)), F.col(c))
    return F.sha2(F.to_json(F.struct("measurement", "time", by_value("tags").alias("tags"), by_value("fields").alias("fields"))), 256)


def remove_repeated_readings(spark: SparkSession, database: str) -> dict:
    """Keep one of all readings that are equal in measurement, time, tags and fields.

    Equal readings have one date, so only the dates that received readings since
    the last clean-up are searched, and only those with repeats are rewritten.
    Of equal readings the one loaded first stays.
    """
    table = f"{database}.readings"
    newest = loads.last_load(spark, database, SENSORS)
    cleaned = loads.last_load(spark, database, SENSORS, loads.CLEANED)
    dates = [row[0] for row in spark.table(table).where(F.col("load") > cleaned).select("event_date").distinct().collect()]
    counts = (
        spark.table(table).where(among("event_date", dates))
        .groupBy("event_date", _reading_key().alias("key")).count()
        .groupBy("event_date").agg(F.count(F.lit(1)).alias("different"), F.sum("count").alias("rows"))
        .where("different < rows")
    ).checkpoint()

    def first_of_each(rows: DataFrame) -> DataFrame:
        order = ["load", "file_name", "line_no"]
        row = F.struct(*order, *(c for c in rows.columns if c not in order))
        return rows.groupBy(_reading_key().alias("key")).agg(F.min(row).alias("row")).select("row.*").select(*rows.columns)

    removed = counts.agg(F.coalesce(F.sum(F.col("rows") - F.col("different")), F.lit(0))).first()[0]
    done = rewrite_partitions(spark, table, first_of_each, counts.select("event_date", "different"))
    if newest > cleaned:
        loads.note(spark, database, newest, SENSORS, loads.CLEANED)
    return {"removed": removed} | done


def clean_up(spark: SparkSession, database: str, as_of) -> dict[str, dict]:
    """Remove repeated readings and expired messages; returns what each step removed and rewrote."""
    return {
        "readings": remove_repeated_readings(spark, database),
        "messages": remove_rows(spark, f"{database}.messages", maintenance.expired(as_of)),
    }


def daily_report(spark: SparkSession, database: str, as_of) -> DataFrame:
    """Outdoor weather and aircraft messages of each day of the previous month, from the station's tables."""
    weather = reports.outdoor_days(spark.table(f"{database}.readings"), as_of)
    messages = aircraft.daily_message_counts(spark.table(f"{database}.messages"), as_of)
    return weather.join(messages, "day", "full").withColumn("messages", F.coalesce("messages", F.lit(0)))


def run_cycle(spark: SparkSession, database: str, sensor_lines: DataFrame, sbs_lines: DataFrame, pause, as_of) -> DataFrame:
    """Load what was complete before ``pause``, clean up, load what was spooled meanwhile, clean up, report.

    A sensor file is complete when it landed, a capture file when its last line
    was received.  Running the cycle again on the same files changes nothing.
    """
    ensure_station(spark, database)
    received = sbs_lines.groupBy("capture_file").agg(F.max("received_at").alias("complete_at"))
    early = received.where(F.col("complete_at") < F.lit(pause)).select("capture_file")
    load_sensor_lines(sensor_lines.where(F.col("landed_at") < F.lit(pause)), database, as_of)
    load_sbs_lines(sbs_lines.join(early, "capture_file", "left_semi"), database)
    clean_up(spark, database, as_of)
    load_sensor_lines(sensor_lines, database, as_of)
    load_sbs_lines(sbs_lines, database)
    clean_up(spark, database, as_of)
    return daily_report(spark, database, as_of)


def ingest_maintain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole station cycle over a folder's feeds, in a database of that folder's own."""
    database = f"station_{md5(tables_dir.encode()).hexdigest()[:12]}"
    sensor_lines, sbs_lines = (read_table(spark, tables_dir, name) for name in ("sensor_lines", "sbs_lines"))
    return run_cycle(spark, database, sensor_lines, sbs_lines, D.CLEAN_UP_AT, D.MONTHLY_AS_OF)
