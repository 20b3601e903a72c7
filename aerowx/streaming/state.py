"""Live aggregates over the feeds, kept in the stream's state store.

Each aggregate runs in update mode: a micro-batch emits only the keys it
changed, and they are written under that batch's id.  The current result is
the newest row of every key, so the result table grows with the number of
changed keys, not with the full result per batch, and a replayed batch
rewrites its own partition only.

The stored-or-rejected decision of a line is folded into the aggregate
functions rather than applied as a filter: a filter would be pushed below
the parsing projections and repeat the parse inside it.  Every aggregate
therefore also counts its stored rows (``_stored``), and the reader keeps
only keys that at least one stored row reached.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerowx.functions import json_values as J
from aerowx.operators import sbs_ingest, sensor_ingest
from aerowx.session import prepare_session
from aerowx.streaming.ingest import apply_trigger



#: Values of an aircraft that are each kept as last sent.
PICTURE_VALUES = ("callsign", "squawk", "altitude", "ground_speed", "track", "vertical_rate", "is_on_ground")


def _is_stored() -> Column:
    return F.col("reason").isNull()


def classified_readings(lines: DataFrame, as_of) -> DataFrame:
    """Sensor lines with the reading columns and their reject reason (NULL when stored)."""
    return sensor_ingest.classify_sensor_lines(lines, as_of)


def classified_messages(lines: DataFrame) -> DataFrame:
    """SBS-1 lines with the message columns and their reject reason (NULL when stored)."""
    return sbs_ingest.classify_sbs_lines(lines)


def _stored_count(cond: Column | None = None) -> Column:
    stored = _is_stored() if cond is None else _is_stored() & cond
    return F.count_if(stored).alias("_stored")


def reading_count(readings: DataFrame) -> DataFrame:
    """One row: the number of stored readings."""
    return readings.groupBy().agg(F.count_if(_is_stored()).alias("readings"), _stored_count())


def latest_temperatures(readings: DataFrame) -> DataFrame:
    """Newest (time, temperature) per (measurement, device_id); larger value wins a tie."""
    usable = _is_stored() & F.col("time").isNotNull() & F.col("temperature_F").isNotNull()
    return (
        readings.groupBy("measurement", "device_id")
        .agg(F.max(F.when(usable, F.struct("time", F.col("temperature_F").alias("value")))).alias("_l"), _stored_count(usable))
        .select("measurement", "device_id", "_l.time", "_l.value", "_stored")
    )


def low_battery_devices(readings: DataFrame) -> DataFrame:
    """Devices that ever flagged a low battery, with the earliest such reading's time."""
    low = _is_stored() & J.is_true_flag(J.member(J.parse_json(F.col("tags")), "battery_low"))
    return (
        readings.groupBy("device_id", "measurement")
        .agg(F.min(F.when(low, F.col("time"))).alias("first_low_time"), _stored_count(low))
    )


def daily_message_counts(messages: DataFrame) -> DataFrame:
    """Stored messages per UTC arrival day, counting those with a transmission type."""
    return (
        messages.where(F.col("parsed_time").isNotNull())
        .groupBy(F.to_date("parsed_time").alias("day"))
        .agg(F.count(F.when(_is_stored(), F.col("transmission_type"))).alias("messages"), _stored_count())
    )


def callsign_sightings(messages: DataFrame) -> DataFrame:
    """First and last arrival per (callsign, aircraft, UTC day) of stored messages."""
    heard = _is_stored() & (F.col("callsign") != "")
    return (
        messages.groupBy("callsign", "hex_ident", F.to_date("parsed_time").alias("date_seen"))
        .agg(
            F.min(F.when(heard, F.col("parsed_time"))).alias("first_seen"),
            F.max(F.when(heard, F.col("parsed_time"))).alias("last_seen"),
            _stored_count(heard),
        )
    )


def aircraft_pictures(messages: DataFrame) -> DataFrame:
    """What is known of each aircraft, merged from messages that each carry a part of it.

    Every value is the one sent last, whatever the order in which files arrive:
    by receive time, then by capture file, then by the line's place in it.
    ``messages`` are lines of ``capture_text_stream``, classified.
    """
    place = ["parsed_time", "capture_file", "block_start", "block_line"]

    def last_sent(*columns: str) -> Column:
        sent = _is_stored() & reduce(and_, (F.col(c).isNotNull() for c in columns))
        return F.max(F.when(sent, F.struct(*place, *columns)))

    single = {c: last_sent(c) for c in PICTURE_VALUES}
    return (
        messages.groupBy("hex_ident")
        .agg(
            F.max(F.when(_is_stored(), F.col("parsed_time"))).alias("last_seen"),
            last_sent("lat", "lon").alias("_position"), *(last.alias(f"_{c}") for c, last in single.items()),
            _stored_count(F.col("hex_ident").isNotNull()),
        )
        .select(
            "hex_ident", F.col("_stored").alias("messages"), "last_seen", *(F.col(f"_{c}.{c}").alias(c) for c in single),
            "_position.lat", "_position.lon", F.col("_position.parsed_time").alias("position_time"), "_stored",
        )
    )


def start_state(aggregate: DataFrame, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Run a streaming aggregate in update mode, logging changed keys per batch."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out_path)
        )

    prepare_session(aggregate.sparkSession)
    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    return apply_trigger(writer, trigger).start()


def current_state(spark: SparkSession, out_path: str, keys, values) -> DataFrame:
    """The newest row of every key in a state log written by ``start_state``.

    Keys that no stored row reached are left out; a key-less aggregate
    always gives its one row.
    """
    newest = F.max_by(F.struct(*values, "_stored"), "batch_id").alias("_v")
    rows = spark.read.parquet(out_path)
    if keys:
        state = rows.groupBy(*keys).agg(newest).select(*keys, "_v.*")
        return state.where(F.col("_stored") > 0).drop("_stored")
    return rows.agg(newest).select("_v.*").drop("_stored")
