"""Dashboard refresh: recompute the panels for the trailing window on a timer.

The timer is a ``rate`` stream, so the refresh fires every interval even
when no reading arrives.  Each firing recomputes all panels from the
readings table for the window ending at the firing's clock and replaces the
panel table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerowx.operators import series as S
from aerowx.streaming.ingest import apply_trigger

PANEL_WINDOW = dt.timedelta(hours=8)
REFRESH_EVERY = "5 minutes"


def _panel(df: DataFrame, panel: str, series=None, row_id=None, time=None, value="value", band=None) -> DataFrame:
    """One panel's rows in the common long layout."""
    def col(c, dtype):
        return (F.col(c) if isinstance(c, str) else F.lit(c)).cast(dtype)

    return df.select(
        F.lit(panel).alias("panel"),
        col(series, "string").alias("series"),
        col(row_id, "bigint").alias("id"),
        col(time, "timestamp").alias("time"),
        col(value, "double").alias("value"),
        col(band, "int").alias("band"),
    )


def dashboard_panels(readings: DataFrame, docs: DataFrame, start, end) -> DataFrame:
    """All dashboard panel queries for one window, as one long table.

    Columns: panel, series, id, time, value (as double) and band.  Series
    panels give one row per point, stat panels one row per series and the
    counters one row each.
    """
    humidity = S.humidity_series(readings, start, end)
    temps = S.combined_temperature_series(readings, start, end)
    parts = [
        _panel(S.threshold_bands(temps), "temperature", "series", "id", "time", band="band"),
        _panel(humidity, "humidity", "series", "id", "time"),
        _panel(S.wind_series(readings, start, end), "wind", "series", "id", "time"),
        _panel(S.combined_signal_series(readings, start, end), "signal", "series", "id", "time"),
        _panel(S.latest_value(temps), "latest", "series", time="time"),
        _panel(S.humidity_gauge(humidity), "humidity_gauge", time="time", band=F.col("is_high")),
        _panel(S.reading_count(docs), "all_time_count", value="readings"),
        _panel(S.range_reading_count(readings, start, end), "window_count", value="readings"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_panel_refresh(
    spark: SparkSession,
    load_readings,
    load_docs,
    out_path: str,
    checkpoint: str,
    every: str = REFRESH_EVERY,
    window: dt.timedelta = PANEL_WINDOW,
    clock=None,
    trigger=None,
) -> StreamingQuery:
    """Refresh the panel table every ``every``.

    ``load_readings`` and ``load_docs`` return the current tables (re-read
    at each firing); ``clock`` pins the window end (the firing time when None).
    """
    def each_batch(_ticks: DataFrame, batch_id: int) -> None:
        end = clock or dt.datetime.now(dt.timezone.utc)
        write_panels(load_readings(), load_docs(), out_path, batch_id, end - window, end)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    writer = ticks.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger or every).start()


def latest_panels(spark: SparkSession, out_path: str) -> DataFrame:
    """The panel table of the newest refresh."""
    log = spark.read.parquet(out_path)
    newest = log.agg(F.max("refresh_id")).scalar()
    return log.where(F.col("refresh_id") == newest).drop("refresh_id")


def write_panels(readings: DataFrame, docs: DataFrame, out_path: str, refresh_id: int, start, end) -> None:
    """Recompute all panels for [start, end] and store them as refresh ``refresh_id`` (replay-safe)."""
    (
        dashboard_panels(readings, docs, start, end)
        .withColumn("refresh_id", F.lit(refresh_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("refresh_id")
        .parquet(out_path)
    )


def panels_on_arrival(spark: SparkSession, readings_path: str, out_path: str, window: dt.timedelta = PANEL_WINDOW, clock=None):
    """An ``after_batch`` hook for sensor ingest: refresh the panels from the readings just written.

    The readings table is the ingest output at ``readings_path``; the stored
    readings stand for the documents counted by the all-time panel.
    """
    from aerowx.sources.outcomes import STORED, read_outcome

    def refresh(batch_id: int) -> None:
        readings = read_outcome(spark, readings_path, STORED)
        end = clock or dt.datetime.now(dt.timezone.utc)
        write_panels(readings, readings, out_path, batch_id, end - window, end)

    return refresh
