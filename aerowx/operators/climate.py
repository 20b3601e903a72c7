"""Long-term climate tables: hourly values per device, and rain per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions import json_values as J
from aerowx.schemas import MEASURE_TYPE


def _field(name: str) -> Column:
    """A numeric field that is no column of its own; the text is searched first, as few readings have it."""
    parsed = F.when(F.col("fields").contains(f'"{name}"'), F.col("fields"))
    return J.as_number(J.member(J.parse_json(parsed), name))


def _mean(column: str) -> Column:
    """Mean of a decimal column as a double that does not depend on the order of the rows."""
    return F.sum(column).cast("double") / F.count(column)


def hourly_climate_rollup(readings: DataFrame) -> DataFrame:
    """One row per device and hour: temperature in Fahrenheit, humidity and wind speed.

    Readings without a time, or without any of the three, are left out.
    """
    fahrenheit = F.round(_field("temperature_C") * F.lit("1.8").cast("decimal(2,1)") + F.lit(32), 6).try_cast(MEASURE_TYPE)
    return (
        readings.where(F.col("time").isNotNull())
        .select(
            "measurement",
            "device_id",
            F.date_trunc("hour", "time").alias("hour"),
            F.coalesce("temperature_F", fahrenheit).alias("temp"),
            "humidity",
            F.col("wind_speed_mph").alias("wind"),
        )
        .groupBy("measurement", "device_id", "hour")
        .agg(
            F.count_if(F.coalesce("temp", "humidity", "wind").isNotNull()).alias("readings"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            _mean("temp").alias("avg_temp"),
            _mean("humidity").alias("avg_humidity"),
            _mean("wind").alias("avg_wind"),
            F.max("wind").alias("max_wind"),
        )
        .where(F.col("readings") > 0)
    )


def daily_rainfall(readings: DataFrame) -> DataFrame:
    """Rain per gauge and day from the running totals that gauges send.

    A reading adds what its total has grown by since the gauge's reading before,
    or its whole total where the counter restarted.  Rain is summed within each
    day first; only the days' first and last totals are compared across days.
    """
    gauge = ("measurement", "device_id")
    totals = readings.where(F.col("time").isNotNull() & F.col("fields").contains('"rain_total"')).select(
        *gauge, "time", F.to_date("time").alias("day"), _field("rain_total").alias("total")
    )
    within = Window.partitionBy(*gauge, "day").orderBy("time", "total")

    def grown(total: Column, before: Column) -> Column:
        return F.when(before.isNull(), 0).when(total < before, total).otherwise(total - before)

    days = (
        totals.where(F.col("total").isNotNull())
        .withColumn("rain", grown(F.col("total"), F.lag("total").over(within)))
        .groupBy(*gauge, "day")
        .agg(
            F.sum("rain").alias("rain"),
            F.min(F.struct("time", "total"))["total"].alias("first"),
            F.max(F.struct("time", "total"))["total"].alias("last"),
        )
    )
    before = F.lag("last").over(Window.partitionBy(*gauge).orderBy("day"))
    return days.select(*gauge, "day", (F.col("rain") + grown(F.col("first"), before)).try_cast(MEASURE_TYPE).alias("rain"))
