"""Dashboard panels: labelled time series, colour bands, legends and counts.

A panel series is ``(series, id, time, value)`` over a closed time window.
Several labelled series are produced from one pass over the readings: each
reading is tagged with every label whose selector it matches and exploded,
which is a union in a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.operators.filters import within

YARD = "Acurite 3n1 sensor"
TOWER = "Acurite tower sensor"
LACROSSE = "LaCrosse TX141-Bv2 sensor"


def _model(name: str) -> Column:
    return F.col("measurement") == F.lit(name)


def _tower(channel: str) -> Column:
    return _model(TOWER) & (F.col("channel") == F.lit(channel))


def temperature_selectors() -> dict[str, Column]:
    """Dashboard temperature sensors, by label."""
    return {"Yard Sensor": _model(YARD), "Tower Sensor": _tower("A"), "Garage Sensor": _tower("C")}


def signal_selectors() -> dict[str, Column]:
    """Dashboard signal-strength sensors, by label."""
    return {
        "LaCrosse": _model(LACROSSE),
        "Wind Sensor": _model(YARD),
        "Tower Sensor": _tower("A"),
        "Garage Sensor": _tower("C"),
    }


# Temperature panel colour bands: below freezing, mild, warm (°F).
TEMPERATURE_CUTS = (32, 70)
# Relative humidity from which the gauge is red (%).
HIGH_HUMIDITY = 80


def labelled_series(readings: DataFrame, selectors: dict[str, Column], value: Column, start, end) -> DataFrame:
    """One row per reading and matching label: series, id, time, value (NULL kept)."""
    labels = F.array(*[F.when(sel, F.lit(name)) for name, sel in selectors.items()])
    return (
        within(readings, start, end)
        .select(F.explode(F.filter(labels, lambda x: x.isNotNull())).alias("series"), "id", "time", value.alias("value"))
    )


def temperature_series(readings: DataFrame, start, end, series: str = "Yard Sensor") -> DataFrame:
    sel = {series: temperature_selectors()[series]}
    return labelled_series(readings, sel, F.col("temperature_F"), start, end).orderBy("time", "id")


def humidity_series(readings: DataFrame, start, end) -> DataFrame:
    return labelled_series(readings, {"Humidity": _model(YARD)}, F.col("humidity"), start, end).orderBy("time", "id")


def wind_series(readings: DataFrame, start, end) -> DataFrame:
    sel = {"Wind Speed": F.col("wind_speed_mph").isNotNull()}
    return labelled_series(readings, sel, F.col("wind_speed_mph"), start, end).orderBy("time", "id")


def signal_series(readings: DataFrame, start, end, series: str = "LaCrosse") -> DataFrame:
    sel = {series: signal_selectors()[series]}
    return (
        labelled_series(readings, sel, F.col("rssi"), start, end)
        .orderBy("time", F.asc_nulls_last("value"), "id")
    )


def combined_temperature_series(readings: DataFrame, start, end) -> DataFrame:
    return labelled_series(readings, temperature_selectors(), F.col("temperature_F"), start, end)


def combined_signal_series(readings: DataFrame, start, end) -> DataFrame:
    return labelled_series(readings, signal_selectors(), F.col("rssi"), start, end)


def threshold_bands(series: DataFrame, cuts=TEMPERATURE_CUTS) -> DataFrame:
    """band = number of cuts <= value (NULL value, NULL band)."""
    band = sum((F.col("value") >= F.lit(c)).cast("int") for c in cuts)
    return series.select("series", "id", "time", "value", band.alias("band"))


def _latest_non_null() -> Column:
    """(time, value) of the newest reading with a value; the larger value wins a tie."""
    return F.max(F.when(F.col("value").isNotNull(), F.struct("time", "value")))


def series_summary(series: DataFrame, null_as_zero: bool = False) -> DataFrame:
    """Legend statistics per series: min, max, mean and current value."""
    v = F.coalesce(F.col("value"), F.lit(0).cast(series.schema["value"].dataType)) if null_as_zero else F.col("value")
    return (
        series.groupBy("series")
        .agg(
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
            F.avg(v).cast("double").alias("avg_value"),
            _latest_non_null()["value"].alias("current_value"),
        )
    )


def latest_value(series: DataFrame) -> DataFrame:
    """Newest non-NULL value per series, as stat and gauge panels show it."""
    latest = series.groupBy("series").agg(_latest_non_null().alias("_l"))
    return latest.where(F.col("_l").isNotNull()).select("series", "_l.time", "_l.value")


def humidity_gauge(humidity: DataFrame, high: int = HIGH_HUMIDITY) -> DataFrame:
    """Newest non-NULL humidity and whether it is in the gauge's red; no row if there is none."""
    return latest_value(humidity).select("time", "value", (F.col("value") >= high).alias("is_high"))


def reading_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("readings"))


def range_reading_count(readings: DataFrame, start, end) -> DataFrame:
    return reading_count(within(readings, start, end))
