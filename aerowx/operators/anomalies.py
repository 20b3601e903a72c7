"""Weekly report: low-battery devices and the recent-temperature anomaly check.

The anomaly check takes a bounded sample (the newest readings from 24 to 12
hours ago, at most a thousand); its statistics are one aggregate read back
into the sample rows as scalar subqueries: one row per reading, never a pair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import json_values as J
from aerowx.functions.timefmt import to_instant
from aerowx.operators.filters import measurement_like, trailing

ANOMALY_SAMPLE = "Acurite 3n1%"
SAMPLE_SIZE = 1000
REPORT_SIZE = 100
Z_LIMIT = 1.5


def low_battery_devices(readings: DataFrame, as_of, back: dt.timedelta = dt.timedelta(days=5)) -> DataFrame:
    """Distinct (device_id, measurement) with a low-battery flag in the trailing window."""
    low = J.is_true_flag(J.member(J.parse_json(F.col("tags")), "battery_low"))
    return trailing(readings, as_of, back).where(low).select("device_id", "measurement").distinct()


def recent_sample(
    readings: DataFrame,
    as_of,
    n: int = SAMPLE_SIZE,
    pattern: str = ANOMALY_SAMPLE,
    back: dt.timedelta = dt.timedelta(hours=24),
    until: dt.timedelta = dt.timedelta(hours=12),
) -> DataFrame:
    """Outdoor temperatures from ``back`` to ``until`` before ``as_of``, newest hour first."""
    return (
        trailing(readings, to_instant(as_of), back, until)
        .where(measurement_like(pattern))
        .select("id", "time", F.col("temperature_F").alias("value"))
        .orderBy(F.desc(F.date_trunc("hour", "time")), F.desc("time"), F.desc("id"))
        .limit(n)
    )


def sample_stats(sample: DataFrame) -> DataFrame:
    """One row: mean and sample standard deviation of the non-NULL values."""
    v = F.col("value").cast("double")
    return sample.agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"))


def sigma_bounds(sample: DataFrame) -> DataFrame:
    stats = sample_stats(sample)
    sd = F.col("sd")
    return stats.select(
        F.when(sd.isNotNull(), F.col("mean") - sd).alias("lower_bound"),
        F.when(sd.isNotNull(), F.col("mean") + sd).alias("upper_bound"),
    )


def _with_stats(sample: DataFrame) -> DataFrame:
    """Sample rows with a value, next to the sample's mean and deviation.

    The statistics are scalar subqueries over the sample: evaluated once and
    used as constants, with no join.
    """
    stats = sample_stats(sample).select(F.struct("mean", "sd").alias("s")).scalar()
    return sample.where(F.col("value").isNotNull()).select(
        "*", stats["mean"].alias("mean"), stats["sd"].alias("sd")
    )


def _zscore():
    sd = F.col("sd")
    return F.when(sd.isNotNull() & (sd != 0), (F.col("value").cast("double") - F.col("mean")) / sd)


def reading_zscores(sample: DataFrame) -> DataFrame:
    return _with_stats(sample).select("id", "value", _zscore().alias("zscore"))


def anomaly_report(sample: DataFrame, z_limit: float = Z_LIMIT, n: int = REPORT_SIZE) -> DataFrame:
    """Sample readings outside mean ± one standard deviation, first ``n`` in sample order."""
    sd = F.col("sd")
    lower = F.col("mean") - sd
    upper = F.col("mean") + sd
    v = F.col("value").cast("double")
    z = _zscore()
    return (
        _with_stats(sample)
        .where(sd.isNotNull() & (sd != 0) & ((v < lower) | (v > upper)))
        .orderBy(F.desc(F.date_trunc("hour", "time")), F.desc("time"), F.desc("id"))
        .limit(n)
        .select(
            "id",
            "value",
            lower.alias("lower_bound"),
            upper.alias("upper_bound"),
            z.alias("zscore"),
            F.lit(True).alias("is_anomaly"),
            ((z < -z_limit) | (z > z_limit)).alias("zscore_anomaly"),
        )
    )


def device_daily_health(readings: DataFrame) -> DataFrame:
    """Per device, model and UTC day: readings, low-battery readings and signal strength.

    A failing sensor shows as fewer readings, low-battery flags or a falling
    signal.  The median signal is a mergeable sketch (exact for up to ten
    thousand readings a day), so the aggregate stays partial before the shuffle.
    """
    low = J.is_true_flag(J.member(J.parse_json(F.col("tags")), "battery_low"))
    return (
        readings.where(F.col("time").isNotNull())
        .groupBy("device_id", "measurement", F.to_date("time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(low).alias("low_battery_readings"),
            F.min("rssi").alias("min_rssi"),
            F.percentile_approx("rssi", 0.5, 10000).alias("median_rssi"),
            F.max("rssi").alias("max_rssi"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
