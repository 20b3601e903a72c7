"""Weekly report jobs: low batteries and the recent-temperature anomaly check."""

from __future__ import annotations

from aerowx.operators import anomalies as N
from aerowx.plans import defaults as D
from aerowx.plans.readings import READINGS_SQL as _READINGS
from aerowx.plans.readings import readings


def low_battery_devices(spark, tables_dir):
    """Devices that flagged a low battery in the five days before the report time."""
    return N.low_battery_devices(readings(spark, tables_dir), D.WEEKLY_AS_OF)


def recent_sample(spark, tables_dir):
    """Outdoor temperatures from 24 to 12 hours before the report time (at most 1000)."""
    return N.recent_sample(readings(spark, tables_dir), D.WEEKLY_AS_OF)


def sigma_bounds(spark, tables_dir):
    """Mean minus and plus one standard deviation of the recent sample."""
    return N.sigma_bounds(recent_sample(spark, tables_dir))


def reading_zscores(spark, tables_dir):
    """Standard score of every recent sample temperature."""
    return N.reading_zscores(recent_sample(spark, tables_dir))


def anomaly_report(spark, tables_dir):
    """Recent temperatures outside one standard deviation, with bounds and z-scores."""
    return N.anomaly_report(recent_sample(spark, tables_dir))


def device_daily_health(spark, tables_dir):
    """Per device and day: readings, low-battery readings and signal strength."""
    return N.device_daily_health(readings(spark, tables_dir))


# Reference SQL (DuckDB) for the weekly jobs at the default report time, used by the tests.

LOW_BATTERY_LAST_FIVE_DAYS_SQL = f"""
WITH readings AS ({_READINGS}),
tags AS (SELECT id, CAST(data AS JSON) AS j FROM weather_docs WHERE json_valid(data))
SELECT DISTINCT r.device_id, r.measurement
FROM readings r JOIN tags t ON r.id = t.id
WHERE r.time BETWEEN TIMESTAMP '2026-11-26 00:00:00' AND TIMESTAMP '2026-12-01 00:00:00'
  AND CASE json_type(t.j, '$.tags.battery_low')
        WHEN 'BOOLEAN' THEN json_extract_string(t.j, '$.tags.battery_low') = 'true'
        WHEN 'BIGINT' THEN CAST(json_extract_string(t.j, '$.tags.battery_low') AS DOUBLE) = 1
        WHEN 'UBIGINT' THEN CAST(json_extract_string(t.j, '$.tags.battery_low') AS DOUBLE) = 1
        WHEN 'DOUBLE' THEN CAST(json_extract_string(t.j, '$.tags.battery_low') AS DOUBLE) = 1
        WHEN 'VARCHAR' THEN lower(regexp_replace(json_extract_string(t.j, '$.tags.battery_low'), '^\\s+|\\s+$', '', 'g'))
                            IN ('1', 't', 'true', 'y', 'yes', 'on')
        ELSE false END
"""

_SAMPLE = f"""
SELECT id, time, temperature_F AS value FROM ({_READINGS}) r
WHERE measurement LIKE 'Acurite 3n1%'
  AND time BETWEEN TIMESTAMP '2026-11-30 00:00:00' AND TIMESTAMP '2026-11-30 12:00:00'
ORDER BY date_trunc('hour', time) DESC, time DESC, id DESC
LIMIT 1000
"""

RECENT_OUTDOOR_SAMPLE_SQL = _SAMPLE

_STATS = f"SELECT AVG(CAST(value AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(value AS DOUBLE)) AS sd FROM ({_SAMPLE}) s"

SAMPLE_SIGMA_BAND_SQL = f"""
SELECT CASE WHEN sd IS NOT NULL THEN mean - sd END AS lower_bound,
       CASE WHEN sd IS NOT NULL THEN mean + sd END AS upper_bound
FROM ({_STATS}) st
"""

SAMPLE_ZSCORES_SQL = f"""
SELECT s.id, s.value, CASE WHEN st.sd IS NOT NULL AND st.sd <> 0 THEN (CAST(s.value AS DOUBLE) - st.mean) / st.sd END AS zscore
FROM ({_SAMPLE}) s, ({_STATS}) st
WHERE s.value IS NOT NULL
"""

SAMPLE_OUTLIERS_SQL = f"""
SELECT s.id, s.value, st.mean - st.sd AS lower_bound, st.mean + st.sd AS upper_bound,
       (CAST(s.value AS DOUBLE) - st.mean) / st.sd AS zscore, true AS is_anomaly,
       ((CAST(s.value AS DOUBLE) - st.mean) / st.sd) NOT BETWEEN -1.5 AND 1.5 AS zscore_anomaly
FROM ({_SAMPLE}) s, ({_STATS}) st
WHERE s.value IS NOT NULL AND st.sd IS NOT NULL AND st.sd <> 0
  AND (CAST(s.value AS DOUBLE) < st.mean - st.sd OR CAST(s.value AS DOUBLE) > st.mean + st.sd)
ORDER BY date_trunc('hour', s.time) DESC, s.time DESC, s.id DESC
LIMIT 100
"""

REFERENCE_SQL = {
    "low_battery_devices": LOW_BATTERY_LAST_FIVE_DAYS_SQL,
    "recent_sample": RECENT_OUTDOOR_SAMPLE_SQL,
    "sigma_bounds": SAMPLE_SIGMA_BAND_SQL,
    "reading_zscores": SAMPLE_ZSCORES_SQL,
    "anomaly_report": SAMPLE_OUTLIERS_SQL,
}
