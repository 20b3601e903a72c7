"""Jobs over the stored sensor documents (``weather_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators import climate, documents, filters, outages, reports
from aerowx.plans import defaults as D
from aerowx.schemas import READING_COLUMNS
from aerowx.sources.materialized import written_once
from aerowx.sources.outcomes import STORED, read_outcome, with_outcome, write_outcomes
from aerowx.sources.tables import read_table, spread, table_path


def imported_documents(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the imported documents (readings and rejects) for this input."""
    def write(path: str) -> None:
        classified = documents.classify_weather_docs(spread(read_table(spark, tables_dir, "weather_docs")))
        write_outcomes(with_outcome(classified, "data"), path, "event_date")

    return written_once(spark, "readings", table_path(tables_dir, "weather_docs"), write)


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of every readable stored document, from the imported table."""
    return read_outcome(spark, imported_documents(spark, tables_dir), STORED).select(*READING_COLUMNS)


def select_fields(spark, tables_dir):
    """id with temperature_F, humidity, wind_speed_mph and pressure_PSI as decimals, for every reading."""
    return documents.select_fields(readings(spark, tables_dir))


def filter_measurement(spark, tables_dir):
    """id and model of readings from outdoor 3-in-1 sensors (model LIKE '%3n1%')."""
    return filters.filter_measurement(readings(spark, tables_dir), filters.OUTDOOR)


def filter_tag(spark, tables_dir):
    """id and channel of readings on channel C (tag, else field)."""
    return filters.filter_tag(readings(spark, tables_dir), "channel", "C")


def readings_in_range(spark, tables_dir):
    """id and time of readings from 2026-10-01 to 2026-11-01, both ends included."""
    return filters.readings_in_range(readings(spark, tables_dir), D.RANGE_START, D.RANGE_END)


def previous_month_readings(spark, tables_dir):
    """id and time of the readings of the month before the report time (both ends)."""
    return filters.previous_month_readings(readings(spark, tables_dir), D.MONTHLY_AS_OF, "both")


def trailing_window_readings(spark, tables_dir):
    """id and time of the readings in the five days before the weekly report time."""
    return filters.trailing_window_readings(readings(spark, tables_dir), D.WEEKLY_AS_OF)


def monthly_outdoor_summary(spark, tables_dir):
    """Outdoor low, high, average temperature and top wind of the report month."""
    return reports.monthly_outdoor_summary(readings(spark, tables_dir), D.MONTHLY_AS_OF)


def daily_outdoor_stats(spark, tables_dir):
    """Per day of the report month: outdoor low, high, average temperature, top and average wind."""
    return reports.daily_outdoor_stats(readings(spark, tables_dir), D.MONTHLY_AS_OF)


def hot_days(spark, tables_dir):
    """Days of September whose outdoor high exceeded 89 F, with that high."""
    return reports.hot_days(readings(spark, tables_dir), D.SEPTEMBER_AS_OF)


def hot_day_count(spark, tables_dir):
    """Number of hot days in September (one row, 0 when none)."""
    return reports.hot_day_count(readings(spark, tables_dir), D.SEPTEMBER_AS_OF)


def freezing_days(spark, tables_dir):
    """Days of the report month whose outdoor low fell below 33 F, with that low."""
    return reports.freezing_days(readings(spark, tables_dir), D.MONTHLY_AS_OF)


def freezing_day_count(spark, tables_dir):
    """Number of freezing days in the report month (one row, 0 when none)."""
    return reports.freezing_day_count(readings(spark, tables_dir), D.MONTHLY_AS_OF)


def monthly_room_climate(spark, tables_dir):
    """Temperature and humidity low, high and average per room (Living Room, Server Room, Shed)."""
    return reports.monthly_room_climate(readings(spark, tables_dir), D.MONTHLY_AS_OF)


def monthly_garage_temperature(spark, tables_dir):
    """Temperature low, high and average of the garage sensor."""
    return reports.monthly_device_temperature(readings(spark, tables_dir), D.MONTHLY_AS_OF, reports.GARAGE)


def hourly_climate_rollup(spark, tables_dir):
    """Temperature in Fahrenheit, humidity and wind speed per device and hour, over the whole history."""
    return climate.hourly_climate_rollup(readings(spark, tables_dir))


def daily_rainfall(spark, tables_dir):
    """Rain per gauge and day from the running totals that gauges send."""
    return climate.daily_rainfall(readings(spark, tables_dir))


def feed_outages(spark, tables_dir):
    """Times when the sensor feed or the aircraft feed was silent for more than an hour."""
    sensors = readings(spark, tables_dir).select(F.lit("sensors").alias("feed"), "time")
    aircraft = read_table(spark, tables_dir, "adsb_messages").select(F.lit("aircraft").alias("feed"), F.col("parsed_time").alias("time"))
    return outages.feed_outages(sensors.unionByName(aircraft))


def report_backfill(spark, tables_dir):
    """The monthly report's main figures for every month held."""
    return reports.monthly_figures(readings(spark, tables_dir), read_table(spark, tables_dir, "adsb_messages"))


# Reference SQL (DuckDB) over the ``weather_docs`` table, used by the tests to
# check the Spark jobs.  READINGS_SQL states the import rules: a document must
# be a JSON object with a measurement; time is text yyyy-MM-dd HH:mm:ss (space
# or T, optional fraction and offset, UTC when none) or JSON null; numbers are
# JSON numbers or quoted decimal text.

_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
_DECIMAL_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$"


def _number_sql(path: str, sql_type: str = "DECIMAL(18,6)") -> str:
    return (
        f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(json_extract_string(j, '{path}') AS {sql_type}) "
        f"WHEN json_type(j, '{path}') = 'VARCHAR' "
        f"THEN TRY_CAST(NULLIF(regexp_extract(json_extract_string(j, '{path}'), '{_DECIMAL_PATTERN}', 1), '') AS {sql_type}) END"
    )


def avg4_sql(col: str) -> str:
    """Exact mean of a DECIMAL(18,6) column rounded half up to 4 decimals."""
    s = f"SUM(CAST(ROUND({col} * 1000000) AS HUGEINT))"
    c = f"COUNT({col})"
    q = (
        f"CASE WHEN {s} >= 0 THEN ({s} * 2 + {c} * 100) // ({c} * 200) "
        f"ELSE -((-{s} * 2 + {c} * 100) // ({c} * 200)) END"
    )
    return f"CAST(CAST({q} AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(7,4))"


READINGS_SQL = f"""
WITH docs AS (
  SELECT id, CASE WHEN json_valid(data) THEN CAST(data AS JSON) END AS j FROM weather_docs
), parts AS (
  SELECT id, j, json_extract_string(j, '$.time') AS t, json_type(j, '$.time') AS t_type
  FROM docs
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_extract(j, '$.measurement') IS NOT NULL
), timed AS (
  SELECT *, CASE WHEN t_type = 'VARCHAR' AND regexp_matches(t, '{_TIME_PATTERN}') THEN
      timezone('UTC', TRY_CAST(regexp_extract(t, '{_TIME_PATTERN}', 1) || ' ' || regexp_extract(t, '{_TIME_PATTERN}', 2)
        || COALESCE(NULLIF(replace(regexp_extract(t, '{_TIME_PATTERN}', 4), 'Z', '+00:00'), ''), '+00:00') AS TIMESTAMPTZ))
    END AS ts
  FROM parts
)
SELECT id,
       json_extract_string(j, '$.measurement') AS measurement,
       ts AS time,
       json_extract_string(j, '$.tags.id') AS device_id,
       COALESCE(json_extract_string(j, '$.tags.channel'), json_extract_string(j, '$.fields.channel')) AS channel,
       {_number_sql('$.fields.temperature_F')} AS temperature_F,
       {_number_sql('$.fields.humidity')} AS humidity,
       {_number_sql('$.fields.wind_speed_mph')} AS wind_speed_mph,
       {_number_sql('$.fields.rssi', 'FLOAT')} AS rssi,
       CAST(ts AS DATE) AS event_date
FROM timed
WHERE t_type IS NULL OR t_type = 'NULL' OR ts IS NOT NULL
"""


def _over_readings(body: str) -> str:
    return f"WITH readings AS ({READINGS_SQL}) {body}"


_NOVEMBER = "time BETWEEN TIMESTAMP '2026-11-01 00:00:00' AND TIMESTAMP '2026-12-01 00:00:00'"
_SEPTEMBER = "time BETWEEN TIMESTAMP '2026-09-01 00:00:00' AND TIMESTAMP '2026-10-01 00:00:00'"

NOVEMBER_OUTDOOR_SUMMARY_SQL = _over_readings(f"""
SELECT CAST(date_trunc('month', time) AS DATE) AS month, MIN(temperature_F) AS monthly_low,
       MAX(temperature_F) AS monthly_high, {avg4_sql('temperature_F')} AS average,
       MAX(wind_speed_mph) AS max_wind
FROM readings WHERE measurement LIKE '%3n1%' AND {_NOVEMBER}
GROUP BY 1 ORDER BY 1 LIMIT 1
""")

NOVEMBER_DAILY_OUTDOOR_SQL = _over_readings(f"""
SELECT CAST(time AS DATE) AS day, MIN(temperature_F) AS daily_low, MAX(temperature_F) AS daily_high,
       {avg4_sql('temperature_F')} AS average_temp, MAX(wind_speed_mph) AS max_wind,
       {avg4_sql('wind_speed_mph')} AS avg_wind
FROM readings WHERE measurement LIKE '%3n1%' AND {_NOVEMBER}
GROUP BY 1
""")

SEPTEMBER_HOT_DAYS_SQL = _over_readings(f"""
SELECT CAST(time AS DATE) AS day, MAX(temperature_F) AS high
FROM readings WHERE measurement LIKE '%3n1%' AND {_SEPTEMBER}
GROUP BY 1 HAVING MAX(temperature_F) > 89
""")

SEPTEMBER_HOT_DAY_COUNT_SQL = f"SELECT COUNT(*) AS hot_days FROM ({SEPTEMBER_HOT_DAYS_SQL}) h"

NOVEMBER_FREEZING_DAYS_SQL = _over_readings(f"""
SELECT CAST(time AS DATE) AS day, MIN(temperature_F) AS low
FROM readings WHERE measurement LIKE '%3n1%' AND {_NOVEMBER}
GROUP BY 1 HAVING MIN(temperature_F) < 33
""")

NOVEMBER_FREEZING_DAY_COUNT_SQL = f"SELECT COUNT(*) AS freezing_days FROM ({NOVEMBER_FREEZING_DAYS_SQL}) f"

NOVEMBER_ROOM_CLIMATE_SQL = _over_readings(f"""
SELECT CASE device_id WHEN '4127' THEN 'Living Room' WHEN '2290' THEN 'Server Room' WHEN '731' THEN 'Shed' END AS room,
       CAST(date_trunc('month', time) AS DATE) AS month,
       MIN(temperature_F) AS monthly_low, MAX(temperature_F) AS monthly_high, {avg4_sql('temperature_F')} AS average_temp,
       MIN(humidity) AS min_humidity, MAX(humidity) AS max_humidity, {avg4_sql('humidity')} AS avg_humidity
FROM readings WHERE device_id IN ('4127', '2290', '731') AND {_NOVEMBER}
GROUP BY 1, 2
""")

NOVEMBER_GARAGE_SQL = _over_readings(f"""
SELECT CAST(date_trunc('month', time) AS DATE) AS month, MIN(temperature_F) AS monthly_low,
       MAX(temperature_F) AS monthly_high, {avg4_sql('temperature_F')} AS average_temp
FROM readings WHERE device_id = '15008' AND {_NOVEMBER}
GROUP BY 1
""")

DOCUMENT_FIELDS_SQL = _over_readings("""
SELECT r.id, r.temperature_F, r.humidity, r.wind_speed_mph,
       CASE WHEN json_type(d.j, '$.fields.pressure_PSI') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(d.j, '$.fields.pressure_PSI') AS DECIMAL(18,6))
            WHEN json_type(d.j, '$.fields.pressure_PSI') = 'VARCHAR'
            THEN TRY_CAST(NULLIF(regexp_extract(json_extract_string(d.j, '$.fields.pressure_PSI'), '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))\\s*$', 1), '') AS DECIMAL(18,6)) END AS pressure_PSI
FROM readings r JOIN (SELECT id, CAST(data AS JSON) AS j FROM weather_docs WHERE json_valid(data)) d ON r.id = d.id
""")

OUTDOOR_MODELS_SQL = _over_readings("SELECT id, measurement FROM readings WHERE measurement LIKE '%3n1%'")

CHANNEL_C_SQL = _over_readings("SELECT id, channel AS value FROM readings WHERE channel LIKE 'C'")

OCTOBER_READINGS_SQL = _over_readings(
    "SELECT id, time FROM readings WHERE time BETWEEN TIMESTAMP '2026-10-01 00:00:00' AND TIMESTAMP '2026-11-01 00:00:00'"
)

NOVEMBER_READINGS_SQL = _over_readings(f"SELECT id, time FROM readings WHERE {_NOVEMBER}")

LAST_FIVE_DAYS_SQL = _over_readings(
    "SELECT id, time FROM readings WHERE time BETWEEN TIMESTAMP '2026-11-26 00:00:00' AND TIMESTAMP '2026-12-01 00:00:00'"
)

_WITH_DOCUMENT = """
FROM readings r JOIN (SELECT id, CAST(data AS JSON) AS j FROM weather_docs WHERE json_valid(data)) d ON r.id = d.id
"""

HOURLY_DEVICE_CLIMATE_SQL = _over_readings(f"""
SELECT measurement, device_id, date_trunc('hour', time) AS hour, COUNT(*) AS readings, MIN(temp), MAX(temp), AVG(temp),
       AVG(humidity), AVG(wind_speed_mph), MAX(wind_speed_mph)
FROM (
  SELECT r.*, COALESCE(temperature_F, ROUND(CAST({_number_sql('$.fields.temperature_C')} AS DECIMAL(20,6)) * 1.8 + 32, 6)) AS temp
  {_WITH_DOCUMENT}
) t
WHERE time IS NOT NULL AND COALESCE(temp, humidity, wind_speed_mph) IS NOT NULL
GROUP BY 1, 2, 3
""")

RAIN_PER_GAUGE_AND_DAY_SQL = _over_readings(f"""
SELECT measurement, device_id, CAST(time AS DATE) AS day,
       SUM(CASE WHEN before IS NULL THEN 0 WHEN total < before THEN total ELSE total - before END) AS rain
FROM (
  SELECT *, lag(total) OVER (PARTITION BY measurement, device_id ORDER BY time, total) AS before
  FROM (SELECT r.*, {_number_sql('$.fields.rain_total')} AS total {_WITH_DOCUMENT}) t
  WHERE time IS NOT NULL AND total IS NOT NULL
) g
GROUP BY 1, 2, 3
""")

SILENT_FEEDS_SQL = _over_readings("""
SELECT feed, before, time, epoch(time - before) FROM (
  SELECT feed, time, lag(time) OVER (PARTITION BY feed ORDER BY time) AS before
  FROM (SELECT 'sensors' AS feed, time FROM readings UNION ALL SELECT 'aircraft', timezone('UTC', parsed_time) FROM adsb_messages) t
  WHERE time IS NOT NULL
) g WHERE time - before > INTERVAL 1 HOUR
""")

FIGURES_OF_EVERY_MONTH_SQL = _over_readings(f"""
, outdoor AS (SELECT * FROM readings WHERE measurement LIKE '%3n1%' AND time IS NOT NULL),
heard AS (SELECT timezone('UTC', parsed_time) AS time, transmission_type FROM adsb_messages WHERE parsed_time IS NOT NULL),
months AS (SELECT DISTINCT date_trunc('month', time) AS m FROM (SELECT time FROM outdoor UNION ALL SELECT time FROM heard) t),
own AS (
  SELECT date_trunc('month', time) AS m, MIN(temperature_F) AS low, MAX(temperature_F) AS high,
         {avg4_sql('temperature_F')} AS average, MAX(wind_speed_mph) AS wind
  FROM outdoor GROUP BY 1
), days AS (
  SELECT m, CAST(time AS DATE) AS day, MAX(temperature_F) AS high, MIN(temperature_F) AS low
  FROM months JOIN outdoor ON time BETWEEN m AND m + INTERVAL 1 MONTH GROUP BY 1, 2
)
SELECT CAST(m AS DATE) AS month, low, high, average, wind,
       (SELECT COUNT(*) FROM days d WHERE d.m = months.m AND d.high > 89) AS hot_days,
       (SELECT COUNT(*) FROM days d WHERE d.m = months.m AND d.low < 33) AS freezing_days,
       (SELECT COUNT(transmission_type) FROM heard h WHERE h.time BETWEEN months.m AND months.m + INTERVAL 1 MONTH) AS messages
FROM months LEFT JOIN own USING (m)
""")

REFERENCE_SQL = {
    "hourly_climate_rollup": HOURLY_DEVICE_CLIMATE_SQL,
    "daily_rainfall": RAIN_PER_GAUGE_AND_DAY_SQL,
    "feed_outages": SILENT_FEEDS_SQL,
    "report_backfill": FIGURES_OF_EVERY_MONTH_SQL,
    "select_fields": DOCUMENT_FIELDS_SQL,
    "filter_measurement": OUTDOOR_MODELS_SQL,
    "filter_tag": CHANNEL_C_SQL,
    "readings_in_range": OCTOBER_READINGS_SQL,
    "previous_month_readings": NOVEMBER_READINGS_SQL,
    "trailing_window_readings": LAST_FIVE_DAYS_SQL,
    "monthly_outdoor_summary": NOVEMBER_OUTDOOR_SUMMARY_SQL,
    "daily_outdoor_stats": NOVEMBER_DAILY_OUTDOOR_SQL,
    "hot_days": SEPTEMBER_HOT_DAYS_SQL,
    "hot_day_count": SEPTEMBER_HOT_DAY_COUNT_SQL,
    "freezing_days": NOVEMBER_FREEZING_DAYS_SQL,
    "freezing_day_count": NOVEMBER_FREEZING_DAY_COUNT_SQL,
    "monthly_room_climate": NOVEMBER_ROOM_CLIMATE_SQL,
    "monthly_garage_temperature": NOVEMBER_GARAGE_SQL,
}
