"""Dashboard panel jobs over the stored sensor documents, for the default window."""

from __future__ import annotations

from aerowx.operators import series as S
from aerowx.plans import defaults as D
from aerowx.plans.readings import READINGS_SQL as _READINGS
from aerowx.plans.readings import readings
from aerowx.sources.tables import read_table


def temperature_series(spark, tables_dir):
    """Yard sensor temperature points of the dashboard window."""
    return S.temperature_series(readings(spark, tables_dir), D.PANEL_START, D.PANEL_END, "Yard Sensor")


def humidity_series(spark, tables_dir):
    """Outdoor humidity points of the dashboard window."""
    return S.humidity_series(readings(spark, tables_dir), D.PANEL_START, D.PANEL_END)


def wind_series(spark, tables_dir):
    """Wind speed points of every device reporting one, in the dashboard window."""
    return S.wind_series(readings(spark, tables_dir), D.PANEL_START, D.PANEL_END)


def signal_series(spark, tables_dir):
    """LaCrosse sensor signal strength points of the dashboard window."""
    return S.signal_series(readings(spark, tables_dir), D.PANEL_START, D.PANEL_END, "LaCrosse")


def combined_temperature_series(spark, tables_dir):
    """Yard, tower and garage temperature series as one labelled result."""
    return S.combined_temperature_series(readings(spark, tables_dir), D.PANEL_START, D.PANEL_END)


def combined_signal_series(spark, tables_dir):
    """LaCrosse, wind, tower and garage signal series as one labelled result."""
    return S.combined_signal_series(readings(spark, tables_dir), D.PANEL_START, D.PANEL_END)


def threshold_bands(spark, tables_dir):
    """Temperature points with their colour band (below 32, 32 to 70, 70 and above)."""
    return S.threshold_bands(combined_temperature_series(spark, tables_dir))


def series_summary(spark, tables_dir):
    """Legend minimum, maximum, mean and current value per temperature series."""
    return S.series_summary(combined_temperature_series(spark, tables_dir), null_as_zero=False)


def latest_value(spark, tables_dir):
    """Newest temperature of each dashboard sensor."""
    return S.latest_value(combined_temperature_series(spark, tables_dir))


def total_reading_count(spark, tables_dir):
    """All-time number of stored sensor documents."""
    return S.reading_count(read_table(spark, tables_dir, "weather_docs"))


def humidity_gauge(spark, tables_dir):
    """Newest outdoor humidity of the dashboard window, and whether it is in the red."""
    return S.humidity_gauge(S.humidity_series(readings(spark, tables_dir), D.PANEL_START, D.PANEL_END))


def range_reading_count(spark, tables_dir):
    """Number of readings in the dashboard window."""
    return S.range_reading_count(readings(spark, tables_dir), D.PANEL_START, D.PANEL_END)


# Reference SQL (DuckDB) for the panel jobs over the default window, used by the tests.

_WINDOW = "time BETWEEN TIMESTAMP '2026-11-30 16:00:00' AND TIMESTAMP '2026-12-01 00:00:00'"
_YARD = "measurement = 'Acurite 3n1 sensor'"
_TOWER_A = "measurement = 'Acurite tower sensor' AND channel = 'A'"
_TOWER_C = "measurement = 'Acurite tower sensor' AND channel = 'C'"
_LACROSSE = "measurement = 'LaCrosse TX141-Bv2 sensor'"


def _labelled(label: str, cond: str, value: str) -> str:
    return f"SELECT '{label}' AS series, id, time, {value} AS value FROM readings WHERE {_WINDOW} AND {cond}"


def _with_readings(body: str) -> str:
    return f"WITH readings AS ({_READINGS}) {body}"


_TEMPERATURES = " UNION ALL ".join([
    _labelled("Yard Sensor", _YARD, "temperature_F"),
    _labelled("Tower Sensor", _TOWER_A, "temperature_F"),
    _labelled("Garage Sensor", _TOWER_C, "temperature_F"),
])

YARD_TEMPERATURE_SQL = _with_readings(_labelled("Yard Sensor", _YARD, "temperature_F"))
OUTDOOR_HUMIDITY_SQL = _with_readings(_labelled("Humidity", _YARD, "humidity"))
WIND_SPEED_SQL = _with_readings(_labelled("Wind Speed", "wind_speed_mph IS NOT NULL", "wind_speed_mph"))
LACROSSE_SIGNAL_SQL = _with_readings(_labelled("LaCrosse", _LACROSSE, "rssi"))
THREE_TEMPERATURES_SQL = _with_readings(_TEMPERATURES)
FOUR_SIGNALS_SQL = _with_readings(" UNION ALL ".join([
    _labelled("LaCrosse", _LACROSSE, "rssi"),
    _labelled("Wind Sensor", _YARD, "rssi"),
    _labelled("Tower Sensor", _TOWER_A, "rssi"),
    _labelled("Garage Sensor", _TOWER_C, "rssi"),
]))
TEMPERATURE_BANDS_SQL = _with_readings(
    f"SELECT series, id, time, value, CAST(value >= 32 AS INTEGER) + CAST(value >= 70 AS INTEGER) AS band FROM ({_TEMPERATURES}) t"
)
TEMPERATURE_LEGEND_SQL = _with_readings(f"""
SELECT series, MIN(value) AS min_value, MAX(value) AS max_value, CAST(AVG(value) AS DOUBLE) AS avg_value,
       first(value ORDER BY time DESC, value DESC) FILTER (WHERE value IS NOT NULL) AS current_value
FROM ({_TEMPERATURES}) t GROUP BY series
""")
NEWEST_TEMPERATURES_SQL = _with_readings(f"""
SELECT series, first(time ORDER BY time DESC, value DESC) AS time, first(value ORDER BY time DESC, value DESC) AS value
FROM ({_TEMPERATURES}) t WHERE value IS NOT NULL GROUP BY series
""")
NEWEST_HUMIDITY_SQL = _with_readings(f"""
SELECT time, humidity AS value, humidity >= 80 AS is_high FROM readings
WHERE {_WINDOW} AND {_YARD} AND humidity IS NOT NULL ORDER BY time DESC, humidity DESC LIMIT 1
""")
STORED_DOCUMENT_COUNT_SQL = "SELECT COUNT(*) AS readings FROM weather_docs"
WINDOW_READING_COUNT_SQL = _with_readings(f"SELECT COUNT(*) AS readings FROM readings WHERE {_WINDOW}")

REFERENCE_SQL = {
    "temperature_series": YARD_TEMPERATURE_SQL,
    "humidity_series": OUTDOOR_HUMIDITY_SQL,
    "wind_series": WIND_SPEED_SQL,
    "signal_series": LACROSSE_SIGNAL_SQL,
    "combined_temperature_series": THREE_TEMPERATURES_SQL,
    "combined_signal_series": FOUR_SIGNALS_SQL,
    "threshold_bands": TEMPERATURE_BANDS_SQL,
    "series_summary": TEMPERATURE_LEGEND_SQL,
    "humidity_gauge": NEWEST_HUMIDITY_SQL,
    "latest_value": NEWEST_TEMPERATURES_SQL,
    "total_reading_count": STORED_DOCUMENT_COUNT_SQL,
    "range_reading_count": WINDOW_READING_COUNT_SQL,
}
