"""Table layouts and the sensor field vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

# The 70 decoder keys that are measurements ("fields"); every other key of a
# sensor record except model and time is a tag.  Case-sensitive, as decoded.
FIELD_KEYS = (
    "maybetemp", "temperature", "temperature_C", "temperature_C1", "temperature_C2",
    "temperature_F", "ptemperature_C",
    "pressure_bar", "pressure_hPa", "pressure_PSI",
    "humidity", "phumidity", "moisture",
    "windstrength", "gust", "average", "speed", "wind_gust", "wind_speed",
    "wind_speed_mph", "wind_avg_mi_h", "wind_avg_m_s", "wind_avg_km_h",
    "winddirection", "direction", "wind_direction", "wind_dir_deg", "wind_dir",
    "rssi", "snr",
    "battery", "battery_ok", "battery_mV", "battery_V",
    "rain", "rain_rate", "rain_rate_in_h", "rain_rate_mm_h", "total_rain", "rain_total",
    "rainfall_accumulation", "raincounter_raw",
    "status", "state", "tristate", "button1", "button2", "button3", "button4",
    "flags", "event", "cmd", "cmd_id", "code", "power0", "power1", "power2",
    "dim_value", "depth", "depth_cm", "energy", "data", "repeat", "current",
    "interval", "mic", "channel",
    "heating", "heating_temp", "water",
)

# Fields whose value is converted on ingest: read as base-16 text, or kept as text.
HEX_FIELDS = ("flags", "event")
TEXT_FIELDS = ("tristate",)

# The stored aircraft message table: the 22 values of an SBS-1 line, in line
# order, plus the arrival time added on ingest.
MESSAGE_COLUMNS = (
    ("message_type", "string"),
    ("transmission_type", "int"),
    ("session_id", "string"),
    ("aircraft_id", "string"),
    ("hex_ident", "string"),
    ("flight_id", "string"),
    ("generated_date", "date"),
    ("generated_time", "string"),
    ("logged_date", "date"),
    ("logged_time", "string"),
    ("callsign", "string"),
    ("altitude", "int"),
    ("ground_speed", "int"),
    ("track", "int"),
    ("lat", "float"),
    ("lon", "float"),
    ("vertical_rate", "float"),
    ("squawk", "string"),
    ("alert", "int"),
    ("emergency", "int"),
    ("spi", "int"),
    ("is_on_ground", "int"),
    ("parsed_time", "timestamp"),
)
MESSAGE_COLUMN_NAMES = tuple(name for name, _ in MESSAGE_COLUMNS)
SBS_VALUE_COUNT = 22

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "float": T.FloatType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}

MESSAGES_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in MESSAGE_COLUMNS]
)

SENSOR_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("line", T.StringType(), True),
])

SBS_LINES_SCHEMA = T.StructType([
    T.StructField("capture_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("line", T.StringType(), True),
])

WEATHER_DOCS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("info", T.StringType(), True),
    T.StructField("data", T.StringType(), True),
])

MEASURE_TYPE = "decimal(18,6)"
AVERAGE_TYPE = "decimal(7,4)"

# Typed columns of a stored reading, in table order.
READING_COLUMNS = (
    "id", "measurement", "time", "device_id", "channel", "temperature_F", "humidity",
    "wind_speed_mph", "rssi", "tags", "fields", "event_date",
)
