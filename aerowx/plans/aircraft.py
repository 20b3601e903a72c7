"""Jobs over the stored aircraft messages (``adsb_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerowx.operators import aircraft as A
from aerowx.operators import positions as P
from aerowx.operators import tracks as T
from aerowx.plans import defaults as D
from aerowx.sources.tables import read_table


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored aircraft message table."""
    return read_table(spark, tables_dir, "adsb_messages")


def label_message_types(spark, tables_dir):
    """Row count per record kind and transmission type, with their names."""
    return A.label_message_types(messages(spark, tables_dir))


def locations(spark, tables_dir):
    """Every message carrying a latitude: aircraft, arrival time, lon, lat, altitude."""
    return A.locations(messages(spark, tables_dir))


def callsigns(spark, tables_dir):
    """First and last arrival of each callsign per aircraft and UTC day."""
    return A.callsigns(messages(spark, tables_dir))


def flights(spark, tables_dir):
    """Positions with every callsign their aircraft used within ten minutes."""
    return A.flights(messages(spark, tables_dir))


def flight_tracks(spark, tables_dir):
    """Per callsign and aircraft: positions, time span and altitude span of its flights."""
    return A.flight_tracks(messages(spark, tables_dir))


def find_callsigns(spark, tables_dir):
    """The first five sightings of callsigns starting with QXA."""
    return A.find_callsigns(messages(spark, tables_dir), "QXA%", 5)


def aircraft_track(spark, tables_dir):
    """The first ten positions of the airport service vehicle F3A9C0."""
    return A.aircraft_track(messages(spark, tables_dir), "F3A9C0", 10)


def recent_points(spark, tables_dir):
    """WKT map points of all positions in the 24 hours before the weekly report time."""
    return A.recent_points(messages(spark, tables_dir), D.WEEKLY_AS_OF)


def latest_messages(spark, tables_dir):
    """The five most recently arrived messages, in a total order."""
    return A.latest_messages(messages(spark, tables_dir), 5)


def daily_message_counts(spark, tables_dir):
    """Messages with a transmission type per arrival day of the report month."""
    return A.daily_message_counts(messages(spark, tables_dir), D.MONTHLY_AS_OF)


def number_positions(spark, tables_dir):
    """Each aircraft's positions numbered from one in arrival order."""
    return T.number_positions(messages(spark, tables_dir))


def next_position(spark, tables_dir):
    """Each position with its aircraft's following position."""
    return T.next_position(messages(spark, tables_dir)).drop("lon", "lat")


def track_segments(spark, tables_dir):
    """WKT line segments between each aircraft's consecutive positions."""
    return T.track_segments(messages(spark, tables_dir))


def flight_sessions(spark, tables_dir):
    """Each aircraft's track broken into flights at silences over 30 minutes."""
    return T.flight_sessions(messages(spark, tables_dir))


def flight_callsign_sessions(spark, tables_dir):
    """Each flight with every callsign heard from ten minutes before it to ten minutes after it."""
    return T.flight_callsign_sessions(messages(spark, tables_dir))


def complete_positions(spark, tables_dir):
    """Every position with the callsign, speed, heading, climb rate and squawk last sent before it."""
    return P.complete_positions(messages(spark, tables_dir))


def traffic_density(spark, tables_dir):
    """Positions, aircraft and altitude span per cell of an eighth of a degree."""
    return P.traffic_density(messages(spark, tables_dir))


def receiver_range(spark, tables_dir):
    """Farthest and usual distance of the positions heard, per month and sector of ten degrees."""
    return P.receiver_range(messages(spark, tables_dir), *D.RECEIVER)


# Reference SQL (DuckDB) over the ``adsb_messages`` table, used by the tests to
# check the Spark jobs.  Arrival times are stored with a zone; the Spark jobs
# return UTC instants, so the SQL renders them as UTC timestamps.

MESSAGE_COUNTS_BY_TYPE_SQL = """
SELECT message_type, transmission_type,
       CASE message_type WHEN 'SEL' THEN 'SELECTION_CHANGE' WHEN 'ID' THEN 'NEW_ID'
            WHEN 'AIR' THEN 'NEW_AIRCRAFT' WHEN 'STA' THEN 'STATUS_AIRCRAFT'
            WHEN 'CLK' THEN 'CLICK' WHEN 'MSG' THEN 'TRANSMISSION' END AS message_name,
       CASE transmission_type WHEN 1 THEN 'ES_IDENT_AND_CATEGORY' WHEN 2 THEN 'ES_SURFACE_POS'
            WHEN 3 THEN 'ES_AIRBORNE_POS' WHEN 4 THEN 'ES_AIRBORNE_VEL' WHEN 5 THEN 'SURVEILLANCE_ALT'
            WHEN 6 THEN 'SURVEILLANCE_ID' WHEN 7 THEN 'AIR_TO_AIR' WHEN 8 THEN 'ALL_CALL_REPLY' END AS transmission_name,
       COUNT(*) AS messages
FROM adsb_messages
GROUP BY message_type, transmission_type
"""

POSITIONS_SQL = """
SELECT hex_ident, timezone('UTC', parsed_time) AS parsed_time, lon, lat, altitude
FROM adsb_messages WHERE lat IS NOT NULL
"""

_CALLSIGN_ROWS = """
SELECT callsign, hex_ident, CAST(timezone('UTC', parsed_time) AS DATE) AS date_seen,
       MIN(parsed_time) AS first_seen, MAX(parsed_time) AS last_seen
FROM adsb_messages WHERE callsign <> ''
GROUP BY callsign, hex_ident, CAST(timezone('UTC', parsed_time) AS DATE)
"""

CALLSIGN_SIGHTINGS_SQL = f"""
SELECT callsign, hex_ident, date_seen, timezone('UTC', first_seen) AS first_seen,
       timezone('UTC', last_seen) AS last_seen
FROM ({_CALLSIGN_ROWS}) cs
"""

_FLIGHT_ROWS = f"""
SELECT DISTINCT l.hex_ident, l.parsed_time, l.lon, l.lat, l.altitude, cs.callsign
FROM (SELECT hex_ident, parsed_time, lon, lat, altitude FROM adsb_messages WHERE lat IS NOT NULL) l
JOIN ({_CALLSIGN_ROWS}) cs
  ON l.hex_ident = cs.hex_ident
 AND l.parsed_time >= cs.first_seen - INTERVAL 10 MINUTE
 AND l.parsed_time <= cs.last_seen + INTERVAL 10 MINUTE
"""

POSITIONS_WITH_CALLSIGNS_SQL = f"""
SELECT hex_ident, timezone('UTC', parsed_time) AS parsed_time, lon, lat, altitude, callsign
FROM ({_FLIGHT_ROWS}) f
"""

FLIGHT_SUMMARY_SQL = f"""
SELECT callsign, hex_ident, COUNT(*) AS positions,
       timezone('UTC', MIN(parsed_time)) AS first_time, timezone('UTC', MAX(parsed_time)) AS last_time,
       MIN(altitude) AS min_altitude, MAX(altitude) AS max_altitude
FROM ({_FLIGHT_ROWS}) f
GROUP BY callsign, hex_ident
"""

QXA_SIGHTINGS_SQL = f"""
SELECT * FROM ({CALLSIGN_SIGHTINGS_SQL}) s
WHERE callsign LIKE 'QXA%'
ORDER BY first_seen NULLS LAST, callsign NULLS LAST, hex_ident NULLS LAST,
         date_seen NULLS LAST, last_seen NULLS LAST
LIMIT 5
"""

SERVICE_VEHICLE_TRACK_SQL = f"""
SELECT * FROM ({POSITIONS_SQL}) p
WHERE hex_ident = 'F3A9C0'
ORDER BY parsed_time NULLS LAST, lon NULLS LAST, lat NULLS LAST, altitude NULLS LAST
LIMIT 10
"""

_POINT = "'POINT(' || CAST(CAST(lon AS DECIMAL(38,5)) AS VARCHAR) || ' ' || CAST(CAST(lat AS DECIMAL(38,5)) AS VARCHAR) || ')'"

LAST_DAY_POINTS_SQL = f"""
SELECT hex_ident, {_POINT} AS point, 4326 AS srid
FROM adsb_messages
WHERE lat IS NOT NULL
  AND parsed_time BETWEEN TIMESTAMPTZ '2026-11-30 00:00:00+00' AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
"""

NEWEST_MESSAGES_SQL = """
SELECT message_type, transmission_type, session_id, aircraft_id, hex_ident, flight_id,
       generated_date, generated_time, logged_date, logged_time, callsign, altitude,
       ground_speed, track, lat, lon, vertical_rate, squawk, alert, emergency, spi,
       is_on_ground, timezone('UTC', parsed_time) AS parsed_time
FROM adsb_messages
ORDER BY parsed_time DESC NULLS LAST, message_type NULLS LAST, transmission_type NULLS LAST,
         session_id NULLS LAST, aircraft_id NULLS LAST, hex_ident NULLS LAST, flight_id NULLS LAST,
         generated_date NULLS LAST, generated_time NULLS LAST, logged_date NULLS LAST,
         logged_time NULLS LAST, callsign NULLS LAST, altitude NULLS LAST, ground_speed NULLS LAST,
         track NULLS LAST, lat NULLS LAST, lon NULLS LAST, vertical_rate NULLS LAST, squawk NULLS LAST,
         alert NULLS LAST, emergency NULLS LAST, spi NULLS LAST, is_on_ground NULLS LAST
LIMIT 5
"""

_NUMBERED = f"""
SELECT hex_ident,
       row_number() OVER w AS num,
       parsed_time, lon, lat, altitude,
       lead(parsed_time) OVER w AS next_parsed_time,
       lead(lon) OVER w AS next_lon,
       lead(lat) OVER w AS next_lat,
       lead(altitude) OVER w AS next_altitude
FROM ({POSITIONS_SQL}) p
WINDOW w AS (PARTITION BY hex_ident
             ORDER BY parsed_time NULLS LAST, lon NULLS LAST, lat NULLS LAST, altitude NULLS LAST)
"""

NUMBERED_POSITIONS_SQL = f"""
SELECT hex_ident, num, parsed_time, lon, lat, altitude FROM ({_NUMBERED}) n
"""

FOLLOWING_POSITIONS_SQL = f"""
SELECT hex_ident, num, parsed_time, next_parsed_time, next_lon, next_lat, next_altitude FROM ({_NUMBERED}) n
"""

_NEXT_PAIR = "CAST(CAST(next_lon AS DECIMAL(38,5)) AS VARCHAR) || ' ' || CAST(CAST(next_lat AS DECIMAL(38,5)) AS VARCHAR)"
_PAIR = "CAST(CAST(lon AS DECIMAL(38,5)) AS VARCHAR) || ' ' || CAST(CAST(lat AS DECIMAL(38,5)) AS VARCHAR)"

TRACK_LINES_SQL = f"""
SELECT hex_ident, num, 'LINESTRING(' || {_PAIR} || ', ' || {_NEXT_PAIR} || ')' AS segment, 4326 AS srid
FROM ({_NUMBERED}) n
WHERE next_lon IS NOT NULL AND next_lat IS NOT NULL
"""

NOVEMBER_DAILY_MESSAGES_SQL = """
SELECT CAST(timezone('UTC', parsed_time) AS DATE) AS day, COUNT(transmission_type) AS messages
FROM adsb_messages
WHERE parsed_time BETWEEN TIMESTAMPTZ '2026-11-01 00:00:00+00' AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY 1
"""

_TIMED = "SELECT * FROM adsb_messages WHERE lat IS NOT NULL AND hex_ident IS NOT NULL AND parsed_time IS NOT NULL"

FLIGHTS_WITH_CALLSIGNS_SQL = f"""
WITH gaps AS (
  SELECT *, parsed_time - lag(parsed_time) OVER (PARTITION BY hex_ident ORDER BY parsed_time) > INTERVAL 30 MINUTE AS breaks
  FROM ({_TIMED}) t
), numbered AS (
  SELECT *, SUM(CASE WHEN breaks THEN 1 ELSE 0 END) OVER (PARTITION BY hex_ident ORDER BY parsed_time) AS flight FROM gaps
), flown AS (
  SELECT hex_ident, flight, MIN(parsed_time) AS a, MAX(parsed_time) AS b, COUNT(*) AS positions,
         MIN(altitude) AS low, MAX(altitude) AS high
  FROM numbered GROUP BY hex_ident, flight
)
SELECT f.hex_ident, timezone('UTC', a) AS flight_start, timezone('UTC', b) AS flight_end, m.callsign, positions, low, high,
       timezone('UTC', MIN(m.parsed_time)) AS first_heard, timezone('UTC', MAX(m.parsed_time)) AS last_heard
FROM flown f JOIN adsb_messages m
  ON m.hex_ident = f.hex_ident AND m.callsign <> ''
 AND m.parsed_time BETWEEN a - INTERVAL 10 MINUTE AND b + INTERVAL 10 MINUTE
GROUP BY f.hex_ident, a, b, m.callsign, positions, low, high
"""


COMPLETED_POSITIONS_SQL = """
WITH l AS (SELECT row_number() OVER () AS n, * FROM adsb_messages WHERE lat IS NOT NULL),
near AS (
  SELECT l.n, m.* FROM l JOIN adsb_messages m
    ON m.hex_ident = l.hex_ident AND m.parsed_time BETWEEN l.parsed_time - INTERVAL 10 MINUTE AND l.parsed_time
), sent AS (
  SELECT n,
    (MAX({'t': parsed_time, 'v': callsign}) FILTER (callsign <> '')).v AS callsign,
    (MAX({'t': parsed_time, 'v': ground_speed}) FILTER (ground_speed IS NOT NULL)).v AS ground_speed,
    (MAX({'t': parsed_time, 'v': track}) FILTER (track IS NOT NULL)).v AS track,
    (MAX({'t': parsed_time, 'v': vertical_rate}) FILTER (vertical_rate IS NOT NULL)).v AS vertical_rate,
    (MAX({'t': parsed_time, 'v': squawk}) FILTER (squawk IS NOT NULL)).v AS squawk
  FROM near GROUP BY n
)
SELECT l.hex_ident, timezone('UTC', l.parsed_time) AS parsed_time, l.lon, l.lat, l.altitude,
       COALESCE(NULLIF(l.callsign, ''), s.callsign), COALESCE(l.ground_speed, s.ground_speed),
       COALESCE(l.track, s.track), COALESCE(l.vertical_rate, s.vertical_rate), COALESCE(l.squawk, s.squawk)
FROM l LEFT JOIN sent s USING (n)
"""

POSITIONS_PER_CELL_SQL = """
SELECT FLOOR(CAST(lat AS DOUBLE) * 8) / 8 AS cell_lat, FLOOR(CAST(lon AS DOUBLE) * 8) / 8 AS cell_lon,
       COUNT(*) AS positions, COUNT(DISTINCT hex_ident) AS aircraft, MIN(altitude), MAX(altitude)
FROM adsb_messages WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
GROUP BY 1, 2
"""

RANGE_PER_MONTH_AND_SECTOR_SQL = """
WITH heard AS (
    SELECT date_trunc('month', parsed_time AT TIME ZONE 'UTC')::DATE AS month, radians(44.95) AS a, radians(lat::DOUBLE) AS b,
           radians(lon::DOUBLE + 93.35) AS across
    FROM adsb_messages WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), placed AS (
    SELECT month, degrees(atan2(sin(across) * cos(b), cos(a) * sin(b) - sin(a) * cos(b) * cos(across))) AS bearing,
           2 * 6371 * asin(least(1, sqrt(sin((b - a) / 2) ** 2 + cos(a) * cos(b) * sin(across / 2) ** 2))) AS km
    FROM heard
)
SELECT month, (floor((CASE WHEN bearing < 0 THEN bearing + 360 ELSE bearing END) / 10) * 10)::INT % 360 AS sector,
       count(*) AS positions, max(km) AS max_km, quantile_disc(km, 0.95) AS usual_km
FROM placed GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "receiver_range": RANGE_PER_MONTH_AND_SECTOR_SQL,
    "flight_callsign_sessions": FLIGHTS_WITH_CALLSIGNS_SQL,
    "complete_positions": COMPLETED_POSITIONS_SQL,
    "traffic_density": POSITIONS_PER_CELL_SQL,
    "label_message_types": MESSAGE_COUNTS_BY_TYPE_SQL,
    "locations": POSITIONS_SQL,
    "callsigns": CALLSIGN_SIGHTINGS_SQL,
    "flights": POSITIONS_WITH_CALLSIGNS_SQL,
    "flight_tracks": FLIGHT_SUMMARY_SQL,
    "find_callsigns": QXA_SIGHTINGS_SQL,
    "aircraft_track": SERVICE_VEHICLE_TRACK_SQL,
    "recent_points": LAST_DAY_POINTS_SQL,
    "latest_messages": NEWEST_MESSAGES_SQL,
    "number_positions": NUMBERED_POSITIONS_SQL,
    "next_position": FOLLOWING_POSITIONS_SQL,
    "track_segments": TRACK_LINES_SQL,
    "daily_message_counts": NOVEMBER_DAILY_MESSAGES_SQL,
}
