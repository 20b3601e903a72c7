"""Batch ingest jobs: the raw feeds and the stored documents into tables.

Each ingest writes its stored and rejected rows once per input, in one pass,
under the session's checkpoint folder; the jobs below read the stored or
the rejected half back from that output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators import sbs_ingest, sensor_ingest
from aerowx.plans import defaults as D
from aerowx.plans.readings import imported_documents, readings
from aerowx.schemas import MESSAGE_COLUMN_NAMES
from aerowx.sources.materialized import written_once
from aerowx.sources.outcomes import (
    REJECTED, STORED, next_id_base, read_outcome, with_outcome, with_row_ids, write_outcomes,
)
from aerowx.sources.tables import read_table, spread, table_path


def run_ingest_sensor_lines(spark: SparkSession, lines: DataFrame, path: str, as_of) -> None:
    """Raw sensor lines -> readings with unique ids, plus rejects (raw line and reason)."""
    numbered, _ = with_row_ids(lines, next_id_base(spark, path))
    classified = sensor_ingest.classify_sensor_lines(numbered, as_of)
    write_outcomes(with_outcome(classified, "line"), path, "event_date")


def run_ingest_sbs_lines(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Captured SBS-1 lines -> messages partitioned by parsed_date, plus rejects."""
    classified = sbs_ingest.classify_sbs_lines(lines).withColumn("parsed_date", F.to_date("parsed_time"))
    write_outcomes(with_outcome(classified, "line"), path, "parsed_date")


def import_weather_docs(spark, tables_dir):
    """Typed readings of every readable stored document (the import, written once per input)."""
    return readings(spark, tables_dir)


def weather_doc_rejects(spark, tables_dir):
    """Stored documents the import sets aside: id, raw data and reason."""
    return read_outcome(spark, imported_documents(spark, tables_dir), REJECTED).select("id", "data", "reason")


def ingested_sensor_lines(spark, tables_dir) -> str:
    """Folder of the sensor-line ingest (readings and rejects) for this input."""
    def write(path: str) -> None:
        run_ingest_sensor_lines(spark, spread(read_table(spark, tables_dir, "sensor_lines")), path, D.INGEST_AS_OF)

    return written_once(spark, "sensor_ingest", table_path(tables_dir, "sensor_lines"), write)


def ingested_sbs_lines(spark, tables_dir) -> str:
    """Folder of the SBS-1 ingest (messages and rejects) for this input."""
    def write(path: str) -> None:
        run_ingest_sbs_lines(spark, spread(read_table(spark, tables_dir, "sbs_lines")), path)

    return written_once(spark, "sbs_ingest", table_path(tables_dir, "sbs_lines"), write)


def ingest_sensor_lines(spark, tables_dir):
    """Readings parsed from the raw decoder lines: key, measurement, time, device, tags, fields."""
    path = ingested_sensor_lines(spark, tables_dir)
    return read_outcome(spark, path, STORED).select(*sensor_ingest.STORED_COLUMNS)


def sensor_line_rejects(spark, tables_dir):
    """Raw decoder lines the ingest refuses, unchanged, with the first failing check."""
    path = ingested_sensor_lines(spark, tables_dir)
    return read_outcome(spark, path, REJECTED).select(*sensor_ingest.REJECT_COLUMNS)


def ingest_sbs_lines(spark, tables_dir):
    """Typed aircraft messages parsed from the captured SBS-1 lines, with their line keys."""
    path = ingested_sbs_lines(spark, tables_dir)
    return read_outcome(spark, path, STORED).select("capture_file", "line_no", *MESSAGE_COLUMN_NAMES)


def sbs_line_rejects(spark, tables_dir):
    """Captured SBS-1 lines the ingest refuses, unchanged, with the reason."""
    path = ingested_sbs_lines(spark, tables_dir)
    return read_outcome(spark, path, REJECTED).select("capture_file", "line_no", "line", "reason")




# Reference SQL (DuckDB) for the SBS-1 ingest, used by the tests: the same
# split, naming and type rules stated with DuckDB's string functions.
def _sbs_value(i: int) -> str:
    return f"NULLIF(parts[{i + 1}], '')"


def _sbs_typed(i: int, kind: str) -> str:
    v = _sbs_value(i)
    if kind == "int":
        return f"CASE WHEN regexp_matches({v}, '^[+-]?[0-9]+$') THEN TRY_CAST({v} AS INTEGER) END"
    if kind == "float":
        return f"CASE WHEN regexp_matches({v}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST({v} AS FLOAT) END"
    if kind == "date":
        return f"CASE WHEN regexp_matches({v}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') THEN CAST(try_strptime({v}, '%Y/%m/%d') AS DATE) END"
    return v


def _sbs_sql() -> tuple[str, str]:
    from aerowx.schemas import MESSAGE_COLUMNS, SBS_VALUE_COUNT

    typed = [(name, kind, _sbs_typed(i, kind), _sbs_value(i)) for i, (name, kind) in enumerate(MESSAGE_COLUMNS[:SBS_VALUE_COUNT])]
    bad = " OR ".join(f"({raw} IS NOT NULL AND {expr} IS NULL)" for _, kind, expr, raw in typed if kind != "string")
    split = f"""
      SELECT capture_file, line_no, received_at, line,
             string_split(regexp_replace(line, '^\\r+|\\r+$', '', 'g'), ',') AS parts
      FROM sbs_lines"""
    cols = ", ".join(f"{expr} AS {name}" for name, _, expr, _ in typed)
    stored = f"""
SELECT capture_file, line_no, {cols}, timezone('UTC', received_at) AS parsed_time
FROM ({split}) s
WHERE len(parts) = {SBS_VALUE_COUNT} AND NOT ({bad})
"""
    rejected = f"""
SELECT capture_file, line_no, line,
       CASE WHEN len(parts) <> {SBS_VALUE_COUNT} THEN 'wrong_count' ELSE 'bad_value' END AS reason
FROM ({split}) s
WHERE len(parts) <> {SBS_VALUE_COUNT} OR ({bad})
"""
    return stored, rejected


STORED_SBS_MESSAGES_SQL, REFUSED_SBS_LINES_SQL = _sbs_sql()


def _refused_documents_sql() -> str:
    from aerowx.plans.readings import _TIME_PATTERN

    return f"""
WITH docs AS (
  SELECT id, data, CASE WHEN json_valid(data) THEN CAST(data AS JSON) END AS j FROM weather_docs
), checked AS (
  SELECT id, data, j, json_type(j, '$.time') AS t_type, json_extract_string(j, '$.time') AS t FROM docs
)
SELECT id, data,
       CASE WHEN j IS NULL THEN 'not_json'
            WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
            WHEN json_extract(j, '$.measurement') IS NULL THEN 'no_measurement'
            ELSE 'bad_time' END AS reason
FROM checked
WHERE j IS NULL OR json_type(j) <> 'OBJECT' OR json_extract(j, '$.measurement') IS NULL
   OR (t_type IS NOT NULL AND t_type <> 'NULL' AND NOT (t_type = 'VARCHAR' AND regexp_matches(t, '{_TIME_PATTERN}')
       AND TRY_CAST(regexp_extract(t, '{_TIME_PATTERN}', 1) || ' ' || regexp_extract(t, '{_TIME_PATTERN}', 2)
           || COALESCE(NULLIF(replace(regexp_extract(t, '{_TIME_PATTERN}', 4), 'Z', '+00:00'), ''), '+00:00') AS TIMESTAMPTZ) IS NOT NULL))
"""


REFUSED_DOCUMENTS_SQL = _refused_documents_sql()

REFERENCE_SQL = {
    "ingest_sbs_lines": STORED_SBS_MESSAGES_SQL,
    "sbs_line_rejects": REFUSED_SBS_LINES_SQL,
    "weather_doc_rejects": REFUSED_DOCUMENTS_SQL,
}
