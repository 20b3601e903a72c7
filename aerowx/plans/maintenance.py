"""Maintenance jobs: deduplication, retention, compaction and column statistics."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerowx.operators import documents, maintenance as M
from aerowx.plans import defaults as D
from aerowx.plans.readings import readings
from aerowx.schemas import MESSAGE_COLUMN_NAMES
from aerowx.session import work_dir
from aerowx.sources.catalog import refresh_statistics, rewrite_table
from aerowx.sources.partitions import compact_partitions, remove_rows
from aerowx.sources.tables import read_table


def dedup_readings(spark, tables_dir):
    """Stored documents with repeats removed, keeping the lowest id of each."""
    return M.dedup_documents(read_table(spark, tables_dir, "weather_docs"))


def dedup_audit(spark, tables_dir):
    """Row counts before and after deduplication and the number removed."""
    docs = read_table(spark, tables_dir, "weather_docs")
    return M.dedup_audit(docs, M.dedup_documents(docs))


def apply_retention(spark, tables_dir):
    """Messages left after expiring old air-to-air and all-call messages."""
    return M.apply_retention(read_table(spark, tables_dir, "adsb_messages"), D.MONTHLY_AS_OF)


def compact_table(spark, tables_dir):
    """Rewrite the messages into a date-partitioned table of few large files.

    AQE's rebalance splits a busy day over several tasks (and files) while
    quiet days end up in one file each.  The row count is checked before
    the compacted table is returned.
    """
    messages = read_table(spark, tables_dir, "adsb_messages")
    path = work_dir(spark, "compact_table")
    (
        messages.withColumn("parsed_date", F.to_date("parsed_time"))
        .hint("rebalance", "parsed_date")
        .write.partitionBy("parsed_date")
        .parquet(path)
    )
    compacted = spark.read.parquet(path).select(*MESSAGE_COLUMN_NAMES)
    before, after = messages.count(), compacted.count()
    if before != after:
        raise RuntimeError(f"compaction wrote {after} rows for {before}")
    return compacted


def table_column_stats(spark, tables_dir):
    """Per column of the message table: rows, NULLs and approximate distinct values."""
    return M.column_stats(read_table(spark, tables_dir, "adsb_messages").select(*MESSAGE_COLUMN_NAMES))


def export_readings_json(spark, tables_dir):
    """Readings as stored JSON documents (measurement, time, tags, fields), also written as JSON-lines files."""
    docs = documents.export_documents(readings(spark, tables_dir))
    docs.select("doc").write.text(work_dir(spark, "export_readings_json"))
    return docs


def dedup_table(spark, documents_table: str) -> dict:
    """Replace a stored-document table (id, data) by its deduplicated rows; returns the audit counts."""
    result = rewrite_table(spark, documents_table, M.dedup_documents, M.distinct_documents)
    refresh_statistics(spark, documents_table)
    return {"pre_migrate": result["before"], "post_migrate": result["after"], "removed": result["before"] - result["after"]}


def expire_messages(spark, messages_table: str, as_of) -> dict:
    """Delete expired air-to-air and all-call messages, rewriting only the dates that hold any."""
    before = spark.table(messages_table).count()
    done = remove_rows(spark, messages_table, M.expired(as_of))
    refresh_statistics(spark, messages_table)
    return {"table": messages_table, "before": before, "after": before - done["removed"]} | done


def compact_messages(spark, messages_table: str) -> dict:
    """Pack the dates of the message table that lie in too many files into few large ones, rows unchanged."""
    before = spark.table(messages_table).count()
    done = compact_partitions(spark, messages_table)
    refresh_statistics(spark, messages_table)
    return {"table": messages_table, "before": before, "after": spark.table(messages_table).count()} | done


def nightly_maintenance(spark, readings_table: str, messages_table: str, as_of, pause=None, resume=None) -> list[dict]:
    """The nightly run over catalog tables, in the order the operators need.

    ``pause`` and ``resume`` stop and restart ingest (for example the
    streaming queries writing into the tables); the rewrites must not race
    with appends.  Returns one record per step with its row counts.
    """
    if pause:
        pause()
    try:
        documents = rewrite_table(spark, readings_table, M.dedup_documents, M.distinct_documents)
        refresh_statistics(spark, readings_table)
        return [documents, expire_messages(spark, messages_table, as_of), compact_messages(spark, messages_table)]
    finally:
        if resume:
            resume()


# Reference SQL (DuckDB) for the row-preserving maintenance jobs, used by the tests.
_ALL_MESSAGE_COLUMNS = """message_type, transmission_type, session_id, aircraft_id, hex_ident, flight_id,
       generated_date, generated_time, logged_date, logged_time, callsign, altitude,
       ground_speed, track, lat, lon, vertical_rate, squawk, alert, emergency, spi,
       is_on_ground, timezone('UTC', parsed_time) AS parsed_time"""

RETAINED_MESSAGES_SQL = f"""
SELECT {_ALL_MESSAGE_COLUMNS} FROM adsb_messages
WHERE NOT COALESCE(transmission_type IN (7, 8) AND parsed_time < TIMESTAMPTZ '2026-11-15 00:00:00+00', false)
"""

ALL_MESSAGES_SQL = f"SELECT {_ALL_MESSAGE_COLUMNS} FROM adsb_messages"

REFERENCE_SQL = {
    "apply_retention": RETAINED_MESSAGES_SQL,
    "compact_table": ALL_MESSAGES_SQL,
}
