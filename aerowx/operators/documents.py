"""Stored sensor documents -> typed readings.

A stored document is the JSON text ``{"measurement", "time", "tags", "fields"}``.
Importing parses it once to VARIANT and extracts the columns most queries
use (device id, channel and four measurements) next to the tags and fields
as normalised JSON text.  Rows that cannot be read are kept aside with a
reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions import json_values as J
from aerowx.functions.timefmt import event_time
from aerowx.schemas import MEASURE_TYPE

# Fields kept as typed columns next to the JSON text.
_NUMBERS = ("temperature_F", "humidity", "wind_speed_mph", "rssi")

# Reasons a stored document is set aside, in the order they are tested.
DOC_REJECT_REASONS = ("not_json", "not_object", "no_measurement", "bad_time")


def channel_of(tags: Column, fields: Column) -> Column:
    """The channel tag, else the channel field, as text (older rows carry it as a tag)."""
    return F.coalesce(J.as_text(J.member(tags, "channel")), J.as_text(J.member(fields, "channel")))


def classify_weather_docs(docs: DataFrame) -> DataFrame:
    """All input rows with the reading columns and ``reason`` (NULL when readable).

    One parse serves both the stored readings and the set-aside rows, so a job
    can write the two in a single pass.  The document's parts are extracted in
    their own projection so that each is computed once per row.
    """
    parsed = docs.select(F.col("id"), F.col("data"), J.strict_json(F.col("data")).alias("_doc"))
    doc = F.col("_doc")
    parts = parsed.select(
        "id", "data", "_doc",
        J.member(doc, "tags").alias("_tags"),
        J.member(doc, "fields").alias("_fields"),
        J.member(doc, "time").alias("_time_v"),
        J.member(doc, "measurement").alias("_measurement"),
    ).select(
        "*",
        event_time(F.col("_time_v")).alias("_time"),
        *[J.member(F.col("_fields"), k).alias(f"_f_{k}") for k in _NUMBERS],
    ).select("*", *[J.kind(F.col(f"_f_{k}")).alias(f"_k_{k}") for k in _NUMBERS])
    tags, fields, time_v = F.col("_tags"), F.col("_fields"), F.col("_time_v")

    def number(key: str, dtype: str = MEASURE_TYPE) -> Column:
        return J.as_number(F.col(f"_f_{key}"), dtype, F.col(f"_k_{key}")).alias(key)

    bad_time = time_v.isNotNull() & (J.kind(time_v) != "VOID") & F.col("_time").isNull()
    reason = (
        F.when(doc.isNull(), F.lit("not_json"))
        .when(~J.is_object(doc), F.lit("not_object"))
        .when(F.col("_measurement").isNull(), F.lit("no_measurement"))
        .when(bad_time, F.lit("bad_time"))
    )
    return parts.select(
        "id",
        "data",
        J.as_text(F.col("_measurement")).alias("measurement"),
        F.col("_time").alias("time"),
        J.as_text(J.member(tags, "id")).alias("device_id"),
        channel_of(tags, fields).alias("channel"),
        number("temperature_F"),
        number("humidity"),
        number("wind_speed_mph"),
        number("rssi", "float"),
        F.to_json(tags).alias("tags"),
        F.to_json(fields).alias("fields"),
        F.to_date("_time").alias("event_date"),
        reason.alias("reason"),
    )


def import_weather_docs(docs: DataFrame) -> DataFrame:
    """Readable documents as typed readings (one row per stored row, repeats kept).

    Columns: id, measurement, time, device_id, channel, temperature_F, humidity,
    wind_speed_mph, rssi, tags, fields, event_date.  Catalyst pushes the filter
    on the reason below the parsing projections, repeating the parse inside it;
    jobs over large inputs write both outcomes instead
    (``classify_weather_docs`` with ``aerowx.sources.outcomes.write_outcomes``).
    """
    return (
        classify_weather_docs(docs)
        .where(F.col("reason").isNull())
        .drop("data", "reason")
    )


def weather_doc_rejects(docs: DataFrame) -> DataFrame:
    """Stored rows that cannot be read: id, the raw data and the reason."""
    return (
        classify_weather_docs(docs)
        .where(F.col("reason").isNotNull())
        .select("id", "data", "reason")
    )


def select_fields(readings: DataFrame, names=("temperature_F", "humidity", "wind_speed_mph", "pressure_PSI")) -> DataFrame:
    """id and one decimal column per field name (numeric rules of the import)."""
    fields = J.parse_json(F.col("fields"))
    return readings.select(
        "id", *[J.as_number(J.member(fields, n), MEASURE_TYPE).alias(n) for n in names]
    )


def export_documents(readings: DataFrame) -> DataFrame:
    """Readings back to the stored document shape: id and ``doc`` JSON text.

    ``time`` is written as yyyy-MM-dd HH:mm:ss (with .ffffff only when there is
    a fraction) in the session time zone, or null.
    """
    time_text = F.when(
        F.col("time").isNotNull(),
        F.when(
            F.date_format("time", "SSSSSS") == "000000", F.date_format("time", "yyyy-MM-dd HH:mm:ss")
        ).otherwise(F.date_format("time", "yyyy-MM-dd HH:mm:ss.SSSSSS")),
    )
    doc = F.to_json(
        F.struct(
            F.col("measurement").alias("measurement"),
            time_text.alias("time"),
            J.parse_json(F.col("tags")).alias("tags"),
            J.parse_json(F.col("fields")).alias("fields"),
        ),
        {"ignoreNullFields": "false"},
    )
    return readings.select("id", doc.alias("doc"))
