"""Raw decoder JSON lines -> stored readings, or a reject with a reason.

Each line is one decoder record: a flat JSON object with ``model``, an
optional ``time`` and any number of values.  The record becomes a document:
``model`` is the measurement, keys of the field vocabulary are fields
(``flags`` and ``event`` read as base 16, ``tristate`` as text) and every
other key is a tag.  The checks run in a fixed order and the first failing
one names the reject reason:

``not_json``    blank, truncated or otherwise unparseable (NaN included)
``not_object``  valid JSON that is not an object (``5``, ``[1]``, ``null``)
``no_model``    no ``model`` key (a JSON-null model is accepted)
``bad_time``    a ``time`` that is present, not null and not readable
``no_fields``   nothing left in the fields after conversion

The whole record is handled by map lambdas over ``MAP<STRING, VARIANT>``,
so ingest is a single narrow stage with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions import json_values as J
from aerowx.functions.json_values import strict_json
from aerowx.functions.timefmt import event_time, to_instant, ts_literal
from aerowx.schemas import FIELD_KEYS, HEX_FIELDS, MEASURE_TYPE, TEXT_FIELDS

SENSOR_REJECT_REASONS = ("not_json", "not_object", "no_model", "bad_time", "no_fields")
_ENVELOPE_KEYS = ("model", "time")
# Fields kept as typed columns next to the JSON text.
_NUMBERS = ("temperature_F", "humidity", "wind_speed_mph", "rssi")


def convert_field(key: Column, value: Column) -> Column:
    """Apply the field converters; NULL marks a value that could not be converted."""
    hex_value = J.hex_to_number(value)
    text_value = F.coalesce(J.as_text(value).cast("variant"), value)
    return (
        F.when(key.isin(*HEX_FIELDS), hex_value)
        .when(key.isin(*TEXT_FIELDS), text_value)
        .otherwise(value)
    )


def _staged(lines: DataFrame, as_of, field_keys) -> DataFrame:
    """Decode each line in steps, so that every intermediate value is computed once.

    Each step is its own projection: Catalyst keeps a projection that feeds
    an expensive value to several columns instead of copying it into each.
    """
    keys = list(field_keys)
    doc = strict_json(F.col("line"))
    step1 = lines.select("*", doc.alias("_doc")).select("*", F.col("_doc").try_cast("map<string,variant>").alias("_rec"))
    rest = F.map_filter("_rec", lambda k, v: ~k.isin(*_ENVELOPE_KEYS))
    step2 = step1.select(
        "*",
        F.map_filter(rest, lambda k, v: ~k.isin(*keys)).alias("_tags"),
        F.map_filter(
            F.transform_values(F.map_filter(rest, lambda k, v: k.isin(*keys)), convert_field),
            lambda k, v: v.isNotNull(),
        ).alias("_fields"),
        F.try_element_at("_rec", F.lit("time")).alias("_time_v"),
        F.map_contains_key("_rec", "time").alias("_has_time"),
    )
    step3 = step2.select(
        "*",
        F.when(~F.col("_has_time"), ts_literal(to_instant(as_of)))
        .otherwise(event_time(F.col("_time_v")))
        .alias("_time"),
        *[F.try_element_at("_fields", F.lit(k)).alias(f"_f_{k}") for k in _NUMBERS],
    )
    return step3.select("*", *[J.kind(F.col(f"_f_{k}")).alias(f"_k_{k}") for k in _NUMBERS])


def classify_sensor_lines(lines: DataFrame, as_of, field_keys=FIELD_KEYS) -> DataFrame:
    """Every input line with the reading columns and ``reason`` (NULL when stored).

    Input columns: file_name, line_no, line (others are carried along).
    """
    staged = _staged(lines, as_of, field_keys)
    tags, fields, time_v = F.col("_tags"), F.col("_fields"), F.col("_time_v")

    def field(key: str) -> Column:
        return F.try_element_at(fields, F.lit(key))

    def number(key: str, dtype: str = MEASURE_TYPE) -> Column:
        return J.as_number(F.col(f"_f_{key}"), dtype, F.col(f"_k_{key}")).alias(key)

    bad_time = F.col("_has_time") & (J.kind(time_v) != "VOID") & F.col("_time").isNull()
    reason = (
        F.when(F.col("_doc").isNull(), F.lit("not_json"))
        .when(F.col("_rec").isNull(), F.lit("not_object"))
        .when(~F.map_contains_key("_rec", "model"), F.lit("no_model"))
        .when(bad_time, F.lit("bad_time"))
        .when(F.size(fields) == 0, F.lit("no_fields"))
    )
    return staged.select(
        *[F.col(c) for c in lines.columns],
        J.as_text(F.try_element_at("_rec", F.lit("model"))).alias("measurement"),
        F.col("_time").alias("time"),
        J.as_text(F.try_element_at(tags, F.lit("id"))).alias("device_id"),
        F.coalesce(J.as_text(F.try_element_at(tags, F.lit("channel"))), J.as_text(field("channel"))).alias("channel"),
        number("temperature_F"),
        number("humidity"),
        number("wind_speed_mph"),
        number("rssi", "float"),
        F.to_json(F.to_variant_object(tags)).alias("tags"),
        F.to_json(F.to_variant_object(fields)).alias("fields"),
        F.to_date("_time").alias("event_date"),
        reason.alias("reason"),
    )


STORED_COLUMNS = ("file_name", "line_no", "measurement", "time", "device_id", "tags", "fields")
REJECT_COLUMNS = ("file_name", "line_no", "line", "reason")


def ingest_sensor_lines(lines: DataFrame, as_of) -> DataFrame:
    """Stored readings of the lines: file_name, line_no, measurement, time, device_id, tags, fields.

    For large inputs write both outcomes from ``classify_sensor_lines`` in one
    pass instead: a filter on the reason is pushed below the parse and repeats it.
    """
    return classify_sensor_lines(lines, as_of).where(F.col("reason").isNull()).select(*STORED_COLUMNS)


def sensor_line_rejects(lines: DataFrame, as_of) -> DataFrame:
    """Refused lines, unchanged, with the first failing check."""
    return classify_sensor_lines(lines, as_of).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
