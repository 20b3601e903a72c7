"""Captured SBS-1 lines -> typed aircraft messages, or a reject with a reason.

A line loses carriage returns at either end and is split at every comma
(the format has no quoting).  Only lines of exactly 22 values are messages;
status records (SEL, ID, AIR, STA, CLK), blank lines, noise and lines cut
across reads are ``wrong_count``.  Values are named by position, empty
values become NULL, and every non-NULL value must fit its column type or the
line is ``bad_value``: integers are optionally signed digits within 32 bits,
floats are decimal text, dates are real yyyy/MM/dd dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.schemas import MESSAGE_COLUMNS, MESSAGE_COLUMN_NAMES, SBS_VALUE_COUNT

SBS_REJECT_REASONS = ("wrong_count", "bad_value")
_INT_TEXT = r"^[+-]?[0-9]+\z"
_FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DATE_TEXT = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"


def split_line(line: Column) -> Column:
    return F.split(F.regexp_replace(line, r"^\r+|\r+$", ""), ",", -1)


def typed_value(raw: Column, kind: str) -> Column:
    """A raw value in its column type; NULL if empty or if it does not fit."""
    if kind == "int":
        return F.when(raw.rlike(_INT_TEXT), raw.try_cast("int"))
    if kind == "float":
        return F.when(raw.rlike(_FLOAT_TEXT), raw.try_cast("float"))
    if kind == "date":
        return F.when(raw.rlike(_DATE_TEXT), F.try_to_date(raw, "yyyy/MM/dd"))
    return raw


def classify_sbs_lines(lines: DataFrame, received_at: str | Column = "received_at") -> DataFrame:
    """Every input line with the 23 message columns and ``reason`` (NULL when stored).

    ``received_at`` is the arrival clock: a column of the input (the capture's
    receive time, so replays keep their times) or an expression such as
    ``current_timestamp()`` for a live feed, constant within a micro-batch.
    The split values and their typed forms are separate projections, so each
    value is split, checked and cast once per line.
    """
    clock = F.col(received_at) if isinstance(received_at, str) else received_at
    columns = MESSAGE_COLUMNS[:SBS_VALUE_COUNT]
    split = lines.select("*", split_line(F.col("line")).alias("_parts"), clock.alias("_clock"))
    raw = split.select(
        "*",
        *[F.nullif(F.try_element_at(F.col("_parts"), F.lit(i + 1)), F.lit("")).alias(f"_raw_{name}")
          for i, (name, _) in enumerate(columns)],
    )
    typed = raw.select(
        "*", *[typed_value(F.col(f"_raw_{name}"), kind).alias(name) for name, kind in columns]
    )
    bad = [F.col(f"_raw_{name}").isNotNull() & F.col(name).isNull() for name, kind in columns if kind != "string"]
    reason = (
        F.when(F.size("_parts") != SBS_VALUE_COUNT, F.lit("wrong_count"))
        .when(F.greatest(*bad), F.lit("bad_value"))
    )
    return typed.select(
        *[F.col(c) for c in lines.columns],
        *[F.col(name) for name, _ in columns],
        F.col("_clock").alias("parsed_time"),
        reason.alias("reason"),
    )


def ingest_sbs_lines(lines: DataFrame) -> DataFrame:
    """Stored messages: capture_file, line_no and the 23 message columns."""
    return (
        classify_sbs_lines(lines)
        .where(F.col("reason").isNull())
        .select("capture_file", "line_no", *MESSAGE_COLUMN_NAMES)
    )


def sbs_line_rejects(lines: DataFrame) -> DataFrame:
    """Refused lines, unchanged (carriage returns kept), with the reason."""
    return (
        classify_sbs_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("capture_file", "line_no", "line", "reason")
    )
