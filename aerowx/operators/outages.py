"""Times when a whole feed fell silent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SILENCE = dt.timedelta(hours=1)


def feed_outages(times: DataFrame, silence: dt.timedelta = SILENCE) -> DataFrame:
    """Neighbouring times of a feed that lie more than ``silence`` apart.

    ``times`` has (feed, time).  Times within one span of length ``silence`` are
    never that far apart, so each span is reduced to its first and last time,
    and only those few rows are put in order.
    """
    length = silence // dt.timedelta(microseconds=1)
    spans = (
        times.where(F.col("time").isNotNull())
        .groupBy("feed", F.floor(F.unix_micros("time") / length).alias("span"))
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
    )
    before = F.lag("last").over(Window.partitionBy("feed").orderBy("span"))
    silent = F.unix_micros("first_after") - F.unix_micros("last_before")
    return (
        spans.select("feed", before.alias("last_before"), F.col("first").alias("first_after"))
        .where(silent > length)
        .withColumn("seconds", silent / 1_000_000)
    )
