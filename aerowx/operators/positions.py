"""Aircraft positions completed from other messages, and counted on a grid."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.geometry import bearing, distance_km
from aerowx.operators.aircraft import DEFAULT_SLACK, POSITION_COLUMNS, locations

# What other messages of an aircraft tell about a position.
SENT_COLUMNS = ("callsign", "ground_speed", "track", "vertical_rate", "squawk")
# Edge of a grid cell in degrees; a power of two keeps the cells' corners exact.
CELL = 0.125


def _sent(column: str) -> Column:
    return F.nullif(F.col(column), F.lit("")) if column == "callsign" else F.col(column)


def complete_positions(messages: DataFrame, back: dt.timedelta = DEFAULT_SLACK) -> DataFrame:
    """Every position with the callsign, speed, heading, climb rate and squawk its aircraft last sent.

    A position's own value counts first, then the latest one sent in the
    ``back`` before it; of several sent at that time the greatest.  Positions
    without an aircraft or a time have only their own values.

    The search runs within (aircraft, hour), to which the messages of the last
    ``back`` before the hour are added, so that no aircraft's whole history
    meets in one task.  ``back`` must not exceed an hour.
    """
    pad = F.make_dt_interval(secs=F.lit(back.total_seconds()))
    own = messages.select(*POSITION_COLUMNS, *(_sent(c).alias(f"_{c}") for c in SENT_COLUMNS))
    placed = F.col("hex_ident").isNotNull() & F.col("parsed_time").isNotNull()
    tells = reduce(or_, (F.col(c).isNotNull() for c in ("lat", *(f"_{c}" for c in SENT_COLUMNS))))
    hour = F.date_trunc("hour", "parsed_time")
    dealt = own.where(placed & tells).withColumn(
        "_hour", F.explode(F.array_distinct(F.array(hour, F.date_trunc("hour", F.col("parsed_time") + pad))))
    )
    so_far = (
        Window.partitionBy("hex_ident", "_hour")
        .orderBy("parsed_time")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = {
        f"_last_{c}": F.max(
            F.when(F.col(f"_{c}").isNotNull(), F.struct(F.col("parsed_time").alias("time"), F.col(f"_{c}").alias("value")))
        ).over(so_far)
        for c in SENT_COLUMNS
    }

    def known(c: str) -> Column:
        last = F.col(f"_last_{c}")
        return F.coalesce(f"_{c}", F.when(last["time"] >= F.col("parsed_time") - pad, last["value"])).alias(c)

    completed = (
        dealt.withColumns(latest)
        .where(F.col("lat").isNotNull() & (F.col("_hour") == hour))
        .select(*POSITION_COLUMNS, *map(known, SENT_COLUMNS))
    )
    alone = own.where(F.col("lat").isNotNull() & ~placed).select(
        *POSITION_COLUMNS, *(F.col(f"_{c}").alias(c) for c in SENT_COLUMNS)
    )
    return completed.unionByName(alone)


def traffic_density(messages: DataFrame, cell: float = CELL) -> DataFrame:
    """Positions, aircraft and altitude span of each grid cell, named by its south-west corner.

    Positions are counted per cell and aircraft first, which makes the number
    of different aircraft a plain count.
    """
    corner = lambda c: (F.floor(F.col(c).cast("double") / cell) * cell).alias(f"cell_{c}")
    return (
        locations(messages)
        .where(F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
        .groupBy(corner("lat"), corner("lon"), "hex_ident")
        .agg(F.count(F.lit(1)).alias("n"), F.min("altitude").alias("low"), F.max("altitude").alias("high"))
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.sum("n").alias("positions"),
            F.count("hex_ident").alias("aircraft"),
            F.min("low").alias("min_altitude"),
            F.max("high").alias("max_altitude"),
        )
    )


def receiver_range(messages: DataFrame, lat: float, lon: float, sector: int = 10) -> DataFrame:
    """How far a receiver at (lat, lon) hears aircraft, per UTC month and sector of so many degrees.

    ``usual_km`` is the smallest distance that at least 95 % of the positions
    don't exceed.  Positions are counted per kilometre first; only those of the
    kilometre in which this distance lies are ranked, so that no sector's
    positions meet in one task.
    """
    here = F.lit(lat), F.lit(lon)
    keys = ["month", "sector"]
    heard = (
        locations(messages)
        .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
        .select(
            F.trunc("parsed_time", "month").alias("month"),
            (F.floor(bearing(*here, F.col("lat"), F.col("lon")) / sector) * sector).cast("int").alias("sector"),
            distance_km(*here, F.col("lat"), F.col("lon")).alias("km"),
        )
        .withColumn("ring", F.floor("km"))
    )
    whole = Window.partitionBy(*keys)
    reached = lambda c, up_to: F.sum(c).over(whole.orderBy(up_to).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    enough = lambda within: 20 * within >= 19 * F.col("positions")
    rings = (
        heard.groupBy(*keys, "ring")
        .agg(F.count("*").alias("n"), F.max("km").alias("farthest"))
        .select(
            *keys, "ring", "n", reached("n", "ring").alias("within"),
            F.sum("n").over(whole).alias("positions"), F.max("farthest").over(whole).alias("max_km"),
        )
        .where(enough(F.col("within")) & ~enough(F.col("within") - F.col("n")))
        .select(*keys, "ring", "positions", "max_km", (F.col("within") - F.col("n")).alias("nearer"))
    )
    a, b = heard.groupBy(*keys, "ring", "km").agg(F.count("*").alias("n")).alias("a"), rings.alias("b")
    same = F.col("a.month").eqNullSafe(F.col("b.month")) & (F.col("a.sector") == F.col("b.sector")) & (F.col("a.ring") == F.col("b.ring"))
    return (
        a.join(b, same)
        .select("b.month", "b.sector", "positions", "max_km", "nearer", "km", "n")
        .withColumn("within", F.col("nearer") + reached("n", "km"))
        .where(enough(F.col("within")))
        .groupBy(*keys, "positions", "max_km")
        .agg(F.min("km").alias("usual_km"))
    )
