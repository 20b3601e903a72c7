"""Monthly climate report: outdoor statistics, hot and freezing days, rooms.

Every aggregate reads the previous calendar month of readings (both ends
included, as the cron report always has) and skips NULL values.  Averages
are rounded half up to four decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.operators.filters import OUTDOOR, measurement_like, previous_month
from aerowx.schemas import AVERAGE_TYPE

# Rooms of the reporting home, by the tag id of their tower sensor.
ROOMS = {"Living Room": "4127", "Server Room": "2290", "Shed": "731"}
GARAGE = "15008"
# "Days above 90" counts highs strictly above 89; "below freezing" lows strictly below 33.
HOT_ABOVE = 89
FREEZING_BELOW = 33


def rounded_avg(c: str) -> Column:
    return F.avg(c).try_cast(AVERAGE_TYPE)


def _day() -> Column:
    return F.to_date("time")


def _month() -> Column:
    return F.trunc("time", "month")


def outdoor_month(readings: DataFrame, as_of, pattern: str = OUTDOOR) -> DataFrame:
    return previous_month(readings, as_of).where(measurement_like(pattern))


def monthly_outdoor_summary(readings: DataFrame, as_of, pattern: str = OUTDOOR) -> DataFrame:
    """Low, high, average temperature and top wind for the earliest month in range."""
    return (
        outdoor_month(readings, as_of, pattern)
        .groupBy(_month().alias("month"))
        .agg(
            F.min("temperature_F").alias("monthly_low"),
            F.max("temperature_F").alias("monthly_high"),
            rounded_avg("temperature_F").alias("average"),
            F.max("wind_speed_mph").alias("max_wind"),
        )
        .orderBy("month")
        .limit(1)
    )


def outdoor_days(readings: DataFrame, as_of, pattern: str = OUTDOOR) -> DataFrame:
    """One row per day of the report month: the daily statistics every day-level section uses.

    Hot days, freezing days and their counts are all read from this one
    aggregate, so a report that shows them together scans the month once.
    """
    return (
        outdoor_month(readings, as_of, pattern)
        .groupBy(_day().alias("day"))
        .agg(
            F.min("temperature_F").alias("daily_low"),
            F.max("temperature_F").alias("daily_high"),
            rounded_avg("temperature_F").alias("average_temp"),
            F.max("wind_speed_mph").alias("max_wind"),
            rounded_avg("wind_speed_mph").alias("avg_wind"),
        )
    )


def daily_stats_from(days: DataFrame) -> DataFrame:
    return days.orderBy("day")


def hot_days_from(days: DataFrame, above=HOT_ABOVE) -> DataFrame:
    return days.where(F.col("daily_high") > F.lit(above)).select("day", F.col("daily_high").alias("high")).orderBy("day")


def freezing_days_from(days: DataFrame, below=FREEZING_BELOW) -> DataFrame:
    return days.where(F.col("daily_low") < F.lit(below)).select("day", F.col("daily_low").alias("low")).orderBy("day")


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """One row holding the number of rows (0 when there are none)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def daily_outdoor_stats(readings: DataFrame, as_of, pattern: str = OUTDOOR) -> DataFrame:
    return daily_stats_from(outdoor_days(readings, as_of, pattern))


def hot_days(readings: DataFrame, as_of, above=HOT_ABOVE, pattern: str = OUTDOOR) -> DataFrame:
    return hot_days_from(outdoor_days(readings, as_of, pattern), above)


def hot_day_count(readings: DataFrame, as_of, above=HOT_ABOVE, pattern: str = OUTDOOR) -> DataFrame:
    return count_rows(hot_days(readings, as_of, above, pattern), "hot_days")


def freezing_days(readings: DataFrame, as_of, below=FREEZING_BELOW, pattern: str = OUTDOOR) -> DataFrame:
    return freezing_days_from(outdoor_days(readings, as_of, pattern), below)


def freezing_day_count(readings: DataFrame, as_of, below=FREEZING_BELOW, pattern: str = OUTDOOR) -> DataFrame:
    return count_rows(freezing_days(readings, as_of, below, pattern), "freezing_days")


def monthly_room_climate(readings: DataFrame, as_of, rooms: dict[str, str] = ROOMS) -> DataFrame:
    """All rooms in one pass: the room is looked up from the device id."""
    by_id = F.create_map(*[x for name, dev in rooms.items() for x in (F.lit(dev), F.lit(name))])
    return (
        previous_month(readings, as_of)
        .where(F.col("device_id").isin(*rooms.values()))
        .groupBy(F.element_at(by_id, F.col("device_id")).alias("room"), _month().alias("month"))
        .agg(
            F.min("temperature_F").alias("monthly_low"),
            F.max("temperature_F").alias("monthly_high"),
            rounded_avg("temperature_F").alias("average_temp"),
            F.min("humidity").alias("min_humidity"),
            F.max("humidity").alias("max_humidity"),
            rounded_avg("humidity").alias("avg_humidity"),
        )
        .orderBy("room", "month")
    )


def monthly_device_temperature(readings: DataFrame, as_of, device_id: str = GARAGE) -> DataFrame:
    """Temperature statistics of one device (the garage sensor has no humidity)."""
    return (
        previous_month(readings, as_of)
        .where(F.col("device_id") == F.lit(device_id))
        .groupBy(_month().alias("month"))
        .agg(
            F.min("temperature_F").alias("monthly_low"),
            F.max("temperature_F").alias("monthly_high"),
            rounded_avg("temperature_F").alias("average_temp"),
        )
        .orderBy("month")
    )


def _report_months(day: Column, is_first_instant: Column) -> Column:
    """The months whose reports cover a time: its own and, at a month's first instant, the one before."""
    month = F.trunc(day, "month")
    return F.explode(F.when(is_first_instant, F.array(month, F.add_months(month, -1))).otherwise(F.array(month)))


def monthly_figures(readings: DataFrame, messages: DataFrame, pattern: str = OUTDOOR) -> DataFrame:
    """For every month with outdoor readings or messages, what that month's own report says.

    Low, high, average and top wind are of the month alone.  As in the monthly
    report, the first instant of the next month counts towards hot and freezing
    days and the number of messages.
    """
    outdoor = readings.where(measurement_like(pattern) & F.col("time").isNotNull())
    summary = outdoor.groupBy(_month().alias("month")).agg(
        F.min("temperature_F").alias("monthly_low"),
        F.max("temperature_F").alias("monthly_high"),
        rounded_avg("temperature_F").alias("average"),
        F.max("wind_speed_mph").alias("max_wind"),
    )
    extremes = (
        outdoor.groupBy(_day().alias("day"), (F.col("time") == F.date_trunc("month", "time")).alias("first"))
        .agg(F.max("temperature_F").alias("high"), F.min("temperature_F").alias("low"))
        .select(_report_months(F.col("day"), F.col("first")).alias("month"), "day", "high", "low")
        .groupBy("month", "day")
        .agg(F.max("high").alias("high"), F.min("low").alias("low"))
        .groupBy("month")
        .agg(
            F.count_if(F.col("high") > HOT_ABOVE).alias("hot_days"),
            F.count_if(F.col("low") < FREEZING_BELOW).alias("freezing_days"),
        )
    )
    heard = messages.where(F.col("parsed_time").isNotNull()).groupBy(
        F.trunc("parsed_time", "month").alias("own"), (F.col("parsed_time") == F.date_trunc("month", "parsed_time")).alias("first")
    ).agg(F.count("transmission_type").alias("messages"))
    volume = (
        heard.select(_report_months(F.col("own"), F.col("first")).alias("month"), "messages")
        .groupBy("month")
        .agg(F.sum("messages").alias("messages"))
    )
    months = summary.select("month").union(heard.select("own")).distinct()
    none = {"hot_days": 0, "freezing_days": 0, "messages": 0}
    return (
        months.join(summary, "month", "left").join(extremes, "month", "left").join(volume, "month", "left").fillna(none)
    )
