"""Scheduled reports assembled from the operators: monthly, weekly and dashboard.

A report is returned as one table of ``(section, position, row)`` where
``row`` is the JSON text of one result row of that section, so that every
section is computed by a single Spark job and the report can be printed,
mailed or stored as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.operators import aircraft as A
from aerowx.operators import anomalies as N
from aerowx.operators import reports as R
from aerowx.plans import defaults as D
from aerowx.plans.aircraft import messages
from aerowx.plans.readings import readings
from aerowx.session import ensure_checkpoint_dir
from aerowx.sources.tables import read_table
from aerowx.streaming.panels import dashboard_panels as panels


def report_sections(sections: dict[str, DataFrame]) -> DataFrame:
    """Stack result tables as (section, position, row JSON); positions keep each section's order."""
    out = None
    for i, (name, df) in enumerate(sections.items()):
        rows = df.select(
            F.lit(name).alias("section"),
            F.lit(i).alias("position"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def monthly_report(spark, tables_dir, as_of=D.MONTHLY_AS_OF):
    """The cron report for the month before ``as_of``: climate, extremes, rooms, aircraft volume."""
    r = readings(spark, tables_dir)
    # The day rows feed five sections; the aggregate is at most a month of
    # rows, so it is computed once and checkpointed rather than rescanned.
    ensure_checkpoint_dir(spark)
    days = R.outdoor_days(r, as_of).checkpoint()
    hot, freezing = R.hot_days_from(days), R.freezing_days_from(days)
    return report_sections({
        "outdoor_summary": R.monthly_outdoor_summary(r, as_of),
        "daily_outdoor_stats": R.daily_stats_from(days),
        "hot_day_count": R.count_rows(hot, "hot_days"),
        "hot_days": hot,
        "freezing_day_count": R.count_rows(freezing, "freezing_days"),
        "freezing_days": freezing,
        "room_climate": R.monthly_room_climate(r, as_of),
        "garage_temperature": R.monthly_device_temperature(r, as_of, R.GARAGE),
        "daily_message_counts": A.daily_message_counts(messages(spark, tables_dir), as_of),
    })


def weekly_report(spark, tables_dir, as_of=D.WEEKLY_AS_OF):
    """Low-battery devices of the last five days and the recent-temperature anomaly check."""
    r = readings(spark, tables_dir)
    sample = N.recent_sample(r, as_of)
    return report_sections({
        "low_battery_devices": N.low_battery_devices(r, as_of),
        "sigma_bounds": N.sigma_bounds(sample),
        "anomalies": N.anomaly_report(sample),
    })


def dashboard_panels(spark, tables_dir):
    """All fifteen dashboard panel queries for the default eight-hour window."""
    return panels(readings(spark, tables_dir), read_table(spark, tables_dir, "weather_docs"), D.PANEL_START, D.PANEL_END)


def refresh_dashboard_panels(spark, tables_dir):
    """One firing of the five-minute panel refresh, pinned to the default window end."""
    from aerowx.session import work_dir
    from aerowx.streaming.panels import latest_panels, start_panel_refresh

    base = work_dir(spark, "refresh_dashboard_panels")
    query = start_panel_refresh(
        spark,
        lambda: readings(spark, tables_dir),
        lambda: read_table(spark, tables_dir, "weather_docs"),
        f"{base}/panels",
        f"{base}/checkpoint",
        clock=D.PANEL_END,
        trigger="availableNow",
    )
    query.awaitTermination()
    return latest_panels(spark, f"{base}/panels")
