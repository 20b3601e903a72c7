"""Reports, panels, dedup and export checked against their parts or a brute force."""

import datetime as dt
import decimal
import json
import os

import pytest
from pyspark.sql import functions as F

from aerowx.operators import documents, maintenance
from aerowx.plans import dashboard, readings, reports, weekly


def _canonical(data):
    """Brute-force equality key: JSON with sorted keys and numbers by value."""
    if data is None:
        return None

    def norm(v):
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        if isinstance(v, decimal.Decimal):
            return ("n", str(v.normalize()) if v != 0 else "0")
        return v

    try:
        doc = json.loads(data, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    except ValueError:
        return ("text", data)
    return ("json", json.dumps(norm(doc), sort_keys=True, default=str))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dedup_matches_brute_force(spark, request, folder):
    docs = spark.read.parquet(os.path.join(request.getfixturevalue(folder), "weather_docs.parquet"))
    lowest = {}
    for r in docs.collect():
        key = _canonical(r["data"])
        if key not in lowest or r["id"] < lowest[key]:
            lowest[key] = r["id"]
    got = {r["id"] for r in maintenance.dedup_documents(docs).collect()}
    assert got == set(lowest.values())


def test_export_round_trip(spark, sf001):
    r = readings.readings(spark, sf001)
    exported = documents.export_documents(r).select(F.col("id"), F.col("doc").alias("data"))
    again = documents.import_weather_docs(exported.withColumn("info", F.lit("")))
    cols = ["id", "measurement", "time", "device_id", "channel", "temperature_F", "humidity", "wind_speed_mph", "rssi"]
    assert again.select(*cols).exceptAll(r.select(*cols)).count() == 0
    assert r.select(*cols).exceptAll(again.select(*cols)).count() == 0


def test_monthly_report_sections_equal_the_jobs(spark, sf001):
    report = reports.monthly_report(spark, sf001)
    sections = {row["section"]: 0 for row in report.select("section").collect()}
    for row in report.groupBy("section").count().collect():
        sections[row["section"]] = row["count"]
    assert sections["daily_outdoor_stats"] == readings.daily_outdoor_stats(spark, sf001).count()
    assert sections["freezing_days"] == readings.freezing_days(spark, sf001).count()
    hot = [json.loads(r["row"]) for r in report.where("section = 'hot_day_count'").collect()]
    assert len(hot) == 1


def test_weekly_report_sections(spark, sf001):
    report = reports.weekly_report(spark, sf001)
    got = {r["section"] for r in report.collect()}
    assert "sigma_bounds" in got
    assert report.where("section = 'low_battery_devices'").count() == weekly.low_battery_devices(spark, sf001).count()


def test_panel_refresh_equals_panels(spark, sf001):
    once = reports.dashboard_panels(spark, sf001)
    refreshed = reports.refresh_dashboard_panels(spark, sf001)
    assert once.exceptAll(refreshed).count() == 0 and refreshed.exceptAll(once).count() == 0
    counts = {r["panel"]: r["value"] for r in once.where("panel like '%count'").collect()}
    assert counts["all_time_count"] == dashboard.total_reading_count(spark, sf001).first()["readings"]


def test_nightly_maintenance_on_catalog_tables(spark, sf001):
    from aerowx.plans.maintenance import nightly_maintenance
    from aerowx.operators.maintenance import apply_retention, dedup_documents

    docs = spark.read.parquet(os.path.join(sf001, "weather_docs.parquet")).select("id", "data")
    msgs = spark.read.parquet(os.path.join(sf001, "adsb_messages.parquet"))
    docs.write.saveAsTable("nightly_docs")
    msgs.withColumn("parsed_date", F.to_date("parsed_time")).write.partitionBy("parsed_date").saveAsTable("nightly_msgs")
    as_of = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)
    calls = []
    steps = nightly_maintenance(spark, "nightly_docs", "nightly_msgs", as_of, pause=lambda: calls.append("pause"), resume=lambda: calls.append("resume"))
    assert calls == ["pause", "resume"]
    kept = apply_retention(msgs, as_of).count()
    # Deduplication, retention, and compaction, which changes no row.
    assert [s["after"] for s in steps] == [dedup_documents(docs).count(), kept, kept]
    assert spark.table("nightly_docs").count() == steps[0]["after"]
    kept = spark.table("nightly_msgs").drop("parsed_date")
    assert kept.exceptAll(apply_retention(msgs, as_of)).count() == 0


def test_command_line_lists_and_runs_a_job(spark, sf001):
    import tempfile

    from aerowx.__main__ import jobs, main

    names = jobs()
    assert {"monthly_report", "flights", "ingest_sbs_lines", "daily_outdoor_stats"} <= set(names)
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    assert main(["daily_outdoor_stats", sf001, out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == readings.daily_outdoor_stats(spark, sf001).count()


def test_command_line_report_time(spark, sf001):
    import tempfile

    from aerowx.__main__ import main

    out = tempfile.mkdtemp(prefix="run-") + "/out"
    assert main(["monthly_report", sf001, out, "--format", "json", "--as-of", "2026-10-01"]) == 0
    rows = spark.read.json(out)
    days = [r["row"] for r in rows.where("section = 'daily_outdoor_stats'").collect()]
    assert days and all('"day":"2026-09' in d or '"day":"2026-10-01' in d for d in days)
