"""Physical plans: pruning reaches the scan, no Python in the plans, no cartesian joins."""

import pytest

from aerowx.plans import aircraft, dashboard, ingest, maintenance, readings, weekly


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_prunes_partitions_and_pushes_filters(spark, sf001):
    plan = _plan(readings.daily_outdoor_stats(spark, sf001))
    partition_filters = plan[plan.index("PartitionFilters"):plan.index("PushedFilters")]
    assert "(outcome" in partition_filters and "(event_date" in partition_filters
    assert "PushedFilters: [IsNotNull(time), IsNotNull(measurement), GreaterThanOrEqual(time" in plan
    assert "ReadSchema: struct<measurement:string,time:timestamp,temperature_F:decimal(18,6),wind_speed_mph:decimal(18,6)>" in plan


JOBS = [
    readings.daily_outdoor_stats, readings.monthly_room_climate, readings.filter_tag, readings.select_fields,
    dashboard.combined_temperature_series, dashboard.series_summary, weekly.low_battery_devices,
    weekly.anomaly_report, aircraft.flights, aircraft.next_position, aircraft.flight_sessions,
    maintenance.dedup_readings, maintenance.table_column_stats, ingest.sensor_line_rejects,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation_or_cartesian_product(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_flights_join_is_keyed_on_aircraft_and_day(spark, sf001):
    plan = _plan(aircraft.flights(spark, sf001))
    assert ("BroadcastHashJoin [hex_ident" in plan) or ("SortMergeJoin [hex_ident" in plan)
    assert "_day" in plan


def test_trailing_windows_prune_date_partitions(spark, sf001):
    for job in (weekly.recent_sample, weekly.low_battery_devices, dashboard.combined_temperature_series):
        plan = _plan(job(spark, sf001))
        partition_filters = plan[plan.index("PartitionFilters"):plan.index("PushedFilters")]
        assert "(event_date" in partition_filters, job.__name__
