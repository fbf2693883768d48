"""Physical plans: broadcast lookups, pruned scans, pushed filters, and no
Python in any job."""

from __future__ import annotations

import contextlib
import io

import pytest

from meterlake.plans import benchmark, ingest, manifests, reports, stream, tables, weather

from .conftest import data_dir

BATCH_JOBS = [
    ingest.batch_ingest_readings, ingest.batch_ingest_rejects, ingest.batch_ingest_keyed,
    ingest.quiet_meters_from_lines, ingest.ingest_file_audit, ingest.resolve_meters,
    ingest.meter_file_rejects, reports.home_meter_status, reports.daily_stale_alerts,
    reports.analysis_chart_series, reports.registration_sensor_lists, reports.bench_q3_street_totals,
    reports.daily_totals_by_site, stream.route_messages, stream.late_reading_partitions,
    stream.unknown_meter_summary, tables.load_wide_facts, tables.keyed_load_wide_csv,
    tables.export_readings_csv, tables.duplicate_reading_keys, weather.flatten_weather,
    weather.weather_backfill_missing, manifests.diff_manifests, benchmark.generate_benchmark_wide,
]


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    try:
        with contextlib.redirect_stdout(out):
            df.explain(mode="formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_meter_lookup_is_a_broadcast_hash_join(spark):
    text = plan_text(ingest.batch_ingest_readings(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_large_dimension_falls_back_to_a_shuffle_join(spark):
    from meterlake.operators import meters, readings
    from meterlake.sources.tables import read_table

    root = data_dir("sf0.001")
    dim = meters.resolve_meters(read_table(spark, root, "meter_lines"))
    routed = readings.route_reading_lines(read_table(spark, root, "reading_lines"), dim,
                                          broadcast_max_rows=1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(routed)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text


def test_report_scans_read_only_needed_columns_and_push_filters(spark):
    df = reports.bench_q3_street_totals(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<datetime:timestamp,consumption:double,sensor_type:string,unit:string,record_name:string,street_address:string>" in text
    assert "PushedFilters: [IsNotNull(datetime), IsNotNull(street_address), GreaterThan(datetime" in text
    q1 = plan_text(reports.bench_q1_last_seen_by_meter(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<datetime:timestamp,meter_id:string>" in q1


@pytest.mark.parametrize("job,partial", [
    (reports.home_meter_status, "partial_max"),
    (reports.bench_q3_street_totals, "partial_sum"),
    (reports.daily_totals_by_site, "partial_count"),
    (ingest.resolve_meters, "partial_min_by"),
    (ingest.ingest_file_audit, "partial_count"),
    (stream.unknown_meter_summary, "partial_count"),
    (weather.archive_weather_docs, "partial_max_by"),
], ids=lambda x: getattr(x, "__name__", x))
def test_aggregations_are_partial_before_the_shuffle(spark, job, partial):
    assert partial in plan_text(job(spark, data_dir("sf0.001")))


def test_bounded_broadcast_check_runs_no_job(spark):
    from meterlake.operators import meters
    from meterlake.operators.joins import checked_broadcast
    from meterlake.sources.tables import read_table

    sc = spark.sparkContext
    dim = meters.resolve_meters(read_table(spark, data_dir("sf0.001"), "meter_lines"))
    sc.setJobGroup("bounded-check", "broadcast check with a known bound")
    try:
        checked_broadcast(dim, max_rows=1_000, row_bound=50)
        bounded = list(sc.statusTracker().getJobIdsForGroup("bounded-check"))
        sc.setJobGroup("counted-check", "broadcast check without a bound")
        checked_broadcast(dim, max_rows=1_000)
        counted = list(sc.statusTracker().getJobIdsForGroup("counted-check"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert bounded == []
    assert counted
