"""Writes read back what they wrote: appends, keyed loads, copies, the
time layout, CSV exports, the meter-file snapshot and file-size limits."""

from __future__ import annotations

import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meterlake.operators import facts, manifests
from meterlake.plans import ingest, reports, tables, weather
from meterlake.sinks.buckets import create_bucketed_table
from meterlake.sinks.tables import cluster_by_time, copy_table, read_readings
from meterlake.sources.tables import read_table
from meterlake.schemas import WIDE_COLUMNS

from .compare import multiset_diff, spark_rows
from .conftest import data_dir

ROOT = "sf0.01"


def test_batch_ingest_appends_again_and_keyed_ingest_adds_nothing_twice(spark, scratch):
    root = data_dir(ROOT)
    lines, meter_file = read_table(spark, root, "reading_lines"), read_table(spark, root, "meter_lines")
    target, quarantine = f"{scratch}/readings", f"{scratch}/quarantine"
    first = ingest.batch_ingest_job(spark, lines, meter_file, target, quarantine)
    assert first["stored"] + first["rejected"] == lines.count()
    ingest.batch_ingest_job(spark, lines, meter_file, target, quarantine)
    assert spark.read.parquet(target).count() == 2 * first["stored"]
    assert spark.read.parquet(target).columns == WIDE_COLUMNS

    keyed_target = f"{scratch}/keyed"
    read_table(spark, root, "meter_readings").write.parquet(keyed_target)
    before = spark.read.parquet(keyed_target).count()
    added = ingest.keyed_ingest_job(spark, lines, meter_file, keyed_target)
    assert added == ingest.batch_ingest_keyed(spark, root).count() > 0
    assert spark.read.parquet(keyed_target).count() == before + added
    assert ingest.keyed_ingest_job(spark, lines, meter_file, keyed_target) == 0


def test_keyed_wide_load_twice_adds_nothing(spark, scratch):
    root = data_dir(ROOT)
    target = f"{scratch}/stored"
    read_table(spark, root, "meter_readings").write.parquet(target)
    fact_lines = read_table(spark, root, "fact_lines")
    added = tables.keyed_load_job(spark, fact_lines, target)
    assert added == tables.keyed_load_wide_csv(spark, root).count()
    assert tables.keyed_load_job(spark, fact_lines, target) == 0


def test_copy_fails_when_target_exists(spark, scratch):
    df = read_table(spark, data_dir(ROOT), "meter_readings")
    copy_table(df, f"{scratch}/copy")
    missing, extra = multiset_diff(spark_rows(df), spark_rows(spark.read.parquet(f"{scratch}/copy")))
    assert not missing and not extra
    with pytest.raises(AnalysisException):
        copy_table(df, f"{scratch}/copy")


def test_time_layout_has_ranged_files_with_timestamp_statistics(spark, scratch):
    df = read_table(spark, data_dir(ROOT), "meter_readings")
    cluster_by_time(df, f"{scratch}/by_time", partitions=4)
    ranges = []
    for path in sorted(glob.glob(f"{scratch}/by_time/*.parquet")):
        meta = pq.ParquetFile(path).metadata
        col = meta.schema.names.index("datetime")
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(col).statistics
            assert stats is not None and stats.has_min_max
            assert meta.row_group(g).column(col).physical_type == "INT64"
            ranges.append((stats.min, stats.max))
        values = pq.read_table(path, columns=["datetime"]).column(0).to_pylist()
        assert values == sorted(values)
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    out = spark.read.parquet(f"{scratch}/by_time")
    lo, hi = "2024-02-01 00:00:00", "2024-02-03 00:00:00"
    window = (F.col("datetime") >= lo) & (F.col("datetime") < hi)
    missing, extra = multiset_diff(spark_rows(df.where(window)), spark_rows(out.where(window)))
    assert not missing and not extra


def test_exported_csv_loads_back(spark, scratch):
    df = read_table(spark, data_dir(ROOT), "meter_readings").where(F.col("street_address").isNotNull())
    tables.export_readings_csv_job(spark, df, f"{scratch}/csv")
    files = sorted(glob.glob(f"{scratch}/csv/*.csv"))
    assert files
    for path in files:
        with open(path, encoding="utf-8") as fh:
            assert fh.readline().startswith("Datetime,Consumption,MeterId,")
    text = spark.read.text(f"{scratch}/csv").select(
        F.monotonically_increasing_id().alias("line_id"), F.lit("bench/wide_01.csv").alias("path"),
        F.col("value").alias("line"))
    back = facts.loaded(facts.parse_wide_facts(text), facts.WIDE_LOAD_COLUMNS).drop("line_id")
    # The law holds for rows without nulls, trailing blanks, commas or quotes.
    plain = F.lit(True)
    for c in WIDE_COLUMNS:
        text = F.col(c).cast("string")
        plain = plain & F.col(c).isNotNull() & ~text.rlike('[,"]') & ~text.rlike("\\s\\z")
    simple = df.where(plain)
    assert simple.count() > 0 and back.count() == df.count()
    missing, _ = multiset_diff(spark_rows(simple), spark_rows(back))
    assert not missing


def test_meter_snapshot_keeps_first_line_wins(spark, scratch):
    meter_file = read_table(spark, data_dir(ROOT), "meter_lines")
    target = ingest.publish_meter_snapshot(spark, meter_file, f"{scratch}/meters", "0001")
    with open(glob.glob(f"{target}/*.csv")[0], encoding="utf-8") as fh:
        header = fh.readline().rstrip("\n")
    assert header.startswith("MeterId;MeterName;Type;") and header.endswith(";ReadingType")
    ingest.publish_meter_snapshot(spark, meter_file.where("line_no < 5"), f"{scratch}/meters", "0000")
    copy = ingest.read_meter_snapshot(spark, f"{scratch}/meters")
    expected = ingest.snapshot_meter_file(spark, data_dir(ROOT)).orderBy("line_no")
    assert {f.split("/")[-2] for f in copy.inputFiles()} == {"v=0001"}
    assert [r["line"] for r in copy.orderBy("line_no").collect()] == [header, *(r["line"] for r in expected.collect())]
    from meterlake.operators.meters import resolve_meters
    original = resolve_meters(meter_file).drop("line_no", "published_at")
    again = resolve_meters(copy).drop("line_no")
    missing, extra = multiset_diff(spark_rows(original), spark_rows(again))
    assert not missing and not extra


def test_manifest_file_layout(spark, scratch):
    from meterlake.plans.manifests import build_manifest, export_manifest

    manifest = build_manifest(spark, data_dir(ROOT))
    export_manifest(manifest, f"{scratch}/manifest")
    lines = []
    for path in sorted(glob.glob(f"{scratch}/manifest/*.csv")):
        with open(path, encoding="utf-8") as fh:
            content = fh.read().splitlines()
        assert content[0] == manifests.MANIFEST_BANNER
        lines += content[1:]
    want = sorted(f"{r['url']}\t{r['size']}\t{r['md5']}" for r in manifest.collect())
    assert sorted(lines) == want


def test_weather_exports_respect_file_limits(spark, scratch):
    docs = read_table(spark, data_dir(ROOT), "weather_docs")
    weather.write_compacted_docs(spark, docs, f"{scratch}/compact", docs_per_file=7)
    bodies = {r["doc_id"]: json.loads(r["body"]) for r in docs.collect()
              if r["doc_id"] in {x["doc_id"] for x in weather.compact_weather_docs(
                  spark, data_dir(ROOT)).collect()}}
    written = []
    for path in glob.glob(f"{scratch}/compact/*.txt"):
        with open(path, encoding="utf-8") as fh:
            content = fh.read().splitlines()
        assert 0 < len(content) <= 7
        written += [json.loads(line) for line in content]
    def numbers_as_float(x):
        if isinstance(x, dict):
            return {k: numbers_as_float(v) for k, v in x.items()}
        if isinstance(x, list):
            return [numbers_as_float(v) for v in x]
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return float(x)
        return x

    def canon(d):
        return json.dumps(numbers_as_float(d), sort_keys=True)

    assert sorted(map(canon, written)) == sorted(map(canon, bodies.values()))
    rejects = weather.export_weather_hours(spark, docs, f"{scratch}/hours", rows_per_file=100)
    counts = [sum(1 for _ in open(p, encoding="utf-8")) for p in glob.glob(f"{scratch}/hours/*.json")]
    assert max(counts) <= 100
    assert sum(counts) == weather.flatten_weather(spark, data_dir(ROOT)).count()
    assert rejects.count() == weather.weather_unreadable_docs(spark, data_dir(ROOT)).count()


def test_weather_archive_rerun_overwrites_its_keys(spark, scratch):
    docs = read_table(spark, data_dir(ROOT), "weather_docs")
    weather.write_weather_archive(spark, docs, f"{scratch}/archive")
    weather.write_weather_archive(spark, docs, f"{scratch}/archive")
    keys = [d for d in os.listdir(f"{scratch}/archive") if d.startswith("archive_key=")]
    expected = {r["archive_key"]: r["body"] for r in weather.archive_weather_docs(spark, data_dir(ROOT)).collect()}
    assert len(keys) == len(expected)
    for key in keys:
        parts = glob.glob(f"{scratch}/archive/{key}/*.txt")
        content = "".join(open(p, encoding="utf-8").read() for p in parts)
        assert content == expected[key[len("archive_key="):]] + "\n"


def test_alerts_are_delivered_once_per_day(spark, scratch):
    readings = read_table(spark, data_dir(ROOT), "meter_readings")
    out = reports.deliver_daily_alerts(spark, readings, f"{scratch}/alerts")
    reports.deliver_daily_alerts(spark, readings, f"{scratch}/alerts")
    assert spark.read.parquet(out).count() == reports.daily_stale_alerts(spark, data_dir(ROOT)).count()
    assert os.listdir(f"{scratch}/alerts") == ["run_day=2024-04-01"]


def test_time_layout_spreads_a_timestamp_held_by_a_third_of_rows(spark, scratch):
    from pyspark.sql import types as T

    # Made-up readings: 900 rows share one time stamp, 1,800 are spread out.
    rows = [("2024-01-01 00:00:00", f"M{i:04d}") for i in range(900)]
    rows += [(f"2024-01-{1 + i % 28:02d} {i % 24:02d}:00:00", f"M{i:04d}") for i in range(1800)]
    df = spark.createDataFrame(rows, "t string, meter_id string").select(
        F.col("t").cast(T.TimestampType()).alias("datetime"), "meter_id", F.lit(1.0).alias("consumption"))
    cluster_by_time(df, f"{scratch}/skewed", partitions=6)
    counts = [pq.ParquetFile(p).metadata.num_rows for p in glob.glob(f"{scratch}/skewed/*.parquet")]
    assert sum(counts) == 2700
    assert max(counts) < 900


def test_bulk_load_replaces_the_table_and_reports_rejects(spark, scratch):
    root = data_dir(ROOT)
    fact_lines = read_table(spark, root, "fact_lines")
    target = f"{scratch}/narrow"
    rejects = tables.load_facts_job(spark, fact_lines, target, wide=False)
    tables.load_facts_job(spark, fact_lines, target, wide=False)
    assert spark.read.parquet(target).count() == tables.load_narrow_facts(spark, root).count()
    assert spark.read.parquet(target).columns == ["datetime", "consumption", "meter_id"]
    assert rejects.count() > 0
    assert set(r["reason"] for r in rejects.collect()) <= {"field_count", "bad_timestamp", "bad_consumption"}


def test_shuffle_join_fallback_gives_the_same_rows(spark):
    from meterlake.operators import meters, readings

    root = data_dir("odd")
    dim = meters.resolve_meters(read_table(spark, root, "meter_lines"))
    lines = read_table(spark, root, "reading_lines")
    broadcast = spark_rows(readings.route_reading_lines(lines, dim))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = spark_rows(readings.route_reading_lines(lines, dim, broadcast_max_rows=1))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    missing, extra = multiset_diff(broadcast, shuffled)
    assert not missing and not extra


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_loads_do_not_shuffle_a_table_in_buckets(spark, scratch):
    from meterlake.operators import keyed, readings

    root, target = data_dir(ROOT), f"{scratch}/by-key"
    made = tables.bucket_readings_by_key(spark, root, target, bucket_bytes=100_000)
    missing, extra = multiset_diff(spark_rows(read_table(spark, root, "meter_readings")), spark_rows(made))
    assert not missing and not extra
    lines, meter_file = read_table(spark, root, "reading_lines"), read_table(spark, root, "meter_lines")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = keyed.insert_ignore(readings.well_formed(lines), read_readings(spark, target), ["datetime", "meter_id"], "line_id")
        plan = plan_of(new)
        assert plan.count("Exchange hashpartitioning") == 1 and "street_address" not in plan, plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    added = ingest.keyed_ingest_job(spark, lines, meter_file, target)
    assert added == ingest.batch_ingest_keyed(spark, root).count() > 0
    assert ingest.keyed_ingest_job(spark, lines, meter_file, target) == 0
    assert read_readings(spark, target).count() == read_table(spark, root, "meter_readings").count() + added


def test_time_layout_has_files_of_a_target_size_and_skips_by_meter(spark, scratch):
    df = read_table(spark, data_dir(ROOT), "meter_readings")
    sizes = {}
    for file_bytes in (60_000, 240_000):
        cluster_by_time(df, f"{scratch}/{file_bytes}", file_bytes=file_bytes)
        sizes[file_bytes] = [os.path.getsize(p) for p in glob.glob(f"{scratch}/{file_bytes}/*.parquet")]
    assert len(sizes[60_000]) > 2 * len(sizes[240_000]) > 2
    # A meter that no file names, though it lies between those that they do.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ids = sorted(r[0] for r in df.select("meter_id").distinct().collect())
        for meter, found in ((ids[len(ids) // 2] + "-", 0), (ids[len(ids) // 2], 1)):
            asked = spark.read.parquet(f"{scratch}/240000").where(F.col("meter_id") == meter)
            asked.collect()
            scan = asked._jdf.queryExecution().executedPlan().collectLeaves().head()
            assert min(scan.metrics().apply("numOutputRows").value(), 1) == found
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("layout", ["time", "key"])
def test_a_task_gets_few_rows_of_a_table_whose_files_are_small(spark, scratch, layout):
    # Made-up readings with a long text that repeats: 20 MB of rows, a small file.
    made = spark.range(20_000).select(F.timestamp_seconds("id").alias("datetime"), F.lit("M1").alias("meter_id"),
                                      F.lit("Mill Street " * 80).alias("street_address"))
    made.coalesce(1).write.parquet(f"{scratch}/stored")
    stored, target = spark.read.parquet(f"{scratch}/stored"), f"{scratch}/laid-out"
    if layout == "time":
        cluster_by_time(stored, target, file_bytes=2_000_000)
    else:
        create_bucketed_table(stored, target, ["datetime", "meter_id"], bucket_bytes=2_000_000)
    counts = [pq.ParquetFile(p).metadata.num_rows for p in glob.glob(f"{target}/*.parquet")]
    assert sum(counts) == 20_000 and max(counts) < 5_000
