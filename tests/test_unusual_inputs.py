"""Inputs that are valid but rare: ends of the calendar, text after documents,
malformed listings, changed tables and interrupted runs."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from meterlake.__main__ import _typed
from meterlake.operators import keyed, manifests, reports as report_rules, weather
from meterlake.plans import reports, stream

from .conftest import data_dir
from .test_report_rules import wide_rows


@pytest.fixture()
def brussels_clock():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Europe/Brussels"
    time.tzset()
    yield
    os.environ.pop("TZ")
    if before is not None:
        os.environ["TZ"] = before
    time.tzset()


def test_keyed_rerun_adds_nothing_when_local_clocks_repeat_an_hour(spark, brussels_clock):
    rows = spark.createDataFrame([(1,), (2,), (3,)], "n int").select(
        F.element_at(F.array(*[F.lit(t).cast("timestamp") for t in (
            "2023-10-29 00:30:00", "0001-01-01 00:00:00", "9999-12-31 23:59:59")]), F.col("n")).alias("datetime"),
        F.lit("M").alias("meter_id"), F.col("n").alias("line_id"))
    near = keyed.within_bounds_of(rows, rows, "datetime")
    assert keyed.insert_ignore(rows, near, ["datetime", "meter_id"], "line_id").count() == 0
    one = rows.where("line_id = 1")
    assert keyed.within_bounds_of(one, one, "datetime").count() == 1


def docs(spark, bodies, names=None):
    return spark.createDataFrame(
        [(i, (names or {}).get(i, f"wx_hist_S-2024010{i}.json"), b) for i, b in enumerate(bodies)],
        "doc_id long, file_name string, body string")


def test_only_one_whole_json_object_is_readable(spark):
    bodies = ['{"a":1}', ' {"a":1}\n', '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", '{"a":', "", '{"a":1,"a":2}']
    got = {r["doc_id"]: r["readable"] for r in weather.parse_docs(docs(spark, bodies)).collect()}
    assert [bool(got[i]) for i in range(len(bodies))] == [True, True] + [False] * 6 + [True]


def test_archive_site_ends_at_the_last_dash(spark):
    names = {0: "wx_hist_A-1-20240104.json", 1: "wx_hist_A-x.json", 2: "wx_hist_A-1-20240104-v2.json"}
    got = {r["archive_key"]: (r["site"], str(r["day"]))
           for r in weather.archive_keys(docs(spark, ["{}"] * 3, names)).collect()}
    assert got == {"A-1-20240104.json": ("A-1", "2024-01-04"), "A-x.json": ("A", "None"),
                   "A-1-20240104-v2.json": ("A-1-20240104", "None")}


def test_coordinates_keep_every_digit(spark):
    values = [0.00012345678901234567, 51.2211, -4.0, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(
        "x", weather.coordinate_text(F.col("x")).alias("t"))
    rows = df.collect()
    assert all(float(r["t"]) == r["x"] and "E" not in r["t"] for r in rows)


def listing(*blobs, tail=""):
    inner = "".join(
        f"<Blob><Name>n</Name><Url>{u}</Url><Properties><Content-Length>{n}</Content-Length>"
        "<Content-MD5>m</Content-MD5></Properties></Blob>" for u, n in blobs)
    return f"<EnumerationResults><Blobs>{inner}</Blobs></EnumerationResults>{tail}"


def test_listing_pages_end_with_their_root(spark):
    prefix = manifests.DEFAULT_URL_PREFIX
    pages = spark.createDataFrame(
        [(i, listing((f"{prefix}p{i}", 1), tail=t)) for i, t in enumerate(["", "\n ", "text", "<a/>", "<!-- end -->", listing()])],
        "page_id long, body string")
    assert sorted(r["page_id"] for r in manifests.build_manifest(pages).collect()) == [0, 1, 4]


def test_undecodable_urls_stay_apart_and_empty_ones_go(spark):
    prefix = manifests.DEFAULT_URL_PREFIX
    pages = spark.createDataFrame(
        [(0, listing((f"{prefix}a%ZZ", 1), (f"{prefix}b%ZZ", 2), ("", 3), (f"{prefix}c%20d", 4)))],
        "page_id long, body string")
    assert {r["path"]: r["size"] for r in manifests.source_objects(pages).collect()} == {
        "a%ZZ": 1, "b%ZZ": 2, "c d": 4}


def test_alerts_survive_a_run_that_died_while_writing(spark, scratch):
    readings = wide_rows(spark, [("2024-01-02 00:00:00", 1.0, "A", "S", "heat", "kwh", None)])
    os.makedirs(f"{scratch}/alerts/run_day=2024-04-01/attempt=0/_temporary")
    out = reports.deliver_daily_alerts(spark, readings, f"{scratch}/alerts")
    assert out.endswith("attempt=1") and spark.read.parquet(out).count() == 1
    assert reports.deliver_daily_alerts(spark, readings, f"{scratch}/alerts") == out


def test_stream_results_follow_a_rewritten_table(spark, scratch):
    messages = spark.read.parquet(f"{data_dir('sf0.001')}/messages.parquet")
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/meter_lines.parquet")
    lines.coalesce(1).write.parquet(f"{scratch}/meter_lines.parquet")

    def held() -> int:
        return sum(f(spark, scratch).count() for f in (
            stream.stream_ingest_messages, stream.stream_unknown_meters, stream.stream_malformed))

    few = messages.where("msg_seq % 3 = 0")
    few.coalesce(1).write.parquet(f"{scratch}/messages.parquet")
    assert held() == few.count()
    messages.where("msg_seq % 3 = 1").coalesce(1).write.mode("append").parquet(f"{scratch}/messages.parquet")
    assert held() == messages.where("msg_seq % 3 < 2").count()
    messages.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/messages.parquet")
    assert held() == messages.count()


def test_parameters_follow_the_job_annotations():
    def job(spark, root, pattern: str = "", days: int = 7):
        return None

    assert _typed(job, {"pattern": "12", "days": "3"}) == {"pattern": "12", "days": 3}


def test_multipliers_scale_totals_and_unread_ones_are_counted(spark):
    rows = wide_rows(spark, [("2024-01-02 00:00:00", c, "A", "S", "heat", "kwh", None) for c in (1.0, 2.0, 4.0)])
    scaled = rows.withColumn("multiplier", F.when(F.col("consumption") == 4, -1).otherwise(10))
    got = report_rules.scaled_daily_totals(scaled).first()
    assert (got["total_consumption"], got["readings"], got["unscaled_readings"]) == (30.0, 3, 1)
    unread = report_rules.scaled_daily_totals(rows.withColumn("multiplier", F.lit(-1))).first()
    assert unread["total_consumption"] is None
