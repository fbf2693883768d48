"""Bulk-loader field counts, weather conversions and clock changes, the
backfill plan and listing pages."""

from __future__ import annotations

import json

from meterlake.operators import facts, manifests, weather
from meterlake.schemas import READING_LINE_SCHEMA

from .rows import meter_line


def fact_lines(spark, rows):
    return spark.createDataFrame([(i, p, line) for i, (p, line) in enumerate(rows)], READING_LINE_SCHEMA)


def test_fact_lines_by_field_count(spark):
    wide30 = "2024-01-01 00:00:00,5.5," + meter_line("M1").replace(";", ",")
    rows = [
        ("bench/narrow_01.csv", "Datetime,Consumption,MeterId"),
        ("bench/narrow_01.csv", "2024-01-01 00:00:00,1.5,M1"),
        ("bench/narrow_01.csv", "2024-01-01 00:00:00,1.5,M1"),
        ("bench/narrow_01.csv", "2015/01/01 00:00:00,1.5,M1"),
        ("bench/narrow_01.csv", "2024-01-01 00:00:00,NaN?,M1"),
        ("bench/narrow_01.csv", "2024-01-01 00:00:00,1.5,M1,x"),
        ("bench/wide_01.csv", wide30),
        ("bench/wide_01.csv", wide30 + ",extra"),
        ("bench/wide_01.csv", ",".join(wide30.split(",")[:10])),
        ("bench/wide_01.csv", "Datetime," + ",".join(["x"] * 29)),
    ]
    df = fact_lines(spark, rows)
    narrow = facts.parse_narrow_facts(df)
    assert facts.loaded(narrow, ["datetime", "consumption", "meter_id"]).count() == 2
    assert {r["reason"] for r in facts.fact_rejects(narrow).collect()} == {
        "bad_timestamp", "bad_consumption", "field_count"}
    wide = facts.parse_wide_facts(df)
    loaded = facts.loaded(wide, facts.WIDE_LOAD_COLUMNS).collect()
    assert [r["line_id"] for r in loaded] == [6, 7]
    assert loaded[0]["reading_type"] == "continuous" and loaded[0]["multiplier"] == 1
    assert [r["line_id"] for r in facts.fact_rejects(wide).collect()] == [8]


def test_glob_regex_is_literal_outside_wildcards():
    import re

    rx = re.compile(facts.glob_regex("bench/narrow_*").replace("\\z", "$"))
    assert rx.match("bench/narrow_01.csv")
    assert not rx.match("bench/narrowX01.csv")
    assert not rx.match("xbench/narrow_01.csv")


# A made-up weather document: Fahrenheit temperatures, epoch-second times.
def doc(hours, daily=None):
    daily = daily if daily is not None else [{
        "time": 1711839600, "summary": "Cold day.", "icon": "snow", "sunriseTime": 1711862000,
        "sunsetTime": 1711908000, "moonPhase": 0.5, "dewPoint": 30.0, "humidity": 0.8,
        "temperatureMax": 212, "temperatureMin": 32, "apparentTemperatureMax": 50.0,
        "apparentTemperatureMin": 14.0, "temperatureMaxTime": 1711890000,
        "temperatureMinTime": 1711850000, "apparentTemperatureMaxTime": 1711890000,
        "apparentTemperatureMinTime": 1711850000, "windBearing": 90, "pressure": None,
    }]
    return json.dumps({"latitude": 51.0, "longitude": 4.0, "hourly": {"data": hours},
                       "daily": {"data": daily}})


def hour(t, **extra):
    h = {"time": t, "summary": "Clear", "icon": "clear-night", "temperature": 32,
         "apparentTemperature": 212.0, "dewPoint": 50.0, "humidity": 0.5}
    h.update(extra)
    return h


def docs_df(spark, bodies):
    return spark.createDataFrame(
        [(i, f"wx_hist_SITE-1-2024033{i}.json", b) for i, b in enumerate(bodies)],
        "doc_id long, file_name string, body string")


def test_weather_conversions_and_defaults(spark):
    df = docs_df(spark, [doc([hour(1711839600, pressure=1000.5, windBearing=12),
                              hour(1711843200, windSpeed=None)])])
    rows = weather.flatten_weather(df).orderBy("hour_index").collect()
    assert len(rows) == 2
    r = rows[0]
    assert (r["hourly_temperature"], r["hourly_apparent_temperature"]) == (0.0, 100.0)
    assert r["hourly_dew_point"] == 50.0 and r["daily_dew_point"] == 30.0
    assert (r["daily_temperature_max"], r["daily_temperature_min"]) == (100.0, 0.0)
    assert r["hourly_pressure"] == 1000.5 and r["hourly_wind_bearing"] == 12
    assert r["daily_pressure"] == -1.0 and r["daily_wind_speed"] == -1.0
    assert rows[1]["hourly_pressure"] == -1.0 and rows[1]["hourly_wind_speed"] == -1.0
    assert rows[1]["hourly_wind_bearing"] == -1
    assert r["hourly_timestamp"] == "2024-03-31 00:00:00"
    assert r["daily_date"] == "2024-03-31 00:00:00"


def test_clock_change_days_keep_every_hour(spark):
    spring = [hour(1711839600 + 3600 * i) for i in range(23)]
    autumn = [hour(1698530400 + 3600 * i) for i in range(25)]
    df = docs_df(spark, [doc(spring), doc(autumn)])
    rows = weather.flatten_weather(df).collect()
    assert sum(r["doc_id"] == 0 for r in rows) == 23
    autumn_rows = sorted((r["hour_index"], r["hourly_timestamp"]) for r in rows if r["doc_id"] == 1)
    assert len(autumn_rows) == 25
    assert autumn_rows[2][1] == autumn_rows[3][1] == "2023-10-29 02:00:00"
    spring_times = sorted(r["hourly_timestamp"] for r in rows if r["doc_id"] == 0)
    assert "2024-03-31 02:00:00" not in spring_times


def test_unreadable_and_incomplete_documents(spark):
    bad_hour = {k: v for k, v in hour(1711843200).items() if k != "icon"}
    no_wind = [json.loads(doc([hour(1)]))["daily"]["data"][0]]
    del no_wind[0]["windBearing"]
    bodies = [
        doc([hour(1711839600), bad_hour]),
        doc([hour(1711839600)])[:40],
        json.dumps({"hourly": {"data": []}, "daily": {"data": []}}),
        doc([hour(1)], daily=no_wind),
        doc([hour(1711839600, windBearing=None, pressure=None)]),
        "[1, 2]",
    ]
    got = {r["doc_id"]: (r["reason"], r["hours"], r["kept"])
           for r in weather.unreadable_docs(docs_df(spark, bodies)).collect()}
    assert got == {0: ("incomplete_hours", 2, 1), 1: ("not_json", 0, 0), 2: ("no_hourly", 0, 0),
                   3: ("no_daily", 1, 0), 5: ("not_json", 0, 0)}


def test_archive_keeps_latest_fetch_per_key(spark):
    df = spark.createDataFrame([
        (1, "wx_hist_SITE-1-20240105.json", doc([hour(1)])),
        (2, "wx_hist_SITE-1-20240105.json", doc([hour(2)])),
        (3, "wx_hist_SITE-1-20240106.json", "{broken"),
        (4, "wx-SITE-1-20240107.json", doc([hour(3)])),
    ], "doc_id long, file_name string, body string")
    rows = weather.archive_keys(df).collect()
    assert [(r["archive_key"], r["doc_id"], r["site"], str(r["day"])) for r in rows] == [
        ("SITE-1-20240105.json", 2, "SITE-1", "2024-01-05")]


def test_backfill_plan_days_and_keys(spark):
    sites = spark.createDataFrame(
        [("S1", 51.2211, 4.4013), ("S1", 51.2211, 4.4013), ("S2", None, 4.0), ("S3", 0.0001, 4.0)],
        "site string, latitude double, longitude double")
    plan = weather.backfill_plan(sites, "2024-03-30", "2024-04-01").orderBy("site", "day").collect()
    assert [(r["site"], str(r["day"])) for r in plan] == [
        ("S1", "2024-03-30"), ("S1", "2024-03-31"), ("S3", "2024-03-30"), ("S3", "2024-03-31")]
    assert plan[1]["epoch_s"] == 1711839600
    assert plan[1]["request_key"] == "51.2211,4.4013,1711839600"
    assert plan[2]["request_key"].startswith("0.0001,4.0,")
    assert weather.backfill_plan(sites, "2024-04-01", "2024-04-01").count() == 0


# A made-up storage listing page.
PAGE = (
    '<?xml version="1.0" encoding="utf-8"?><EnumerationResults><Blobs>'
    "<Blob><Name>a b.csv</Name><Url>https://store.example.net/meterdata/a%20b.csv</Url>"
    "<Properties><Content-Length>10</Content-Length><Content-MD5>x==</Content-MD5></Properties></Blob>"
    "<Blob><Name>c.csv</Name><Url>https://store.example.net/meterdata/c.csv</Url>"
    "<Properties><Content-Length>5</Content-Length><Content-MD5 /></Properties></Blob>"
    "<Blob><Name>d&amp;e+f.csv</Name><Url>https://store.example.net/meterdata/d&amp;e+f.csv</Url>"
    "<Properties><Content-Length>7</Content-Length><Content-MD5>y==</Content-MD5></Properties></Blob>"
    "</Blobs><NextMarker /></EnumerationResults>"
)


def test_listing_to_manifest_and_sync_plan(spark):
    pages = spark.createDataFrame([(0, PAGE), (1, "<EnumerationResults><Blobs>")],
                                  "page_id long, body string")
    manifest = manifests.build_manifest(pages).collect()
    assert [(r["url"], r["size"], r["md5"]) for r in manifest] == [
        ("https://store.example.net/meterdata/a%20b.csv", 10, "x=="),
        ("https://store.example.net/meterdata/d&e+f.csv", 7, "y==")]
    target = spark.createDataFrame(
        [("a b.csv", 10, "x=="), ("c.csv", 5, None), ("d&e+f.csv", 8, "y=="), ("old.csv", 1, None)],
        "object_path string, size long, md5 string")
    plan = {r["path"]: r["action"] for r in
            manifests.diff_manifests(manifests.source_objects(pages), target).collect()}
    assert plan == {"a b.csv": "keep", "c.csv": "keep", "d&e+f.csv": "update", "old.csv": "delete"}


def test_weather_rejects_do_not_depend_on_ansi_mode(spark):
    bodies = [json.dumps({"daily": {"data": []}}), doc([hour(1711839600)]), "{"]
    df = docs_df(spark, bodies)
    with_ansi = sorted(map(tuple, weather.unreadable_docs(df).collect()))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        without = sorted(map(tuple, weather.unreadable_docs(df).collect()))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert with_ansi == without
    assert [(r[2], r[3], r[4]) for r in with_ansi] == [("no_hourly", 0, 0), ("not_json", 0, 0)]
