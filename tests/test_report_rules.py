"""Boundaries of the dashboard, alert, chart and benchmark reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterlake.operators import keyed, reports
from meterlake.schemas import WIDE_SCHEMA

from .rows import ts

AS_OF = "2024-04-01 00:00:00"


def wide_rows(spark, rows):
    """Wide rows from (datetime, consumption, meter_id, record_name, sensor_type,
    unit, street_address) tuples; other columns get made-up values."""
    full = []
    for d, c, m, site, kind, unit, street in rows:
        values = {
            "datetime": ts(d), "consumption": c, "meter_id": m, "record_name": site,
            "sensor_type": kind, "unit": unit, "street_address": street,
            "meter_name": "Main", "record_number": "SITE-" + site, "email": "a@example.com",
            "business_name": site, "full_name": site, "multiplier": 1, "reading_type": "continuous",
        }
        full.append(tuple(values.get(f.name) for f in WIDE_SCHEMA.fields))
    return spark.createDataFrame(full, WIDE_SCHEMA)


def test_stale_flag_and_alert_differ_at_exactly_seven_days(spark):
    df = wide_rows(spark, [
        ("2024-03-25 00:00:00", 1.0, "A", "S", "heat", "kwh", None),
        ("2024-03-25 00:00:01", 1.0, "B", "S", "heat", "kwh", None),
        ("2024-03-24 23:59:59.999999", 1.0, "C", "S", "heat", "kwh", None),
        ("2024-01-01 00:00:00", 1.0, "D", "S", "natural gas", "cbm", None),
        ("2024-03-31 00:00:00", 1.0, "D", "S", "natural gas", "cbm", None),
        ("2024-04-02 12:00:00", 1.0, "E", "S", "heat", "kwh", None),
    ])
    home = {r["meter_id"]: r for r in reports.meter_freshness(df, AS_OF).collect()}
    assert (home["A"]["age_days"], home["A"]["is_stale"]) == (7, True)
    assert (home["B"]["age_days"], home["B"]["is_stale"]) == (6, False)
    assert (home["C"]["age_days"], home["C"]["is_stale"]) == (7, True)
    assert home["D"]["age_days"] == 1 and home["D"]["type_slug"] == "naturalgas"
    assert home["E"]["age_days"] == -2
    alerts = {r["meter_id"]: r["last_seen"] for r in reports.stale_meters(df, AS_OF).collect()}
    assert set(alerts) == {"C"}
    assert alerts["C"].microsecond == 0


def test_age_is_whole_24_hour_periods(spark):
    df = wide_rows(spark, [("2024-01-01 23:00:00", 1.0, "A", "S", "heat", "kwh", None)])
    row = reports.meter_freshness(df, "2024-01-08 01:00:00").first()
    assert row["age_days"] == 6


def test_chart_series_has_a_lower_bound_only(spark):
    df = wide_rows(spark, [
        ("2024-03-18 00:00:00", 1.0, "A", "S", "heat", "kwh", None),
        ("2024-03-17 23:59:59.999999", 2.0, "A", "S", "heat", "kwh", None),
        ("2024-03-28 00:00:00", 3.0, "A", "S", "heat", "kwh", None),
        ("2024-03-28 00:00:00", 3.0, "A", "S", "heat", "kwh", None),
    ])
    got = reports.meter_series(df, "2024-03-25 00:00:00").collect()
    assert [r["consumption"] for r in got] == [1.0, 3.0, 3.0]
    assert got[0]["epoch_s"] == 1710720000


def test_series_range_includes_both_ends(spark):
    df = wide_rows(spark, [
        ("2024-03-20 00:00:00", 1.0, "A", "S", "heat", "kwh", None),
        ("2024-03-21 00:00:00", 2.0, "A", "S", "heat", "kwh", None),
        ("2024-03-21 00:00:00.000001", 3.0, "A", "S", "heat", "kwh", None),
    ])
    got = reports.series_range(df, "2024-03-20 00:00:00", "2024-03-21 00:00:00").collect()
    assert [r["consumption"] for r in got] == [1.0, 2.0]
    assert reports.series_range(df, "2024-03-22 00:00:00", "2024-03-21 00:00:00").count() == 0


def test_street_totals_exclude_both_ends_and_ignore_case(spark):
    df = wide_rows(spark, [
        ("2024-01-01 00:00:00", 1.0, "A", "S", "heat", "kwh", "Havenkaai 12"),
        ("2024-01-08 00:00:00", 2.0, "A", "S", "heat", "kwh", "Havenkaai 12"),
        ("2024-01-03 00:00:00", 4.0, "A", "S", "heat", "kwh", "HAVENKAAI 12"),
        ("2024-01-03 00:00:00", 8.0, "A", "S", "heat", "kwh", "Havenkaai 12"),
        ("2024-01-03 00:00:00", 8.0, "A", "S", "heat", "kwh", "Havenkaai 12"),
        ("2024-01-03 00:00:00", 16.0, "B", "S", "heat", "wh", "Havenkaai 12"),
        ("2024-01-03 00:00:00", 32.0, "C", "S", "heat", "kwh", None),
    ])
    got = {(r["unit"], r["street_address"]): r["total_consumption"]
           for r in reports.total_consumption(df, "havenKAAI", "2024-01-01 00:00:00",
                                              "2024-01-08 00:00:00").collect()}
    assert got == {("kwh", "HAVENKAAI 12"): 4.0, ("kwh", "Havenkaai 12"): 16.0,
                   ("wh", "Havenkaai 12"): 16.0}


def test_sensor_list_orders_pairs_not_text(spark):
    df = wide_rows(spark, [
        ("2024-01-01 00:00:00", 1.0, "A1-X", "S", "heat", "kwh", None),
        ("2024-01-01 00:00:00", 1.0, "A1", "S", "natural gas", "cbm", None),
        ("2024-01-02 00:00:00", 1.0, "A1", "S", "natural gas", "cbm", None),
        ("2024-01-01 00:00:00", 1.0, "A1", "S", "heat", "kwh", None),
    ])
    row = reports.site_sensor_list(df).first()
    assert row["sensors"] == "A1;heat|A1;natural gas|A1-X;heat|"
    assert row["meters"] == 3


def test_sorted_reports_come_back_in_order(spark):
    df = wide_rows(spark, [
        ("2024-01-01 00:00:00", 1.0, "b", "Site", "heat", "kwh", None),
        ("2024-01-01 00:00:00", 1.0, "a", "Site", "heat", "kwh", None),
        ("2024-01-01 00:00:00", 1.0, "c", "site", "electricity", "kwh", None),
        ("2024-01-01 00:00:00", 1.0, "d", "Site", "electricity", "kwh", None),
    ])
    assert [r["meter_id"] for r in reports.last_seen_by_meter(df).collect()] == ["a", "b", "c", "d"]
    assert [r["meter_id"] for r in reports.last_seen_by_site(df).collect()] == ["d", "a", "b", "c"]
    assert [r["record_name"] for r in reports.distinct_sites(df).collect()] == ["Site", "site"]


def test_keyed_load_keeps_stored_rows_and_first_new_row(spark):
    stored = wide_rows(spark, [("2024-01-01 00:00:00", 9.0, "A", "S", "heat", "kwh", None)])
    new = wide_rows(spark, [
        ("2024-01-01 00:00:00", 1.0, "A", "S", "heat", "kwh", None),
        ("2024-01-01 00:00:01", 2.0, "A", "S", "heat", "kwh", None),
        ("2024-01-01 00:00:01", 3.0, "A", "S", "heat", "kwh", None),
        ("2024-01-01 00:00:01.000001", 4.0, "A", "S", "heat", "kwh", None),
    ])
    new = new.withColumn("line_id", F.monotonically_increasing_id()).select("line_id", *new.columns)
    added = keyed.insert_ignore(new, stored, ["datetime", "meter_id"], "line_id")
    assert sorted(r["consumption"] for r in added.collect()) == [2.0, 4.0]
    again = keyed.insert_ignore(new, stored.unionByName(added.drop("line_id")),
                                ["datetime", "meter_id"], "line_id")
    assert again.count() == 0


def test_duplicate_keys_report_conflicts(spark):
    df = wide_rows(spark, [
        ("2024-01-01 00:00:00", 1.0, "A", "S", "heat", "kwh", None),
        ("2024-01-01 00:00:00", 1.0, "A", "S", "heat", "kwh", None),
        ("2024-01-01 00:00:01", 1.0, "A", "S", "heat", "kwh", None),
        ("2024-01-01 00:00:01", 5.0, "A", "S", "heat", "kwh", None),
        ("2024-01-01 00:00:02", 5.0, "A", "S", "heat", "kwh", None),
    ])
    got = {r["datetime"].second: (r["row_count"], r["distinct_values"], r["min_consumption"],
                                  r["max_consumption"]) for r in reports.duplicate_keys(df).collect()}
    assert got == {0: (2, 1, 1.0, 1.0), 1: (2, 2, 1.0, 5.0)}


def test_reading_gaps_bridge_days_and_ignore_repeats(spark):
    df = wide_rows(spark, [
        ("2024-01-01 22:00:00", 1.0, "A", "S", "heat", "kwh", None),
        ("2024-01-01 22:30:00", 1.0, "A", "S", "heat", "kwh", None),
        ("2024-01-01 22:30:00", 2.0, "A", "S", "heat", "kwh", None),
        ("2024-01-03 01:00:00", 1.0, "A", "S", "heat", "kwh", None),
        ("2024-01-03 01:59:59", 1.0, "A", "S", "heat", "kwh", None),
        ("2024-01-03 03:00:00", 1.0, "A", "S", "heat", "kwh", None),
        ("2024-01-01 00:00:00", 1.0, "B", "S", "heat", "kwh", None),
    ])
    got = sorted((r["meter_id"], str(r["gap_start"]), r["gap_s"])
                 for r in reports.reading_gaps(df, 3_600).collect())
    assert got == [("A", "2024-01-01 22:30:00", 95_400), ("A", "2024-01-03 01:59:59", 3_601)]


def test_time_range_filter_keeps_what_new_lines_can_touch(spark):
    from meterlake.operators.readings import time_range_of_lines

    from .rows import reading_lines_df

    lines = reading_lines_df(spark, [
        "2024-01-05 10:15:00.999999,1,M1", "2024-01-03 00:00:00 UTC,1,M1", "junk,1,M1", "",
        "2024-13-27 25:00:00,1,M1",
    ])
    bounds = time_range_of_lines(lines)
    assert tuple(bounds) == (1_704_240_000_000_000, 1_704_449_700_999_999)
    stored = wide_rows(spark, [
        ("2024-01-02 23:59:59.999999", 1.0, "A", "S", "heat", "kwh", None),
        ("2024-01-03 00:00:00", 2.0, "A", "S", "heat", "kwh", None),
        ("2024-02-01 00:00:00", 3.0, "A", "S", "heat", "kwh", None),
    ])
    kept = keyed.within_time_range(stored, "datetime", bounds)
    assert sorted(r["consumption"] for r in kept.collect()) == [2.0]
    assert keyed.within_time_range(stored, "datetime", None).count() == 0


def test_readings_of_listed_meters_are_compared_without_their_attributes(spark):
    from meterlake.operators import billing
    from meterlake.schemas import ATTRIBUTE_COLUMNS

    row = lambda value, meter, street: ("2024-01-05 10:00:00", value, meter, "S", "heat", "kwh", street)
    stored = wide_rows(spark, [row(1.0, "A", "Old Street"), row(1.0, "A", None), row(2.0, "A", None),
                               row(1.0, "B", "Old Street"), row(1.0, "B", "Old Street"), row(1.0, "B", None)])
    listed = wide_rows(spark, [row(9.0, "A", "New Street"), row(9.0, "C", "New Street")])
    made = billing.with_current_attributes(stored, listed, ATTRIBUTE_COLUMNS)
    assert made.columns == stored.columns
    assert sorted((r.meter_id, r.consumption, r.street_address or "") for r in made.collect()) == [
        ("A", 1.0, "New Street"), ("A", 2.0, "New Street"), ("B", 1.0, ""), ("B", 1.0, "Old Street")]
    steps = made._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("HashAggregate(keys=" in s and "datetime" in s and "meter_name" not in s for s in steps)
