"""Field, validation and first-line-wins rules of batch ingest."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterlake.functions import int_or_sentinel, parse_utc_timestamp, split_fields
from meterlake.operators import meters, readings

from .rows import meter_line, meter_lines_df, reading_lines_df

T = "2024-01-05 10:15:00"


def route(spark, lines, meter_file):
    dim = meters.resolve_meters(meter_lines_df(spark, meter_file))
    routed = readings.route_reading_lines(reading_lines_df(spark, lines), dim)
    return {r["line"]: r for r in routed.collect()}


def test_split_drops_trailing_empty_fields_only(spark):
    df = spark.createDataFrame([("a,b,,",), (",a",), ("",), (",,,",), ("a,,b",)], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"), ",")).collect()]
    assert got == [["a", "b"], ["", "a"], [], [], ["a", "", "b"]]


def test_reading_line_reasons_follow_the_test_order(spark):
    lines = [
        f"{T},1.5,M1", f"{T},1.5,M1,,", f"{T},,M1", f"{T},1.5,", f"{T},1.5,M1,x",
        "ts,consumption,id", "", f"{T},1.5,m1", f"{T},1.5, M1", "2024-02-30 10:00:00,1.5,M1",
        f"{T},1,5,M1", f"{T},n/a,M1", f"{T} UTC,2.5,M1", "2024-01-05 10:15:00.123456,3,M1",
        "2024-01-05 10:15:00.1234567,3,M1", f"{T};1.5;M1", "datetime,consumption,MeterId",
        f"{T},1e3,M1", f"{T},NaN,M1",
    ]
    got = route(spark, lines, [meter_line("M1")])
    reason = {line: got[line]["reason"] for line in lines}
    assert reason[f"{T},1.5,M1"] is None
    assert reason[f"{T},1.5,M1,,"] is None
    assert reason[f"{T},,M1"] == "empty_field"
    assert reason[f"{T},1.5,"] == "field_count"
    assert reason[f"{T},1.5,M1,x"] == "field_count"
    assert reason["ts,consumption,id"] == "header"
    assert reason["datetime,consumption,MeterId"] == "header"
    assert reason[""] == "field_count"
    assert reason[f"{T},1.5,m1"] == "unknown_meter"
    assert reason[f"{T},1.5, M1"] == "unknown_meter"
    assert reason["2024-02-30 10:00:00,1.5,M1"] == "bad_timestamp"
    assert reason[f"{T},1,5,M1"] == "field_count"
    assert reason[f"{T},n/a,M1"] == "bad_consumption"
    assert reason[f"{T} UTC,2.5,M1"] is None
    assert reason["2024-01-05 10:15:00.123456,3,M1"] is None
    assert reason["2024-01-05 10:15:00.1234567,3,M1"] == "bad_timestamp"
    assert reason[f"{T};1.5;M1"] == "field_count"
    assert reason[f"{T},1e3,M1"] is None and got[f"{T},1e3,M1"]["consumption"] == 1000.0
    assert reason[f"{T},NaN,M1"] == "bad_consumption"


def test_accepted_plus_rejected_is_every_line(spark):
    lines = [f"{T},1.5,M1", f"{T},1.5,M1", "", f"{T},x,M1", f"{T},1.5,MX"]
    dim = meters.resolve_meters(meter_lines_df(spark, [meter_line("M1")]))
    routed = readings.route_reading_lines(reading_lines_df(spark, lines), dim)
    assert readings.accepted(routed).count() + readings.rejected(routed).count() == len(lines)
    assert readings.accepted(routed).count() == 2


def test_first_valid_meter_line_wins_and_never_multiplies_readings(spark):
    meter_file = [
        ";".join(["MeterId"] + ["x"] * 27),
        meter_line("M1", f2="First name"),
        meter_line("M1", f2="Second name"),
        meter_line("M2")[:-len(";continuous")],
        meter_line("M3") + ";extra",
        meter_line("M4", f28=""),
        meter_line("M5").replace(";", ","),
    ]
    dim = meters.resolve_meters(meter_lines_df(spark, meter_file))
    assert sorted(r["meter_id"] for r in dim.collect()) == ["M1"]
    assert dim.first()["meter_name"] == "First name"
    got = route(spark, [f"{T},1.5,M1"], meter_file)
    assert got[f"{T},1.5,M1"]["meter_name"] == "First name"
    rejects = {r["line_no"]: (r["reason"], r["fields"])
               for r in meters.meter_file_rejects(meter_lines_df(spark, meter_file)).collect()}
    assert rejects == {0: ("header", 28), 2: ("duplicate_meter", 28), 3: ("field_count", 27),
                       4: ("field_count", 29), 5: ("field_count", 27), 6: ("field_count", 1)}


def test_integer_fields_fall_back_to_sentinels(spark):
    values = ["7", "+7", "007", "", "7.0", " 7", "2147483648", "-3", "n/a"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(int_or_sentinel(F.col("s"))).collect()]
    assert got == [7, 7, 7, -1, -1, -1, -1, -3, -1]
    postal = [r[0] for r in df.select(int_or_sentinel(F.col("s"), None)).collect()]
    assert postal == [7, 7, 7, None, None, None, None, -3, None]


def test_typed_meter_row_keeps_text_and_types_integers(spark):
    line = meter_line("M1", f11="B-3000", f12=" 7", f13="+12", f27="007", f25="")
    row = meters.resolve_meters(meter_lines_df(spark, [line])).first()
    assert row["postal_code"] is None
    assert row["floor_surface"] == -1
    assert row["household_size"] == 12
    assert row["multiplier"] == 7
    assert row["street_address"] == "Mill Street 4"
    assert row["email"] == "site1@example.com"
    assert row["business_name"] == ""


def test_timestamps_are_real_utc_instants(spark):
    texts = ["2024-01-05 10:15:00", "2024-01-05 10:15:00 UTC", "2024-02-29 23:59:59",
             "2023-02-29 00:00:00", "2024-01-05 24:00:00", "2024-01-05 10:60:00",
             "2024/01/05 10:15:00", "2024-01-05T10:15:00", "2024-1-5 10:15:00", " 2024-01-05 10:15:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_utc_timestamp(F.col("s")).isNotNull()).collect()]
    assert got == [True, True, True, False, False, False, False, False, False, False]
