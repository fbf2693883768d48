"""Weather beside consumption, forecasts, unusual days, the nightly run and
merging streamed readings.  All readings and documents are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from meterlake.operators import reports, site_weather
from meterlake.operators.weather import DAILY_FIELDS, HOURLY_FIELDS
from meterlake.plans import ingest, stream, weather
from meterlake.streaming import broker

from .rows import messages_df, meter_line, meter_lines_df, reading_lines_df, ts
from .test_report_rules import wide_rows


def weather_doc(hours: dict[int, float]) -> str:
    """A made-up document with an entry per epoch second, in Fahrenheit."""
    value = {"double": 1.5, "bigint": 1, "int": 1, "string": "Clear"}
    hourly = [{k: value[t] for k, _, t, _ in HOURLY_FIELDS} | {"time": at, "temperature": f} for at, f in hours.items()]
    return json.dumps({"hourly": {"data": hourly}, "daily": {"data": [{k: value[t] for k, _, t, _ in DAILY_FIELDS}]}})


def docs_df(spark, docs):
    return spark.createDataFrame(docs, "doc_id long, file_name string, body string")


def site_readings(spark, rows):
    return wide_rows(spark, [(d, c, "M", "1", "heat", "kwh", None) for d, c in rows])


def test_hours_that_share_a_local_time_keep_their_own_weather(spark):
    first = int(ts("2023-10-29 00:00:00").timestamp())
    docs = docs_df(spark, [
        (1, "x_y_SITE-1-20231029", weather_doc({first: 32.0, first + 3600: 50.0})),
        (2, "x_y_OTHER-20231029", weather_doc({first: 212.0}))])
    readings = site_readings(spark, [
        ("2023-10-29 00:10:00", 1.0), ("2023-10-29 00:10:00", 1.0), ("2023-10-29 01:59:59", 4.0), ("2023-10-29 02:00:00", 8.0)])
    got = site_weather.hourly_consumption_with_weather(readings, docs).orderBy("hour").collect()
    assert [(r.consumption, r.readings, r.doc_id, r.hourly_temperature) for r in got] == [
        (2.0, 2, 1, 0.0), (4.0, 1, 1, 10.0), (8.0, 1, None, None)]


def test_energy_signature_recovers_a_line(spark):
    days = [dt.datetime(2024, 1, d, 11, tzinfo=dt.timezone.utc) for d in (1, 2, 3, 4)]
    docs = docs_df(spark, [(i, f"x_y_SITE-1-{d:%Y%m%d}", weather_doc({int(d.timestamp()): 32.0 + 9 * i}))
                           for i, d in enumerate(days)])
    readings = site_readings(spark, [(f"{d:%Y-%m-%d %H:%M:%S}", 100.0 - 10 * i) for i, d in enumerate(days)])
    (line,) = site_weather.energy_signature(readings, docs).collect()
    assert line.days == 4
    assert (line.slope, line.intercept, line.r2) == pytest.approx((-2.0, 100.0, 1.0))
    assert site_weather.energy_signature(readings, docs.where("doc_id < 2")).count() == 0


def test_forecast_ignores_the_days_it_forecasts(spark):
    past = [(f"2024-03-{d:02d} 12:00:00", 10.0 + d % 2) for d in range(4, 12)]
    cutoff = dt.date(2024, 3, 12)
    want = reports.weekly_forecast(site_readings(spark, past), cutoff).orderBy("day").collect()
    later = site_readings(spark, [*past, ("2024-03-12 00:00:00", 9e9)])
    assert reports.weekly_forecast(later, cutoff).orderBy("day").collect() == want
    assert [r.day.day for r in want] == list(range(12, 19)) and all(10 <= r.forecast <= 11 for r in want)
    assert reports.weekly_forecast(site_readings(spark, past[:6]), cutoff).count() == 0


def test_unusual_day_needs_history_and_a_strict_excess(spark):
    usual = [(f"2024-01-{d:02d} 08:00:00", 2.0) for d in range(1, 8)]
    rows = [*usual, ("2024-01-08 08:00:00", 3.5), ("2024-01-08 08:00:00", 3.5), ("2024-01-09 08:00:00", 6.0),
            ("2024-01-10 08:00:00", 6.0), ("2024-01-10 09:00:00", 0.5)]
    (day,) = reports.unusual_days(site_readings(spark, rows)).collect()
    assert (day.day.day, day.total, day.usual, day.earlier_days) == (10, 6.5, 2.0, 9)


def test_nightly_run_adds_each_reading_once(spark, scratch):
    lines = ["2024-01-05 00:00:00,1.0,A", "2024-01-05 00:00:00,2.0,A", "2024-01-06 00:00:00,3.0,A",
             "2024-01-05 00:00:00,1.0,LATE", "nonsense"]
    reading_lines_df(spark, lines).write.parquet(f"{scratch}/reading_lines.parquet")
    meter_lines_df(spark, [meter_line("A"), meter_line("LATE")], ["2023-12-01 00:00:00", "2024-05-01 00:00:00"]).write.parquet(
        f"{scratch}/meter_lines.parquet")
    wide_rows(spark, [("2024-01-06 00:00:00", 9.0, "A", "1", "heat", "kwh", None)]).write.parquet(
        f"{scratch}/meter_readings.parquet")
    for added in (1, 0):
        (row,) = ingest.nightly_ingest_run(spark, scratch, target=f"{scratch}/new", quarantine=f"{scratch}/bad").collect()
        assert tuple(row) == ("SITE-1", 5, added, 3 - added, 2, 1)
    (stored,) = spark.read.parquet(f"{scratch}/new").collect()
    assert (stored.consumption, stored.record_number) == (1.0, "SITE-1")


def test_merge_recovers_stranded_messages_and_reruns_add_nothing(spark, scratch):
    messages = messages_df(spark, [
        ("2024-01-05 01:00:00", "2024-01-05 00:00:00;1.0;A"), ("2024-01-05 01:00:01", "2024-01-05 00:00:00;2.0;A"),
        ("2024-01-05 01:00:02", "2024-01-05 00:00:00;3.0;LATE"), ("2024-01-05 01:00:03", "2024-01-05 00:00:00;3.0;NONE"),
        ("2024-01-05 01:00:04", "2024-01-06 00:00:00;3.0;A")])
    meters = meter_lines_df(spark, [meter_line("A"), meter_line("LATE")], ["2023-12-01 00:00:00", "2024-02-01 00:00:00"])
    wide_rows(spark, [("2024-01-06 00:00:00", 9.0, "A", "1", "heat", "kwh", None)]).write.parquet(f"{scratch}/table")
    new = stream._new_readings(messages, meters, spark.read.parquet(f"{scratch}/table")).orderBy("msg_seq").collect()
    assert [(r.msg_seq, r.recovered, r.consumption) for r in new] == [(0, False, 1.0), (2, True, 3.0)]
    assert [stream.merge_stream_job(spark, messages, meters, f"{scratch}/table") for _ in range(2)] == [2, 0]


def test_redelivered_records_change_nothing(spark, scratch):
    meters = meter_lines_df(spark, [meter_line("A")])
    at = ts("2024-01-05 01:00:00")
    good = "2024-01-05 00:00:00;1.0;A"
    rows = [(0, 0, 7, at, good), (1, 1, 7, at, "broken"), (2, 0, 7, at, "again"), (3, 0, 8, at, good)]
    batch = spark.createDataFrame(rows, broker.RECORD_SCHEMA)
    again = spark.createDataFrame([(9, 1, 7, at, good), (10, 1, 9, at, good)], broker.RECORD_SCHEMA)
    for number, part in ((0, batch), (0, batch), (1, again), (1, again)):
        broker.store_batch(part, number, meters, f"{scratch}/records")
    got = broker.read_records(spark, f"{scratch}/records").orderBy("broker_partition", "broker_offset").collect()
    assert [(r.broker_partition, r.broker_offset, r.route) for r in got] == [
        (0, 7, "enriched"), (0, 8, "enriched"), (1, 7, "malformed"), (1, 9, "enriched")]


def test_a_batch_reads_only_stored_offsets_near_its_own(spark, scratch):
    meters = meter_lines_df(spark, [meter_line("A")])
    at, good, far = ts("2024-01-05 01:00:00"), "2024-01-05 00:00:00;1.0;A", 9_000_000_000
    frame = lambda *keys: spark.createDataFrame([(i, p, o, at, good) for i, (p, o) in enumerate(keys)], broker.RECORD_SCHEMA)
    out = f"{scratch}/broker"
    for number, keys in enumerate([[(0, 5), (1, far)], [(0, 3_000_005), (1, far + 1)], [(0, 6)]]):
        broker.store_batch(frame(*keys), number, meters, out)
    near = broker.stored_before(frame((0, 5), (0, 7), (1, far + 2)), 9, out)
    assert {tuple(r) for r in near.collect()} == {(0, 5), (0, 6), (1, far), (1, far + 1)}
    assert not [f for f in near.inputFiles() if "range=3/" in f]
    assert broker.stored_before(frame((1, 5), (2, far)), 9, out).inputFiles() == []
    broker.store_batch(frame((0, 5), (1, far), (0, 3_000_005), (2, 5)), 3, meters, out)
    assert broker.read_records(spark, out).count() == 6


def test_kafka_rows_are_broker_records(spark, scratch):
    # Made-up rows in the shape of the Kafka source.
    rows = spark.createDataFrame(
        [(b"k", b"2024-01-05 00:00:00;1.0;A", "readings", p, o, ts("2024-01-05 01:00:00"), 0) for p, o in ((0, 7), (1, 7), (1, 7))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    records = broker.kafka_records(rows)
    assert [(f.name, f.dataType) for f in records.schema] == [(f.name, f.dataType) for f in broker.RECORD_SCHEMA]
    broker.store_batch(records, 0, meter_lines_df(spark, [meter_line("A")]), f"{scratch}/broker")
    got = broker.read_records(spark, f"{scratch}/broker").select("broker_partition", "broker_offset", "route").collect()
    assert sorted(map(tuple, got)) == [(0, 7, "enriched"), (1, 7, "enriched")]


def test_live_run_adds_each_reading_once(spark, scratch):
    root, good = f"{scratch}/tables", "2024-01-05 00:{:02d}:00;1.0;{}"
    meter_lines_df(spark, [meter_line("A"), meter_line("B")], ["2023-12-01 00:00:00", "2024-01-05 10:00:00"]).write.parquet(f"{root}/meter_lines.parquet")
    wide_rows(spark, [("2024-01-05 00:01:00", 9.0, "A", "1", "heat", "kwh", None)]).write.parquet(f"{root}/meter_readings.parquet")
    sent = [(0, 5, 1, good.format(0, "A")), (0, 5, 1, good.format(0, "A")), (0, 7, 1, good.format(1, "A")), (1, 5, 1, good.format(0, "A")),
            (1, 6, 5, good.format(2, "B")), (1, 7, 6, good.format(2, "B")), (1, 9, 6, "broken")]
    rows = [(i, p, o, ts(f"2024-01-0{5 + (d == 6)} {12 if d == 5 else 1:02d}:00:00"), text) for i, (p, o, d, text) in enumerate(sent)]
    spark.createDataFrame(rows, broker.RECORD_SCHEMA).write.parquet(f"{root}/broker_records.parquet")
    runs = [sorted(map(tuple, stream.live_ingest_run(spark, root, f"{scratch}/new", f"{scratch}/aside").collect())) for _ in range(2)]
    # B is listed during 5 January and so is in the file published the next midnight.
    assert runs[0] == [(0, 3, 2, 1, 1, 0, 0, 1), (1, 4, 4, 1, 1, 1, 1, 1)]
    assert runs[1] == [(0, 3, 2, 0, 2, 0, 0, 1), (1, 4, 4, 0, 2, 1, 1, 1)]
    assert spark.read.parquet(f"{scratch}/new").count() == 2
    assert spark.read.parquet(f"{scratch}/aside/malformed").first()["payload"] == "broken"


def test_nightly_weather_run_accounts_for_every_document(spark, scratch):
    root, first = f"{scratch}/tables", int(ts("2024-01-05 00:00:00").timestamp())
    good, short = weather_doc({first: 32.0, first + 3600: 50.0}), json.dumps({"hourly": {"data": []}})
    docs = [(1, "x_y_S1-20240105", good), (2, "x_y_S1-20240105", good), (3, "x_y_S1-20240106", "{"), (4, "x_y_S2-20240105", short),
            (5, "nameless", good), (6, "x_y_S3-20240105", "[1]")]
    docs_df(spark, docs).write.parquet(f"{root}/weather_docs.parquet")
    spark.createDataFrame([("S1", 51.0, 4.0), ("S4", 50.5, 4.0), ("S5", None, 4.0)], "site string, latitude double, longitude double").write.parquet(
        f"{root}/site_locations.parquet")
    runs = [sorted(map(tuple, weather.nightly_weather_run(spark, root, "2024-01-05", "2024-01-07", f"{scratch}/out").collect())) for _ in range(2)]
    assert runs[0] == runs[1] == [("S1", 3, 1, 1, 1, 2, 0, 1), ("S2", 1, 0, 0, 1, 0, 1, 0), ("S3", 1, 1, 0, 0, 0, 0, 0), ("S4", 0, 0, 0, 0, 0, 0, 2)]
    assert spark.read.parquet(f"{scratch}/out/hours").count() == 2
