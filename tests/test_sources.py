"""Raw text scans number lines in file order, also across many splits."""

from __future__ import annotations

import os

from meterlake.sources.tables import scan_reading_files, scan_text_lines


def write_files(folder, files):
    for rel, lines in files.items():
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_line_numbers_follow_file_order_across_splits(spark, scratch):
    files = {f"f{i}.txt": [f"file {i} line {j:05d}" for j in range(3000 + i)] for i in range(3)}
    write_files(scratch, files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = scan_text_lines(spark, f"{scratch}/*.txt").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_id = sorted(rows, key=lambda r: r["line_id"])
    assert len({r["line_id"] for r in by_id}) == len(rows)
    assert len({r["line_id"]["split"] for r in by_id}) > 5
    expected = [line for name in sorted(files) for line in files[name]]
    assert [r["line"] for r in by_id] == expected


def test_site_prefix_selects_reading_files(spark, scratch):
    write_files(scratch, {
        "EA-1/g0/15min/2024-01-01.csv": ["a", "b"],
        "EA-2/g0/15min/2024-01-01.csv": ["c"],
        "EA-1/g0/other/2024-01-01.csv": ["d"],
    })
    got = sorted(r["line"] for r in scan_reading_files(spark, scratch, "EA-1").collect())
    assert got == ["a", "b"]
    assert sorted(r["line"] for r in scan_reading_files(spark, scratch).collect()) == ["a", "b", "c"]


def test_raw_meter_file_resolves_like_the_table(spark, scratch):
    from meterlake.operators.meters import resolve_meters
    from meterlake.sources.files import scan_meter_file

    from .rows import meter_line

    lines = [";".join(["MeterId"] + ["x"] * 27), meter_line("M1", f2="First"),
             meter_line("M1", f2="Second"), "", meter_line("M2")]
    write_files(scratch, {"meters.csv": lines})
    scanned = scan_meter_file(spark, f"{scratch}/meters.csv")
    assert [r["line"] for r in scanned.orderBy("line_no").collect()] == lines
    assert "Aggregate" not in scanned._jdf.queryExecution().executedPlan().toString()
    dim = {r["meter_id"]: r["meter_name"] for r in resolve_meters(scanned).collect()}
    assert dim == {"M1": "First", "M2": "Main meter"}
    comma = [line.replace(";", ",") for line in lines]
    write_files(scratch, {"old/meters.csv": comma})
    old = resolve_meters(scan_meter_file(spark, f"{scratch}/old/meters.csv"), sep=",")
    assert sorted(r["meter_id"] for r in old.collect()) == ["M1", "M2"]


def test_weather_files_are_one_document_each(spark, scratch):
    import json

    from meterlake.operators import weather
    from meterlake.sources.files import scan_weather_files

    # Made-up documents: one pretty-printed, one truncated.
    good = json.dumps({"hourly": {"data": [{"time": 1}]}, "daily": {"data": []}}, indent=2)
    write_files(scratch, {"wx/wx_hist_S-1-20240101.json": [good],
                          "wx/wx_hist_S-1-20240102.json": ['{"hourly": {"da']})
    docs = scan_weather_files(spark, f"{scratch}/wx/*.json")
    assert docs.count() == 2
    reasons = {r["file_name"]: r["reason"] for r in weather.unreadable_docs(docs).collect()}
    assert reasons == {"wx_hist_S-1-20240101.json": "no_daily", "wx_hist_S-1-20240102.json": "not_json"}


def test_the_later_fetch_of_a_weather_document_is_archived(spark, scratch):
    from meterlake.operators import weather
    from meterlake.sources.files import scan_weather_files

    # Made-up documents: the same day fetched three times, not in the order of the names.
    for folder, written in (("b", 1_700_000_000), ("a", 1_700_000_900), ("c", 1_700_000_300)):
        write_files(scratch, {f"{folder}/wx_hist_S-1-20240101.json": [f'{{"fetch": "{folder}"}}']})
        os.utime(f"{scratch}/{folder}/wx_hist_S-1-20240101.json", (written, written))
    kept = weather.archive_keys(scan_weather_files(spark, f"{scratch}/*/*.json")).collect()
    assert [r["body"].strip() for r in kept] == ['{"fetch": "a"}']


def test_command_line_runs_a_job(spark, scratch):
    from meterlake.__main__ import main
    from meterlake.plans import jobs

    from .conftest import data_dir

    assert {"home_meter_status", "batch_ingest_readings", "flatten_weather"} <= set(jobs())
    out = f"{scratch}/home"
    assert main(["home_meter_status", data_dir("sf0.001"), out,
                 "--param", "as_of=2024-03-01 00:00:00"]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0
    assert written.columns[:3] == ["record_name", "sensor_type", "meter_id"]


def test_command_line_refuses_an_existing_output(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from meterlake.__main__ import main

    from .conftest import data_dir

    out = f"{scratch}/sites"
    assert main(["registration_sites", data_dir("sf0.001"), out, "--format", "csv"]) == 0
    first = sorted(r[0] for r in spark.read.option("header", True).csv(out).collect())
    with pytest.raises(AnalysisException):
        main(["registration_sites", data_dir("sf0.001"), out, "--format", "csv"])
    assert sorted(r[0] for r in spark.read.option("header", True).csv(out).collect()) == first


def test_command_line_writes_tables(spark, scratch, capsys):
    import json

    from meterlake.__main__ import main
    from meterlake.plans import ingest, jobs, writers

    from .conftest import data_dir

    root = data_dir("sf0.001")
    assert not writers().keys() & jobs().keys() and len(writers()) >= 13
    spark.read.parquet(f"{root}/meter_readings.parquet").write.parquet(f"{scratch}/readings")
    added = []
    for _ in range(2):
        assert main(["append_new_readings", root, f"{scratch}/readings"]) == 0
        added.append(json.loads(capsys.readouterr().out.splitlines()[-1])["added"])
    assert added == [ingest.batch_ingest_keyed(spark, root).count(), 0]
    assert main(["publish_meter_file", root, f"{scratch}/meters", "--param", "version=0007"]) == 0
    assert ingest.read_meter_snapshot(spark, f"{scratch}/meters").count() > 1
    for name in ("export_transfer_manifest", "archive_weather", "deliver_alerts", "reload_narrow_facts"):
        assert main([name, root, f"{scratch}/{name}"]) == 0 and os.listdir(f"{scratch}/{name}")
