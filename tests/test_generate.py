"""Generated benchmark tables: shape, value range and determinism."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterlake.plans import benchmark
from meterlake.sources import generate
from meterlake.sources.tables import read_table

from .conftest import data_dir
from .rows import meter_line, meter_lines_df


def test_picks_every_third_valid_line_up_to_ten(spark):
    lines = ["MeterId;x"] + [meter_line(f"M{i:02d}") for i in range(40)] + ["", "a,b"]
    picked = generate.pick_meters(meter_lines_df(spark, lines)).orderBy("pos").collect()
    assert [r["meter_id"] for r in picked] == [f"M{i:02d}" for i in range(0, 30, 3)]
    few = generate.pick_meters(meter_lines_df(spark, [meter_line(f"M{i}") for i in range(5)]))
    assert sorted(r["meter_id"] for r in few.collect()) == ["M0", "M3"]


def test_rows_ticks_and_values(spark):
    lines = [meter_line(f"M{i:02d}") for i in range(40)]
    df = generate.generate_readings(spark, meter_lines_df(spark, lines), rows=1234, wide=True)
    assert df.count() == 123 * 10
    stats = df.agg(F.min("consumption"), F.max("consumption"), F.min("datetime"),
                   F.max("datetime"), F.countDistinct("meter_id")).first()
    assert 0.0 <= stats[0] and stats[1] < 1000.0
    assert str(stats[2]) == "2024-01-01 00:00:00" and str(stats[3]) == "2024-01-01 00:02:02"
    assert stats[4] == 10
    assert df.columns[:3] == ["datetime", "consumption", "meter_id"] and len(df.columns) == 30


def test_values_do_not_depend_on_partitioning(spark):
    meters = read_table(spark, data_dir("sf0.01"), "meter_lines")
    a = generate.generate_readings(spark, meters, rows=5000, seed=7)
    b = generate.generate_readings(spark, meters.repartition(3), rows=5000, seed=7).repartition(5)
    key = ["datetime", "meter_id", "consumption"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))
    c = generate.generate_readings(spark, meters, rows=5000, seed=8)
    assert sorted(map(tuple, a.select(key).collect())) != sorted(map(tuple, c.select(key).collect()))


def test_generated_q3_counts_ticks_inside_the_window(spark):
    root = data_dir("sf0.01")
    rows = benchmark.bench_generated_q3(spark, root, pattern="", lo="2024-01-01 00:00:10",
                                        hi="2024-01-01 00:00:20").collect()
    meters = generate.pick_meters(read_table(spark, root, "meter_lines")).count()
    assert sum(r["readings"] for r in rows) == 9 * meters
    assert all(0 <= r["total_consumption"] < 1000 * r["readings"] for r in rows)


def test_generated_tables_export_under_their_headers(spark, scratch):
    import glob

    from meterlake.operators import facts

    root = data_dir("sf0.01")
    for wide, header in [(False, "Datetime,Consumption,MeterId"),
                         (True, "Datetime,Consumption,MeterId,MeterName,Type,Unit")]:
        rows = (benchmark.generate_benchmark_wide if wide else benchmark.generate_benchmark_narrow)(
            spark, root, rows=200)
        target = f"{scratch}/{'wide' if wide else 'narrow'}"
        benchmark.export_benchmark_csv(rows, target, wide=wide)
        for path in glob.glob(f"{target}/*.csv"):
            with open(path, encoding="utf-8") as fh:
                assert fh.readline().startswith(header)
        text = spark.read.text(target).select(
            F.monotonically_increasing_id().alias("line_id"),
            F.lit("bench/wide_1.csv" if wide else "bench/narrow_1.csv").alias("path"),
            F.col("value").alias("line"))
        parsed = facts.parse_wide_facts(text) if wide else facts.parse_narrow_facts(text)
        cols = facts.WIDE_LOAD_COLUMNS if wide else ["datetime", "consumption", "meter_id"]
        back = facts.loaded(parsed, cols).drop("line_id")
        assert sorted(map(tuple, back.select("datetime", "consumption", "meter_id").collect())) == \
            sorted(map(tuple, rows.select("datetime", "consumption", "meter_id").collect()))
