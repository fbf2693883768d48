"""Benchmark tables and the three benchmark queries run on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import shift_seconds
from meterlake.operators import reports
from meterlake.schemas import NARROW_FILE_FIELDS, WIDE_FILE_FIELDS
from meterlake.session import fresh_dir, use_utc
from meterlake.sinks.tables import replace_table, write_text_with_header
from meterlake.sources import generate
from meterlake.sources.tables import read_table
from meterlake.operators.facts import narrow_csv_lines, wide_csv_lines


def generate_benchmark_narrow(spark: SparkSession, root: str, rows: int = 5_000,
                              start: str = generate.DEFAULT_START,
                              seed: int = generate.DEFAULT_SEED) -> DataFrame:
    """Narrow benchmark rows: picked meters, one reading per second."""
    use_utc(spark)
    return generate.generate_readings(spark, read_table(spark, root, "meter_lines"), rows, start, seed)


def generate_benchmark_wide(spark: SparkSession, root: str, rows: int = 5_000,
                            start: str = generate.DEFAULT_START,
                            seed: int = generate.DEFAULT_SEED) -> DataFrame:
    """Wide benchmark rows: the narrow rows with the meters' attributes."""
    use_utc(spark)
    return generate.generate_readings(spark, read_table(spark, root, "meter_lines"), rows, start,
                                      seed, wide=True)


def export_benchmark_csv(rows: DataFrame, target: str, *, wide: bool) -> None:
    """Write a generated table as CSV under the benchmark header."""
    if wide:
        write_text_with_header(wide_csv_lines(rows), target, ",".join(WIDE_FILE_FIELDS))
    else:
        write_text_with_header(narrow_csv_lines(rows), target, ",".join(NARROW_FILE_FIELDS))


def _stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Generate and store the table before any query runs on it."""
    target = fresh_dir(spark, purpose)
    replace_table(rows, target)
    return spark.read.parquet(target)


def bench_generated_q1(spark: SparkSession, root: str, rows: int = 5_000,
                       start: str = generate.DEFAULT_START) -> DataFrame:
    """Query 1 on a freshly generated and stored narrow table."""
    table = _stored(spark, generate_benchmark_narrow(spark, root, rows, start), "bench-narrow")
    return reports.last_seen_by_meter(table)


def bench_generated_q2(spark: SparkSession, root: str) -> DataFrame:
    """Query 2 on a freshly generated and stored wide table."""
    table = _stored(spark, generate_benchmark_wide(spark, root), "bench-wide")
    return reports.last_seen_by_site(table)


def bench_generated_q3(spark: SparkSession, root: str, pattern: str = "havenkaai",
                       lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Query 3 on a freshly generated and stored wide table: one street's
    readings and totals strictly inside ``(lo, hi)``."""
    use_utc(spark)
    lo_ts = F.lit(lo or generate.DEFAULT_START).cast("timestamp")
    hi_ts = F.lit(hi).cast("timestamp") if hi else shift_seconds(
        F.lit(generate.DEFAULT_START).cast("timestamp"), 7 * 86_400)
    table = _stored(spark, generate_benchmark_wide(spark, root), "bench-wide")
    kept = table.where(
        (F.col("datetime") > lo_ts)
        & (F.col("datetime") < hi_ts)
        & F.lower(F.col("street_address")).contains(pattern.lower())
    )
    return kept.groupBy("record_name", "sensor_type", "unit", "street_address").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("consumption").alias("total_consumption")
    )
