"""Bulk loaders, keyed loads, copies, layouts and exports of the reading table."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import billing, facts, keyed, reports
from meterlake.operators.meters import resolve_meters
from meterlake.schemas import ATTRIBUTE_COLUMNS, NARROW_COLUMNS, WIDE_FILE_FIELDS
from meterlake.session import checkpoint_root, fresh_dir, newest_version, use_utc
from meterlake.sinks.buckets import BUCKET_BYTES, create_bucketed_table
from meterlake.sinks.tables import (
    append_table, cluster_by_time, copy_table, read_readings, replace_table, write_text_with_header)
from meterlake.sources.tables import read_table


def load_narrow_facts(spark: SparkSession, root: str, path_glob: str = "bench/narrow_*") -> DataFrame:
    """Typed narrow rows of the flat CSV exports, repeats kept."""
    use_utc(spark)
    return facts.loaded(facts.parse_narrow_facts(read_table(spark, root, "fact_lines"), path_glob),
                        NARROW_COLUMNS)


def load_wide_facts(spark: SparkSession, root: str, path_glob: str = "bench/wide_*") -> DataFrame:
    """Typed 30-column rows of the flat CSV exports, repeats kept."""
    use_utc(spark)
    return facts.loaded(facts.parse_wide_facts(read_table(spark, root, "fact_lines"), path_glob),
                        facts.WIDE_LOAD_COLUMNS)


def keyed_load_wide_csv(spark: SparkSession, root: str, path_glob: str = "bench/wide_*") -> DataFrame:
    """Wide export rows, trailing blanks trimmed, whose (datetime, meter_id)
    is not stored yet; one per key (smallest ``line_id``).  Only stored rows
    within the new rows' time range are read."""
    rows = facts.trim_text_columns(load_wide_facts(spark, root, path_glob))
    return _new_facts(rows, read_table(spark, root, "meter_readings"))


def _new_facts(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``rows`` that a keyed load adds to ``stored``.  Only keys and line numbers
    are compared; the other columns join the lines that are new."""
    keys = ["datetime", "meter_id"]
    new = keyed.insert_ignore(rows.select("line_id", *keys), keyed.within_bounds_of(stored, rows, "datetime"), keys, "line_id")
    return rows.join(new.select("line_id"), "line_id", "left_semi")


def load_facts_job(spark: SparkSession, fact_lines: DataFrame, target: str, *, wide: bool,
                   path_glob: str | None = None) -> DataFrame:
    """Truncate and reload ``target`` from export lines; returns the
    rejected lines with their reason."""
    use_utc(spark)
    if wide:
        parsed = facts.parse_wide_facts(fact_lines, path_glob or "bench/wide_*")
        cols = facts.WIDE_LOAD_COLUMNS
    else:
        parsed = facts.parse_narrow_facts(fact_lines, path_glob or "bench/narrow_*")
        cols = NARROW_COLUMNS
    replace_table(facts.loaded(parsed, cols).drop("line_id"), target)
    return facts.fact_rejects(parsed)


def copy_readings_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy the reading table into a new table with the same schema and
    return the copy.  Fails when ``target`` exists."""
    use_utc(spark)
    target = target or fresh_dir(spark, "readings-copy")
    copy_table(read_table(spark, root, "meter_readings"), target)
    return spark.read.parquet(target)


def index_readings_by_time(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rewrite the reading table range-partitioned and sorted by time, with
    microsecond timestamps and min/max statistics, and return it."""
    use_utc(spark)
    target = target or fresh_dir(spark, "readings-by-time")
    cluster_by_time(read_table(spark, root, "meter_readings"), target)
    return spark.read.parquet(target)


def bucket_readings_by_key(spark: SparkSession, root: str, target: str | None = None,
                           bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the reading table in buckets by (datetime, meter_id) and return it; keyed
    loads into it compare keys without shuffling what is stored."""
    use_utc(spark)
    target = target or fresh_dir(spark, "readings-by-key")
    create_bucketed_table(read_table(spark, root, "meter_readings"), target, ["datetime", "meter_id"], bucket_bytes)
    return read_readings(spark, target)


def duplicate_reading_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys (datetime, meter_id) stored more than once and how their values differ."""
    use_utc(spark)
    return reports.duplicate_keys(read_table(spark, root, "meter_readings"))


def export_readings_csv(spark: SparkSession, root: str) -> DataFrame:
    """The reading table as comma-separated lines, in the loaders' format."""
    use_utc(spark)
    return facts.wide_csv_lines(read_table(spark, root, "meter_readings"))


def export_readings_csv_job(spark: SparkSession, readings: DataFrame, target: str) -> None:
    """Write the reading table as CSV files, each starting with the 30-name header."""
    use_utc(spark)
    write_text_with_header(facts.wide_csv_lines(readings), target, ",".join(WIDE_FILE_FIELDS))


def keyed_load_job(spark: SparkSession, fact_lines: DataFrame, target: str,
                   path_glob: str = "bench/wide_*") -> int:
    """Append to ``target`` the trimmed wide export rows whose key it does
    not hold yet; returns how many were added.  A rerun adds none."""
    use_utc(spark)
    checkpoint_root(spark)
    parsed = facts.parse_wide_facts(fact_lines, path_glob)
    rows = facts.trim_text_columns(facts.loaded(parsed, facts.WIDE_LOAD_COLUMNS))
    new = _new_facts(rows, read_readings(spark, target)).drop("line_id").checkpoint()
    append_table(new, target)
    return new.count()


def rebuild_reading_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the reading table with the attributes that the meter file gives by now,
    each row once, and return it.

    Every run writes a new version ``v=<time>`` under ``target`` (a new work folder
    unless named), which counts once it is complete; ``newest_version`` names it.
    """
    use_utc(spark)
    target = (target or fresh_dir(spark, "readings-rebuilt")).rstrip("/")
    meter_lines = read_table(spark, root, "meter_lines")
    rebuilt = billing.with_current_attributes(
        read_table(spark, root, "meter_readings"), resolve_meters(meter_lines), ATTRIBUTE_COLUMNS, meter_lines.count())
    copy_table(rebuilt, f"{target}/v={time.time_ns() // 1_000_000:015d}")
    return spark.read.parquet(newest_version(spark, target))
