"""Batch ingest of reading files and upkeep of the meter file."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import keyed, meters, readings, reports
from meterlake.operators.joins import DEFAULT_BROADCAST_MAX_ROWS
from meterlake.schemas import NARROW_COLUMNS
from meterlake.session import checkpoint_root, fresh_dir, newest_version, path_exists, use_utc
from meterlake.sources.files import scan_meter_file
from meterlake.sources.tables import read_table

DEFAULT_AS_OF = "2024-04-01 00:00:00"


def _routed(spark: SparkSession, root: str, site_prefix: str = "",
            broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    use_utc(spark)
    lines = readings.under_prefix(read_table(spark, root, "reading_lines"), site_prefix)
    meter_lines = read_table(spark, root, "meter_lines")
    return readings.route_reading_lines(lines, meters.resolve_meters(meter_lines),
                                        broadcast_max_rows=broadcast_max_rows,
                                        meter_row_bound=meter_lines.count())


def resolve_meters(spark: SparkSession, root: str) -> DataFrame:
    """The meter dimension: one typed row per meter id, its first valid line."""
    use_utc(spark)
    return meters.resolve_meters(read_table(spark, root, "meter_lines")).drop("published_at")


def meter_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Meter file lines that are not meter rows: headers, wrong field
    counts and valid lines shadowed by an earlier line of the same meter."""
    use_utc(spark)
    return meters.meter_file_rejects(read_table(spark, root, "meter_lines"))


def batch_ingest_readings(spark: SparkSession, root: str, site_prefix: str = "") -> DataFrame:
    """Accepted reading lines as wide rows: ``line_id`` plus the reading and
    its meter's 27 attributes.  Repeated lines are kept."""
    return readings.accepted(_routed(spark, root, site_prefix))


def batch_ingest_rejects(spark: SparkSession, root: str, site_prefix: str = "") -> DataFrame:
    """Reading lines that are not stored, with the first failing test."""
    return readings.rejected(_routed(spark, root, site_prefix))


def ingest_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per reading file: lines, stored lines and rejects per reason."""
    return readings.file_audit(_routed(spark, root))


def batch_ingest_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Accepted readings whose (datetime, meter_id) is not stored yet, one
    per key (smallest ``line_id``), so a rerun adds nothing.

    Only stored rows within the time range of the lines (a superset of the
    accepted rows' range, from one pass over the time text) are read for
    the anti join.
    """
    use_utc(spark)
    bounds = readings.time_range_of_lines(read_table(spark, root, "reading_lines"))
    stored = keyed.within_time_range(read_table(spark, root, "meter_readings"), "datetime", bounds)
    return _new_readings(read_table(spark, root, "reading_lines"), read_table(spark, root, "meter_lines"), stored)


def _new_readings(lines: DataFrame, meter_lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Accepted lines whose key ``stored`` lacks, one per key, as wide rows.  Keys are
    compared first; a key's lines share their meter, so attributes can come last."""
    new = keyed.insert_ignore(readings.well_formed(lines), stored, ["datetime", "meter_id"], "line_id")
    return readings.with_attributes(new, meters.resolve_meters(meter_lines), meter_lines.count())


def quiet_meters_from_lines(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw reading lines to the dashboard status: last reading per site,
    type and meter, age in days and the stale flag."""
    rows = readings.accepted(_routed(spark, root))
    return reports.meter_freshness(rows, as_of)


def snapshot_meter_file(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Valid meter file lines (``line_no``, ``line``) that a fresh copy of
    the meter file holds, duplicates of a meter included."""
    use_utc(spark)
    return meters.snapshot_lines(read_table(spark, root, "meter_lines"), as_of=as_of)


def batch_ingest_job(spark: SparkSession, reading_lines: DataFrame, meter_lines: DataFrame,
                     target: str, quarantine: str, site_prefix: str = "") -> dict:
    """Run one batch ingest: append accepted rows (the 30 wide columns) to
    ``target`` and rejected lines to ``quarantine``.

    The routed lines are computed once and persisted, so both writes share
    one scan and one join.  A rerun appends again.
    """
    from meterlake.sinks.tables import append_table

    use_utc(spark)
    dim = meters.resolve_meters(meter_lines)
    routed = readings.route_reading_lines(readings.under_prefix(reading_lines, site_prefix), dim)
    routed = routed.persist()
    try:
        rows = readings.accepted(routed).drop("line_id")
        append_table(rows, target)
        append_table(readings.rejected(routed), quarantine)
        counts = routed.groupBy(F.col("reason").isNull().alias("stored")).count().collect()
    finally:
        routed.unpersist()
    return {("stored" if r["stored"] else "rejected"): r["count"] for r in counts}


def keyed_ingest_job(spark: SparkSession, reading_lines: DataFrame, meter_lines: DataFrame,
                     target: str) -> int:
    """Append to ``target`` only readings whose key it does not hold yet;
    returns how many were added.  A rerun adds none.

    Only the stored rows within the lines' time range are read for the anti join,
    without a shuffle if ``target`` is in buckets by key.  The new rows are fixed with
    a reliable checkpoint before the target grows.
    """
    from meterlake.sinks.tables import append_table, read_readings

    use_utc(spark)
    checkpoint_root(spark)
    bounds = readings.time_range_of_lines(reading_lines)
    stored = keyed.within_time_range(read_readings(spark, target), "datetime", bounds)
    new = _new_readings(reading_lines, meter_lines, stored).drop("line_id").checkpoint()
    append_table(new, target)
    return new.count()


def publish_meter_snapshot(spark: SparkSession, meter_lines: DataFrame, target_root: str,
                           version: str, as_of: str | None = None) -> str:
    """Publish a fresh copy of the meter file as ``<target_root>/v=<version>/``.

    The copy starts with the header line and holds the valid lines in
    ``line_no`` order, in one file.  Versions must sort as text in publish
    order (for example zero-padded epoch milliseconds).  A new version folder only becomes
    complete when its write commits, so readers never see a half-written
    file; ``read_meter_snapshot`` takes the newest complete version.
    """
    from meterlake.schemas import METER_FILE_FIELDS
    from meterlake.sinks.tables import write_text_with_header

    use_utc(spark)
    lines = meters.snapshot_lines(meter_lines, as_of=as_of)
    ordered = lines.repartition(1).sortWithinPartitions("line_no").select("line")
    target = f"{target_root.rstrip('/')}/v={version}"
    write_text_with_header(ordered, target, ";".join(METER_FILE_FIELDS))
    return target


def read_meter_snapshot(spark: SparkSession, target_root: str) -> DataFrame:
    """Lines of the newest published meter file, header included, as ``(line_no,
    line)``.  Folder names tell which version that is, so no other one is read."""
    return scan_meter_file(spark, newest_version(spark, target_root.rstrip("/")))


def nightly_ingest_run(spark: SparkSession, root: str, run_at: str = DEFAULT_AS_OF, target: str | None = None,
                       quarantine: str | None = None, meter_files: str | None = None) -> DataFrame:
    """The nightly run: publish the meter file, ingest the reading files through
    it, append what is not stored yet, set the rest aside, and report per site folder.

    New readings go to the reading table ``target``, rejected lines to
    ``quarantine`` and the meter file to ``meter_files``; each is a new work
    folder unless named.  Readings in ``root`` or ``target`` count as stored, so
    a second run with the same ``target`` adds nothing.
    """
    from meterlake.sinks.tables import append_table, read_readings

    use_utc(spark)
    checkpoint_root(spark)
    work = fresh_dir(spark, "nightly")
    target, quarantine = target or f"{work}/readings", quarantine or f"{work}/rejects"
    meter_files = meter_files or f"{work}/meters"
    version = f"{time.time_ns() // 1_000_000:015d}"
    publish_meter_snapshot(spark, read_table(spark, root, "meter_lines"), meter_files, version, run_at)
    published = read_meter_snapshot(spark, meter_files)

    dim, bound = meters.resolve_meters(published), published.count()
    # Parsed once, for the time range, the new rows, the rejects and the report.
    parsed = readings.parse_reading_lines(read_table(spark, root, "reading_lines"))
    routed = readings.attach_meters(parsed, dim, meter_row_bound=bound, attributes=[]).checkpoint()
    rows = routed.where("reason IS NULL").select("line_id", "path", *NARROW_COLUMNS)
    keys = ["datetime", "meter_id"]
    stored = read_table(spark, root, "meter_readings").select(*keys)
    if path_exists(spark, target):
        stored = stored.unionByName(read_readings(spark, target).select(*keys))
    new = keyed.insert_ignore(rows, keyed.within_bounds_of(stored, rows, "datetime"), keys, "line_id").checkpoint()
    append_table(readings.with_attributes(new.select(*NARROW_COLUMNS), dim, bound), target)
    append_table(readings.rejected(routed), quarantine)

    folder = F.substring_index("path", "/", 1).alias("site_folder")
    unknown = F.when(F.col("reason") == "unknown_meter", F.col("meter_id"))
    seen = routed.groupBy(folder).agg(
        F.count(F.lit(1)).alias("lines"), F.count("reason").alias("rejected"),
        F.countDistinct(unknown).alias("unknown_meters"))
    added = F.coalesce("added", F.lit(0))
    return seen.join(new.groupBy(folder).agg(F.count(F.lit(1)).alias("added")), "site_folder", "left").select(
        "site_folder", "lines", added.alias("added"), (F.col("lines") - F.col("rejected") - added).alias("known"),
        "rejected", "unknown_meters")
