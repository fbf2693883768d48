"""Jobs that write tables or files for others: each reads the tables under ``root``
and writes to ``target``.  What they return is printed by the command line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import manifests as listings
from meterlake.plans import ingest, manifests, reports, stream, tables, weather
from meterlake.sources.tables import read_table


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def append_readings(spark: SparkSession, root: str, target: str, quarantine: str, site_prefix: str = "") -> dict:
    """Append the accepted reading lines to the reading table ``target`` and the others
    to ``quarantine``.  A rerun appends again."""
    return ingest.batch_ingest_job(spark, *_read(spark, root, "reading_lines", "meter_lines"), target, quarantine, site_prefix)


def append_new_readings(spark: SparkSession, root: str, target: str) -> dict:
    """Append the accepted reading lines that the reading table ``target`` lacks."""
    return {"added": ingest.keyed_ingest_job(spark, *_read(spark, root, "reading_lines", "meter_lines"), target)}


def append_streamed_readings(spark: SparkSession, root: str, target: str) -> dict:
    """Append the messages' readings that the reading table ``target`` lacks."""
    return {"added": stream.merge_stream_job(spark, *_read(spark, root, "messages", "meter_lines"), target)}


def append_new_facts(spark: SparkSession, root: str, target: str, path_glob: str = "bench/wide_*") -> dict:
    """Append the wide export rows that the reading table ``target`` lacks."""
    return {"added": tables.keyed_load_job(spark, *_read(spark, root, "fact_lines"), target, path_glob)}


def reload_narrow_facts(spark: SparkSession, root: str, target: str) -> dict:
    """Replace ``target`` by the narrow exports."""
    return {"rejected": tables.load_facts_job(spark, *_read(spark, root, "fact_lines"), target, wide=False).count()}


def reload_wide_facts(spark: SparkSession, root: str, target: str) -> dict:
    """Replace ``target`` by the wide exports."""
    return {"rejected": tables.load_facts_job(spark, *_read(spark, root, "fact_lines"), target, wide=True).count()}


def publish_meter_file(spark: SparkSession, root: str, target: str, version: str, as_of: str | None = None) -> dict:
    """Publish the meter file as a new ``version`` under ``target``."""
    return {"published": ingest.publish_meter_snapshot(spark, *_read(spark, root, "meter_lines"), target, version, as_of)}


def export_readings(spark: SparkSession, root: str, target: str) -> None:
    """Write the reading table as CSV files with a header."""
    tables.export_readings_csv_job(spark, *_read(spark, root, "meter_readings"), target)


def export_weather(spark: SparkSession, root: str, target: str, rows_per_file: int = 9_000) -> dict:
    """Write the hours of all weather documents as JSON lines."""
    left = weather.export_weather_hours(spark, *_read(spark, root, "weather_docs"), target, rows_per_file=rows_per_file)
    return {"incomplete": left.count()}


def archive_weather(spark: SparkSession, root: str, target: str) -> None:
    """Write the latest fetch of each weather document under its key."""
    weather.write_weather_archive(spark, *_read(spark, root, "weather_docs"), target)


def compact_weather(spark: SparkSession, root: str, target: str, docs_per_file: int = 500) -> None:
    """Write all readable weather documents into few files."""
    weather.write_compacted_docs(spark, *_read(spark, root, "weather_docs"), target, docs_per_file)


def export_transfer_manifest(spark: SparkSession, root: str, target: str) -> None:
    """Write the transfer manifest of the storage listing."""
    manifests.export_manifest(listings.build_manifest(*_read(spark, root, "blob_pages")), target)


def deliver_alerts(spark: SparkSession, root: str, target: str, as_of: str = reports.DEFAULT_AS_OF, days: int = 7) -> dict:
    """Store the day's list of silent meters, once."""
    return {"list": reports.deliver_daily_alerts(spark, *_read(spark, root, "meter_readings"), target, as_of, days)}
