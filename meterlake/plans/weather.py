"""Weather history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import site_weather, weather
from meterlake.session import checkpoint_root, fresh_dir, use_utc
from meterlake.sinks.tables import replace_table, write_json_lines, write_text_lines
from meterlake.sources.tables import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "weather_docs")


def flatten_weather(spark: SparkSession, root: str, tz: str = weather.DEFAULT_TZ) -> DataFrame:
    """One row per hour of every readable document, with the day's summary."""
    return weather.flatten_weather(_docs(spark, root), tz)


def weather_unreadable_docs(spark: SparkSession, root: str) -> DataFrame:
    """Documents that flatten to no rows or to fewer rows than hours."""
    return weather.unreadable_docs(_docs(spark, root))


def archive_weather_docs(spark: SparkSession, root: str) -> DataFrame:
    """Readable documents re-keyed by file name; the latest fetch wins."""
    return weather.archive_keys(_docs(spark, root))


def compact_weather_docs(spark: SparkSession, root: str) -> DataFrame:
    """Readable documents, each on one line."""
    return weather.compact_docs(_docs(spark, root))


def plan_weather_backfill(spark: SparkSession, root: str, start: str = "2024-03-01",
                          as_of: str = "2024-04-01") -> DataFrame:
    """One request key per site and local day in ``[start, as_of)``."""
    use_utc(spark)
    return weather.backfill_plan(read_table(spark, root, "site_locations"), start, as_of)


def weather_backfill_missing(spark: SparkSession, root: str, start: str = "2023-07-01",
                             as_of: str = "2024-04-01") -> DataFrame:
    """Planned site-days that no readable document covers yet."""
    plan = plan_weather_backfill(spark, root, start, as_of)
    have = weather.archive_keys(_docs(spark, root)).select("site", "day").distinct()
    return plan.join(have, ["site", "day"], "left_anti")


def export_weather_hours(spark: SparkSession, docs: DataFrame, target: str,
                         tz: str = weather.DEFAULT_TZ, rows_per_file: int = 9_000) -> DataFrame:
    """Write the flattened hours as JSON lines, at most ``rows_per_file`` per
    file, and return the documents that gave no or fewer rows."""
    use_utc(spark)
    write_json_lines(weather.flatten_weather(docs, tz), target, rows_per_file)
    return weather.unreadable_docs(docs)


def write_weather_archive(spark: SparkSession, docs: DataFrame, target: str) -> None:
    """Write one archived document per key under ``archive_key=<key>/``.

    Only the keys present in this run are replaced, so a rerun overwrites
    its own documents and leaves other keys alone.
    """
    use_utc(spark)
    archived = weather.archive_keys(docs).select("archive_key", "body")
    (archived.repartition("archive_key").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("archive_key").text(target))


def write_compacted_docs(spark: SparkSession, docs: DataFrame, target: str,
                         docs_per_file: int = 500) -> None:
    """Write readable documents one per line, at most ``docs_per_file`` per
    file, in as few files as that allows."""
    use_utc(spark)
    compacted = weather.compact_docs(docs)
    total = compacted.count()
    files = max(1, -(-total // docs_per_file))
    write_text_lines(compacted.repartition(files).select("json"), target, docs_per_file)


def weather_per_reading_hour(spark: SparkSession, root: str) -> DataFrame:
    """Each site's hourly consumption with the weather of that hour."""
    docs = _docs(spark, root)
    return site_weather.hourly_consumption_with_weather(read_table(spark, root, "meter_readings"), docs)


def site_energy_signature(spark: SparkSession, root: str) -> DataFrame:
    """How each site's daily consumption depends on outdoor temperature."""
    docs = _docs(spark, root)
    return site_weather.energy_signature(read_table(spark, root, "meter_readings"), docs)


def fill_site_weather(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weather for every site, borrowed from the nearest one where its own is missing."""
    docs = _docs(spark, root)
    checkpoint_root(spark)
    return site_weather.fill_from_nearest(docs, read_table(spark, root, "site_locations"))


def nightly_weather_run(spark: SparkSession, root: str, start: str = "2023-07-01", as_of: str = "2024-04-01",
                        target: str | None = None) -> DataFrame:
    """The nightly weather run: archive the fetched documents, store their hours, set bad
    ones aside, list the requests still needed, and report per site.

    ``target`` (a new work folder unless named) gets ``archive``, ``hours``,
    ``quarantine`` and ``requests``; a rerun replaces the same documents and rows.
    """
    docs = _docs(spark, root)
    checkpoint_root(spark)
    target = target or fresh_dir(spark, "weather")
    archived = weather.archive_keys(docs).checkpoint()
    write_weather_archive(spark, docs, f"{target}/archive")
    replace_table(weather.flatten_weather(archived), f"{target}/hours")
    replace_table(weather.unreadable_docs(docs), f"{target}/quarantine")
    replace_table(weather_backfill_missing(spark, root, start, as_of), f"{target}/requests")

    sites = archived.select("site", "doc_id")
    hours = spark.read.parquet(f"{target}/hours").groupBy("doc_id").agg(F.count(F.lit(1)).alias("hours"))
    bad = spark.read.parquet(f"{target}/quarantine").select("doc_id", F.lit(1).alias("incomplete"))
    kept = sites.join(hours, "doc_id", "left").join(bad, "doc_id", "left").groupBy("site").agg(
        F.count(F.lit(1)).alias("archived"), F.sum("hours").alias("hours"), F.count("incomplete").alias("incomplete"))
    fetched = weather.parse_docs(docs).select(weather.site_of(weather.archive_key(F.col("file_name"))).alias("site"), "readable").where(
        "site IS NOT NULL").groupBy("site").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(~F.coalesce("readable", F.lit(False))).alias("unreadable"))
    asked = spark.read.parquet(f"{target}/requests").groupBy("site").agg(F.count(F.lit(1)).alias("requests"))
    report = fetched.join(kept, "site", "left").join(asked, "site", "full_outer").na.fill(0)
    return report.select("site", "documents", "unreadable", (F.col("documents") - F.col("unreadable") - F.col("archived")).alias("replaced"),
                         "archived", "hours", "incomplete", "requests")
