"""Raw files as the jobs' line and document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources.tables import place_lines


def scan_meter_file(spark: SparkSession, path: str) -> DataFrame:
    """A meter file as ``(line_no, line)``, header included; ``line_no`` orders the lines.
    ``meterlake.operators.meters`` resolves it with its separator (``;`` in
    the published file, ``,`` or tab in older copies)."""
    return place_lines(spark.read.text(path)).select(F.col("line_id").alias("line_no"), "line")


def scan_weather_files(spark: SparkSession, glob: str) -> DataFrame:
    """Weather documents stored one per file, as ``(doc_id, file_name,
    body)``; ``doc_id`` grows with the time a file was written, so that the later
    of two fetches has the larger one.  Unreadable files stay in, so the weather
    jobs can report them."""
    docs = spark.read.text(glob, wholetext=True).select(
        F.col("_metadata.file_modification_time").alias("written"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    return docs.orderBy("written", "path").select(F.monotonically_increasing_id().alias("doc_id"), "file_name", "body")
