"""Table writes and text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.session import use_micros
from meterlake.sinks.buckets import append_to_buckets, is_bucketed, read_bucketed_table, row_bytes

# Separator for single-column text exports written through the CSV writer.
# It never occurs in the data, so the writer neither splits nor quotes.
_UNUSED_SEP = "\u0001"


FILE_BYTES = 512 << 20
# Sizes the Bloom filters, of about 120 KB each; with more meters they let more through.
METERS_IN_A_ROW_GROUP = 100_000


def append_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Append rows; the table is created on first use.  A rerun appends again.  A
    table in buckets keeps them."""
    use_micros(df.sparkSession)
    if is_bucketed(df.sparkSession, target):
        return append_to_buckets(df, target)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def read_readings(spark: SparkSession, target: str) -> DataFrame:
    """The reading table in ``target``, in buckets or not."""
    return read_bucketed_table(spark, target) if is_bucketed(spark, target) else spark.read.parquet(target)


def replace_table(df: DataFrame, target: str) -> None:
    """Truncate and load: the target holds exactly ``df`` afterwards."""
    use_micros(df.sparkSession)
    df.write.mode("overwrite").parquet(target)


def copy_table(df: DataFrame, target: str) -> None:
    """Create ``target`` with the source's schema and rows; fails when the
    target already exists."""
    use_micros(df.sparkSession)
    df.write.mode("errorifexists").parquet(target)


def cluster_by_time(df: DataFrame, target: str, time_col: str = "datetime",
                    partitions: int | None = None, meter_col: str | None = "meter_id",
                    file_bytes: int = FILE_BYTES) -> None:
    """Rewrite a table range-partitioned and sorted by ``time_col``.

    Each file covers one time range, and timestamps are stored as
    microsecond ``TIMESTAMP_MICROS`` with min/max statistics, so a time
    filter skips files and row groups outside its range.  One task gathers and sorts
    the rows of a file, so there are as many files as the rows need at ``file_bytes``
    each before they are packed, unless ``partitions`` says how many.

    ``meter_col`` lets the range split rows that share one time, so a time stamp
    held by many rows does not end up in one task.  Bloom filters on it let a filter
    on one meter skip the row groups that the meter has no readings in.
    """
    use_micros(df.sparkSession)
    meter = [meter_col] if meter_col and meter_col in df.columns else []
    keys = [time_col, *meter]
    writer = (df.repartitionByRange(partitions or max(1, -(-row_bytes(df) // file_bytes)), *keys)
              .sortWithinPartitions(*keys).write.mode("errorifexists"))
    for name in meter:
        writer = (writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
                  .option(f"parquet.bloom.filter.expected.ndv#{name}", METERS_IN_A_ROW_GROUP))
    writer.parquet(target)


def write_text_with_header(lines: DataFrame, target: str, header: str,
                           max_records_per_file: int | None = None) -> None:
    """Write one text column so that every file starts with ``header``.

    The CSV writer puts the column name on top of each file; the column is
    named after the header and an unused separator keeps lines verbatim.
    """
    col = lines.columns[0]
    writer = (
        lines.select(F.col(col).alias(header)).write.mode("errorifexists")
        .option("header", True).option("sep", _UNUSED_SEP)
        .option("quote", "").option("escapeQuotes", False).option("escape", "")
        .option("emptyValue", "").option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.csv(target)


def write_text_lines(lines: DataFrame, target: str, max_records_per_file: int | None = None) -> None:
    """Write one text column, one value per line."""
    writer = lines.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.text(target)


def write_json_lines(df: DataFrame, target: str, max_records_per_file: int | None = None) -> None:
    """Write rows as JSON lines, at most ``max_records_per_file`` per file."""
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.json(target)
