"""Stored tables, one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A glob naming the table ``name`` under ``root`` that file streams
    accept whether the table is one Parquet file or a folder of part files.

    A one-character class (``messages.parque[t]``) makes the path a glob;
    the streaming file source lists a matched folder's files and takes a
    matched file as it is, while a plain file path is refused.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str, *,
               spread_by: str | None = None) -> DataFrame:
    """The table ``name`` under ``root`` (``<root>/<name>.parquet``).

    With ``spread_by``, a scan that yields fewer splits than the cluster
    has cores is redistributed over all cores before row-wise parsing (see
    ``spread_scan``).  A large table has many splits and is read as it lies.
    """
    df = spark.read.parquet(table_path(root, name))
    return spread_scan(df, spread_by) if spread_by else df


def spread_scan(df: DataFrame, order_by: str) -> DataFrame:
    """Redistribute input that arrives in fewer partitions than there are
    cores (one large file, one small micro-batch) into contiguous ranges of
    ``order_by``.  Ranges keep neighbouring rows together, so a later write
    partitioned by day or file touches few partitions per task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartitionByRange(cores, order_by)
    return df


def scan_text_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Raw lines of every text file matching ``glob``, as ``(line_id, path, line)``;
    ``line_id`` orders the lines by file, then by position."""
    return place_lines(spark.read.text(glob))


def place_lines(text: DataFrame) -> DataFrame:
    """Give every line of a text scan its place: file, split and row.

    Rows of one split are read by one task in file order, so their
    ``monotonically_increasing_id`` grows with their position.  The place is a
    struct, which compares field by field; "the first line wins" needs no line
    counts, and the text is read once.
    """
    return text.select(
        F.struct(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("line_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("line"),
    )


def scan_reading_files(spark: SparkSession, root: str, site_prefix: str = "") -> DataFrame:
    """Lines of the reading files ``<root>/<site_prefix>*/*/15min/*.csv``;
    the prefix selects sites by file listing, so other sites are never read."""
    return scan_text_lines(spark, f"{root.rstrip('/')}/{site_prefix}*/*/15min/*.csv")
