"""Tables in buckets by key.

All rows of a key lie in one bucket, and each bucket's files are sorted by the key.
A join on the key reads the table as it lies: only the other side is shuffled.  A
note in the table's folder, ``_buckets``, says what the buckets are; appends keep
to it.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.session import path_exists, use_micros

BUCKET_BYTES = 1 << 30
_FIXED_WIDTH = {"boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp", "timestamp_ntz"}


def row_bytes(df: DataFrame) -> int:
    """What the rows of ``df`` take when a task holds them.  Files of a table whose
    texts repeat are ten times smaller and more, so their size says little about it."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c, kind in df.dtypes if kind not in _FIXED_WIDTH]
    return df.agg(F.sum(sum(texts, F.lit(8 * len(df.columns)).cast("long")))).first()[0] or 0


def is_bucketed(spark: SparkSession, target: str) -> bool:
    return path_exists(spark, f"{target}/_buckets")


def _open(spark: SparkSession, target: str, columns: str, note: dict) -> str:
    """The catalog's name for the table in ``target``."""
    name = f"bucketed_{hashlib.sha1(target.encode()).hexdigest()[:16]}"
    keys = ", ".join(f"`{k}`" for k in note["keys"])
    place = target.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({keys}) "
              f"SORTED BY ({keys}) INTO {int(note['buckets'])} BUCKETS LOCATION '{place}'")
    spark.catalog.refreshTable(name)
    return name


def _note(spark: SparkSession, target: str) -> dict:
    return json.loads(spark.read.text(f"{target}/_buckets").first()["value"])


def create_bucketed_table(df: DataFrame, target: str, keys: list[str], bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``df`` to the new folder ``target``, in buckets whose rows take about
    ``bucket_bytes`` in the task that writes them."""
    spark = df.sparkSession
    if path_exists(spark, target):
        raise FileExistsError(target)
    note = {"keys": keys, "buckets": max(1, -(-row_bytes(df) // bucket_bytes)), "columns": [
        f"`{c}` {kind}" for c, kind in df.dtypes]}
    spark.createDataFrame([(json.dumps(note),)], "value string").coalesce(1).write.text(f"{target}/_buckets")
    append_to_buckets(df, target)


def append_to_buckets(df: DataFrame, target: str) -> None:
    """Append rows, one file for each bucket that gets any."""
    spark = use_micros(df.sparkSession)
    note = _note(spark, target)
    name = _open(spark, target, ", ".join(note["columns"]), note)
    rows = df.select(*spark.table(name).columns).repartition(note["buckets"], *note["keys"])
    rows.write.insertInto(name)


def read_bucketed_table(spark: SparkSession, target: str) -> DataFrame:
    """The table in ``target``, whose buckets spare a join on its key a shuffle."""
    note = _note(spark, target)
    return spark.table(_open(spark, target, ", ".join(note["columns"]), note))
