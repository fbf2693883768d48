"""Per-meter last reading, maintained continuously from the message stream.

Two ways to keep it:

``fold_last_seen``
    The ingest stream writes each micro-batch's per-meter partial aggregate
    (latest reading, count, latest arrival) next to its sinks, replaced on
    replay.  Folding the partials (``max``, ``sum``, ``max``) gives the
    per-meter table with exactly the routing of the sinks, including
    meters added to the meter file while the stream runs.  The partials
    of committed batches are the saved state; a restart resumes from the
    ingest checkpoint.

``start_last_seen_stream``
    A separate streaming aggregation keyed by meter id: Spark keeps the
    running ``max``/``count``/``max`` in its state store, saved with its
    checkpoint.  Its meter lookup is fixed when the query starts, so it
    suits scheduled ``availableNow`` runs; a query left running sees
    meter-file changes only after a restart.

No watermark is set in either: a late message still counts, it only
cannot lower ``last_seen``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators import messages as msg
from meterlake.operators.meters import resolve_meters
from meterlake.session import use_utc

STATE_SCHEMA = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("readings", T.LongType()),
    T.StructField("last_arrival", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


def start_last_seen_stream(messages: DataFrame, meter_loader: Callable[[SparkSession], DataFrame],
                           out_root: str, checkpoint: str, *,
                           available_now: bool = True) -> StreamingQuery:
    """Start the per-meter aggregation over enriched messages."""
    spark = messages.sparkSession
    use_utc(spark)
    meters = resolve_meters(meter_loader(spark))
    enriched = msg.enriched_rows(msg.route_messages(messages, meters))
    per_meter = msg.last_seen_per_meter(enriched)

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")

    writer = (per_meter.writeStream.outputMode("update").foreachBatch(write_updates)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


_SNAPSHOT_SCHEMA = T.StructType([f for f in STATE_SCHEMA.fields if f.name != "batch_id"])


def _read_or_empty(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _newest_snapshot(spark: SparkSession, tables_root: str) -> int | None:
    """The highest batch id folded into a snapshot, from the snapshot folder
    names (``upto=<n>``), or None."""
    schema = T.StructType(_SNAPSHOT_SCHEMA.fields + [T.StructField("upto", T.LongType())])
    snaps = _read_or_empty(spark, schema, f"{tables_root}/last_seen_snapshot")
    marks = [p.rstrip("/").split("/")[-2] for p in snaps.inputFiles()]
    ids = [int(m.split("=", 1)[1]) for m in marks if m.startswith("upto=")]
    return max(ids) if ids else None


def _fold(rows: DataFrame) -> DataFrame:
    return rows.groupBy("meter_id").agg(
        F.max("last_seen").alias("last_seen"),
        F.sum("readings").cast("long").alias("readings"),
        F.max("last_arrival").alias("last_arrival"),
    )


def fold_last_seen(spark: SparkSession, tables_root: str) -> DataFrame:
    """The per-meter table: the newest snapshot (if any) folded with the
    ingest stream's partials of later batches under ``<tables_root>/``."""
    upto = _newest_snapshot(spark, tables_root)
    parts = _read_or_empty(spark, STATE_SCHEMA, f"{tables_root}/last_seen")
    if upto is None:
        return _fold(parts.drop("batch_id"))
    snapshot = spark.read.schema(_SNAPSHOT_SCHEMA).parquet(
        f"{tables_root}/last_seen_snapshot/upto={upto}")
    later = parts.where(F.col("batch_id") > upto).drop("batch_id")
    return _fold(snapshot.unionByName(later))


def compact_last_seen(spark: SparkSession, tables_root: str) -> int | None:
    """Write the current fold as ``last_seen_snapshot/upto=<n>/``, where n is
    the highest batch with a partial; later folds start from it.  Returns n
    (None when there is nothing to fold).  Older partials and snapshots are
    left in place for the operator to archive."""
    parts = _read_or_empty(spark, STATE_SCHEMA, f"{tables_root}/last_seen")
    upto = parts.agg(F.max("batch_id")).first()[0]
    if upto is None or upto == _newest_snapshot(spark, tables_root):
        return upto
    current = fold_last_seen(spark, tables_root)
    current.write.mode("errorifexists").parquet(f"{tables_root}/last_seen_snapshot/upto={upto}")
    return upto


def current_last_seen(spark: SparkSession, out_root: str) -> DataFrame:
    """The current per-meter table: each meter's row from its newest batch."""
    try:
        updates = spark.read.schema(STATE_SCHEMA).option("basePath", out_root).parquet(out_root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        updates = spark.createDataFrame([], STATE_SCHEMA)
    newest = updates.groupBy("meter_id").agg(
        F.max_by(F.struct("last_seen", "readings", "last_arrival"), F.col("batch_id")).alias("_s")
    )
    return newest.select("meter_id", "_s.last_seen", "_s.readings", "_s.last_arrival")
