"""Stream ingest: route every message into one of three sinks.

Each micro-batch

1. reloads the meter file, so meters added to it apply without a restart
   (a meter row only matches messages that arrived after it was
   published, so a reload never changes an earlier message's route);
2. routes the batch once and keeps it in memory for the three writes, without
   the 27 attributes, which enriched rows get when they are written;
3. overwrites ``<sink>/batch_id=<n>/`` in all three sinks, each split into
   UTC arrival-day partitions ``day=<yyyy-MM-dd>``, and the batch's
   per-meter partial aggregate under ``last_seen/batch_id=<n>/``.

``foreachBatch`` may run a batch again after a failure; because every sink
replaces that batch's own folder, a replay neither loses nor duplicates
rows.  The checkpoint records which input has been processed, so a
restarted query resumes where it stopped.

``close_days`` merges the many small files of days that are over.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators import messages as msg
from meterlake.operators.meters import resolve_meters
from meterlake.operators.readings import with_attributes
from meterlake.schemas import ATTRIBUTE_COLUMNS, MESSAGE_SCHEMA, WIDE_SCHEMA
from meterlake.session import folder_names, path_exists, use_utc

SINKS = ("enriched", "unknown_meter", "malformed")

# Version of what a micro-batch writes (sinks, partition layout, partials).
# It is part of the stream's folder name, so a change of layout starts a new
# checkpoint instead of resuming one whose outputs have another shape.
OUTPUT_LAYOUT_VERSION = 2


def file_message_stream(spark: SparkSession, source_dir: str, *, glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages ``(msg_seq, arrival_ts, payload)`` from Parquet files landing
    in ``source_dir``; files are taken oldest first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _sink_frames(routed: DataFrame, meters: DataFrame, meter_row_bound: int) -> dict[str, DataFrame]:
    enriched = routed.where("route = 'enriched'").select("msg_seq", "arrival_ts", "day", "datetime", "consumption", "meter_id")
    return {
        "enriched": with_attributes(enriched, meters, meter_row_bound),
        "unknown_meter": msg.unknown_meter_rows(routed).withColumn("day", F.to_date("arrival_ts")),
        "malformed": msg.malformed_rows(routed).withColumn("day", F.to_date("arrival_ts")),
    }


def write_routed_batch(routed: DataFrame, meters: DataFrame, meter_row_bound: int, out_root: str, batch_id: int) -> None:
    """Replace batch ``batch_id`` in all three sinks, also when a sink gets
    no rows, so a replayed batch leaves exactly one copy of each message.

    The batch's per-meter partial aggregate of the enriched rows (latest
    reading, count, latest arrival) is replaced the same way under
    ``last_seen/``; folding those partials gives the per-meter state with
    the same routing as the sinks.
    """
    for sink, frame in _sink_frames(routed, meters, meter_row_bound).items():
        (frame.write.mode("overwrite").partitionBy("day")
         .parquet(f"{out_root}/{sink}/batch_id={batch_id}"))
    partial = msg.last_seen_per_meter(routed.where("route = 'enriched'"))
    partial.write.mode("overwrite").parquet(f"{out_root}/last_seen/batch_id={batch_id}")


def batch_processor(meter_loader: Callable[[SparkSession], DataFrame], out_root: str):
    """The ``foreachBatch`` function of the ingest stream."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        use_utc(spark)
        meter_lines = meter_loader(spark)
        meters, bound = resolve_meters(meter_lines), meter_lines.count()
        routed = msg.route_messages(batch, meters, meter_row_bound=bound, attributes=[])
        # Only malformed messages are stored as they came.
        routed = routed.withColumn("payload", F.when(F.col("route") == "malformed", F.col("payload"))).persist()
        try:
            write_routed_batch(routed, meters, bound, out_root, batch_id)
        finally:
            routed.unpersist()

    return process


def start_ingest_stream(messages: DataFrame, meter_loader: Callable[[SparkSession], DataFrame],
                        out_root: str, checkpoint: str, *, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream.  With ``available_now`` it processes what is
    there and stops; otherwise it runs every ``processing_time``."""
    use_utc(messages.sparkSession)
    writer = (messages.writeStream.foreachBatch(batch_processor(meter_loader, out_root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


_SINK_SCHEMAS = {
    "enriched": T.StructType(
        [T.StructField("msg_seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType())]
        + [T.StructField(c, WIDE_SCHEMA[c].dataType) for c in ["datetime", "consumption", "meter_id"]]
        + [T.StructField(c, WIDE_SCHEMA[c].dataType) for c in ATTRIBUTE_COLUMNS]
        + [T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType())]
    ),
    "unknown_meter": T.StructType([
        T.StructField("msg_seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("datetime", T.TimestampType()), T.StructField("consumption", T.DoubleType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType()),
    ]),
    "malformed": T.StructType([
        T.StructField("msg_seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("data", T.StringType()), T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType()),
    ]),
}


class ClosedDays(NamedTuple):
    """Which days have been merged: ``days`` (``day, run, upto``) names the merging run
    that holds a day and the last batch in it.  All days of batches before
    ``first_open`` are merged."""

    days: DataFrame | None
    first_open: int


def _numbers(spark: SparkSession, path: str) -> list[int]:
    """The numbers in folder names such as ``batch_id=12``, ascending."""
    return sorted(int(name.partition("=")[2]) for name in folder_names(spark, path) if "=" in name)


def _newest_complete(spark: SparkSession, path: str, name: str) -> int:
    return next((n for n in reversed(_numbers(spark, path)) if path_exists(spark, f"{path}/{name}={n}/_SUCCESS")), -1)


def closed_days(spark: SparkSession, out_root: str) -> ClosedDays:
    run = _newest_complete(spark, f"{out_root}/closed/days", "run")
    if run < 0:
        return ClosedDays(None, 0)
    days = spark.read.schema("day date, run long, upto long, first_open long").parquet(f"{out_root}/closed/days/run={run}")
    rows = days.collect()  # one for each day
    return ClosedDays(spark.createDataFrame([tuple(r)[:3] for r in rows], "day date, run long, upto long"),
                      max(r["first_open"] for r in rows))


def _open_rows(spark: SparkSession, out_root: str, sink: str, closed: ClosedDays) -> DataFrame:
    """Rows of a sink that no merging run holds yet."""
    path = f"{out_root}/{sink}"
    folders = [f"{path}/batch_id={n}" for n in _numbers(spark, path) if n >= closed.first_open]
    if not folders:
        return spark.createDataFrame([], _SINK_SCHEMAS[sink])
    rows = spark.read.schema(_SINK_SCHEMAS[sink]).option("basePath", path).parquet(*folders)
    if closed.days is None:
        return rows
    days = closed.days
    return rows.join(F.broadcast(days), (rows["day"] == days["day"]) & (rows["batch_id"] <= days["upto"]), "left_anti")


def _read_sink(spark: SparkSession, out_root: str, sink: str, closed: ClosedDays) -> DataFrame:
    rows = _open_rows(spark, out_root, sink, closed)
    if closed.days is None:
        return rows
    path = f"{out_root}/closed/{sink}"
    runs = [r["run"] for r in closed.days.select("run").distinct().collect()]
    schema = T.StructType([*_SINK_SCHEMAS[sink].fields, T.StructField("run", T.LongType())])
    merged = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/run={r}" for r in runs])
    return rows.unionByName(merged.join(F.broadcast(closed.days.select("day", "run")), ["day", "run"], "left_semi").drop("run"))


def read_sink(spark: SparkSession, out_root: str, sink: str) -> DataFrame:
    """What a sink holds, with its ``batch_id`` and ``day`` partition columns.
    A sink that has received nothing reads as empty."""
    return _read_sink(spark, out_root, sink, closed_days(spark, out_root))


def close_days(spark: SparkSession, out_root: str, before: str) -> int:
    """Merge the arrival days before the date ``before`` into one set of files for each
    day and sink; returns how many days were merged.

    Every micro-batch adds a folder for each of its days, so that a day has thousands of
    small files when it ends.  A run writes the merged files of all sinks first and then
    the list of days that hold from now on.  Readers go by the newest complete list, so
    they see a day either as it was or merged.  A day that got late batches since is
    merged again.  Nothing is deleted; batches without open days are no longer listed.
    """
    use_utc(spark)
    closed = closed_days(spark, out_root)
    upto = _newest_complete(spark, f"{out_root}/last_seen", "batch_id")  # written last by a batch
    left = None
    for sink in SINKS:
        days = _open_rows(spark, out_root, sink, closed).where(F.col("batch_id") <= upto).groupBy("day").agg(
            F.min("batch_id").alias("first"))
        left = days if left is None else left.unionByName(days)
    found = left.groupBy("day").agg(F.min("first").alias("first")).withColumn("past", F.col("day") < F.lit(before).cast("date")).collect()
    due = [r["day"] for r in found if r["past"]]
    if not due:
        return 0
    run = max([-1, *_numbers(spark, f"{out_root}/closed/days"), *_numbers(spark, f"{out_root}/closed/{SINKS[0]}")]) + 1
    for sink in SINKS:
        rows = _read_sink(spark, out_root, sink, closed).where(F.col("day").isin(due) & (F.col("batch_id") <= upto))
        rows.hint("rebalance", "day").write.partitionBy("day").parquet(f"{out_root}/closed/{sink}/run={run}")
    first_open = min([upto + 1, *(r["first"] for r in found if not r["past"])])
    days = {r["day"]: (r["run"], r["upto"]) for r in closed.days.collect()} if closed.days else {}
    days |= {day: (run, upto) for day in due}
    spark.createDataFrame([(d, *held, first_open) for d, held in sorted(days.items())], "day date, run long, upto long, first_open long") \
        .coalesce(1).write.parquet(f"{out_root}/closed/days/run={run}")
    return len(due)
