"""Stream ingest jobs and their batch forms."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import keyed
from meterlake.operators import messages as msg
from meterlake.operators.meters import resolve_meters
from meterlake.operators.readings import with_attributes
from meterlake.session import checkpoint_root, file_listing, fresh_dir, path_exists, stable_dir, use_utc
from meterlake.sources.tables import read_table, table_glob, table_path
from meterlake.plans.ingest import read_meter_snapshot
from meterlake.schemas import ATTRIBUTE_COLUMNS
from meterlake.sinks.tables import append_table, read_readings, replace_table
from meterlake.streaming import broker, ingest, last_seen

ENRICHED_READING_COLUMNS = ["datetime", "consumption", "meter_id", *ATTRIBUTE_COLUMNS]


# Bounds a micro-batch when a large backlog has landed.
FILES_PER_BATCH = 256


def _meter_loader(root: str, meter_files: str | None = None):
    """Reads the meter table or, with ``meter_files``, the meter file last published
    there, whose lines count for all messages that are still to be placed."""
    if meter_files:
        since_ever = F.timestamp_seconds(F.lit(0))
        return lambda spark: read_meter_snapshot(spark, meter_files).withColumn("published_at", since_ever)
    path = table_path(root, "meter_lines")
    return lambda spark: spark.read.parquet(path)


def _full(root: str) -> str:
    """The same text for a folder wherever a run is started."""
    return root if "://" in root else os.path.abspath(root)


def _current_output(spark: SparkSession, base: str, table: str) -> str:
    """The newest output folder under ``base`` whose input files are all still
    there unchanged, or the next one.  Each run notes the files it starts with."""
    files, turn = file_listing(spark, table), 0
    while path_exists(spark, f"{base}/{turn + 1}"):
        turn += 1
    noted = f"{base}/{turn}/inputs"
    if path_exists(spark, noted):
        seen = {r["value"] for r in spark.read.text(noted).collect()}
        if seen == files:
            return f"{base}/{turn}"
        if not seen <= files:
            noted = f"{base}/{turn + 1}/inputs"
    spark.createDataFrame([(f,) for f in sorted(files)], "value string").coalesce(1).write.mode("append").text(noted)
    return noted.removesuffix("/inputs")


def run_ingest_stream(spark: SparkSession, root: str, out: str | None = None, meter_files: str | None = None) -> str:
    """Run the ingest stream over the ``messages`` table until everything
    that has landed is processed; returns the folder holding ``tables/``
    and ``checkpoint/``.

    The folder is fixed per input root, so a second run restarts from the
    checkpoint and only processes files that arrived since.  When a file it has
    read was changed or removed, the stream starts over in a new folder.  Every
    micro-batch reads the meter file anew (see ``_meter_loader``).
    """
    use_utc(spark)
    key = f"{_full(root)}|layout={ingest.OUTPUT_LAYOUT_VERSION}" + (f"|{_full(meter_files)}" if meter_files else "")
    out = out or _current_output(spark, stable_dir(spark, "stream-ingest", key), table_path(root, "messages"))
    stream = ingest.file_message_stream(spark, table_glob(root, "messages"),
                                        max_files_per_trigger=FILES_PER_BATCH)
    query = ingest.start_ingest_stream(stream, _meter_loader(root, meter_files), f"{out}/tables",
                                       f"{out}/checkpoint")
    query.awaitTermination()
    return out


def stream_ingest_messages(spark: SparkSession, root: str, meter_files: str | None = None) -> DataFrame:
    """Enriched messages as stored by the stream, in UTC arrival-day partitions.  With
    ``meter_files``, meters are looked up in the meter file published there."""
    out = run_ingest_stream(spark, root, meter_files=meter_files)
    stored = ingest.read_sink(spark, f"{out}/tables", "enriched")
    return stored.select("msg_seq", "arrival_ts", "day", *ENRICHED_READING_COLUMNS)


def stream_unknown_meters(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed messages whose meter was not listed when they arrived."""
    out = run_ingest_stream(spark, root)
    return ingest.read_sink(spark, f"{out}/tables", "unknown_meter").drop("batch_id", "day")


def stream_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Raw text of every message that cannot be parsed, with the reason."""
    out = run_ingest_stream(spark, root)
    return ingest.read_sink(spark, f"{out}/tables", "malformed").drop("batch_id", "day")


def stream_last_seen_by_meter(spark: SparkSession, root: str) -> DataFrame:
    """Per meter: last reading time, enriched messages and last arrival,
    kept by the ingest stream as per-batch partial aggregates and folded."""
    out = run_ingest_stream(spark, root)
    return last_seen.fold_last_seen(spark, f"{out}/tables")


def _routed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    meter_lines = read_table(spark, root, "meter_lines")
    return msg.route_messages(read_table(spark, root, "messages"),
                              resolve_meters(meter_lines), meter_row_bound=meter_lines.count())


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the stream router: the route of every message."""
    return _routed(spark, root).select("msg_seq", "route", "reason")


def stream_day_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Messages per UTC arrival-day partition of the three stream sinks."""
    out = run_ingest_stream(spark, root)
    tables = f"{out}/tables"
    held = None
    for sink in ingest.SINKS:
        part = ingest.read_sink(spark, tables, sink).select("day", F.lit(sink).alias("route"))
        held = part if held is None else held.unionByName(part)
    return msg.day_partition_counts(held)


def stream_meter_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Messages stranded as unknown because their meter was listed later."""
    return msg.stranded_unknown(_routed(spark, root))


def unknown_meter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unplaced meter ids: how often, when, and whether listed by now."""
    return msg.unknown_summary(_routed(spark, root))


def close_stream_days(spark: SparkSession, root: str, before: str | None = None) -> DataFrame:
    """Merge the files of arrival days before the date ``before`` (default: the newest
    day) and list all merged days with the rows that each sink holds of them."""
    tables = f"{run_ingest_stream(spark, root)}/tables"
    held = [ingest.read_sink(spark, tables, s).select("day", F.lit(s).alias("route")) for s in ingest.SINKS]
    if before is None:
        newest = held[0].union(held[1]).union(held[2]).agg(F.max("day").cast("string")).first()[0]
        before = newest or "1970-01-01"
    ingest.close_days(spark, tables, before)
    return stream_day_partitions(spark, root).where(F.col("day") < F.lit(before).cast("date"))


def late_reading_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Arrival-day partitions of the enriched sink that hold readings of
    another UTC day, read from the stored partitions."""
    out = run_ingest_stream(spark, root)
    enriched = ingest.read_sink(spark, f"{out}/tables", "enriched")
    return msg.late_partitions(enriched.select("day", "datetime", "arrival_ts"))


def stored_routes(spark: SparkSession, tables_root: str) -> DataFrame:
    """``(msg_seq, route)`` of every message held by the three stream sinks."""
    held = None
    for sink in ingest.SINKS:
        part = ingest.read_sink(spark, tables_root, sink).select("msg_seq", F.lit(sink).alias("route"))
        held = part if held is None else held.unionByName(part)
    return held


def stream_route_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose stored stream route differs from the batch router's
    route over the current meter file, or that only one side has; empty
    when stream and batch agree (for checking replays after meter-file
    edits)."""
    out = run_ingest_stream(spark, root)
    return msg.route_mismatches(stored_routes(spark, f"{out}/tables"),
                                _routed(spark, root).select("msg_seq", "route"))


def _new_readings(messages: DataFrame, meter_lines: DataFrame, stored: DataFrame) -> DataFrame:
    rows = msg.mergeable_readings(messages, resolve_meters(meter_lines), meter_lines.count())
    near = keyed.within_bounds_of(stored, msg.parse_messages(messages), "datetime")
    new = keyed.insert_ignore(rows, near, ["datetime", "meter_id"], "msg_seq")
    return with_attributes(new, resolve_meters(meter_lines), meter_lines.count())


def merge_stream_readings(spark: SparkSession, root: str) -> DataFrame:
    """Streamed readings that the reading table lacks, including those whose
    meter was listed only after they arrived."""
    use_utc(spark)
    return _new_readings(*(read_table(spark, root, t) for t in ("messages", "meter_lines", "meter_readings")))


def merge_stream_job(spark: SparkSession, messages: DataFrame, meter_lines: DataFrame, target: str) -> int:
    """Append to the reading table ``target`` the streamed readings it lacks;
    returns how many.  A rerun adds none."""
    use_utc(spark)
    checkpoint_root(spark)
    new = _new_readings(messages, meter_lines, read_readings(spark, target)).drop("msg_seq", "recovered").checkpoint()
    append_table(new, target)
    return new.count()


def _run_broker_ingest(spark: SparkSession, root: str, meter_loader, version: str) -> str:
    """Run the stream over ``broker_records`` until everything that has landed is
    stored; returns its folder, which a second run goes on in.  ``version`` names
    how meter rows become visible."""
    use_utc(spark)
    base = stable_dir(spark, "broker-ingest", f"{_full(root)}|{version}|layout={broker.OUTPUT_LAYOUT_VERSION}")
    out = _current_output(spark, base, table_path(root, "broker_records"))
    records = (spark.readStream.schema(broker.RECORD_SCHEMA).option("maxFilesPerTrigger", FILES_PER_BATCH)
               .option("pathGlobFilter", "*.parquet").parquet(table_glob(root, "broker_records")))
    broker.start_broker_ingest(records, meter_loader, out, f"{out}/checkpoint").awaitTermination()
    return out


def stream_ingest_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Every broker record once, with its route, as stored by the stream."""
    out = _run_broker_ingest(spark, root, _meter_loader(root), "listed")
    return broker.read_records(spark, out).select(
        "broker_partition", "broker_offset", "arrival_ts", "day", "route", "reason", "datetime", "consumption", "meter_id")


def published_daily(meter_lines: DataFrame) -> DataFrame:
    """``meter_lines`` as readers of the published meter file see them: a line counts
    from the first midnight (UTC) on at which it was in the file."""
    day = F.date_trunc("day", "published_at")
    next_day = F.timestamp_micros(F.unix_micros(day) + 86_400_000_000)
    return meter_lines.withColumn("published_at", F.when(day == F.col("published_at"), day).otherwise(next_day))


def live_ingest_run(spark: SparkSession, root: str, target: str | None = None,
                    set_aside: str | None = None) -> DataFrame:
    """The live run: store what the broker has delivered, by the meter file published
    daily; append new readings to the reading table; report per partition.

    New readings go to the reading table ``target``, and records that cannot be placed
    to ``set_aside``, one table for each route; both are new work folders unless named.
    Readings in ``root`` or ``target`` count as stored, so a second run adds nothing.
    """
    out = _run_broker_ingest(spark, root, lambda s: published_daily(_meter_loader(root)(s)), "published daily")
    work = fresh_dir(spark, "live")
    target, set_aside = target or f"{work}/readings", set_aside or f"{work}/set-aside"
    records = broker.read_records(spark, out)
    enriched = records.where("route = 'enriched'")
    keys = ["datetime", "meter_id"]
    stored = read_table(spark, root, "meter_readings").select(*keys)
    if path_exists(spark, target):
        stored = stored.unionByName(read_readings(spark, target).select(*keys))
    stored = keyed.within_bounds_of(stored, enriched, "datetime")
    new = keyed.insert_ignore(enriched.select("msg_seq", *broker.KEY, *keys), stored, keys, "msg_seq").select(*broker.KEY).checkpoint()
    append_table(enriched.join(new, broker.KEY, "left_semi").select(*ENRICHED_READING_COLUMNS), target)
    for route, columns in (("unknown_meter", ["datetime", "consumption", "meter_id"]), ("malformed", ["payload", "reason"])):
        rows = records.where(F.col("route") == route).select("broker_partition", "broker_offset", "arrival_ts", *columns)
        replace_table(rows, f"{set_aside}/{route}")

    per_partition = records.join(new.withColumn("new", F.lit(True)), broker.KEY, "left").groupBy("broker_partition").agg(
        F.count(F.lit(1)).alias("records"), F.count("new").alias("added"),
        *[F.count_if(F.col("route") == route).alias(route) for route in msg.ROUTES],
        (F.max("broker_offset") - F.min("broker_offset") + 1 - F.count(F.lit(1))).alias("missing"))
    deliveries = read_table(spark, root, "broker_records").groupBy("broker_partition").agg(F.count(F.lit(1)).alias("deliveries"))
    return deliveries.join(per_partition, "broker_partition").select(
        "broker_partition", "deliveries", "records", "added", (F.col("enriched") - F.col("added")).alias("known"),
        F.col("unknown_meter").alias("unknown"), "malformed", "missing")
