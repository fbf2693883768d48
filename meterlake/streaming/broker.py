"""Stream ingest from a broker with several partitions.

Offsets only count within a partition, and a record may be delivered again.
Each micro-batch keeps the first delivery of every record that no earlier batch
has stored, routes it, and replaces its own folder
``records/batch_id=<n>/route=<sink>/day=<date>/``; a replayed batch or offset range
therefore changes nothing.

Which records are stored is also kept in an index, by ranges of offsets:
``offsets/broker_partition=<p>/range=<r>/batch_id=<n>/``.  A batch only reads the
ranges that its own records lie in, however long the stream has run and however
far apart the partitions' offsets are.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators import messages as msg
from meterlake.operators.keyed import first_per_key
from meterlake.operators.meters import resolve_meters
from meterlake.schemas import ATTRIBUTE_COLUMNS, WIDE_SCHEMA
from meterlake.session import folder_names, path_exists, use_utc

KEY = ["broker_partition", "broker_offset"]
RANGE_OFFSETS = 1_000_000
# Part of the stream's folder name; raise it when a batch's output changes shape.
OUTPUT_LAYOUT_VERSION = 2


def _fields(**types: str) -> list[T.StructField]:
    schema = T.StructType()
    for name, kind in types.items():
        schema.add(name, kind)
    return schema.fields


_RECORD = _fields(broker_partition="long", broker_offset="long", arrival_ts="timestamp", payload="string")
RECORD_SCHEMA = T.StructType(_fields(record_id="long") + _RECORD)
_STORED = (_fields(msg_seq="long") + _RECORD + _fields(reason="string")
           + [T.StructField(c, WIDE_SCHEMA[c].dataType) for c in ("datetime", "consumption", "meter_id", *ATTRIBUTE_COLUMNS)])
STORED_SCHEMA = T.StructType(_STORED + _fields(batch_id="long", route="string", day="date"))
_INDEX_SCHEMA = T.StructType(_fields(broker_offset="long", broker_partition="long", range="long", batch_id="long"))


def kafka_records(rows: DataFrame) -> DataFrame:
    """Rows as the Kafka source gives them, as broker records.  Partition and offset
    name a record.  All its deliveries are equal, so the offset also serves as
    ``record_id``, which picks one of them."""
    return rows.select(
        F.col("offset").cast("long").alias("record_id"), F.col("partition").cast("long").alias("broker_partition"),
        F.col("offset").cast("long").alias("broker_offset"), F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("payload"))


def kafka_record_stream(spark: SparkSession, servers: str, topic: str, *,
                        from_offsets: dict[int, int] | None = None, most_per_batch: int | None = None) -> DataFrame:
    """Broker records of a Kafka topic, from the earliest on or from an offset for each
    partition, which also replays a range.  Needs the Kafka connector on the classpath."""
    start = json.dumps({topic: {str(p): o for p, o in from_offsets.items()}}) if from_offsets else "earliest"
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", start))
    if most_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", most_per_batch)
    return kafka_records(reader.load())


def read_records(spark: SparkSession, out: str) -> DataFrame:
    """All stored records with their route, arrival day and batch."""
    if not path_exists(spark, f"{out}/records"):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).option("basePath", f"{out}/records").parquet(f"{out}/records")


def _in_range(offset: F.Column) -> F.Column:
    return F.floor(offset / RANGE_OFFSETS)


def stored_before(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Keys that earlier batches have stored in the ranges of offsets that ``batch``
    reaches into; other ranges are not read."""
    spark = batch.sparkSession
    touched = defaultdict(set)
    for partition, own in batch.select("broker_partition", _in_range(F.col("broker_offset"))).distinct().collect():
        touched[partition].add(f"range={own}")
    folders = []
    for partition, ranges in touched.items():
        folder = f"{out}/offsets/broker_partition={partition}"
        folders += [f"{folder}/{name}" for name in folder_names(spark, folder) if name in ranges]
    if not folders:
        return spark.createDataFrame([], _INDEX_SCHEMA).select(*KEY)
    index = spark.read.schema(_INDEX_SCHEMA).option("basePath", f"{out}/offsets").parquet(*folders)
    return index.where(F.col("batch_id") < batch_id).select(*KEY)


def store_batch(batch: DataFrame, batch_id: int, meter_lines: DataFrame, out: str) -> None:
    """Route and store the records of a batch that earlier batches do not hold, then
    add them to the index.  A batch that stopped between the two is run again."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        fresh = first_per_key(batch, KEY, "record_id").join(stored_before(batch, batch_id, out), KEY, "left_anti")
        routed = msg.route_messages(fresh.withColumnRenamed("record_id", "msg_seq"), resolve_meters(meter_lines),
                                    meter_row_bound=meter_lines.count())
        own = f"{out}/records/batch_id={batch_id}"
        (routed.select(*[f.name for f in _STORED], "route", "day").write.mode("overwrite").partitionBy("route", "day")
         .parquet(own))
    finally:
        batch.unpersist()
    keys = spark.read.schema(T.StructType(_STORED)).parquet(own).select(*KEY)
    (keys.withColumn("range", _in_range(F.col("broker_offset"))).withColumn("batch_id", F.lit(batch_id))
     .repartition("broker_partition", "range")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("broker_partition", "range", "batch_id").parquet(f"{out}/offsets"))


def start_broker_ingest(records: DataFrame, meter_loader: Callable[[SparkSession], DataFrame], out: str,
                        checkpoint: str) -> StreamingQuery:
    """Store everything that has landed, then stop; a restart goes on from there."""

    def process(batch: DataFrame, batch_id: int) -> None:
        use_utc(batch.sparkSession)
        store_batch(batch, batch_id, meter_loader(batch.sparkSession), out)

    return (records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
