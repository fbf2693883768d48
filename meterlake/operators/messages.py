"""Stream messages: parsing and routing.

A message is ``datetime;consumption;meter_id``.  Each message takes exactly
one route:

``malformed``     not exactly 3 fields, an empty field, a bad time or a
                  bad value (``reason`` names the first failing test);
``unknown_meter`` well-formed, but no meter row with exactly this id was
                  published by the message's arrival time;
``enriched``      well-formed with a visible meter row.

The same functions serve the streaming job (per micro-batch) and its
batch form, so both route every message the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import (
    day_key,
    decimal_or_null,
    field,
    nth_field,
    parse_utc_timestamp,
    split_fields,
    utc_date,
)
from meterlake.operators.common import evaluate_once, lookup_key
from meterlake.operators.joins import DEFAULT_BROADCAST_MAX_ROWS
from meterlake.operators.readings import attach_meters
from meterlake.schemas import ATTRIBUTE_COLUMNS

ROUTES = ["enriched", "unknown_meter", "malformed"]
MALFORMED_REASONS = ["field_count", "empty_field", "bad_timestamp", "bad_consumption"]


def parse_messages(messages: DataFrame, sep: str = ";") -> DataFrame:
    """Add ``datetime``, ``consumption``, ``meter_id`` and ``reason`` (null
    when the payload is well-formed)."""
    f = F.col("_f")
    with_fields = messages.withColumn("_f", split_fields(F.col("payload"), sep)).withColumns({
        "_ts": parse_utc_timestamp(field(f, 0)),
        "_val": decimal_or_null(field(f, 1)),
    })
    reason = (
        F.when(F.size(f) != 3, F.lit("field_count"))
        .when(F.array_contains(f, ""), F.lit("empty_field"))
        .when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("_val").isNull(), F.lit("bad_consumption"))
    )
    parsed = evaluate_once(with_fields, [*messages.columns, "_ts", "_val"], {
        "_key": lookup_key(reason, nth_field(F.col("payload"), sep, 3), F.col("msg_seq")),
        "_mid3": field(f, 2), "reason": reason,
    })
    ok = F.col("reason").isNull()
    return parsed.withColumns({
        "datetime": F.when(ok, F.col("_ts")),
        "consumption": F.when(ok, F.col("_val")),
        "meter_id": F.when(ok, F.col("_mid3")),
    }).drop("_ts", "_val", "_mid3")


def route_messages(messages: DataFrame, meters: DataFrame, *,
                   broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
                   meter_row_bound: int | None = None,
                   attributes: list[str] = ATTRIBUTE_COLUMNS) -> DataFrame:
    """Every message with its ``route``, ``reason``, UTC arrival ``day``,
    ``listed_at`` (when its meter row was published, if there is one) and,
    when enriched, the meter ``attributes`` visible at its arrival.

    ``meters`` is the resolved dimension with ``published_at``; a meter row
    is visible to a message when it was published by the message's
    ``arrival_ts``.  The file only grows, so the first valid line of a
    meter is also its earliest, and no later line can change the row.
    """
    parsed = parse_messages(messages)
    joined = attach_meters(parsed, meters, visible_at="arrival_ts",
                           broadcast_max_rows=broadcast_max_rows, meter_row_bound=meter_row_bound, attributes=attributes)
    route = (
        F.when(F.col("reason") == F.lit("unknown_meter"), F.lit("unknown_meter"))
        .when(F.col("reason").isNotNull(), F.lit("malformed"))
        .otherwise(F.lit("enriched"))
    )
    return (
        joined.withColumn("route", route)
        .withColumn("reason", F.when(F.col("route") == "malformed", F.col("reason")))
        .withColumn("day", utc_date(F.col("arrival_ts")))
    )


def enriched_rows(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route") == "enriched").select(
        "msg_seq", "arrival_ts", "day", "datetime", "consumption", "meter_id", *ATTRIBUTE_COLUMNS
    )


def unknown_meter_rows(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route") == "unknown_meter").select(
        "msg_seq", "arrival_ts", "datetime", "consumption", "meter_id"
    )


def malformed_rows(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route") == "malformed").select(
        "msg_seq", "arrival_ts", F.col("payload").alias("data"), "reason"
    )


def day_partition_counts(routed: DataFrame) -> DataFrame:
    """Messages per UTC arrival day and route."""
    return routed.groupBy("day").agg(
        F.first(day_key(F.col("day"))).alias("day_key"),
        *[F.count_if(F.col("route") == F.lit(r)).alias(r) for r in ROUTES],
    ).select("day", "day_key", *ROUTES)


def stranded_unknown(routed: DataFrame) -> DataFrame:
    """Unknown-meter messages whose meter has a row by now, with the time
    that row was published (always after the message arrived)."""
    return routed.where(
        (F.col("route") == "unknown_meter") & F.col("listed_at").isNotNull()
    ).select("msg_seq", "meter_id", "arrival_ts", "listed_at")


def unknown_summary(routed: DataFrame) -> DataFrame:
    """Per unplaced meter id: messages, first and last arrival, and whether
    the meter file lists it by now."""
    return routed.where(F.col("route") == "unknown_meter").groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.max(F.col("listed_at").isNotNull()).alias("listed_now"),
    )


def late_partitions(enriched: DataFrame) -> DataFrame:
    """Enriched rows whose arrival day differs from their reading day."""
    lag_micros = F.unix_micros("arrival_ts") - F.unix_micros("datetime")
    lag_s = ((lag_micros - F.pmod(lag_micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    return (
        enriched.withColumn("reading_day", utc_date(F.col("datetime")))
        .where(F.col("day") != F.col("reading_day"))
        .groupBy("day", "reading_day")
        .agg(F.count(F.lit(1)).alias("row_count"), F.max(lag_s).alias("max_lag_s"))
    )


def last_seen_per_meter(enriched: DataFrame) -> DataFrame:
    """Per meter: latest reading time, enriched messages and latest arrival.
    Late messages count; an older reading leaves ``last_seen`` unchanged."""
    return enriched.groupBy("meter_id").agg(
        F.max("datetime").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def route_mismatches(stream_routes: DataFrame, batch_routes: DataFrame) -> DataFrame:
    """Messages whose stream route and batch route differ, or that only one
    side has: ``msg_seq, stream_route, batch_route``.  Both inputs are
    ``(msg_seq, route)``; the join is on the unique message offset."""
    s = stream_routes.select("msg_seq", F.col("route").alias("stream_route"))
    b = batch_routes.select(F.col("msg_seq").alias("_seq"), F.col("route").alias("batch_route"))
    joined = s.join(b, s["msg_seq"] == b["_seq"], "full_outer")
    return joined.where(~F.col("stream_route").eqNullSafe(F.col("batch_route"))).select(
        F.coalesce("msg_seq", "_seq").alias("msg_seq"), "stream_route", "batch_route"
    )


def mergeable_readings(messages: DataFrame, meters: DataFrame, meter_row_bound: int | None = None) -> DataFrame:
    """The reading of every well-formed message whose meter is listed by now, with
    ``msg_seq``; ``recovered`` when the meter was only listed after it arrived."""
    parsed = parse_messages(messages).withColumn("_now", F.timestamp_micros(F.lit((1 << 63) - 1)))
    joined = attach_meters(parsed, meters, visible_at="_now", meter_row_bound=meter_row_bound, attributes=[])
    return joined.where("reason IS NULL").select(
        "msg_seq", (F.col("listed_at") > F.col("arrival_ts")).alias("recovered"),
        "datetime", "consumption", "meter_id")
