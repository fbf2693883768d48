"""Reports on the wide reading table.

Every report groups with the keys' exact text (case and blanks count) and
reads only the columns it needs, so the Parquet scan is pruned to them.
Aggregates are ``max``/``sum``/``count``, which Spark computes partially
before the shuffle: a meter with a large share of all readings sends one
partial row per task, not its readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import age_days, epoch_seconds, shift_seconds, type_slug, utc_date

SITE_METER_KEYS = ["record_name", "sensor_type", "meter_id"]


def last_seen_by_meter(readings: DataFrame) -> DataFrame:
    """Latest reading time of every meter, by meter id."""
    return (
        readings.groupBy("meter_id")
        .agg(F.max("datetime").alias("last_seen"))
        .orderBy("meter_id")
    )


def last_seen_by_site(readings: DataFrame) -> DataFrame:
    """Latest reading time per site name, meter and type, ordered by site,
    type and meter."""
    return (
        readings.groupBy("record_name", "meter_id", "sensor_type")
        .agg(F.max("datetime").alias("last_seen"))
        .orderBy("record_name", "sensor_type", "meter_id")
    )


def meter_freshness(readings: DataFrame, as_of) -> DataFrame:
    """Each site's meters with their last reading, its age in whole days and
    a stale flag (``age_days >= 7``), ordered by site, type and meter."""
    last = readings.groupBy(*SITE_METER_KEYS).agg(F.max("datetime").alias("last_seen"))
    as_of_s = epoch_seconds(F.lit(as_of).cast("timestamp"))
    return (
        last.withColumn("last_seen_s", epoch_seconds(F.col("last_seen")))
        .withColumn("age_days", age_days(F.col("last_seen_s"), as_of_s))
        .withColumn("is_stale", F.col("age_days") >= 7)
        .withColumn("type_slug", type_slug(F.col("sensor_type")))
        .orderBy(*SITE_METER_KEYS)
    )


def stale_meters(readings: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Meters whose last reading, cut to whole seconds, is strictly more
    than ``days`` × 24 h before ``as_of``.

    The test is applied to each meter's latest reading (after the
    aggregate), never to single rows.
    """
    last = readings.groupBy(*SITE_METER_KEYS).agg(F.max("datetime").alias("_last"))
    cutoff = shift_seconds(F.lit(as_of).cast("timestamp"), -days * 86_400)
    return (
        last.withColumn("last_seen", F.timestamp_seconds(epoch_seconds(F.col("_last"))))
        .where(F.col("last_seen") < cutoff)
        .select(*SITE_METER_KEYS, "last_seen")
        .orderBy(*SITE_METER_KEYS)
    )


def total_consumption(readings: DataFrame, pattern: str, start, end) -> DataFrame:
    """Consumption totals per site, type, unit and address for addresses
    containing ``pattern`` (ignoring case) with ``start < datetime < end``.

    No multiplier is applied and units are group keys, so different units
    are never added together.
    """
    kept = readings.where(
        (F.col("datetime") > F.lit(start).cast("timestamp"))
        & (F.col("datetime") < F.lit(end).cast("timestamp"))
        & F.lower(F.col("street_address")).contains(pattern.lower())
    )
    return kept.groupBy("record_name", "sensor_type", "unit", "street_address").agg(
        F.sum("consumption").alias("total_consumption")
    )


def meter_catalog(readings: DataFrame) -> DataFrame:
    """Distinct (site name, meter, type) seen in the readings."""
    return readings.select("record_name", "meter_id", "sensor_type").distinct()


def distinct_sites(readings: DataFrame) -> DataFrame:
    """Distinct site names, ascending."""
    return readings.select("record_name").distinct().orderBy("record_name")


def site_sensor_list(readings: DataFrame) -> DataFrame:
    """Per site name, its meters packed as ``id;type|`` in (id, type) order.

    The pairs are made distinct first, so a site's list is built from its
    distinct meters, never from its readings.
    """
    pairs = readings.select("record_name", "meter_id", "sensor_type").distinct()
    grouped = pairs.groupBy("record_name").agg(
        F.sort_array(F.collect_list(F.struct("meter_id", "sensor_type"))).alias("_pairs")
    )
    packed = F.array_join(
        F.transform(
            "_pairs", lambda p: F.concat(p["meter_id"], F.lit(";"), p["sensor_type"], F.lit("|"))
        ),
        "",
    )
    return grouped.select(
        "record_name", packed.alias("sensors"), F.size("_pairs").cast("long").alias("meters")
    )


def meter_series(readings: DataFrame, anchor, days: int = 7) -> DataFrame:
    """Chart points of every meter from ``anchor`` − ``days`` × 24 h on, with
    no upper bound: ``meter_id, datetime, epoch_s, consumption``, ordered by
    meter and time."""
    lower = shift_seconds(F.lit(anchor).cast("timestamp"), -days * 86_400)
    return (
        readings.where(F.col("datetime") >= lower)
        .select(
            "meter_id", "datetime", epoch_seconds(F.col("datetime")).alias("epoch_s"), "consumption"
        )
        .orderBy("meter_id", "datetime")
    )


def series_range(readings: DataFrame, lo, hi) -> DataFrame:
    """Readings with ``lo <= datetime <= hi``, ordered by meter and time."""
    return (
        readings.where(
            (F.col("datetime") >= F.lit(lo).cast("timestamp"))
            & (F.col("datetime") <= F.lit(hi).cast("timestamp"))
        )
        .select("meter_id", "datetime", "consumption")
        .orderBy("meter_id", "datetime")
    )


def daily_totals(readings: DataFrame) -> DataFrame:
    """Per site number, type, unit and UTC day: consumption, readings and
    distinct meters."""
    return (
        readings.withColumn("day", utc_date(F.col("datetime")))
        .groupBy("record_number", "sensor_type", "unit", "day")
        .agg(
            F.sum("consumption").alias("total_consumption"),
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct("meter_id").alias("meters"),
        )
    )


def duplicate_keys(readings: DataFrame) -> DataFrame:
    """Keys (datetime, meter_id) stored more than once, with how their
    consumption values disagree."""
    return (
        readings.groupBy("datetime", "meter_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("consumption").alias("distinct_values"),
            F.min("consumption").alias("min_consumption"),
            F.max("consumption").alias("max_consumption"),
        )
        .where(F.col("row_count") > 1)
    )


def reading_gaps(readings: DataFrame, min_gap_seconds: int = 3_600) -> DataFrame:
    """Stretches between consecutive reading times of a meter longer than
    ``min_gap_seconds``: ``meter_id, gap_start, gap_end, gap_s``.

    Repeated times count once, as no gap lies between them.  Consecutive times are paired within each
    (meter, UTC day), so a window never holds more than one meter's day of
    readings; the first time of a day is paired with the last time of the
    meter's previous day that has readings, found from per-day first and
    last times (one row per meter and day).
    """
    times = readings.select("meter_id", "datetime", utc_date(F.col("datetime")).alias("_day")).where("datetime IS NOT NULL")
    within_day = Window.partitionBy("meter_id", "_day").orderBy("datetime")
    paired = times.withColumn("gap_start", F.lag("datetime").over(within_day))
    days = times.groupBy("meter_id", "_day").agg(
        F.min("datetime").alias("_first"), F.max("datetime").alias("_last")
    )
    by_day = Window.partitionBy("meter_id").orderBy("_day")
    bridges = days.select(
        "meter_id", F.col("_first").alias("gap_end"),
        F.lag("_last").over(by_day).alias("gap_start"),
    )
    inner = paired.where(F.col("gap_start").isNotNull()).select(
        "meter_id", "gap_start", F.col("datetime").alias("gap_end")
    )
    pairs = inner.unionByName(bridges.where(F.col("gap_start").isNotNull()))
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    gap_s = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    return pairs.withColumn("gap_s", gap_s).where(micros > F.lit(min_gap_seconds * 1_000_000))


def scaled_daily_totals(readings: DataFrame, day: Column | None = None) -> DataFrame:
    """Daily consumption per site, type and unit with each row's multiplier
    applied, for billing.

    A multiplier of -1 marks one that could not be read: such rows add nothing
    and are counted in ``unscaled_readings``; a group of only such rows has a
    null total.  ``day`` is the UTC date unless another one is given.
    """
    day = utc_date(F.col("datetime")) if day is None else day
    known = F.col("multiplier") != -1
    return readings.groupBy(
        "record_number", "sensor_type", "unit", day.alias("day")
    ).agg(
        F.sum(F.when(known, F.col("consumption") * F.col("multiplier"))).alias("total_consumption"),
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(~known, 1)).alias("unscaled_readings"),
    )


def weekly_forecast(readings: DataFrame, cutoff: dt.date, weekday_weight: float = 0.5) -> DataFrame:
    """Expected consumption per site, type and unit on the seven days from
    ``cutoff`` on, for groups with readings on at least 7 of the 28 days before.

    A day's forecast lies between the group's mean daily total and its mean on
    the same weekday, ``weekday_weight`` of the way.  Only the 28 days are read.
    """
    site = ["record_number", "sensor_type", "unit"]
    start, end = (F.lit(f"{d} 00:00:00").cast("timestamp") for d in (cutoff - dt.timedelta(28), cutoff))
    history = readings.where((F.col("datetime") >= start) & (F.col("datetime") < end))
    totals = history.groupBy(*site, utc_date(F.col("datetime")).alias("day")).agg(F.sum("consumption").alias("total"))
    finite = F.when(F.abs("total") < float("inf"), F.col("total"))
    weekday = F.pmod(F.datediff("day", F.lit(cutoff)), F.lit(7))
    groups = totals.groupBy(*site).agg(
        F.count(F.lit(1)).alias("days"), F.coalesce(F.avg(finite), F.lit(0.0)).alias("mean"),
        F.array(*[F.avg(F.when(weekday == n, finite)) for n in range(7)]).alias("same_weekday"),
    )
    ahead = groups.where("days >= 7").select(*site, "mean", F.posexplode("same_weekday").alias("n", "same"))
    step = F.coalesce(F.col("same"), F.col("mean")) - F.col("mean")
    return ahead.select(*site, F.date_add(F.lit(cutoff), F.col("n")).alias("day"),
                        (F.col("mean") + weekday_weight * step).alias("forecast"))


def unusual_days(readings: DataFrame, factor: float = 3, window: int = 28, min_days: int = 7) -> DataFrame:
    """Days on which a meter's total exceeds ``factor`` times its usual total: the
    median over its days with readings among the ``window`` days before.

    At least ``min_days`` such days are needed.  A reading stored twice with the
    same value counts once.  The window holds one row per meter and day.
    """
    meter = ["record_name", "sensor_type", "meter_id", "unit"]
    totals = (
        readings.select(*meter, "datetime", "consumption").distinct()
        .groupBy(*meter, utc_date(F.col("datetime")).alias("day")).agg(F.sum("consumption").alias("total"))
    )
    before = Window.partitionBy(*meter).orderBy(F.unix_date("day")).rangeBetween(-window, -1)
    return (
        totals.withColumn("usual", F.percentile("total", F.lit(0.5)).over(before))
        .withColumn("earlier_days", F.count(F.lit(1)).over(before))
        .where((F.col("earlier_days") >= min_days) & (F.col("total") > factor * F.col("usual")))
        .select(*meter, "day", "total", "usual", "earlier_days")
    )
