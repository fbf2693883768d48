"""What sites are billed and compared by: peaks, monthly bills and peer groups.

Stored readings may be there twice, or disagree.  Each of these counts a meter once
per reading time, with the smallest value, so that repeated appends change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import utc_date
from meterlake.operators.joins import checked_broadcast

UNREADABLE = -1  # the stored multiplier of a meter whose multiplier is no number
ACCOUNT = ["record_number", "sensor_type", "meter_id", "unit"]
QUARTER_MICROS = 15 * 60 * 1_000_000
ROWS_IN_A_TASK = 500_000        # whole readings that a task holds at once, about 500 MB


def peak_demand(readings: DataFrame) -> DataFrame:
    """Each site's highest quarter-hour demand of electricity per UTC month, in kW, and
    the start of that quarter-hour, the earliest of equal ones.

    Energy is summed as decimals, so equal sums are equal in whatever order they were
    added.
    """
    counted = readings.where((F.col("sensor_type") == "electricity") & F.col("unit").isin("kwh", "wh")
                             & (F.col("multiplier") != UNREADABLE))
    kwh = F.when(F.col("unit") == "wh", F.lit("0.001")).otherwise(F.lit("1")).cast("decimal(4,3)")
    energy = (F.col("consumption").try_cast("decimal(26,12)") * F.col("multiplier") * kwh).try_cast("decimal(34,11)")
    once = counted.groupBy("record_number", "meter_id", "datetime").agg(F.min(energy).alias("kwh"))
    micros = F.unix_micros("datetime")
    quarters = once.groupBy("record_number", (micros - F.pmod(micros, F.lit(QUARTER_MICROS))).alias("start")).agg(
        F.sum("kwh").alias("kwh"))
    highest = quarters.groupBy("record_number", F.trunc(utc_date(F.timestamp_micros("start")), "month").alias("month")).agg(
        F.max(F.struct("kwh", (-F.col("start")).alias("earlier"))).alias("peak"))
    return highest.select("record_number", "month", (F.col("peak.kwh").cast("double") * 4).alias("peak_kw"),
                          F.timestamp_micros(-F.col("peak.earlier")).alias("peak_start"))


def monthly_bills(readings: DataFrame, before: str) -> DataFrame:
    """What each account used per UTC month, from its first reading to the month before
    the day ``before``.  Days without readings are estimated by the month's other days;
    a month without any has no estimate, so someone must read the meter."""
    end = F.lit(before).cast("date")
    value = F.col("consumption") * F.col("multiplier")
    once = readings.where((F.col("multiplier") != UNREADABLE) & (F.col("datetime") < end.cast("timestamp"))).groupBy(
        *ACCOUNT, "datetime").agg(F.min(value).alias("value"), F.max(value).alias("other"))
    days = once.groupBy(*ACCOUNT, utc_date(F.col("datetime")).alias("day")).agg(
        F.sum("value").alias("measured"), F.count_if(F.col("value") != F.col("other")).alias("disputed"))
    months = days.groupBy(*ACCOUNT, F.trunc("day", "month").alias("month")).agg(
        F.sum("measured").alias("measured"), F.count(F.lit(1)).alias("days_read"), F.sum("disputed").alias("disputed"),
        F.min("day").alias("first"))
    # One row per account holds its months, so months without readings need no join.
    kept = F.struct("month", "measured", "days_read", "disputed")
    accounts = months.groupBy(*ACCOUNT).agg(F.min("first").alias("first"), F.collect_list(kept).alias("read"))
    every = F.sequence(F.trunc("first", "month"), F.add_months(end, -1), F.expr("interval 1 month"))
    billed = accounts.select(*ACCOUNT, "first", "read", F.explode(every).alias("month")).withColumn(
        "r", F.get(F.filter("read", lambda m: m["month"] == F.col("month")), F.lit(0)))
    read = F.coalesce("r.days_read", F.lit(0))
    missing = F.date_diff(F.add_months("month", 1), F.greatest("month", "first")) - read
    rows = billed.select(*ACCOUNT, "month", F.coalesce("r.measured", F.lit(0.0)).alias("measured"), read.alias("days_read"),
                         missing.cast("long").alias("days_missing"), F.coalesce("r.disputed", F.lit(0)).alias("disputed"))
    estimated = F.when(F.col("days_read") > 0, F.col("days_missing") * F.col("measured") / F.col("days_read"))
    return rows.select(*ACCOUNT, "month", "measured", "days_read", "days_missing", estimated.alias("estimated"),
                       (F.col("measured") + estimated).alias("billed"), "disputed")


def compare_with_peers(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Each meter's daily consumption per square metre beside that of meters of the same
    building category, type and unit.  ``meters`` has one row per id; meters without
    readings, a multiplier, a floor surface or a category do not take part."""
    once = readings.groupBy("meter_id", "datetime").agg(F.min("consumption").alias("used"))
    days = once.groupBy("meter_id", utc_date(F.col("datetime")).alias("day")).agg(F.sum("used").alias("used"))
    used = days.groupBy("meter_id").agg(F.sum("used").alias("used"), F.count(F.lit(1)).alias("days"))
    known = meters.where((F.col("multiplier") != UNREADABLE) & (F.col("floor_surface") > 0) & (F.col("category") != ""))
    group = ["category", "sensor_type", "unit"]
    compared = used.join(known.select("meter_id", "multiplier", "floor_surface", *group), "meter_id").select(
        "meter_id", *group, (F.col("used") * F.col("multiplier") / F.col("days") / F.col("floor_surface")).alias("daily_per_m2"))
    groups = compared.groupBy(*group).agg(F.count(F.lit(1)).alias("group_size"), F.median("daily_per_m2").alias("group_median"))
    ranked = compared.withColumn("rank", F.rank().over(Window.partitionBy(*group).orderBy("daily_per_m2")).cast("long"))
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"g.{c}")) for c in group]
    return ranked.alias("m").join(groups.alias("g"), same).select(
        "m.meter_id", *[f"m.{c}" for c in group], "m.daily_per_m2", "g.group_size", "g.group_median", "m.rank")


def with_current_attributes(readings: DataFrame, meters: DataFrame, attributes: list[str],
                            meter_row_bound: int | None = None) -> DataFrame:
    """``readings`` with the ``attributes`` that their meter has in ``meters`` by now, each
    row once.  Readings of other meters keep what was stored with them.

    Readings of listed meters are compared without attributes, which are equal then.
    The others are compared whole, so they are first dealt out in tasks of a bounded size,
    by the part of the table they come from too, so that copies do not all meet in one.
    """
    now = checked_broadcast(meters.select("meter_id", *attributes), row_bound=meter_row_bound)
    ids = checked_broadcast(meters.select("meter_id"), row_bound=meter_row_bound)
    own = [c for c in readings.columns if c not in attributes]
    listed = readings.select(*own).distinct().join(now, "meter_id").select(*readings.columns)
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism, -(-readings.count() // ROWS_IN_A_TASK))
    others = readings.join(ids, "meter_id", "left_anti").select(*readings.columns)
    return listed.union(others.repartition(tasks, *own, F.spark_partition_id()).distinct())
