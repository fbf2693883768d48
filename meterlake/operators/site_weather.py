"""Consumption beside the weather at the site."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.reports import scaled_daily_totals
from meterlake.operators.weather import DEFAULT_TZ, archive_keys, weather_hours

COPIED = ["hourly_temperature", "hourly_apparent_temperature", "hourly_humidity", "hourly_wind_speed", "hourly_summary"]
EARTH_KM = 6371.0
SAME_KM = 0.001                 # sites this close to the nearest one count as equally near


def latest_site_hours(docs: DataFrame) -> DataFrame:
    """One row per site and UTC hour (``start``, in epoch seconds) with its weather as
    ``w``, from the latest fetch that covers the hour."""
    hours = weather_hours(archive_keys(docs), "doc_id", "site")
    start = F.col("hourly_time") - F.pmod("hourly_time", F.lit(3600))
    return hours.groupBy("site", start.alias("start")).agg(
        F.max_by(F.struct("doc_id", *COPIED), F.struct("doc_id", "hour_index")).alias("w"))


def hourly_consumption_with_weather(readings: DataFrame, docs: DataFrame) -> DataFrame:
    """Consumption per site, type, unit and UTC hour with the weather of that hour
    at the site; null where no archived document covers it.

    Hours are matched as instants, so the two hours that share a local time in
    autumn keep their own weather.  Of several documents the latest fetch wins.
    Both sides are reduced to one row per hour before they meet.
    """
    used = readings.groupBy(
        "record_number", "sensor_type", "unit", F.date_trunc("hour", "datetime").alias("hour")
    ).agg(F.sum("consumption").alias("consumption"), F.count(F.lit(1)).alias("readings"))
    weather = latest_site_hours(docs)
    here = (F.col("record_number") == F.col("site")) & (F.unix_seconds("hour") == F.col("start"))
    return used.join(weather, here, "left").select(*used.columns, "w.doc_id", *[f"w.{c}" for c in COPIED])


def energy_signature(readings: DataFrame, docs: DataFrame, tz: str = DEFAULT_TZ, min_days: int = 3,
                     min_span: float = 1.0) -> DataFrame:
    """Least-squares line of a site's daily consumption on its mean temperature, per
    type and unit, over local days that have both.

    Groups with under ``min_days`` such days, or whose temperatures span less than
    ``min_span`` degrees, give no row.
    """
    local_day = F.to_date(F.from_utc_timestamp("datetime", tz))
    used = scaled_daily_totals(readings, local_day).where("total_consumption IS NOT NULL")
    weather = (
        weather_hours(archive_keys(docs), "site", "day")
        .groupBy("site", F.col("day").alias("weather_day")).agg(F.avg("hourly_temperature").alias("t"))
    )
    points = used.join(weather, (F.col("record_number") == F.col("site")) & (F.col("day") == F.col("weather_day")))
    y, x = F.col("total_consumption"), F.col("t")
    return (
        points.groupBy("record_number", "sensor_type", "unit")
        .agg(F.count(F.lit(1)).alias("days"), F.regr_slope(y, x).alias("slope"),
             F.regr_intercept(y, x).alias("intercept"), F.regr_r2(y, x).alias("r2"),
             (F.max(x) - F.min(x)).alias("span"))
        .where((F.col("days") >= min_days) & (F.col("span") >= min_span)).drop("span")
    )


def _cell(point: str, size: float, *shift: Column) -> Column:
    """The cube of edge ``size`` that holds a point, moved by ``shift`` cubes."""
    steps = shift or (F.lit(0),) * 3
    return F.struct(*[(F.floor(F.col(point)[axis] / size) + step).alias(axis) for axis, step in zip("xyz", steps)])


def _nearest_within(wanted: DataFrame, cells: DataFrame, lenders: DataFrame, reach: float) -> DataFrame:
    """For the sites, days and ``open`` hours ``wanted``, the nearest sites with weather,
    each with the ``hours`` that it lends.

    Lenders go to their cube of edge ``reach`` km and its neighbours, so all within
    ``reach`` are compared.  What is found further away may not be the nearest.
    """
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    near = lenders
    for axis in "xyz":
        near = near.withColumn(axis, F.explode(around))
    near = near.select("day", "hours", _cell("point", reach, *map(F.col, "xyz")).alias("cell"), F.col("site").alias("source_site"),
                       F.col("point").alias("there")).join(cells, "cell", "left_semi")
    chord = F.sqrt(sum((F.col("point")[a] - F.col("there")[a]) ** 2 for a in "xyz"))
    distance = 2 * EARTH_KM * F.asin(F.least(chord / (2 * EARTH_KM), F.lit(1.0)))
    # A merge join leaves the pairs of a site in one task, where they are compared.
    pairs = wanted.withColumn("cell", _cell("point", reach)).join(near.hint("merge"), ["day", "cell"]).select(
        "day", "cell", "site", "source_site", distance.alias("distance_km"), F.expr("open & hours").alias("hours")).where("hours != 0")
    one = Window.partitionBy("day", "cell", "site")
    nearer = F.bit_or("hours").over(one.orderBy(F.col("distance_km") / SAME_KM).rangeBetween(Window.unboundedPreceding, -1))
    nearest = pairs.withColumn("hours", _without("hours", nearer)).where("hours != 0")
    before = F.bit_or("hours").over(one.orderBy("source_site").rowsBetween(Window.unboundedPreceding, -1))
    return nearest.withColumn("hours", _without("hours", before)).where("hours != 0").drop("cell")


def _without(hours: str, others: Column) -> Column:
    return F.col(hours).bitwiseAND(F.bitwise_not(F.coalesce(others, F.lit(0))))


def fill_from_nearest(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Weather for every located site and every UTC hour that any of them has: its own,
    or else that of the nearest site which has the hour.

    Of sites within a metre of the nearest, the smallest name lends.  Sites and lenders
    meet once per UTC day, whose hours are the bits of a number; hours become rows at the
    end.  The search begins at the lenders' mean spacing and goes twice as far for the
    hours still open, so a site is compared with its surroundings, not with all others.
    """
    at = {"x": F.cos(F.radians("latitude")) * F.cos(F.radians("longitude")),
          "y": F.cos(F.radians("latitude")) * F.sin(F.radians("longitude")), "z": F.sin(F.radians("latitude"))}
    located = "site IS NOT NULL AND abs(latitude) < double('infinity') AND abs(longitude) < double('infinity')"
    sites = locations.where(located).dropDuplicates(["site"]).select(
        "site", F.struct(*[(EARTH_KM * v).alias(k) for k, v in at.items()]).alias("point")).checkpoint()
    hour = F.expr("shiftleft(1, cast(pmod(start, 86400) / 3600 as int))")
    weather = latest_site_hours(docs).where("start BETWEEN -62135596800 AND 253402300799").groupBy(
        "site", F.floor(F.col("start") / 86400).alias("day")).agg(
        F.bit_or(hour).alias("hours"), F.collect_list(F.struct("start", hour.alias("hour"), "w")).alias("held")).join(sites, "site").checkpoint()
    lenders = weather.select("site", "point", "day", "hours")
    days = lenders.groupBy("day").agg(F.bit_or("hours").alias("any"), F.count(F.lit(1)).alias("lenders"))
    wide = sites.agg(*[(F.max(f"point.{a}") - F.min(f"point.{a}")).alias(a) for a in "xyz"]).first()
    span = math.hypot(*(wide[a] or 0.0 for a in "xyz"))
    reach = max(1.0, span / math.sqrt(days.agg(F.avg("lenders")).first()[0] or 1))

    own = lenders.select("site", "day", "hours")
    open_days = sites.crossJoin(days.select("day", "any")).join(own, ["site", "day"], "left").select(
        "site", "point", "day", _without("any", F.col("hours")).alias("open")).where("open != 0").checkpoint()
    found = own.select("day", "site", F.col("site").alias("source_site"), F.lit(0.0).alias("distance_km"), "hours")
    while not open_days.isEmpty():
        cells = sites.select(_cell("point", reach).alias("cell")).distinct()
        sure = F.lit(reach >= span) | (F.col("distance_km") + SAME_KM <= reach)
        filled = _nearest_within(open_days, cells, lenders, reach).where(sure).checkpoint()
        found = found.unionByName(filled)
        done = filled.groupBy("site", "day").agg(F.bit_or("hours").alias("done"))
        open_days = open_days.join(done, ["site", "day"], "left").select(
            "site", "point", "day", _without("open", F.col("done")).alias("open")).where("open != 0").checkpoint()
        reach *= 2
    lent = weather.select(F.col("site").alias("source_site"), "day", "held")
    return found.join(lent, ["source_site", "day"]).select(
        "site", "source_site", "distance_km", "hours", F.explode("held").alias("h")).where("hours & h.hour != 0").select(
        "site", F.timestamp_seconds("h.start").alias("hour"), "source_site", "distance_km", "h.w.doc_id", *[f"h.w.{c}" for c in COPIED])
