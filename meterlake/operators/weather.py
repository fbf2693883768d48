"""Weather history documents: flattening, rejects, archive keys and the
backfill request plan.

A document is ``{..., "hourly": {"data": [...]}, "daily": {"data": [...]}}``.
Bodies are parsed once into a VARIANT; every field is then read on its
own with ``try_variant_get``, so one mistyped value only makes that value
missing instead of hiding its whole array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import local_midnight, local_time
from meterlake.operators.common import evaluate_once

DEFAULT_TZ = "Europe/Brussels"

# Hourly fields: (json key, output column, type, required?).
HOURLY_FIELDS = [
    ("time", "hourly_time", "bigint", True),
    ("temperature", "hourly_temperature", "double", True),
    ("dewPoint", "hourly_dew_point", "double", True),
    ("summary", "hourly_summary", "string", True),
    ("apparentTemperature", "hourly_apparent_temperature", "double", True),
    ("pressure", "hourly_pressure", "double", False),
    ("windSpeed", "hourly_wind_speed", "double", False),
    ("windBearing", "hourly_wind_bearing", "int", False),
    ("humidity", "hourly_humidity", "double", True),
    ("icon", "hourly_icon", "string", True),
]
# Daily fields of the first daily entry; only pressure and wind speed
# are optional, the wind bearing has no default.
DAILY_FIELDS = [
    ("temperatureMax", "daily_temperature_max", "double", True),
    ("apparentTemperatureMinTime", "daily_apparent_temperature_min_time", "bigint", True),
    ("temperatureMin", "daily_temperature_min", "double", True),
    ("summary", "daily_summary", "string", True),
    ("dewPoint", "daily_dew_point", "double", True),
    ("apparentTemperatureMax", "daily_apparent_temperature_max", "double", True),
    ("temperatureMaxTime", "daily_temperature_max_time", "bigint", True),
    ("windBearing", "daily_wind_bearing", "int", True),
    ("moonPhase", "daily_moon_phase", "double", True),
    ("sunsetTime", "daily_sunset_time", "bigint", True),
    ("pressure", "daily_pressure", "double", False),
    ("apparentTemperatureMin", "daily_apparent_temperature_min", "double", True),
    ("icon", "daily_icon", "string", True),
    ("apparentTemperatureMaxTime", "daily_apparent_temperature_max_time", "bigint", True),
    ("humidity", "daily_humidity", "double", True),
    ("windSpeed", "daily_wind_speed", "double", False),
    ("time", "daily_time", "bigint", True),
    ("sunriseTime", "daily_sunrise_time", "bigint", True),
    ("temperatureMinTime", "daily_temperature_min_time", "bigint", True),
]
# Temperatures converted from Fahrenheit to Celsius (dew points are not).
CELSIUS_COLUMNS = {
    "hourly_temperature", "hourly_apparent_temperature", "daily_temperature_max",
    "daily_temperature_min", "daily_apparent_temperature_max", "daily_apparent_temperature_min",
}
# Optional fields and their value when missing.
MISSING_DEFAULTS = {
    "hourly_pressure": -1.0, "hourly_wind_speed": -1.0, "hourly_wind_bearing": -1,
    "daily_pressure": -1.0, "daily_wind_speed": -1.0,
}

FLAT_COLUMNS = [
    "doc_id", "hour_index", "hourly_timestamp", "hourly_temperature", "hourly_dew_point",
    "hourly_summary", "hourly_apparent_temperature", "hourly_pressure", "hourly_wind_speed",
    "hourly_wind_bearing", "hourly_humidity", "hourly_icon", "daily_temperature_max",
    "daily_apparent_temperature_min_time", "daily_temperature_min", "daily_summary",
    "daily_dew_point", "daily_apparent_temperature_max", "daily_temperature_max_time",
    "daily_wind_bearing", "daily_moon_phase", "daily_sunset_time", "daily_pressure",
    "daily_apparent_temperature_min", "daily_icon", "daily_apparent_temperature_max_time",
    "daily_humidity", "daily_wind_speed", "daily_date", "daily_sunrise_time",
    "daily_temperature_min_time",
]


def fahrenheit_to_celsius(f: Column) -> Column:
    """``((f - 32) * 5.0) / 9.0``, unrounded."""
    return ((f - F.lit(32)) * F.lit(5.0)) / F.lit(9.0)


def _get(v: Column, key: str, dtype: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", dtype)


_END = "end of the weather document"


def _parsed(docs: DataFrame, *cols: str) -> DataFrame:
    """``cols`` plus ``_v``, the body parsed once into a VARIANT (null when
    the body is not one JSON value).

    The parser ignores what follows a complete value.  Inside a list that ends
    with a mark, text after the value moves or removes the mark.  Of a key that an
    object repeats, the last value counts, as in most JSON readers.
    """
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{_END}"]')))
    whole = F.try_variant_get(F.col("_l"), "$[1]", "string") == _END
    return docs.select(*cols, listed.alias("_l")).select(
        *cols, F.when(whole, F.try_variant_get(F.col("_l"), "$[0]", "variant")).alias("_v"))


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _expand(parsed: DataFrame, keep: list[str], **values: Column) -> DataFrame:
    """Compute ``values`` from the parsed body once per document."""
    return evaluate_once(parsed, keep, values)


def parse_docs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``file_name`` and ``body`` with ``readable``: the body is
    one JSON object."""
    parsed = _parsed(docs, "doc_id", "file_name", "body")
    return _expand(parsed, ["doc_id", "file_name", "body"], readable=_is_object(F.col("_v")))


def _hours(v: Column) -> Column:
    return F.try_variant_get(v, "$.hourly.data", "array<variant>")


def _first_daily(v: Column) -> Column:
    return F.get(F.try_variant_get(v, "$.daily.data", "array<variant>"), 0)


def _hour_ok(h: Column) -> Column:
    checks = [_get(h, key, t).isNotNull() for key, _, t, req in HOURLY_FIELDS if req]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def _daily_ok(d: Column) -> Column:
    checks = [_get(d, key, t).isNotNull() for key, _, t, req in DAILY_FIELDS if req]
    out = d.isNotNull()
    for c in checks:
        out = out & c
    return out


def _field_value(v: Column, key: str, name: str, dtype: str) -> Column:
    value = _get(v, key, dtype)
    if name in MISSING_DEFAULTS:
        value = F.coalesce(value, F.lit(MISSING_DEFAULTS[name]).cast(dtype))
    if name in CELSIUS_COLUMNS:
        value = fahrenheit_to_celsius(value)
    return value.alias(name)


def weather_hours(docs: DataFrame, *keep: str) -> DataFrame:
    """One typed row per usable hourly entry, with the columns ``keep`` of its
    document, the entry's ``hour_index`` and the first daily entry's values.
    Times are epoch seconds."""
    parsed = _parsed(docs, *keep)
    daily = _first_daily(F.col("_v"))
    pairs = F.transform(_hours(F.col("_v")), lambda h: F.struct(h.alias("h"), daily.alias("d")))
    exploded = parsed.select(*keep, F.posexplode(pairs).alias("hour_index", "_p"))
    h, d = F.col("_p.h"), F.col("_p.d")
    return exploded.where(_hour_ok(h) & _daily_ok(d)).select(
        *keep, F.col("hour_index").cast("int").alias("hour_index"),
        *[_field_value(h, k, n, t) for k, n, t, _ in HOURLY_FIELDS],
        *[_field_value(d, k, n, t) for k, n, t, _ in DAILY_FIELDS])


def flatten_weather(docs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One 29-field row per hourly entry of every readable document, with the
    document's first daily entry copied onto it.

    Temperatures become Celsius, dew points stay Fahrenheit, times become
    local text in ``tz``.  An hour lacking a required field, or a document
    whose first daily entry lacks one, gives no row.  A body that is not a
    JSON object has no hourly array and so gives no rows.  Each body is
    parsed once; every hour is exploded together with the daily entry.
    """
    flat = weather_hours(docs, "doc_id")
    flat = flat.withColumn("hourly_timestamp", local_time(F.col("hourly_time"), tz))
    flat = flat.withColumn("daily_date", local_time(F.col("daily_time"), tz))
    return flat.select(*FLAT_COLUMNS)


def unreadable_docs(docs: DataFrame) -> DataFrame:
    """Documents that flatten to no rows or to fewer rows than they have
    hourly entries, with the reason, the hourly entry count and the rows kept.

    Counted per document with array functions, without exploding hours.
    """
    v = F.col("_v")
    hours = _hours(v)
    readable = _is_object(v)
    daily_ok = _daily_ok(_first_daily(v))
    # Counts are 0 for a missing array whatever the session's ANSI setting
    # (without ANSI, size(null) is -1).
    n_hours = F.when(hours.isNull(), F.lit(0)).otherwise(F.size(hours))
    n_kept = F.when(hours.isNull(), F.lit(0)).otherwise(F.size(F.filter(hours, _hour_ok)))
    stats = _expand(
        _parsed(docs, "doc_id", "file_name"), ["doc_id", "file_name"],
        readable=readable,
        hours=n_hours.cast("int"),
        daily_ok=daily_ok,
        kept=F.when(readable & daily_ok, n_kept).otherwise(F.lit(0)).cast("int"),
    )
    reason = (
        F.when(~F.col("readable"), F.lit("not_json"))
        .when(F.col("hours") == 0, F.lit("no_hourly"))
        .when(~F.col("daily_ok"), F.lit("no_daily"))
        .otherwise(F.lit("incomplete_hours"))
    )
    out = stats.select("doc_id", "file_name", reason.alias("reason"), "hours", "kept")
    return out.where((F.col("kept") == 0) | (F.col("kept") < F.col("hours")))


def archive_key(file_name: Column) -> Column:
    """The third ``_`` token of a file name; null for names with fewer."""
    return F.get(F.split(file_name, "_", -1), 2)


def site_of(key: Column) -> Column:
    """What stands before the last dash of an archive key; null without one."""
    return F.when(key.contains("-"), F.regexp_extract(key, "(?s)^(.*)-", 1))


def archive_keys(docs: DataFrame) -> DataFrame:
    """Readable documents keyed by the third ``_`` token of their file name:
    ``archive_key``, ``doc_id``, ``site``, ``day``, ``body``.  When several
    share a key the largest ``doc_id`` (the latest fetch) wins."""
    readable = parse_docs(docs).where("readable")
    keyed = readable.select(archive_key(F.col("file_name")).alias("archive_key"), "doc_id", "body").where(
        "archive_key IS NOT NULL")
    latest = keyed.groupBy("archive_key").agg(
        F.max_by(F.struct("doc_id", "body"), F.col("doc_id")).alias("_d")
    )
    return latest.select(
        "archive_key", "_d.doc_id",
        site_of(F.col("archive_key")).alias("site"),
        F.try_to_date(F.regexp_extract("archive_key", "-([0-9]{8})[^-]*\\z", 1), "yyyyMMdd").alias("day"),
        "_d.body",
    )


def compact_docs(docs: DataFrame) -> DataFrame:
    """Every readable document re-serialised on one line: ``doc_id``, ``json``."""
    v = F.col("_v")
    one_line = _expand(_parsed(docs, "doc_id"), ["doc_id"],
                       json=F.when(_is_object(v), F.to_json(v)))
    return one_line.where(F.col("json").isNotNull())


def coordinate_text(x: Column) -> Column:
    """A double as the shortest decimal text that reads back to it, with no
    exponent and at least one digit after the point: ``51.2211`` gives ``51.2211``,
    ``1.0E-4`` gives ``0.0001`` and ``4`` gives ``4.0``."""
    s = x.cast("string")
    # Negative exponents mean values below 0.001, which leave room for all digits.
    plain = F.when(
        s.contains("E-"), s.try_cast("decimal(38,37)").cast("string")
    ).when(
        s.contains("E"), s.try_cast("decimal(38,18)").cast("string")
    ).otherwise(s)
    return F.regexp_replace(plain, "(\\.[0-9]+?)0+\\z", "$1")


def backfill_plan(sites: DataFrame, start, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """One request per site with coordinates and per local day in
    ``[start, as_of)``: ``site, day, epoch_s, request_key``, where
    ``epoch_s`` is local midnight in ``tz`` and the key is
    ``latitude,longitude,epoch_s``."""
    start_d = F.lit(start).cast("date")
    as_of_d = F.lit(as_of).cast("date")
    located = sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    located = located.select("site", "latitude", "longitude").distinct()
    days = F.when(start_d < as_of_d, F.sequence(start_d, F.date_sub(as_of_d, 1))).otherwise(
        F.array().cast("array<date>")
    )
    planned = located.select("site", "latitude", "longitude", F.explode(days).alias("day"))
    epoch = local_midnight(F.col("day"), tz)
    return planned.select(
        "site", "day", epoch.alias("epoch_s"),
        F.concat_ws(",", coordinate_text(F.col("latitude")), coordinate_text(F.col("longitude")),
                    epoch.cast("string")).alias("request_key"),
    )
