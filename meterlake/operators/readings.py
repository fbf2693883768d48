"""Reading lines: validation, enrichment with meter attributes, rejects.

A reading line is ``datetime,consumption,meter_id``.  Each line is either
accepted, and becomes one wide row, or rejected with the first reason
that applies, in this order:

``field_count``  not exactly 3 fields after dropping trailing empty ones
``empty_field``  a field is empty
``header``       a field is ``MeterId`` or ``consumption``
``bad_timestamp`` the time is not ``yyyy-MM-dd HH:mm:ss[.f][ UTC]``
``bad_consumption`` the value is not a plain decimal number
``unknown_meter`` no meter row has exactly this id
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import decimal_or_null, field, nth_field, parse_utc_timestamp, split_fields
from meterlake.operators.common import evaluate_once, lookup_key
from meterlake.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, checked_broadcast
from meterlake.schemas import ATTRIBUTE_COLUMNS

REJECT_REASONS = [
    "field_count", "empty_field", "header", "bad_timestamp", "bad_consumption",
    "unknown_meter",
]
HEADER_FIELDS = ["MeterId", "consumption"]


def parse_reading_lines(lines: DataFrame, sep: str = ",", line_col: str = "line",
                        id_col: str = "line_id") -> DataFrame:
    """Add ``datetime``, ``consumption``, ``meter_id`` and ``reason`` (the
    first failing format test, null when the line is well-formed), plus
    ``_key``, the join key: the third field on well-formed lines, a key that
    matches nothing on the others (see ``lookup_key``).

    Whether the meter is known is decided later, by ``attach_meters``.
    """
    f = F.col("_f")
    with_fields = lines.withColumn("_f", split_fields(F.col(line_col), sep)).withColumns({
        "_ts": parse_utc_timestamp(field(f, 0)),
        "_val": decimal_or_null(field(f, 1)),
    })
    reason = (
        F.when(F.size(f) != 3, F.lit("field_count"))
        .when(F.array_contains(f, ""), F.lit("empty_field"))
        .when(_contains_any("_f", HEADER_FIELDS), F.lit("header"))
        .when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("_val").isNull(), F.lit("bad_consumption"))
    )
    parsed = evaluate_once(with_fields, [*lines.columns, "_ts", "_val"], {
        "_key": lookup_key(reason, nth_field(F.col(line_col), sep, 3), F.col(id_col)),
        "_mid3": field(f, 2), "reason": reason,
    })
    ok = F.col("reason").isNull()
    return parsed.withColumns({
        "datetime": F.when(ok, F.col("_ts")),
        "consumption": F.when(ok, F.col("_val")),
        "meter_id": F.when(ok, F.col("_mid3")),
    }).drop("_ts", "_val", "_mid3")


def _contains_any(array_col: str, values: list[str]) -> F.Column:
    out = F.array_contains(array_col, values[0])
    for v in values[1:]:
        out = out | F.array_contains(array_col, v)
    return out


def attach_meters(
    parsed: DataFrame,
    meters: DataFrame,
    *,
    visible_at: str | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    meter_row_bound: int | None = None,
    attributes: list[str] = ATTRIBUTE_COLUMNS,
) -> DataFrame:
    """Left-join parsed rows to their meter row on the exact id (``_key``).

    The meter side holds one row per id (``resolve_meters``), so no row is
    ever multiplied.  With ``visible_at``, a meter row only counts when it
    was published by that time (``published_at <= visible_at``), and
    ``listed_at`` keeps its publish time either way.  Well-formed rows whose
    meter does not count get ``reason = 'unknown_meter'``; attributes are
    kept only for rows that are accepted.  ``meter_row_bound`` (for example
    the meter file's line count) lets the broadcast check skip counting the
    dimension.  Without ``attributes`` the rows only learn whether their meter counts.
    """
    keep = ["meter_id", *attributes]
    if visible_at is not None:
        keep.append("published_at")
    dim = meters.select(*keep).withColumnRenamed("meter_id", "_mid").withColumn("_known", F.lit(True))
    if visible_at is not None:
        dim = dim.withColumnRenamed("published_at", "listed_at")
    dim = checked_broadcast(dim, broadcast_max_rows, meter_row_bound)
    joined = parsed.join(dim, parsed["_key"] == dim["_mid"], "left")
    known = F.col("_known").isNotNull()
    if visible_at is not None:
        known = known & (F.col("listed_at") <= F.col(visible_at))
    reason = F.when(F.col("reason").isNull() & ~known, F.lit("unknown_meter")).otherwise(F.col("reason"))
    out = joined.withColumn("reason", reason)
    kept = [c for c in parsed.columns if c not in ("_key", "reason")]
    extra = ["listed_at"] if visible_at is not None else []
    attrs = [f"CASE WHEN reason IS NULL THEN {a} END AS {a}" for a in attributes]
    return out.selectExpr(*kept, "reason", *extra, *attrs)


def route_reading_lines(
    lines: DataFrame,
    meters: DataFrame,
    *,
    sep: str = ",",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    meter_row_bound: int | None = None,
) -> DataFrame:
    """Every reading line with its meter attributes (when accepted) and its
    reject ``reason`` (null when accepted)."""
    return attach_meters(parse_reading_lines(lines, sep), meters, broadcast_max_rows=broadcast_max_rows,
                         meter_row_bound=meter_row_bound)


def with_attributes(rows: DataFrame, meters: DataFrame, meter_row_bound: int | None = None) -> DataFrame:
    """Readings with their meter's attributes, for keyed loads: few rows are left
    when these are attached.  Readings of unknown meters go."""
    dim = checked_broadcast(meters.select("meter_id", *ATTRIBUTE_COLUMNS), row_bound=meter_row_bound)
    return rows.join(dim, "meter_id").select(*rows.columns, *ATTRIBUTE_COLUMNS)


def well_formed(lines: DataFrame) -> DataFrame:
    """``line_id, datetime, consumption, meter_id`` of the well-formed lines."""
    return parse_reading_lines(lines).where("reason IS NULL").select("line_id", "datetime", "consumption", "meter_id")


def accepted(routed: DataFrame) -> DataFrame:
    """Accepted rows as ``line_id`` plus the 30 wide columns."""
    return routed.where(F.col("reason").isNull()).select(
        "line_id", "datetime", "consumption", "meter_id", *ATTRIBUTE_COLUMNS
    )


def rejected(routed: DataFrame) -> DataFrame:
    """Rejected lines, unchanged, with the reason."""
    return routed.where(F.col("reason").isNotNull()).select("line_id", "path", "line", "reason")


def file_audit(routed: DataFrame) -> DataFrame:
    """Per file: lines, stored lines and rejected lines per reason."""
    counts = [F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).alias("stored")]
    counts += [F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REJECT_REASONS]
    return routed.groupBy("path").agg(*counts)


def under_prefix(lines: DataFrame, site_prefix: str = "") -> DataFrame:
    """Lines of files whose path starts with ``site_prefix``."""
    if not site_prefix:
        return lines
    return lines.where(F.col("path").startswith(site_prefix))


def time_range_of_lines(lines: DataFrame, sep: str = ",", line_col: str = "line"):
    """``(lo, hi)`` in microseconds since 1970 over the times of all lines that
    begin with a real one, or None when none does."""
    time = F.unix_micros(parse_utc_timestamp(F.substring_index(F.col(line_col), sep, 1)))
    lo, hi = lines.agg(F.min(time), F.max(time)).first()
    return None if lo is None else (lo, hi)
