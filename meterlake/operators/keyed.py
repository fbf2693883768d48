"""Keyed loads: add only rows whose key is not stored yet.

Stored rows always win, even when their values differ; among new rows
with the same key the one with the smallest order column wins.  Both
steps are aggregations or anti joins on the key, so a rerun on the
extended table adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(rows: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the one with the smallest ``order_col``.

    ``min_by`` aggregates partially before the shuffle, so even a key with
    very many rows is reduced map-side.
    """
    carried = [c for c in rows.columns if c not in keys]
    picked = rows.groupBy(*keys).agg(F.min_by(F.struct(*carried), F.col(order_col)).alias("_r"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_r.{c}") for c in carried]).select(
        *rows.columns
    )


def insert_ignore(new_rows: DataFrame, stored: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """New rows whose key is not in ``stored``, one per key.

    The stored side is reduced to its distinct keys first, so repeated
    appends of one key never pile up on the join's build side.  Joined before they
    are reduced, the new rows are shuffled once; into the buckets of ``stored``, if
    it has any by these keys, which then is not shuffled at all.
    """
    stored_keys = stored.select(*keys).distinct()
    return first_per_key(new_rows.join(stored_keys, keys, "left_anti"), keys, order_col).select(*new_rows.columns)


def within_bounds_of(stored: DataFrame, new_rows: DataFrame, col: str) -> DataFrame:
    """``stored`` restricted to the ``[min, max]`` range of the timestamp
    ``col`` in ``new_rows``; see :func:`within_time_range`.

    ``new_rows`` may be any superset of the rows to be added, for example
    all well-formed lines before the meter lookup.
    """
    micros = F.unix_micros(F.col(col))
    return within_time_range(stored, col, new_rows.agg(F.min(micros), F.max(micros)).first())


def within_time_range(stored: DataFrame, col: str, bounds) -> DataFrame:
    """``stored`` restricted to the ``(lo, hi)`` of ``bounds``, both included
    and in microseconds since 1970; no rows without bounds.

    The bounds become literal filters, so the Parquet scan skips files and row
    groups outside them.  They stay integers on their way through the driver,
    because its local clock repeats an hour each autumn and Python's times end
    with year 9999.
    """
    if bounds is None or bounds[0] is None:
        return stored.limit(0)
    lo, hi = (F.timestamp_micros(F.lit(b).cast("long")) for b in bounds)
    return stored.where(F.col(col).between(lo, hi))
