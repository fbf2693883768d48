"""Helpers shared by the parsing operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], values: dict[str, Column]) -> DataFrame:
    """``keep`` plus the computed ``values`` as columns, each evaluated once
    per row.

    The values come out of a one-element ``inline``.  A filter written
    later on them (``reason IS NULL``, a required field, a route) then runs
    on the computed values: the optimizer cannot move it below the
    generator and re-evaluate the parsing expressions inside it.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in values.items()]))
    return df.select(*keep, F.inline(packed))


def lookup_key(reason: Column, key: Column, row_id: Column) -> Column:
    """The join key of a parsed row: its meter id when the row is
    well-formed, otherwise a key no meter id can equal (a NUL character and
    the row's own id).

    Malformed rows can never match, and spreading their keys keeps a burst
    of bad lines from landing in one partition when the lookup is a
    shuffle join.
    """
    return F.when(reason.isNull(), key).otherwise(
        F.concat(F.lit("\u0000"), row_id.cast("string"))
    )
