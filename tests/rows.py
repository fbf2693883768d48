"""Builders for small hand-made test rows.  All names, ids, addresses and
values here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from meterlake.schemas import MESSAGE_SCHEMA, METER_LINE_SCHEMA, READING_LINE_SCHEMA

UTC = dt.timezone.utc

# Made-up attribute values for the 27 fields after the meter id.
DEFAULT_ATTRS = [
    "Main meter", "electricity", "kwh", "SITE-1", "Corner Bakery", "RowHouse", "<1970",
    "<2010", "BE", "1000", "120", "2", "natural gas", "electricity", "none", "5", "6",
    "Food", "traditional", "none", "no", "Mill Street 4", "site1@example.com",
    "Corner Bakery", "Corner Bakery", "1", "continuous",
]


def meter_line(meter_id: str, **changes) -> str:
    """A 28-field meter line; ``changes`` maps 1-based field numbers
    (``f2`` .. ``f28``) to other values."""
    fields = [meter_id] + list(DEFAULT_ATTRS)
    for key, value in changes.items():
        fields[int(key[1:]) - 1] = value
    return ";".join(fields)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def meter_lines_df(spark, lines: list[str], published: list[str] | None = None):
    published = published or ["2023-12-01 00:00:00"] * len(lines)
    rows = [(i, ts(p), line) for i, (line, p) in enumerate(zip(lines, published))]
    return spark.createDataFrame(rows, METER_LINE_SCHEMA)


def reading_lines_df(spark, lines: list[str], path: str = "SITE-1/g0/15min/2024-01-05.csv"):
    return spark.createDataFrame([(i, path, line) for i, line in enumerate(lines)], READING_LINE_SCHEMA)


def messages_df(spark, rows: list[tuple[str, str]], first_seq: int = 0):
    """``rows`` are (arrival time, payload)."""
    return spark.createDataFrame(
        [(first_seq + i, ts(a), p) for i, (a, p) in enumerate(rows)], MESSAGE_SCHEMA
    )
