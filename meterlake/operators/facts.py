"""Flat CSV exports of the reading table (narrow: 3 fields, wide: 30)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.functions import (
    csv_field,
    decimal_or_null,
    field,
    format_line,
    parse_utc_timestamp,
    split_fields,
    trim_right,
)
from meterlake.operators.common import evaluate_once
from meterlake.operators.meters import typed_meter_columns
from meterlake.schemas import METER_COLUMNS, WIDE_COLUMNS

WIDE_FIELD_COUNT = 30


def glob_regex(glob: str) -> str:
    """A regular expression for a path glob (``*`` any text, ``?`` one char)."""
    parts = []
    for ch in glob:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + "\\z"


def _fact_fields(fact_lines: DataFrame, path_glob: str) -> DataFrame:
    lines = fact_lines.where(F.col("path").rlike(glob_regex(path_glob)))
    lines = lines.where(~(F.coalesce(F.split_part(F.col("line"), F.lit(","), F.lit(1)), F.lit("")) == "Datetime"))
    return lines.withColumn("_f", split_fields(F.col("line"), ","))


def _typed_time_and_value(f: DataFrame) -> DataFrame:
    return f.withColumns({
        "datetime": parse_utc_timestamp(field(F.col("_f"), 0)),
        "consumption": decimal_or_null(field(F.col("_f"), 1)),
    })


def parse_narrow_facts(fact_lines: DataFrame, path_glob: str = "bench/narrow_*") -> DataFrame:
    """Narrow rows of the export files matching ``path_glob``: header lines
    dropped, lines with exactly 3 fields typed; ``reason`` says why a line
    is rejected (null when loaded)."""
    f = _typed_time_and_value(_fact_fields(fact_lines, path_glob))
    reason = (
        F.when(F.size("_f") != 3, F.lit("field_count"))
        .when(F.col("datetime").isNull(), F.lit("bad_timestamp"))
        .when(F.col("consumption").isNull(), F.lit("bad_consumption"))
    )
    return evaluate_once(f, ["line_id", "path", "line", "datetime", "consumption"], {
        "meter_id": field(F.col("_f"), 2), "reason": reason,
    })


def parse_wide_facts(fact_lines: DataFrame, path_glob: str = "bench/wide_*") -> DataFrame:
    """Wide rows of the export files matching ``path_glob``: lines with 30 or
    more fields (extra fields ignored) typed into the wide columns."""
    f = _typed_time_and_value(_fact_fields(fact_lines, path_glob))
    reason = (
        F.when(F.size("_f") < WIDE_FIELD_COUNT, F.lit("field_count"))
        .when(F.col("datetime").isNull(), F.lit("bad_timestamp"))
        .when(F.col("consumption").isNull(), F.lit("bad_consumption"))
    )
    values = dict(zip(METER_COLUMNS, typed_meter_columns("_f", offset=2)))
    values["reason"] = reason
    return evaluate_once(f, ["line_id", "path", "line", "datetime", "consumption"], values)


def loaded(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("line_id", *columns)


def fact_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "path", "line", "reason")


def trim_text_columns(df: DataFrame) -> DataFrame:
    """Remove trailing white space from every text column."""
    return df.select(*[
        trim_right(F.col(c)).alias(c) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)
        for c in df.columns
    ])


def _timestamp_text(ts: F.Column) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss``, with ``.ffffff`` only for a non-zero fraction."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    return F.when(
        F.pmod(F.unix_micros(ts), F.lit(1_000_000)) != 0,
        F.concat(whole, F.lit("."), F.date_format(ts, "SSSSSS")),
    ).otherwise(whole)


def wide_csv_lines(rows: DataFrame) -> DataFrame:
    """The 30 wide columns as one comma-separated ``line`` per row: times as
    text, numbers as text that reads back to the same value, null as an
    empty field and fields holding ``,`` or ``"`` quoted."""
    cols = []
    for c in WIDE_COLUMNS:
        if c == "datetime":
            cols.append(F.coalesce(_timestamp_text(F.col(c)), F.lit("")))
        else:
            cols.append(csv_field(F.col(c)))
    return rows.select(format_line(cols, ",").alias("line"))


def narrow_csv_lines(rows: DataFrame) -> DataFrame:
    cols = [F.coalesce(_timestamp_text(F.col("datetime")), F.lit("")),
            csv_field(F.col("consumption")), csv_field(F.col("meter_id"))]
    return rows.select(format_line(cols, ",").alias("line"))


WIDE_LOAD_COLUMNS = ["datetime", "consumption", *METER_COLUMNS]
