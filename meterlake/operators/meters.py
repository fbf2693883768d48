"""The meter dimension: parsing the meter file and picking one row per meter.

A valid meter line splits on the separator into exactly 28 fields and its
first field is not the header name ``MeterId``.  When a meter is listed
again, the earliest valid line (smallest ``line_no``) is its meter row.
The file only grows, so ``line_no`` order is also publish order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import field, split_fields
from meterlake.functions.numbers import INTEGER_PATTERN
from meterlake.operators.common import lookup_key
from meterlake.operators.joins import checked_broadcast
from meterlake.schemas import (
    METER_COLUMNS,
    NULLABLE_INT_COLUMNS,
    SENTINEL_INT_COLUMNS,
)

METER_FIELD_COUNT = 28
HEADER_FIRST_FIELD = "MeterId"


# The integer-field rule of ``int_or_sentinel`` as SQL text.
_INT_SQL = (
    "CASE WHEN {f} RLIKE '" + INTEGER_PATTERN.replace("\\", "\\\\")
    + "' THEN try_cast({f} AS INT) END"
)


def typed_meter_sql(fields_col: str = "_f", offset: int = 0) -> list[str]:
    """SQL for the 28 meter columns typed from split fields starting at
    ``offset``.

    Six integer columns take the field when it is an optional sign and
    digits within int range; otherwise -1, or null for the postal code.
    All other fields stay text, an empty field stays empty.  Written as SQL
    so that a whole projection is one call into Spark.
    """
    exprs = []
    for i, name in enumerate(METER_COLUMNS):
        raw = f"get({fields_col}, {offset + i})"
        if name in SENTINEL_INT_COLUMNS:
            exprs.append(f"coalesce({_INT_SQL.format(f=raw)}, -1) AS {name}")
        elif name in NULLABLE_INT_COLUMNS:
            exprs.append(f"{_INT_SQL.format(f=raw)} AS {name}")
        else:
            exprs.append(f"{raw} AS {name}")
    return exprs


def typed_meter_columns(fields_col: str = "_f", offset: int = 0) -> list:
    """``typed_meter_sql`` as columns."""
    return [F.expr(e) for e in typed_meter_sql(fields_col, offset)]


def split_meter_lines(meter_lines: DataFrame, sep: str = ";") -> DataFrame:
    """Add ``_f`` (the fields), ``fields`` (their count) and ``valid``."""
    split = split_fields(F.col("line"), sep)
    return (
        meter_lines.withColumn("_f", split)
        .withColumn("fields", F.size("_f").cast("int"))
        .withColumn(
            "valid",
            (F.col("fields") == METER_FIELD_COUNT)
            & (field(F.col("_f"), 0) != F.lit(HEADER_FIRST_FIELD)),
        )
    )


def valid_meter_lines(meter_lines: DataFrame, sep: str = ";") -> DataFrame:
    """Every valid meter line, typed: ``line_no``, ``published_at`` (when the
    input has it) and the 28 meter columns."""
    split = split_meter_lines(meter_lines, sep).where("valid")
    extra = ["published_at"] if "published_at" in meter_lines.columns else []
    return split.selectExpr("line_no", *extra, *typed_meter_sql())


def resolve_meters(meter_lines: DataFrame, sep: str = ";") -> DataFrame:
    """One typed row per meter id: its first valid line.

    ``min_by`` is computed with partial aggregation, so a meter that is
    listed very often does not gather its lines in one task.
    """
    valid = valid_meter_lines(meter_lines, sep)
    extra = ["published_at"] if "published_at" in meter_lines.columns else []
    carried = ["line_no", *extra, *METER_COLUMNS[1:]]
    first = valid.groupBy("meter_id").agg(
        F.expr(f"min_by(struct({', '.join(carried)}), line_no)").alias("_m")
    )
    return first.selectExpr("_m.line_no", "meter_id", *[f"_m.{c}" for c in carried[1:]])


def meter_file_rejects(meter_lines: DataFrame, sep: str = ";") -> DataFrame:
    """Lines of the meter file that are not meter rows, with the reason.

    ``header`` when the first field is ``MeterId``; ``field_count`` when the
    split does not give 28 fields; ``duplicate_meter`` when an earlier
    valid line has the same meter id.  Invalid lines get join keys of their own, so a
    shuffle join never gathers them in one partition.
    """
    split = split_meter_lines(meter_lines, sep)
    first_lines = (
        split.where("valid")
        .select(field(F.col("_f"), 0).alias("_id"), "line_no")
        .groupBy("_id")
        .agg(F.min("line_no").alias("_first"))
    )
    own = lookup_key(F.when(~F.col("valid"), F.lit("invalid")), field(F.col("_f"), 0), F.col("line_no"))
    with_id = split.withColumn("_id", own)
    joined = with_id.join(checked_broadcast(first_lines), "_id", "left")
    reason = (
        F.when(field(F.col("_f"), 0) == F.lit(HEADER_FIRST_FIELD), F.lit("header"))
        .when(F.col("fields") != METER_FIELD_COUNT, F.lit("field_count"))
        .when(F.col("line_no") > F.col("_first"), F.lit("duplicate_meter"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("line_no", "line", "fields", "reason")
    )


def snapshot_lines(meter_lines: DataFrame, sep: str = ";", as_of=None) -> DataFrame:
    """The valid lines of the meter file, rejoined with ``sep``, duplicates
    of a meter included so that first-line-wins still holds on a copy."""
    lines = meter_lines
    if as_of is not None:
        lines = lines.where(F.col("published_at") <= F.lit(as_of))
    split = split_meter_lines(lines, sep).where("valid")
    return split.select("line_no", F.array_join("_f", sep).alias("line"))
