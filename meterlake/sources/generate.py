"""Benchmark tables generated from the meter file.

Ten meters are picked from the valid meter lines (numbers 0, 3, ..., 27
in file order) and each gets one reading per second.  Values are uniform
in [0, 1000) and depend only on (seed, tick, meter position), so reruns
and any partitioning give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterlake.functions import shift_seconds
from meterlake.operators.meters import valid_meter_lines
from meterlake.schemas import METER_COLUMNS

DEFAULT_START = "2024-01-01 00:00:00"
DEFAULT_SEED = 42
PICK_COUNT = 10
PICK_STEP = 3
_UNIT = float(1 << 53)


def pick_meters(meter_lines: DataFrame, n: int = PICK_COUNT, step: int = PICK_STEP) -> DataFrame:
    """Valid meter lines numbered 0, 1, ... in ``line_no`` order; keeps those
    numbered 0, step, 2*step, ... below ``n * step`` as ``pos`` 0 .. n-1.

    Only the first ``n * step`` valid lines are needed, so each partition
    contributes at most that many before the single numbering step.
    """
    first = valid_meter_lines(meter_lines).orderBy("line_no").limit(n * step)
    numbered = first.withColumn("_k", F.row_number().over(Window.orderBy("line_no")) - 1)
    return numbered.where(F.col("_k") % step == 0).withColumn(
        "pos", (F.col("_k") / step).cast("int")
    ).drop("_k")


def uniform_value(seed: int, tick: F.Column, pos: F.Column) -> F.Column:
    """A value in [0, 1000) from a 64-bit hash of (seed, tick, position)."""
    h = F.xxhash64(F.lit(seed), tick, pos)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT) * F.lit(1000.0)


def generate_readings(spark: SparkSession, meter_lines: DataFrame, rows: int = 5_000,
                      start: str = DEFAULT_START, seed: int = DEFAULT_SEED,
                      wide: bool = False) -> DataFrame:
    """``rows // 10`` ticks of one second from ``start``, one row per tick
    and picked meter.

    Ticks and meter positions come from one ``range``; the picked meters
    (at most ten rows) are joined on their position, so no cross product
    is formed and the work spreads over the range's partitions.
    """
    ticks = rows // 10
    picked = pick_meters(meter_lines)
    grid = spark.range(ticks * PICK_COUNT).select(
        (F.col("id") / PICK_COUNT).cast("long").alias("tick"),
        (F.col("id") % PICK_COUNT).cast("int").alias("pos"),
    )
    joined = grid.join(F.broadcast(picked), "pos", "inner")
    base = shift_seconds(F.lit(start).cast("timestamp"), 0)
    datetime = F.timestamp_micros(F.unix_micros(base) + F.col("tick") * F.lit(1_000_000))
    value = uniform_value(seed, F.col("tick"), F.col("pos"))
    if wide:
        return joined.select(datetime.alias("datetime"), value.alias("consumption"), *METER_COLUMNS)
    return joined.select(datetime.alias("datetime"), value.alias("consumption"), "meter_id")
