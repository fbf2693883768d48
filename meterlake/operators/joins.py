"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor.
# A resolved meter row is a few hundred bytes, so this keeps a broadcast
# well under 100 MB; larger dimensions are joined by shuffle instead.
DEFAULT_BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
                      row_bound: int | None = None) -> DataFrame:
    """Mark ``dim`` for a broadcast join only when it has at most
    ``max_rows`` rows.

    ``row_bound`` is a known upper bound on the rows of ``dim`` (for the
    meter dimension, the line count of the meter file, which Parquet reads
    from file footers).  When given, it decides alone and ``dim`` is not
    computed for the check; otherwise the rows of ``dim`` are counted.
    Beyond the bound the dimension is left to a shuffle join, where
    adaptive execution splits partitions of hot keys on the large side.
    """
    if max_rows <= 0:
        return dim
    if row_bound is not None:
        return F.broadcast(dim) if row_bound <= max_rows else dim
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
