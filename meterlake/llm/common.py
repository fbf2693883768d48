"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from
    there, so that later steps neither recompute it nor depend on any one
    executor."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    while base in taken:
        base += "_"
    return base


def byte_table(letters: set[int]) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and turns every byte
    that is not in ``letters`` then into a space."""
    lower = bytes(range(256)).lower()
    return bytes(b if b in letters else 32 for b in lower)


def word_lists(text: bytes, table: bytes, piece: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``text`` after ``table`` of :func:`byte_table`, in lists for
    about ``piece`` bytes of text, so that a very long text needs little memory."""
    text, at = text.translate(table), 0
    while at < len(text):
        end = text.find(b" ", at + piece)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end
