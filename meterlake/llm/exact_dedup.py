"""Exact deduplication by sorting document contents.

Sampled splitters range-partition the normalised texts, an external sort
places equal texts next to each other, and neighbours are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import checked_broadcast
from .common import ascii_lower, free_name, stored

# A text held by more than one row in HOT_SHARE is sorted in HOT_PIECES
# pieces.  At most HOT_SHARE texts can be that frequent, which bounds the
# broadcast list of them whatever the table's size.
HOT_SHARE = 1024
HOT_PIECES = 256
# Characters of a text that a range splitter carries to the driver; ties are
# split further by a hash of the whole text.
SPLITTER_CHARS = 24


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, others ignored):
    ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z.  Of
    equal texts the row with the largest ``doc_id`` stays.  Null text counts
    as empty text.  Null ids rank below all others.  Of repeated rows with the
    same id and text exactly one is kept.  An empty table gives no rows.

    Plan: one aggregate over text hashes finds the few texts frequent enough
    to overload a task; one range shuffle moves each text once; the window
    runs on that layout without another shuffle.  Pieces of frequent texts
    are then joined through their digests, on narrow rows.
    """
    rows = docs.select(
        F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    ).select("doc_id", "text", F.xxhash64(F.lower("text")).alias("text_hash"))

    counts = rows.groupBy("text_hash").agg(F.count(F.lit(1)).alias("n"))
    total = docs.count()
    hot = counts.where(F.col("n") > max(1, total // HOT_SHARE)).select(
        "text_hash", F.lit(True).alias("hot"))

    piece = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(HOT_PIECES)))
    placed = (
        rows.join(F.broadcast(hot), "text_hash", "left")
        .select(
            "doc_id", "text", "text_hash",
            F.substring(F.lower("text"), 1, SPLITTER_CHARS).alias("head"),
            F.coalesce(piece, F.lit(-1)).alias("piece"),
        )
        .repartitionByRange("head", "text_hash", "piece")
        .select("doc_id", "head", "text_hash", "piece", ascii_lower(F.col("text")).alias("content"))
    )

    equal = Window.partitionBy("head", "text_hash", "piece", "content")
    newest_first = equal.orderBy(F.col("doc_id").desc_nulls_last())
    whole_run = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = stored(placed.select(
        "doc_id",
        (F.col("piece") >= 0).alias("hot"),
        F.first("doc_id").over(whole_run).alias("run_keep"),
        F.count(F.lit(1)).over(whole_run).alias("run_size"),
        (F.row_number().over(newest_first) == 1).alias("run_first"),
        F.sha2(F.col("content"), 256).alias("text_sha256"),
    ))

    merged = runs.where("hot").groupBy("text_sha256").agg(
        F.max("doc_id").alias("all_keep"), F.count(F.lit(1)).alias("all_size"))
    whole = runs.where(~F.col("hot")).select(
        "doc_id", F.col("run_keep").alias("keep_id"), F.col("run_size").alias("group_size"),
        F.col("run_first").alias("kept"), "text_sha256")
    pieces = runs.where("hot").join(checked_broadcast(merged), "text_sha256").select(
        "doc_id", F.col("all_keep").alias("keep_id"), F.col("all_size").alias("group_size"),
        (F.col("run_first") & F.col("doc_id").eqNullSafe(F.col("all_keep"))).alias("kept"),
        "text_sha256")
    return whole.unionByName(pieces)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a row with a larger id holds too.

    Rows are chosen by ``doc_id`` (null matches null), so rows that repeat
    a kept id stay together.
    """
    kept_id = free_name(docs, "kept_id")
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias(kept_id))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept[kept_id]), "left_semi")
