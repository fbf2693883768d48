"""Mixing sources to target weights.

Every source gets a word target from its weight.  Documents first receive the
whole copies their source can afford; the rest of the target is filled by
Pareto order sampling: documents are ranked by random odds divided by
inclusion odds, and the lowest ranks are taken up to the size wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import checked_broadcast
from .common import free_name, stored, word_count

DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)
# Ranks are narrowed to the cut in two steps of this many bins each, so the
# rows left to order one by one are a tiny share of a source.
BINS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS,
                   share: float = 1.5, most_copies: float = 2.0) -> DataFrame:
    """Word targets per source: ``source, source_size, target``.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources
    in code-point order, null last, take the ``weights`` in turn and divide
    ``share`` times all words.  A target stops at ``most_copies`` times its
    source; what is left over is divided again by weight among the others,
    until no target is above its limit.  Sources without words get 0.
    """
    ordered = stored(
        sizes.orderBy(F.col("source").asc_nulls_last())
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.spark_partition_id())
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted source list.
    bases = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    in_part = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.col("base") + in_part) % len(weights) + 1).cast("int"))
    weighted = stored(ordered.join(F.broadcast(bases), "part").select(
        "source", "source_size", turn.alias("weight")))

    limit = F.col("source_size") * most_copies
    words, weight = weighted.agg(F.sum("source_size"), F.sum("weight")).first()
    wanted = share * (words or 0)
    level, full = (wanted / weight if weight else 0.0), -1
    while True:
        above = F.col("weight") * F.lit(level) > limit
        n, held, left = weighted.agg(
            F.count(F.when(above, 1)), F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)),
        ).first()
        if n == full or not left:
            break
        level, full = (wanted - held) / left, n
    return weighted.select("source", "source_size",
                           F.least(limit, F.col("weight") * F.lit(level)).alias("target"))


def _cut(ranked: DataFrame, bin_col: str) -> DataFrame:
    """Per source, the bin in which the running size passes what is still
    wanted, and how much is wanted when that bin begins."""
    bins = ranked.groupBy("source_no", bin_col).agg(
        F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    upto = Window.partitionBy("source_no").orderBy(bin_col)
    return (
        bins.withColumn("after", F.sum("words").over(upto))
        .where(F.col("after") > F.col("wanted"))
        .groupBy("source_no")
        .agg(F.min(F.struct(F.col(bin_col).alias("bin"),
                            (F.col("wanted") - F.col("after") + F.col("words")).alias("left"))).alias("cut"))
        .select("source_no", F.col("cut.bin").alias("cut_bin"), F.col("cut.left").alias("cut_left"))
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, share: float = 1.5,
                most_copies: float = 2.0, seed: int = 17) -> DataFrame:
    """How often each row of ``docs`` (``doc_id``, ``text``, ``source``) enters
    the mix: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` is the text's number of words (null text: 0) and ``taken`` is
    ``copies * size``.  The taken words of a source come within one document
    of its target.  The draw depends only on ``seed`` and the rows, so reruns agree.
    Null sources form one source of their own; null ids draw like any other id;
    repeated rows count one by one; an empty table gives no rows.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(
        source_targets(sizes, weights, share, most_copies)
        .withColumn("source_no", F.monotonically_increasing_id())
        .withColumnRenamed("source", "target_source"))

    of_source = F.col("source").eqNullSafe(F.col("target_source"))
    times = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    whole = F.floor(times + F.lit(1e-12))
    chance = F.greatest(times - whole, F.lit(0.0))
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    # Random odds over inclusion odds, brought to 0..1 by r / (1 + r); the
    # sampled documents lie around the lower half.
    odds, wanted_odds = u / (1 - u), chance / (1 - chance)
    rank = F.when(chance > 0, odds / (odds + wanted_odds)).otherwise(F.lit(1.0))
    ranked = stored(
        sized.join(checked_broadcast(targets), of_source)
        .select("doc_id", "source", "size", "source_no", "source_size", "target",
                whole.alias("whole"), rank.alias("rank"),
                F.greatest(F.col("target") - whole * F.col("source_size"), F.lit(0.0)).alias("wanted"))
        .withColumn("coarse", F.floor(F.col("rank") * BINS))
        .withColumn("fine", F.floor(F.col("rank") * BINS * BINS))
    )

    coarse = checked_broadcast(stored(_cut(ranked, "coarse")))
    first = ranked.join(coarse, "source_no", "left")
    inside = first.where(F.col("coarse") == F.col("cut_bin")).select(
        "source_no", "fine", "size", F.col("cut_left").alias("wanted"))
    fine = checked_broadcast(stored(_cut(inside, "fine").select(
        "source_no", F.col("cut_bin").alias("fine_bin"), F.col("cut_left").alias("fine_left"))))
    placed = first.join(fine, "source_no", "left")

    # Sources whose cut lies beyond the last bin take every document once more.
    sampled = (F.col("wanted") > 0) & (
        F.col("fine_bin").isNull() | (F.col("fine") < F.col("fine_bin")))
    at_cut = F.col("fine_bin").isNotNull() & (F.col("fine") == F.col("fine_bin")) & (F.col("wanted") > 0)
    in_order = Window.partitionBy("source_no").orderBy("rank", "doc_id")
    last = (
        placed.where(at_cut)
        .withColumn("before", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        # The document at the cut enters when that brings the total nearer.
        .withColumn("extra", (F.col("before") + F.col("size") / 2 <= F.col("fine_left")).cast("int"))
    )
    rest = placed.where(~at_cut).withColumn("extra", sampled.cast("int"))
    copies = (F.col("whole") + F.col("extra")).cast("long")
    out = ["doc_id", "source", "size", "source_size", "target"]
    return (
        rest.select(*out, copies.alias("copies"))
        .unionByName(last.select(*out, copies.alias("copies")))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it.

    Rows that share a ``doc_id`` share the larger number of copies drawn for it.
    """
    mixed_id, times, copy = (free_name(docs, n) for n in ("mixed_id", "mixed_copies", "mixed_copy"))
    copies = mix_sources(docs, **options).where("copies > 0").groupBy(
        F.col("doc_id").alias(mixed_id)).agg(F.max("copies").alias(times))
    return (
        docs.join(copies, docs["doc_id"].eqNullSafe(copies[mixed_id]))
        .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col(times))).alias(copy))
        .drop(copy)
    )
