"""Near-duplicate embeddings by a refined neighbour graph.

Equal vectors are one vector with a count.  Random cuts of the space give every
vector its first neighbours.  Rounds of neighbour-of-neighbour comparisons improve
the lists.  Pairs at or above the threshold are links and join vectors to groups.
A list full of links may hide others, so it is enlarged: the search goes on with
as many neighbours outside the vector's own group, until no groups are joined.
All pairs within a group are then compared to count the links.

There are as many cuts as bring a pair at the threshold together with high
probability.  An audit compares some vectors with all others; while it finds that
links are missing, the search goes on with further cuts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .components import connected_components

NEIGHBOURS = 6
CELL = 1000         # vectors aimed at per cell of a cut
MEETING = 0.99      # least probability that a pair at the threshold meets in a cell
LEAST_RECALL = 0.98 # of true links, found by the audit
AUDITED = 1024      # vectors that the audit compares with all others
TILE = 1024         # vectors compared with one another at once
SHARED = 32         # vectors of a crowded cell that all its parts hold
AROUND = 24         # list members compared around one vector, inside and outside its group each


def _unit_vectors(batches):
    """Unit vectors in double precision, as bytes; unusable vectors are left out."""
    for batch in batches:
        ids, labels, kept = [], [], []
        for vec_id, label, values in zip(*(c.to_pylist() for c in batch.columns)):
            if label is None or not values or None in values:
                continue
            x = np.array(values, dtype=np.float64)
            top = np.abs(x).max()
            if np.isfinite(top) and top > 0:
                x /= top  # keeps squares of huge and tiny components in range
                ids.append(vec_id)
                labels.append(f"{label}/{len(x)}")
                kept.append((x / np.linalg.norm(x)).tobytes())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(labels, pa.string()), pa.array(kept, pa.binary())],
                              names=["vec_id", "kind", "unit"])


def cuts_needed(bits: int, threshold: float) -> int:
    """Random cuts of the space, by ``bits`` planes each, after which two vectors with
    a cosine of ``threshold`` have met in a cell with probability ``MEETING``.  A plane
    parts them with the probability of their angle over a half turn."""
    together = (1 - np.arccos(threshold) / np.pi) ** bits
    return 1 if together >= MEETING else int(np.ceil(np.log(1 - MEETING) / np.log(1 - together)))


def _cell_codes(bits: dict[str, int], seed: int, threshold: float):
    """Rows per cut with the signs of the vector's products with random vectors,
    for the kinds in ``bits``."""

    def cut(batches):
        planes: dict[tuple[int, int], np.ndarray] = {}
        for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            rows = []
            for vec_id, joined, kind, unit in zip(*(c.to_pylist() for c in batch.columns)):
                if kind not in bits:
                    continue
                x = np.frombuffer(unit)
                shape = (n := bits[kind], len(x))
                if shape not in planes:
                    planes[shape] = np.random.default_rng((*shape, seed)).standard_normal((cuts_needed(n, threshold), *shape))
                signs = planes[shape] @ x > 0
                rows += [(vec_id, joined, f"{kind}/{c}/{s.tobytes().hex()}", unit) for c, s in enumerate(signs)]
            ids, groups, cells, units = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(groups, pa.int64()), pa.array(cells, pa.string()),
                                   pa.array(units, pa.binary())], names=["vec_id", "joined", "cell", "unit"])

    return cut


def _groups(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[tuple]:
    """Runs of equal values in the first column, as its value and the other
    columns' values; runs longer than ``most`` come in several parts."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and (row[0] != key or len(rows) == most):
                yield key, *zip(*rows)
                rows = []
            key = row[0]
            rows.append(row[1:])
    if rows:
        yield key, *zip(*rows)


def _matrix(units: tuple[bytes, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


_EDGES = "u long, v long, cosine double, inside boolean"


def _edge_batches(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    names = ["u", "v", "cosine", "inside"]
    held, n = [], 0
    for edges in found:
        held.append(edges)
        n += len(edges[0])
        if n > 50_000:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*held)], names=names)
            held, n = [], 0
    if n:
        yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*held)], names=names)


def _nearest(ids: np.ndarray, groups: np.ndarray, units: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each vector its nearest others here, outside its group and inside."""
    cosines = units @ units.T
    np.fill_diagonal(cosines, -2)
    same = groups[:, None] == groups
    k = min(NEIGHBOURS, len(ids) - 1)
    for inside in (False, True) if k else ():
        if inside and same.sum() == len(ids):
            break  # every vector is its own group
        near = np.where(same == inside, cosines, -2)
        best = np.argpartition(-near, k - 1, axis=1)[:, :k].ravel()
        rows = np.repeat(np.arange(len(ids)), k)
        real = near[rows, best] > -2
        rows, best = rows[real], best[real]
        yield ids[rows], ids[best], cosines[rows, best], np.full(len(rows), inside)


def _compare(most: int | None = None):
    """Compare the vectors of each run of equal keys with one another."""

    def compare(batches):
        return _edge_batches(
            edges for _, ids, groups, units in _groups(batches, most)
            for edges in _nearest(np.array(ids), np.array(groups), _matrix(units)))

    return compare


def _nearest_first(edges: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest neighbours of each vector, outside its group and inside."""
    nearest = Window.partitionBy("u", "inside").orderBy(F.col("cosine").desc(), "v")
    return edges.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= most).drop("place")


def _best(edges: DataFrame) -> DataFrame:
    return _nearest_first(edges.groupBy("u", "v", "inside").agg(F.max("cosine").alias("cosine")), NEIGHBOURS)


def _neighbours(rows: DataFrame, bits: dict[str, int], seed: int, threshold: float, most_rounds: int) -> DataFrame:
    """Neighbour lists ``u, v, cosine, inside`` of ``rows`` (``vec_id, joined, kind,
    unit``), where ``joined`` names the group that a vector belongs to so far."""
    cells = rows.mapInArrow(_cell_codes(bits, seed, threshold), "vec_id long, joined long, cell string, unit binary")
    # A crowded cell is dealt to several tasks, by parts of about a tile.  The cell's
    # name, which differs between cuts, seeds the deal; a few vectors are in all parts.
    crowds = F.broadcast(cells.groupBy("cell").count().where(F.col("count") > 2 * TILE).select(
        F.col("cell").alias("crowded"), "count", F.ceil(F.col("count") / TILE).alias("parts")))
    part = (
        F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long")))
        .when(F.pmod(F.xxhash64("vec_id", "cell", F.lit(1)), "count") < SHARED, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("vec_id", "cell"), "parts"))))
    graph = stored(_best(
        cells.join(crowds, F.col("cell") == F.col("crowded"), "left")
        .select("cell", F.explode(part).alias("part"), "vec_id", "joined", "unit")
        .select(F.xxhash64("cell", "part").alias("cell"), "vec_id", "joined", "unit")
        .repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare(3 * TILE), _EDGES)))

    new_link = (F.col("cosine") >= threshold) & ~F.col("inside")
    links = graph.where(new_link).count()
    for _ in range(most_rounds):
        members = graph.unionByName(
            graph.select(F.col("v").alias("u"), F.col("u").alias("v"), "cosine", "inside")).distinct()
        compared = (
            _nearest_first(members, AROUND).join(rows, F.col("v") == F.col("vec_id")).select("u", "v", "joined", "unit")
            .repartition("u").sortWithinPartitions("u").mapInArrow(_compare(), _EDGES))
        graph = stored(_best(graph.unionByName(compared)))
        now = graph.where(new_link).count()
        if now - links <= links / 1000:
            break
        links = now
    return graph


def _recall(single: DataFrame, groups: DataFrame, threshold: float) -> float:
    """Share of true links whose ends are in one group, over the links of a fixed number
    of vectors, picked by a hash and compared with all others."""
    placed = single.join(groups, F.col("vec_id") == F.col("node"), "left").select(
        "kind", "unit", "vec_id", F.coalesce("component", "vec_id").alias("component"))
    picked: dict[str, list] = {}
    for r in placed.orderBy(F.xxhash64("vec_id", F.lit(9))).limit(AUDITED).collect():
        picked.setdefault(r["kind"], []).append(r)

    def count(batches):
        links = held = 0
        for batch in batches:
            kinds = np.array(batch.column(0).to_pylist(), dtype=object)
            for kind in picked.keys() & set(kinds):
                own = batch.take(pa.array(np.flatnonzero(kinds == kind)))
                asked = picked[kind]
                near = _matrix(tuple(r["unit"] for r in asked)) @ _matrix(tuple(own.column(1).to_pylist())).T >= threshold
                near &= np.array([r["vec_id"] for r in asked])[:, None] != own.column(2).to_numpy()
                same = np.array([r["component"] for r in asked])[:, None] == own.column(3).to_numpy()
                links, held = links + int(near.sum()), held + int((near & same).sum())
        yield pa.record_batch({"links": [links], "held": [held]})

    links, held = placed.mapInArrow(count, "links long, held long").agg(F.sum("links"), F.sum("held")).first()
    return held / links if links else 1.0


def _audited_groups(single: DataFrame, threshold: float, most_rounds: int) -> tuple[DataFrame, float]:
    """Groups that hold at least ``LEAST_RECALL`` of the audited links, and the share."""
    groups, links = _joined_groups(single, threshold, most_rounds)
    for search in itertools.count(1):
        recall = _recall(single, groups, threshold)
        if recall >= LEAST_RECALL:
            return groups, recall
        groups, links = _joined_groups(single, threshold, most_rounds, 1000 * search, links)


def _joined_groups(single: DataFrame, threshold: float, most_rounds: int, first_seed: int = 0,
                   links: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """``node, component`` of every vector in ``single`` (``vec_id, kind, unit``,
    no two equal) that has links, and the links that join them; those in ``links`` are
    known before."""
    rows = single.select("vec_id", F.col("vec_id").alias("joined"), "kind", "unit")
    groups = None
    for seed in itertools.count(first_seed):
        # One number per label, which bounds this list; a label in one group is done.
        sizes = {r["kind"]: r["n"] for r in rows.groupBy("kind").agg(
            F.count(F.lit(1)).alias("n"), F.min("joined").alias("low"), F.max("joined").alias("high"))
            .where("low < high").collect()}
        if not sizes and groups is not None:
            return groups, links
        bits = {kind: min(62, max(0, int(np.ceil(np.log2(n / CELL))))) for kind, n in sizes.items()}
        graph = _neighbours(rows, bits, seed, threshold, most_rounds)
        found = graph.where((F.col("cosine") >= threshold) & ~F.col("inside"))
        new = found.select(F.col("u").alias("a"), F.col("v").alias("b"))
        if groups is not None and new.isEmpty():
            return groups, links
        links = new if links is None else links.unionByName(new)
        groups = stored(connected_components(links))
        # Only between two vectors whose lists are full of links can one be missing.
        full = found.groupBy("u").count().where(F.col("count") >= NEIGHBOURS).select("u")
        rows = stored(rows.drop("joined").join(full, F.col("vec_id") == F.col("u"), "left_semi")
                      .join(groups, F.col("vec_id") == F.col("node"))
                      .select("vec_id", F.col("component").alias("joined"), "kind", "unit"))


def _count_links(threshold: float):
    """Links of each vector within one pair of tiles of its group."""

    def count(batches):
        for _, ids, tiles, copies, units in _groups(batches):
            ids, tiles, copies, x = np.array(ids), np.array(tiles), np.array(copies), _matrix(units)
            n = np.zeros(len(ids), dtype=np.int64)
            first, second = (np.flatnonzero(tiles == t) for t in (tiles.min(), tiles.max()))
            for i in range(0, len(first), TILE):
                near = x[first[i:i + TILE]] @ x[second].T >= threshold
                if tiles.min() == tiles.max():
                    near[np.arange(len(near)), np.arange(i, i + len(near))] = False  # each vector met itself
                else:
                    n[second] += copies[first[i:i + TILE]] @ near
                n[first[i:i + TILE]] += near @ copies[second]
            yield pa.record_batch([pa.array(ids), pa.array(n)], names=["vec_id", "n"])

    return count


def near_vectors(vectors: DataFrame, threshold: float = 0.93, most_rounds: int = 8) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``: integer, ``embedding``, ``label``):
    ``vec_id, n_links, component_id, kept, recall``.

    Vectors with equal labels are linked when their cosine, in double precision, is
    at least ``threshold``.  ``component_id`` is the smallest ``vec_id`` reachable and
    ``kept`` marks the vectors that carry it.  Vectors that are null, empty, zero or
    hold null or non-finite components, and those without a label or with another
    number of components, link with nothing.  Ids must be unique; rows without an id
    are reported without links.  An empty table gives no rows.

    Rounds end when one adds under a thousandth of the links.  ``recall`` is the share
    of true links that the audit found, the same in all rows.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
                  .where("vec_id is not null").mapInArrow(_unit_vectors, "vec_id long, kind string, unit binary"))
    single = stored(rows.groupBy("kind", "unit").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    groups, recall = _audited_groups(single, threshold, most_rounds)
    tiles = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("node"), F.col("tiles"))
    counted = (
        groups.join(tiles, "component").select("component", "node", own.alias("tile"),
                                               F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .join(single, F.col("node") == F.col("vec_id"))
        .select(F.xxhash64("component", F.least("tile", "other"), F.greatest("tile", "other")).alias("pair"),
                "vec_id", "tile", "copies", "unit")
        .repartition("pair").sortWithinPartitions("pair")
        .mapInArrow(_count_links(threshold), "vec_id long, n long")
        .groupBy(F.col("vec_id").alias("linked")).agg(F.sum("n").alias("others")))
    # Stored, so that adaptive execution can split the rows of a vector with very many copies.
    named = stored(
        single.join(groups, F.col("vec_id") == F.col("node"), "left").join(counted, F.col("node") == F.col("linked"), "left")
        .select("kind", "unit", F.coalesce("component", "vec_id").alias("component"),
                (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = rows.join(named, ["kind", "unit"]).select(F.col("vec_id").alias("node"), "component", "n_links")
    return (
        vectors.select("vec_id").join(found, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
        .withColumn("recall", F.lit(recall))
    )


def audit_recall(vectors: DataFrame, result: DataFrame, threshold: float = 0.93, queries: int = 256) -> float:
    """Share of true links that ``result`` holds, over a fixed number of vectors
    picked by a hash of their ids and compared with all others."""
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").where("vec_id is not null").mapInArrow(
        _unit_vectors, "vec_id long, kind string, unit binary")
    picked = rows.orderBy(F.xxhash64("vec_id", F.lit(9))).limit(queries).collect()

    def count(batches):
        for batch in batches:
            n = np.zeros(len(picked), dtype=np.int64)
            by_kind: dict[str, list[bytes]] = {}
            for kind, unit in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                by_kind.setdefault(kind, []).append(unit)
            for i, q in enumerate(picked):
                if q["kind"] in by_kind:
                    n[i] = (_matrix(by_kind[q["kind"]]) @ np.frombuffer(q["unit"]) >= threshold).sum()
            yield pa.record_batch([pa.array([q["vec_id"] for q in picked], pa.int64()), pa.array(n)],
                                  names=["vec_id", "n"])

    true = rows.mapInArrow(count, "vec_id long, n long").groupBy("vec_id").agg((F.sum("n") - 1).alias("n"))
    found, wanted = true.join(result, "vec_id").agg(
        F.sum(F.least("n", "n_links")), F.sum("n")).first()
    return found / wanted if wanted else 1.0
