"""Packing tokenised documents into sequences of a fixed length.

Only the histogram of piece lengths is packed: lengths are placed longest
first, each into the pack with the most room, and equal packs are kept as one
pattern with a count.  Pieces then find their place by their rank among the
pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import checked_broadcast
from .common import stored
from .tokens import encoder

SEQUENCE_TOKENS = 2048


def pack_lengths(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns ``(lengths, how many packs hold them)`` for a histogram of
    lengths from 1 to ``size``.

    Where no pack has room for a length, so many are opened as its pieces fill, or
    as all tokens still to place need beyond the room that is left.
    """
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []
    done = []

    def put(room: int, pattern: tuple[int, ...], n: int) -> None:
        if not room:
            done.append((pattern, n))
            return
        if not by_room[room]:
            heapq.heappush(rooms, -room)
        by_room[room].append((pattern, n))

    # Tokens still to place, less the room in open packs.
    homeless = sum(length * n for length, n in counts.items())
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            while rooms and not by_room[-rooms[0]]:
                heapq.heappop(rooms)
            if not rooms or -rooms[0] < length:
                opened = min(left, max(-(-left // (size // length)), -(-homeless // size)))
                put(size - length, (length,), opened)
                left -= opened
                homeless -= opened * size
                continue
            room = -rooms[0]
            pattern, n = by_room[room].pop()
            if n > left:
                by_room[room].append((pattern, n - left))
            put(room - length, (*pattern, length), min(n, left))
            left -= min(n, left)
    return done + [p for group in by_room.values() for p in group]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each run of ranks of a length: the sequence of the first of them
    and the offset that all of them have."""
    rows, taken, sequence = [], defaultdict(int), 0
    for lengths, n in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    slots = pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype="int64")
    return slots.sort_values(["length", "rank"], ignore_index=True)


def _cut(path: str, end_id: int, size: int):
    """Tokenise documents and cut them into pieces of at most ``size`` ids."""

    def pieces(batches):
        encode = encoder(path)
        end = np.array([end_id], dtype=encode.dtype).tobytes()
        width = encode.dtype.itemsize
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                rows = []
                for k, text in enumerate(some.column(1).to_pylist()):
                    ids = encode.encode(text) + end
                    total = len(ids) // width
                    for start in range(0, total, size):
                        length = min(size, total - start)
                        rows.append((k, start, length, total, seen[length], ids[start * width:(start + length) * width]))
                        seen[length] += 1
                owner, start, length, total, rank, ids = zip(*rows)
                yield pa.record_batch(
                    [some.column(0).take(pa.array(owner)), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(total, pa.int64()), pa.array(rank, pa.int64()),
                     pa.array([part] * len(owner), pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "part_rank", "part", "ids"])

    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id``, ``text``) with their places:
    ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.

    Every document is encoded whole, ends with ``end_id``, and is cut after
    every ``size`` ids.  ``ids`` holds the piece's ids as little-endian integers
    of two bytes, or four for vocabularies beyond 65,536.  Pieces of a sequence
    follow one another from offset 0 without gaps.  Null texts count as empty
    and give one piece with the end id; repeated rows are packed one by one; an
    empty table gives no rows.

    The driver handles the histogram only, at most ``size`` numbers.  Ranks come
    from counts within each task and their sums over the tasks before it.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer_file, end_id, size),
        f"doc_id {id_type}, start long, length long, doc_tokens long, part_rank long, part long, ids binary"))
    in_part = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")))
    counts = {r["length"]: r["n"] for r in in_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(pack_lengths(counts, size))
    key = slots["length"].to_numpy() << 44 | slots["rank"].to_numpy()
    sequence, offset, rank = (slots[c].to_numpy() for c in ("sequence", "offset", "rank"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, at: pd.Series) -> pd.DataFrame:
        i = np.searchsorted(key, length.to_numpy() << 44 | at.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[i] + at.to_numpy() - rank[i], "offset": offset[i]})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = in_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return (
        pieces.join(checked_broadcast(bases), ["part", "length"])
        .withColumn("place", place("length", F.col("base") + F.col("part_rank")))
        .select("doc_id", "start", "length", "doc_tokens", "ids", "place.sequence_id", "place.offset")
    )
