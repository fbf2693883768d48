"""Removing long passages that occur more than once in a corpus.

A passage goes when each of its bytes lies in a string of ``LENGTH`` bytes that
starts somewhere else too.  Equal strings share an anchor, the smallest hash of
the short strings in them, so only text around anchors that occur twice is
compared: its pieces are gathered by anchor and the bytes beside it, the
Burrows-Wheeler transforms of shards of them are merged by refining how the shards
interleave, and the same passes tell which suffixes share their first ``LENGTH`` bytes.
"""

from __future__ import annotations

import hashlib
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 200
GRAM = 64                       # bytes hashed for an anchor
SPAN = LENGTH - GRAM + 1        # grams in a string of LENGTH bytes
WIDE = 50                       # bytes in one symbol of a transform; at least 8, divides LENGTH
BESIDE = SPAN // 2              # equal strings share so many bytes on one side of their anchor
BLOCK = 1 << 18                 # bytes of text hashed at once; longer texts are read in blocks
SHARD = 1 << 15                 # bytes of text per shard
MERGED = 1 << 18                # bytes of text merged at once, groups kept whole
HELD = 1 << 25                  # bytes of runs searched at once for repeated anchors
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on, all by running sums."""
    n = len(data)
    powers = np.ones(n, dtype=np.uint64)
    powers[1:] = _BASE
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * np.cumprod(powers)))
    powers[1:] = _BASE_INVERSE
    h = (sums[GRAM:] - sums[:-GRAM]) * np.cumprod(powers)[: n - GRAM + 1]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def anchored_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring string starts that share an anchor, over texts that
    end at ``ends``: anchor hash, first start, bytes from there to the anchor, number
    of starts."""
    empty = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return empty.view(np.uint64), empty, empty, empty
    h = _gram_hashes(data)
    # Of equal upper halves the leftmost wins: positions fill the lower half.
    v = (h >> np.uint64(32) << np.uint64(32)) | np.arange(len(h), dtype=np.uint64)
    # Minimum over SPAN neighbours from minima within blocks of that size.
    blocks = np.concatenate([v, np.full(-len(v) % SPAN, np.iinfo(np.uint64).max)]).reshape(-1, SPAN)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(v) - SPAN + 1
    place = (np.minimum(to_end[:n], from_start[SPAN - 1:SPAN - 1 + n]) & np.uint64((1 << 32) - 1)).astype(np.int64)
    starts = np.arange(n)
    crossing = np.searchsorted(ends, starts, side="right") != np.searchsorted(ends, starts + LENGTH - 1, side="right")
    place[crossing] = -1
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    count = np.diff(np.append(first, n))
    real = place[first] >= 0
    first, count = first[real], count[real]
    return h[place[first]], first, place[first] - first, count


def _split_repeated(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs whose anchor occurs more than once; and one row per anchor, the run
    itself if it is alone, else a mark with place -1."""
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    same = runs[1:, 0] == runs[:-1, 0]
    first = np.append(True, ~same)[:len(runs)]
    again = np.append(False, same)[:len(runs)] | np.append(same, False)[:len(runs)]
    rest = runs[first]
    rest[again[first], 2] = -1
    return runs[again & (runs[:, 2] >= 0)], rest


def _emit_anchors(buckets: int):
    """Every run's anchor, row and place (first start, then 8 bits each for the way to
    the anchor and the number of starts), packed by bucket of anchors.

    Runs whose anchor occurs again in the same block of texts are known to be wanted.
    They go together to some bucket from ``buckets`` on, and one mark without a place
    stands for them, so a passage in every document sends little to its anchor's bucket.
    """

    def packed(held):
        rows, offsets, parts = zip(*held)
        ends = np.cumsum([len(p) for p in parts])
        anchors, first, way, count = anchored_runs(np.frombuffer(b"".join(parts), np.uint8), ends)
        text = np.searchsorted(ends, first, side="right")
        begin = np.array(offsets) - np.append(0, ends[:-1])
        place = (first + begin[text]) << 16 | way << 8 | count
        runs = np.column_stack([anchors.view(np.int64), np.array(rows, np.int64)[text], place])
        wanted, rest = _split_repeated(runs)
        bucket = np.append(np.full(len(wanted), buckets + rows[0] % buckets),
                           (rest[:, 0].astype(np.uint64) % np.uint64(buckets)).astype(np.int64))
        order = np.argsort(bucket, kind="stable")
        found, at = np.unique(bucket[order], return_index=True)
        runs = np.concatenate([wanted, rest])[order]
        return pa.record_batch(
            [pa.array(found), pa.array([runs[a:b].tobytes() for a, b in zip(at, np.append(at[1:], len(order)))],
                                       pa.binary())], names=["bucket", "runs"])

    def emit(batches):
        held, size = [], 0
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = memoryview(text.as_buffer())
                for at in range(0, len(text) - LENGTH + 1, BLOCK):
                    held.append((row, at, text[at:at + BLOCK + LENGTH - 1]))
                    size += len(held[-1][2])
                    if size >= BLOCK:
                        yield packed(held)
                        held, size = [], 0
        if held:
            yield packed(held)

    return emit


def _repeated_anchors(buckets: int):
    """The runs whose anchor occurs more than once.  Of each anchor only one run is held."""

    def record(runs):
        anchor, row, place = runs.T
        return pa.record_batch([pa.array(row), pa.array(anchor), pa.array(place)], names=["row", "anchor", "place"])

    def repeated(batches):
        bucket, parts, size, limit = None, [], 0, HELD
        for batch in batches:
            for now, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if now >= buckets:
                    yield record(np.frombuffer(packed, np.int64).reshape(-1, 3))
                    continue
                if parts and (now != bucket or size > limit):
                    wanted, rest = _split_repeated(np.frombuffer(b"".join(parts), np.int64).reshape(-1, 3))
                    yield record(wanted)
                    parts = [rest.tobytes()] if now == bucket else []
                    size = sum(map(len, parts))
                    limit = max(HELD, 2 * size)
                bucket = now
                parts.append(packed)
                size += len(packed)
        if parts:
            yield record(_split_repeated(np.frombuffer(b"".join(parts), np.int64).reshape(-1, 3))[0])

    return repeated


def _piece(text: bytes, place: int) -> bytes:
    """The bytes that the strings of a run reach."""
    return text[place >> 16:(place >> 16) + (place & 255) + LENGTH - 1]


def _sides(piece: bytes, way: int) -> tuple[int | None, int | None]:
    """Names for the anchor with the BESIDE bytes before it, and with those after it;
    none where the piece has fewer.  Even names are of the first kind, odd of the other.

    A string holds SPAN - 1 bytes beside its anchor, so pieces that share a string share
    one of these names.
    """
    def name(text: bytes, odd: int) -> int:
        return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True) & -2 | odd

    end = way + GRAM + BESIDE
    return (name(piece[way - BESIDE:way + GRAM], 0) if way >= BESIDE else None,
            name(piece[way:end], 1) if end <= len(piece) else None)


def _name_pieces(batches):
    """A digest of the text around each repeated anchor."""
    for batch in batches:
        row, text, runs = batch.column("row"), batch.column("text"), batch.column("runs")
        size = runs.value_lengths().to_numpy()
        anchor, place = (runs.flatten().field(k) for k in (0, 1))
        at, digests, places = 0, [], place.to_pylist()
        for t, n in zip(text.to_pylist(), size):
            digests += [hashlib.blake2b(_piece(t, p), digest_size=16).digest() for p in places[at:at + n]]
            at += n
        yield pa.record_batch([anchor, pa.array(digests, pa.binary()), pa.array(np.repeat(row.to_numpy(), size)), place],
                              names=["anchor", "piece", "row", "place"])


def _fetch_pieces(batches):
    """The bytes of the chosen pieces, once for each name of a side."""
    for batch in batches:
        rows = []
        for text, kinds in zip(batch.column("text").to_pylist(), batch.column("kinds").to_pylist()):
            for k in kinds:
                content = _piece(text, k["place"])
                rows += [(side, k["piece"], k["n"], content) for side in _sides(content, k["place"] >> 8 & 255) if side is not None]
        side, piece, n, content = zip(*rows) if rows else ((),) * 4
        yield pa.record_batch([pa.array(side, pa.int64()), pa.array(piece, pa.binary()), pa.array(n, pa.int64()),
                               pa.array(content, pa.binary())], names=["side", "piece", "n", "content"])


def _by_symbol(symbols: np.ndarray) -> np.ndarray:
    """A stable order of 32-bit symbols, by two passes over 16 bits each."""
    order = np.argsort(symbols.astype(np.uint16), kind="stable")
    return order[np.argsort((symbols[order] >> 16).astype(np.uint16), kind="stable")]


def _refine(symbols: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by symbol, then as before; and blocks of entries equal so far."""
    order = _by_symbol(symbols)
    s, b = symbols[order], blocks[order]
    return order, np.append(0, np.cumsum((s[1:] != s[:-1]) | (b[1:] != b[:-1])))


def merge_transforms(shards: list[np.ndarray], passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge Burrows-Wheeler transforms without looking at their texts.

    ``interleave`` says from which shard each entry of the merged order comes.
    At first the shards follow one another.  Each pass reads the shards' symbols
    in the order known so far and sorts the entries by them, which makes the
    order right for one more symbol.  Returns the interleave and, per entry, the
    number of its block: entries of a block agree in ``passes`` symbols.
    """
    interleave = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s) for s in shards])
    joined, blocks = np.concatenate(shards), np.zeros(sum(map(len, shards)), dtype=np.int64)
    for _ in range(passes):
        symbols = np.empty_like(joined)
        symbols[np.argsort(interleave, kind="stable")] = joined
        order, blocks = _refine(symbols, blocks)
        interleave = interleave[order]
    return interleave, blocks


def _rotations(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every rotation of every text with its end mark: the symbol it begins
    with, as a number in the order of these WIDE bytes, the rotation WIDE further
    back, and the texts' starts."""
    lengths = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(lengths) - lengths
    # UTF-8 has no byte 255, so bytes move up by one and zero marks the end.
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)
    own, size = np.repeat(starts, lengths), np.repeat(lengths, lengths)
    inside = np.arange(len(data)) - own

    def later(k: int) -> np.ndarray:
        """The position ``k`` further on in each rotation, for ``k`` below any text's length."""
        place = inside + k
        return own + place + np.where(place >= size, -size, np.where(place < 0, size, 0))

    symbol, known = data.astype(np.uint64), 1
    while known < WIDE:
        # Two symbols side by side, or overlapping, name up to twice as many bytes.
        step = min(known, WIDE - known)
        symbol = (symbol << np.uint64(min(32, 8 * known))) | symbol[later(step)]
        known += step
        if known >= 8:
            symbol = np.unique(symbol, return_inverse=True)[1].astype(np.uint64)
    return symbol.astype(np.uint32), later(-WIDE), starts


def repeated_starts(texts: list[bytes], counts: list[int]) -> list[np.ndarray]:
    """For distinct ``texts`` that occur ``counts`` times each: at which positions a
    string of LENGTH bytes starts that starts elsewhere too."""
    symbols, back, starts = _rotations(texts)
    before = symbols[back]
    ends = np.append(starts[1:], len(symbols))
    shard_of = starts // max(SHARD, -(-len(symbols) // 60_000))
    cuts = np.append(starts[np.flatnonzero(np.append(True, shard_of[1:] != shard_of[:-1]))], len(symbols))
    shards, places = [], []
    for a, b in zip(cuts, cuts[1:]):
        # Sort the shard's rotations by their first LENGTH bytes, last symbol first.
        order, blocks = np.arange(a, b), np.zeros(b - a, dtype=np.int64)
        for _ in range(LENGTH // WIDE):
            moved, blocks = _refine(before[order], blocks)
            order = back[order][moved]
        shards.append(before[order])
        places.append(order)
    interleave, blocks = merge_transforms(shards, LENGTH // WIDE)
    block_at = np.empty(len(symbols), dtype=np.int64)
    block_at[np.concatenate(places)] = blocks[np.argsort(interleave, kind="stable")]
    owner = np.repeat(np.arange(len(texts)), ends - starts)
    whole = np.arange(len(symbols)) + LENGTH < ends[owner]
    times = np.bincount(block_at[whole], weights=np.array(counts)[owner[whole]], minlength=len(symbols))
    twice = whole & (times[block_at] > 1)
    return [np.flatnonzero(twice[a:b]) for a, b in zip(starts, ends)]


def _compare_pieces(batches):
    """For every piece, the runs of bytes that its repeated strings cover.  Pieces
    come side by side, so that those which can share a string meet.  Even and odd
    sides are never merged together, as that would count a piece twice."""

    kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def record(pieces, spans):
        return pa.record_batch([pa.array(pieces, pa.binary()), pa.array(spans, kind)], names=["piece", "spans"])

    def compared(held):
        _, pieces, counts, contents = zip(*held)
        spans = []
        for at in repeated_starts(contents, counts):
            gap = np.flatnonzero(np.diff(at) > 1)
            first, last = (at[np.append(0, gap + 1)], at[np.append(gap, len(at) - 1)]) if len(at) else (at, at)
            spans.append([{"begin": a, "end": b + LENGTH} for a, b in zip(first.tolist(), last.tolist())])
        return record(pieces, spans)

    def by_side():
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        return (list(group) for _, group in groupby(rows, key=itemgetter(0)))

    held, size, alone = [], 0, []
    for group in by_side():
        if len(group) == 1:
            # Nothing else shares this side, so only copies of the piece repeat it.
            _, piece, n, content = group[0]
            alone.append((piece, [{"begin": 0, "end": len(content)}] if n > 1 else []))
            if len(alone) == 10_000:
                yield record(*zip(*alone))
                alone = []
            continue
        if held and (size > MERGED or (group[0][0] - held[-1][0]) & 1):
            yield compared(held)
            held, size = [], 0
        held += group
        size += sum(len(row[3]) for row in group)
    if held:
        yield compared(held)
    if alone:
        yield record(*zip(*alone))


def _remove(batches):
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            kept, at, removed, n = [], 0, 0, 0
            merged: list[list[int]] = []
            for s in sorted((s["begin"], s["end"]) for s in spans or ()):
                if merged and s[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s[1])
                else:
                    merged.append(list(s))
            for begin, end in merged:
                kept.append(text[at:begin])
                removed, at, n = removed + end - begin, end, n + 1
            rows.append((len(text), removed, n, b"".join([*kept, text[at:]])))
        size, removed, n, kept = zip(*rows) if rows else ((), (), (), ())
        yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in (size, removed, n)),
                               pa.array(kept, pa.binary())],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``):
    ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Texts are taken as UTF-8 bytes and null as empty.  Every byte that a string of
    LENGTH bytes covers which also starts anywhere else, in the same text or
    another, is removed; ``kept`` holds the other bytes, ``n_spans`` counts the
    removed runs.  Texts shorter than LENGTH stay whole.  Of repeated rows each
    is a copy of the other.  An empty table gives no rows.

    Equal pieces are counted by their digests, so a passage that many documents
    share is compared once, and not at all where no other text has its anchor.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    buckets = max(1024, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # Rows with equal id and text lose the same bytes, so they can share a key.
    rows = docs.select(F.xxhash64("doc_id", content).alias("row"), content.alias("text"), "doc_id")
    runs = (
        rows.select("row", "text").mapInArrow(_emit_anchors(buckets), "bucket long, runs binary")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_repeated_anchors(buckets), "row long, anchor long, place long")
        .groupBy("row").agg(F.collect_set(F.struct("anchor", "place")).alias("runs"))
    )
    # All three joins with the texts read this one shuffle.
    texts = rows.repartition("row")
    pieces = texts.join(runs, "row").mapInArrow(_name_pieces, "anchor long, piece binary, row long, place long")
    kinds = pieces.groupBy("anchor", "piece").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "place")).alias("at"))
    several = kinds.groupBy("anchor").agg(F.min("piece").alias("a"), F.max("piece").alias("b")).where("a <> b")
    chosen = (
        kinds.join(several, "anchor", "left_semi").groupBy(F.col("at.row").alias("row"))
        .agg(F.collect_list(F.struct("anchor", "piece", "n", F.col("at.place").alias("place"))).alias("kinds"))
    )
    compared = (
        texts.join(chosen, "row").mapInArrow(_fetch_pieces, "side long, piece binary, n long, content binary")
        .repartition("side").sortWithinPartitions(F.col("side").bitwiseAND(1), "side")
        .mapInArrow(_compare_pieces, "piece binary, spans array<struct<begin:long,end:long>>")
    )
    # A piece that was not compared is the only one with its anchor: all of it repeats.
    start, count = F.shiftright("place", 16), F.col("place").bitwiseAND(255)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("begin"), (count + LENGTH - 1).alias("end")))
    spans = (
        pieces.select("piece", "row", "place").join(compared, "piece", "left")
        .select("row", start.alias("start"), F.explode(F.coalesce("spans", whole)).alias("span"))
        .groupBy("row").agg(F.collect_set(F.struct(
            (F.col("start") + F.col("span.begin")).alias("begin"),
            (F.col("start") + F.col("span.end")).alias("end"))).alias("spans"))
    )
    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
