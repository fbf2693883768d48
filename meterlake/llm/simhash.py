"""Near-duplicate texts by SimHash fingerprints.

Texts whose fingerprints differ in at most three bits are linked.  The search
meets in the middle: fingerprints emit variants with few bits flipped, and two
fingerprints that are near each other emit a common variant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import free_name, stored
from .components import connected_components, local_forest

SHINGLE_WORDS = 3
# Fingerprints per block of emitted variants, and variants per bucket of the
# shuffle; both bound a task's memory.
BLOCK = 4096
BUCKET_VARIANTS = 2_000_000
FOREST_LINKS = 1_000_000
# Multiplying by an odd number shuffles the variants evenly over the buckets
# and can be undone by its inverse.
MIX = 0x9E3779B97F4A7C15
UNMIX = pow(MIX, -1, 1 << 64)

# For each byte, its eight bits in eight bytes: sums of up to 255 of these
# count every bit at once.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def _flips() -> tuple[np.ndarray, int]:
    """Bit masks by code: none, each single bit, then each two bits of the same
    32-bit half; and the number of masks with at most one bit."""
    one = [1 << i for i in range(64)]
    two = [one[i] | one[j] for half in (0, 32) for i in range(half, half + 32) for j in range(i + 1, half + 32)]
    return np.array([0, *one, *two], dtype=np.uint64), 65


FLIPS, NEAR = _flips()


def fingerprints(texts: list[bytes | None], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each UTF-8 text over its word shingles, A-Z lower-cased."""
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    hashes, lengths = [], np.zeros(len(texts), dtype=np.int64)
    for k, text in enumerate(texts):
        words = (text or b"").lower().split()
        if not words:
            continue
        runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
        lengths[k] = len(runs[-1])
        hashes.append(np.fromiter(map(digest, map(b" ".join, zip(*runs))), np.uint64, lengths[k]))
    out = np.zeros(len(texts), dtype=np.uint64)
    if not hashes:
        return out
    has = lengths[lengths > 0]
    ends = np.cumsum(has)
    # Pieces of at most 255 hashes within each text.
    pieces = -(-has // 255)
    owner = np.repeat(np.arange(len(has)), pieces)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = (ends - has)[owner] + 255 * place
    counts = np.add.reduceat(_SPREAD[np.concatenate(hashes).view(np.uint8).reshape(-1, 8)], starts, axis=0)
    bits = np.add.reduceat(counts.view(np.uint8).astype(np.int64), np.cumsum(pieces) - pieces, axis=0)
    set_bits = (2 * bits > has[:, None]).astype(np.uint8)
    out[lengths > 0] = np.packbits(set_bits, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            part = batch.slice(i, 256)
            prints = fingerprints(part.column(1).to_pylist()).view(np.int64)
            yield pa.record_batch([part.column(0), pa.array(prints)], names=["doc_id", "print"])


def _variant_blocks(bits: int):
    """Emit, per block of fingerprints, one row per bucket with its variants.

    A variant is one 64-bit number: the code of the flipped bits above the part
    of the mixed variant that the bucket does not give away.
    """
    low = np.uint64((1 << (64 - 12)) - 1)

    def emit(batches):
        for batch in batches:
            every = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i in range(0, len(every), BLOCK):
                prints = every[i:i + BLOCK]
                odd = np.bitwise_count(prints) % 2 == 1
                parts = [(prints[~odd], NEAR), (prints[odd], len(FLIPS))]
                mixed = np.concatenate([((p[:, None] ^ FLIPS[:n]) * np.uint64(MIX)).ravel() for p, n in parts])
                codes = np.concatenate([np.tile(np.arange(n, dtype=np.uint64), len(p)) for p, n in parts])
                bucket = (mixed >> np.uint64(64 - bits)).astype(np.int64)
                order = np.argsort(bucket.astype(np.uint16) if bits <= 16 else bucket, kind="stable")
                packed = ((codes << np.uint64(52)) | (mixed & low))[order]
                found, first = np.unique(bucket[order], return_index=True)
                ends = np.append(first[1:], len(packed)) * 8
                blob = pa.Array.from_buffers(pa.large_binary(), len(found), [
                    None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(packed)])
                yield pa.record_batch([pa.array(found), blob.cast(pa.binary())], names=["bucket", "variants"])

    return emit


def _bucket_links(bucket: int, bits: int, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Verified links among the fingerprints that share a variant here.

    Fingerprints within one flip of a variant are within two bits of each
    other, and within three of those that flipped two; one of them is linked
    to all others, which keeps every group connected without all its pairs.
    """
    low = packed & np.uint64((1 << 52) - 1)
    # Few flips first, so that each run begins with its link to all others.
    packed = packed[np.lexsort((packed >> np.uint64(52), low))]
    low = packed & np.uint64((1 << 52) - 1)
    new = np.append(True, low[1:] != low[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    shared = ~new & ((packed[first] >> np.uint64(52)) < NEAR)
    mine, other = packed[shared], packed[first[shared]]

    def whole(x):
        mixed = (x & np.uint64((1 << 52) - 1)) | np.uint64(bucket >> (bits - 12) << 52)
        return (mixed * np.uint64(UNMIX)) ^ FLIPS[(x >> np.uint64(52)).astype(np.int64)]

    a, b = whole(mine), whole(other)
    near = (np.bitwise_count(a ^ b) <= 3) & (a != b)
    return a[near], b[near]


def _link_buckets(bits: int):
    """Links of each bucket of a partition sorted by bucket, thinned to a forest."""

    def forest(parts):
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*parts))
        node, root = local_forest(a, b)
        return pa.record_batch([pa.array(node), pa.array(root)], names=["a", "b"])

    def link(batches):
        found, held, bucket, blobs = [], 0, None, []
        for batch in batches:
            for now, blob in zip(batch.column(0).to_pylist(), batch.column(1)):
                if now != bucket and blobs:
                    found.append(_bucket_links(bucket, bits, np.concatenate(blobs)))
                    held, blobs = held + len(found[-1][0]), []
                    if held > FOREST_LINKS:
                        yield forest(found)
                        found, held = [], 0
                bucket = now
                blobs.append(np.frombuffer(blob.as_buffer(), dtype=np.uint64))
        if blobs:
            found.append(_bucket_links(bucket, bits, np.concatenate(blobs)))
        if found:
            yield forest(found)

    return link


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (``print``: long) that
    differ in at most three bits; every two of them are connected.

    Of two fingerprints three bits apart one has an odd number of set bits.  Two
    of the three bits lie in the same half of the fingerprint; the odd one
    flips these and the even one flips the third.  So only odd fingerprints
    emit variants with two flips, and only those within a half.
    """
    per_print = (NEAR + len(FLIPS)) / 2
    bits = max(12, math.ceil(math.log2(max(1, prints.count() * per_print / BUCKET_VARIANTS))))
    blocks = prints.select("print").mapInArrow(_variant_blocks(bits), "bucket long, variants binary")
    return (
        blocks.repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_link_buckets(bits), "a long, b long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``):
    ``doc_id, fingerprint, component_id``.

    The fingerprint is 16 hexadecimal digits; ``component_id`` is the smallest
    ``doc_id`` reachable through links of at most three differing bits.  Texts
    without words, null included, have fingerprint zero and are linked like any
    other.  Rows with a null id take part and never name a component unless all
    ids in it are null.  Repeated rows stay.  An empty table gives no rows.

    Equal fingerprints are collapsed before the search, so copies cost nothing.
    """
    rows = stored(
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(_fingerprint_batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long"))
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_fingerprints(prints))
    placed = stored(prints.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("root")))
    lowest = stored(placed.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = stored(placed.join(lowest, "root").select(F.col("print").alias("known"), "component_id"))
    return rows.join(named, F.col("print") == F.col("known")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with
    the smallest id; documents without an id stay."""
    kept_id = free_name(docs, "kept_id")
    kept = near_duplicates(docs).where(F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))).select(
        F.col("doc_id").alias(kept_id)).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept[kept_id]), "left_semi")
