"""Token ids in flat binary files.

A data set is a folder of shards in ascending document order.  Shard ``n`` has
three files of little-endian integers: ``n.ids`` with the token ids (two bytes
each, or four for vocabularies beyond 65,536), ``n.offsets`` with 64-bit offsets
of the documents' first ids and the end, and ``n.docs`` with 64-bit document ids.
``shards.json`` lists the shards with the number of ids and documents before each.
"""

from __future__ import annotations

import json
import uuid
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import encoder

NO_ID = -(1 << 63)  # stands for a null document id


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
        fs.LocalFileSystem(), folder)


def _write_shard(folder: str, path: str, end_id: int):
    """Write one task's documents, in the order they come, as one shard.

    Files get their final names when complete, so a repeated task replaces a
    shard by the same one.
    """

    def write(batches):
        files, root = _open(folder)
        encode = encoder(path)
        end = np.array([end_id], dtype=encode.dtype).tobytes()
        shard, mark = TaskContext.get().partitionId(), uuid.uuid4().hex
        names = {kind: f"{root}/{shard:06d}.{kind}" for kind in ("ids", "offsets", "docs")}
        lengths, docs = [0], []
        with files.open_output_stream(f"{names['ids']}-{mark}") as out:
            for batch in batches:
                docs.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
                for text in batch.column(1):
                    ids = encode.encode(text.as_py()) + end
                    lengths.append(len(ids) // encode.dtype.itemsize)
                    out.write(ids)
        offsets = np.cumsum(lengths, dtype="<i8")
        for kind, numbers in (("offsets", offsets), ("docs", np.concatenate([np.empty(0, "<i8"), *docs]))):
            with files.open_output_stream(f"{names[kind]}-{mark}") as out:
                out.write(numbers.astype("<i8").tobytes())
        for name in names.values():
            files.move(f"{name}-{mark}", name)
        yield pa.record_batch({"shard": [shard], "docs": [len(offsets) - 1], "ids": [int(offsets[-1])],
                               "width": [encode.dtype.itemsize]})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> list[dict]:
    """Encode ``docs`` (``doc_id``: integer, ``text``) into a new data set in
    ``folder``, which all executors must see, and return its list of shards.

    Documents are range-partitioned and sorted by id, null ids first.  Each
    text is encoded whole and followed by ``end_id``; null counts as empty.
    Repeated rows are written one by one.  An empty table gives no documents.
    """
    files, root = _open(folder)
    files.create_dir(root, recursive=True)
    shards = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
        .mapInArrow(_write_shard(folder, tokenizer_file, end_id), "shard long, docs long, ids long, width long")
        .collect()
    )
    shards = sorted((r.asDict() for r in shards), key=lambda r: r["shard"])
    for kind in ("docs", "ids"):
        for shard, before in zip(shards, accumulate([0, *(s[kind] for s in shards)])):
            shard[f"{kind}_before"] = before
    with files.open_output_stream(f"{root}/shards.json") as out:
        out.write(json.dumps(shards).encode())
    return shards


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a data set: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    32-bit integers.  Local files are memory-mapped.
    """
    files, root = _open(folder)
    with files.open_input_file(f"{root}/shards.json") as f:
        shards = [s for s in json.loads(f.read()) if s["docs"]]

    def numbers(files: fs.FileSystem, name: str, dtype: str) -> np.ndarray:
        if isinstance(files, fs.LocalFileSystem):
            return np.memmap(name, dtype=dtype, mode="r")
        with files.open_input_file(name) as f:
            return np.frombuffer(f.read(), dtype=dtype)

    def read(batches):
        files, root = _open(folder)
        for batch in batches:
            for s in batch.to_pylist():
                name = f"{root}/{s['shard']:06d}"
                ids = numbers(files, f"{name}.ids", f"<u{s['width']}")
                offsets, docs = (numbers(files, f"{name}.{kind}", "<i8") for kind in ("offsets", "docs"))
                for i in range(0, len(docs), 1024):
                    own = np.array(docs[i:i + 1024])
                    at = np.array(offsets[i:i + len(own) + 1])
                    texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(at, at[1:])]
                    yield pa.record_batch(
                        [pa.array(own, mask=own == NO_ID), pa.array(at[:-1] + s["ids_before"]),
                         pa.array(np.diff(at)), pa.array(texts, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    listed = spark.createDataFrame(
        [(s["shard"], s["width"], s["ids_before"]) for s in shards], "shard long, width long, ids_before long")
    return listed.repartition(max(1, len(shards))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
