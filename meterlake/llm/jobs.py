"""The corpus jobs over a folder of tables."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from .chat_format import format_conversations, read_span, read_turns
from .common import read_table
from .decontaminate import with_leaks
from .embedding_dedup import near_vectors
from .exact_dedup import exact_duplicates
from .license_scan import scan_licenses
from .mixing import mix_sources
from .packing import pack_documents
from .repeated_text import remove_repeated_text
from .simhash import near_duplicates
from .spelling import group_spellings
from .token_files import read_token_files, write_token_files
from .toxicity import learn_toxicity, score_toxicity
from .whitening import fit_whitening, usable_vectors, whiten


def find_license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Which documents carry which licence notice."""
    return scan_licenses(read_table(spark, root, "documents"))


def mark_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_duplicates(read_table(spark, root, "documents"))


def mix_document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mix_sources(read_table(spark, root, "documents")).drop("copies")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return near_duplicates(read_table(spark, root, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))

    @F.pandas_udf("long")
    def digest(ids: pd.Series, length: pd.Series) -> pd.Series:
        wide = (np.frombuffer(x, f"<u{len(x) // n}").astype("<u4") for x, n in zip(ids, length))
        return pd.Series([zlib.crc32(x.tobytes()) for x in wide], dtype="int64")

    return pieces.select("doc_id", "start", "length", digest("ids", "length").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def write_token_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as binary token files and list what the files hold."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def score_document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score.  One document in five, by a hash of its
    id, is held out from learning so that the scores can be judged on it."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~held_out)
    model = learn_toxicity(docs, labels)
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the output:
    all turns, and the text that counts towards the loss."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def digest(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, loss):
            turns = read_turns(text)
            learned = "".join(read_span(text, s["begin"], s["end"]) for s in spans)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(),
                         len(learned), hashlib.sha256(learned.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return format_conversations(turns).withColumn("read", digest("formatted", "loss")).select(
        "conv_id", "read.*", F.length("formatted").cast("long").alias("formatted_chars"))


def group_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's number of near-duplicates and its group."""
    return near_vectors(read_table(spark, root, "embeddings"))


def strip_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when passages found elsewhere are removed."""
    return remove_repeated_text(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def describe_whitening(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened components of integer ``vectors`` (``vec_id, embedding``), one row
    for each, with what the fit rests on: the number ``n`` of different vectors, the
    vector's squared distance from their mean times ``n`` squared (exact; null beyond
    a long), the component's share of the variance and the audit of the whole fit."""
    usable = usable_vectors(vectors)
    fitted = fit_whitening(usable, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    model, error = fitted
    n = F.lit(model.n).cast("long")
    from_mean = F.zip_with("embedding", F.lit([int(s) for s in model.sums]).cast("array<long>"),
                           lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    # Once per vector, before its components become rows.
    vectors = whiten(usable, model).select("vec_id", F.inline(F.array(F.struct(deviation.alias("deviation"), "whitened"))))
    return vectors.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def group_spelling_variants(docs: DataFrame) -> DataFrame:
    """Every common word of ``docs`` with its more usual spelling, if it has one."""
    return group_spellings(docs)


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and
    in which items."""
    found = with_leaks(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    names = F.array_sort(F.transform("leaks.item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("leaks.n_hit") > 0).alias("contaminated"))
