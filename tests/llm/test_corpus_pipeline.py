"""The corpus pipeline on small made-up tables, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def made_documents() -> list[tuple]:
    """Made-up prose: 300 clean texts, 60 with marks of the toxic class, exact and near copies."""
    pick = random.Random(5)
    words = [a + b + c for a in ("ba", "de", "fi", "go") for b in ("la", "mi", "no", "ru", "se") for c in ("t", "n", "ve", "ko")]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    texts = [prose(5000 if i == 1 else 120) for i in range(300)]  # the long one has near copies
    toxic = [f"{prose(60)} worthlessly abominable scoundrels {prose(30)} abominable scoundrels" for _ in range(60)]
    copies = [texts[0].upper()] * 5 + [texts[1] + " tail"] * 3
    return [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts + toxic + copies)] + [(999, None, None, None, None)]


def test_each_stage_takes_effect(spark, scratch):
    rows = made_documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(300 <= i < 360)) for i in range(360)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == columns
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    clean = set(range(300)) | {999} | set(range(360, 368))
    assert set(kept["toxicity"]) <= clean and len(kept["toxicity"]) > 295
    assert len({0, *range(360, 365)} & set(kept["exact dedup"])) == 1 == len(set(range(365, 368)) & set(kept["exact dedup"]))
    assert len({1, 365, 366, 367} & set(kept["near dedup"])) == 1 and len(kept["near dedup"]) > 290
    assert set(kept["mixing"]) <= set(kept["near dedup"]) and len(kept["mixing"]) > len(set(kept["mixing"]))
    pieces = corpus_pipeline.run(spark, scratch)
    assert set(r["doc_id"] for r in pieces.select("doc_id").collect()) == set(kept["mixing"])
    full = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.avg("n")).first()[0]
    assert full > 0.9 * 2048


def test_empty_tables_give_no_sequences(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
