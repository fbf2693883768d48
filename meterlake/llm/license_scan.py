"""Finding licence notices in documents.

Texts and notices are cut into short overlapping windows of word shingles.
MinHash bands of the windows retrieve candidate notices; the share of a
notice's shingles that really stand near the hit decides.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WINDOW = 4    # shingles per window
STEP = 2      # shingles between the starts of a text's windows
BANDS = 2
ROWS = 2      # MinHash values per band



def _gnu_header(name: str, version: str, thing: str = "This program") -> str:
    """The standard header of the GNU licences, up to its disclaimer of warranty."""
    return (f"{thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version.")


# Public notices by which texts name their licence: short ones, standard headers
# (named -header) and passages that open the licence itself (named -text).
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
           "is hereby granted",
    "mit": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "agpl-3.0-header": _gnu_header("Affero General Public License", "3"),
    "agpl-3.0-text": "The GNU Affero General Public License is a free, copyleft license for software and other kinds "
                     "of works, specifically designed to ensure cooperation with the community in the case of network "
                     "server software.",
    "apache-2.0-text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS "
                       "FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "cc0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
               "neighboring rights to this software to the public domain worldwide.",
    "cc0-1.0-text": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and "
                    "Related Rights (defined below) upon the creator and subsequent owner(s)",
    "epl-1.0-header": "This program and the accompanying materials are made available under the terms of the Eclipse "
                      "Public License v1.0 which accompanies this distribution",
    "epl-2.0-header": "This program and the accompanying materials are made available under the terms of the Eclipse "
                      "Public License 2.0 which is available at",
    "epl-text": "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE "
                "(\"AGREEMENT\"). ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S "
                "ACCEPTANCE OF THIS AGREEMENT.",
    "gpl-2.0-header": _gnu_header("General Public License", "2"),
    "gpl-2.0-text": "The licenses for most software are designed to take away your freedom to share and change it. By "
                    "contrast, the GNU General Public License is intended to guarantee your freedom to share and "
                    "change free software",
    "gpl-3.0-header": _gnu_header("General Public License", "3"),
    "gpl-3.0-text": "The GNU General Public License is a free, copyleft license for software and other kinds of works. "
                    "The licenses for most software and other practical works are designed to take away your freedom "
                    "to share and change the works.",
    "lgpl-2.1-header": _gnu_header("Lesser General Public License", "2.1", "This library"),
    "lgpl-2.1-text": "This is the first released version of the Lesser GPL. It also counts as the successor of the GNU "
                     "Library Public License, version 2, hence the version number 2.1.",
    "lgpl-3.0-header": _gnu_header("Lesser General Public License", "3"),
    "lgpl-3.0-text": "This version of the GNU Lesser General Public License incorporates the terms and conditions of "
                     "version 3 of the GNU General Public License, supplemented by the additional permissions listed "
                     "below.",
    "mpl-2.0-text": "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or "
                    "legal entity that creates, contributes to the creation of, or owns Covered Software.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}


def _words(text: Column) -> Column:
    """Letters and digits in runs, lower case; punctuation only separates."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingle_hashes(words: Column) -> Column:
    """A hash of every run of SHINGLE_WORDS words, in text order."""
    def at(i):
        return F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])

    last = F.size(words) - SHINGLE_WORDS
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, at)


def _window_bands(hashes: Column, step: int) -> Column:
    """``(place, key)`` of each band of each window.

    A MinHash value is the hash nearest to a fixed random number by XOR, so
    equal windows always collide and windows that share a part J of their
    shingles agree in a value with probability J.
    """
    numbers = random.Random(5)
    masks = [[numbers.getrandbits(63) for _ in range(ROWS)] for _ in range(BANDS)]

    def window(i):
        part = [F.get(hashes, i + k) for k in range(WINDOW)]
        return F.array(*[
            F.struct(i.alias("place"), F.xxhash64(
                F.lit(band), *[F.least(*[p.bitwiseXOR(F.lit(m)) for p in part]) for m in row]).alias("key"))
            for band, row in enumerate(masks)
        ])

    last = F.size(hashes) - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(starts, window))


def _single_shingles(hashes: Column) -> Column:
    """Windows of one shingle, whose only MinHash value is the shingle."""
    return F.transform(hashes, lambda h, i: F.struct(i.alias("place"), h.alias("key")))


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, least_share: float = 0.8) -> DataFrame:
    """Licence notices found in ``docs`` (``doc_id``, ``text``):
    ``doc_id, license, containment, word_start``, one row per document and
    notice, with the best match's share of the notice's shingles and the
    word near which it stands.  Where notices differ in a few words only, the best
match at a place counts, the longest of equal ones.

    Notices of at least WINDOW + STEP - 1 shingles are retrieved by windows of
    WINDOW shingles.  A copy with ``least_share`` of its shingles intact holds
    an unbroken run of that length, hence a window equal to one of the
    notice's, which collides in every band: retrieval misses none of them.
    Shorter notices use windows of one shingle.  Notices of fewer than
    SHINGLE_WORDS words cannot be told from ordinary text and are refused.

    Null and empty texts, and tables without rows, give no rows.  Repeated
    rows of one document give one row.  Null ids are reported as null.
    The notices are a parameter of bounded size, held by every task.
    """
    spark = docs.sparkSession
    texts = spark.createDataFrame(list((NOTICES if notices is None else notices).items()), "license string, notice string")
    known = texts.select("license", _words(F.col("notice")).alias("words"))
    known = known.select("license", "words", _shingle_hashes(F.col("words")).alias("hashes"))
    known = known.withColumn("long", F.size("hashes") >= WINDOW + STEP - 1)
    keys = known.select(
        "license", "long", F.size("hashes").alias("length"), "words",
        F.array_distinct(F.when(
            F.col("long"), F.transform(_window_bands(F.col("hashes"), 1), lambda x: x["key"])
        ).otherwise(F.col("hashes"))).alias("keys")).collect()
    if short := [r["license"] for r in keys if not r["length"]]:
        raise ValueError(f"notices of fewer than {SHINGLE_WORDS} words: {short}")
    if not keys:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment"),
                           F.lit(0).alias("word_start")).limit(0)

    index = spark.createDataFrame(
        [(k, r["license"], r["length"], [" ".join(r["words"][i:i + SHINGLE_WORDS]) for i in range(r["length"])])
         for r in keys for k in r["keys"]],
        "key long, license string, length int, notice_shingles array<string>")

    def hits(windows: Column, long: bool) -> Column:
        wanted = sorted({k for r in keys if r["long"] == long for k in r["keys"]})
        return F.filter(windows, lambda w: w["key"].isin(wanted)) if wanted else F.array().cast(
            "array<struct<place:int,key:bigint>>")

    hashed = docs.select("doc_id", _words(F.col("text")).alias("words")).select(
        "doc_id", "words", _shingle_hashes(F.col("words")).alias("hashes"))
    found = hashed.select("doc_id", "words", F.explode(F.concat(
        hits(_window_bands(F.col("hashes"), STEP), True),
        hits(_single_shingles(F.col("hashes")), False))).alias("hit"))

    near = F.col("length") + WINDOW
    begin = F.greatest(F.col("hit.place") - near, F.lit(0))
    around = F.slice("words", begin + 1, 2 * near + SHINGLE_WORDS)
    shingles = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("around") - SHINGLE_WORDS + 1, F.lit(1))),
        lambda i: F.array_join(F.slice("around", i, SHINGLE_WORDS), " "))
    share = F.size(F.array_intersect("notice_shingles", shingles)) / F.size(F.array_distinct("notice_shingles"))
    return (
        found.join(F.broadcast(index), F.col("hit.key") == F.col("key"))
        .select("doc_id", "license", "length", "notice_shingles", F.col("hit.place").alias("place"),
                around.alias("around"))
        .select("doc_id", "place", F.struct(share.alias("containment"), "length", "license").alias("match"))
        .where(F.col("match.containment") >= least_share)
        .groupBy("doc_id", "place").agg(F.max("match").alias("match"))
        .groupBy("doc_id", F.col("match.license").alias("license"))
        .agg(F.max("match.containment").alias("containment"), F.min("place").alias("word_start"))
    )
