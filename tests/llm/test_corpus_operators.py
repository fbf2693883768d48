"""Each corpus operator on small made-up rows against a plain computation."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlake.llm import chat_format, embedding_dedup, packing, repeated_text, simhash, toxicity
from meterlake.llm.embedding_dedup import audit_recall, near_vectors
from meterlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from meterlake.llm.license_scan import NOTICES, scan_licenses
from meterlake.llm.mixing import mix_sources, mixed_documents
from meterlake.llm.token_files import read_token_files, write_token_files
from meterlake.llm.tokens import TextEncoder

SCHEMA = "doc_id long, text string, source string, kept_id string, copies int"
WORDS = "meter gas water heat site reading value unit hour day street kwh tariff valve pipe".split()


def prose(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long = prose(9000, 1)
    texts = [long, long.upper(), prose(60, 2), prose(60, 2), None, "", "  ", "one", "É one", "é one", prose(300, 3),
             prose(300, 3) + " end", prose(40, 4), prose(40, 4)]
    made = [(i, t, f"s{i % 4}" if i % 5 else None, "x", 3) for i, t in enumerate(texts)]
    return [*made, made[2], (None, prose(60, 2), "s1", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def test_exact_duplicates_keep_the_largest_id(docs, rows, none):
    groups = defaultdict(list)
    for r in rows:
        groups[fold(r[1])].append(r[0])
    got = exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    want = Counter()
    for text, ids in groups.items():
        top = max((i for i in ids if i is not None), default=None)
        want.update((i, top, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    kept = Counter(r["text_sha256"] for r in got if r["kept"])
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    assert drop_exact_duplicates(docs).columns == docs.columns
    assert exact_duplicates(none).count() == 0


def test_exact_duplicates_of_a_text_in_most_rows(spark):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("Same"))
                                    .otherwise(F.col("id").cast("string")).alias("text"))
    got = exact_duplicates(many).where("group_size > 1")
    assert got.select("keep_id", "group_size").distinct().collect() == [(4998, 1667)]
    assert got.where("kept").count() == 1


def test_near_duplicates_match_all_pairs(docs, rows, none):
    prints = simhash.fingerprints([None if r[0] is None and r[1] is None else (r[1] or "").encode() for r in rows])
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if int(a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    lowest = {g: min((r[0] for r, k in zip(rows, group) if k == g and r[0] is not None), default=None) for g in group}
    got = Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert got == Counter((r[0], f"{int(p):016x}", lowest[g]) for r, p, g in zip(rows, prints, group))
    assert simhash.near_duplicates(none).count() == 0


def test_fingerprints_are_the_majority_of_shingle_bits():
    for text in ("", " \t ", "One", "one two", "a b c d", "the cat the cat the cat É ß", prose(400, 30), "x " * 500):
        words = text.encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert int(simhash.fingerprints([text.encode()])[0]) % (1 << 64) == want, text


def test_near_fingerprints_connects_up_to_three_bits(spark):
    pick = random.Random(3)
    prints, near = [], []
    for bits in (1, 2, 3, 3, 3, 4):
        for _ in range(20):
            a = pick.getrandbits(64)
            b = a
            for i in pick.sample(range(64), bits):
                b ^= 1 << i
            prints += [a, b]
            near.append((a, b) if bits < 4 else None)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash.near_fingerprints(spark.createDataFrame([(signed(p),) for p in prints], "print long")).collect()
    assert {frozenset(r) for r in links} == {frozenset(map(signed, p)) for p in near if p}


def test_mix_meets_targets_and_repeats_itself(spark, docs, none):
    many = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 7).alias("source"),
        F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"))
    got = mix_sources(many).toPandas().sort_values("doc_id")
    by_source = got.groupby("source").agg(t=("target", "first"), s=("source_size", "first"), n=("taken", "sum"))
    assert (abs(by_source.n - by_source.t) <= 50).all() and (got.taken <= 2 * got["size"]).all()
    assert abs(by_source.t.sum() - 1.5 * by_source.s.sum()) < 1e-3 and (by_source.t <= 2 * by_source.s + 1e-6).all()
    assert got.equals(mix_sources(many.repartition(5)).toPandas().sort_values("doc_id").set_index(got.index))
    assert mix_sources(docs).count() == docs.count() and mix_sources(none).count() == 0
    assert mixed_documents(docs).columns == docs.columns


def test_mix_targets_follow_weights_up_to_twice_a_source(spark):
    sizes = {"a": 1000, "b": 50, "c": 400, "d": 10, "é": 700, None: 300}
    docs = spark.createDataFrame([(i, s, "w " * (n // 10)) for s, n in sizes.items() for i in range(10)], "doc_id long, source string, text string")
    got = {r["source"]: r["target"] for r in mix_sources(docs).select("source", "target").distinct().collect()}
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (5, 2, 1, 5, 2, 1)))
    low, high = 0.0, 1e6  # the level at which capped shares add up to all words of the mix
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(2 * sizes[s], level * w) for s, w in weights.items())
        low, high = (level, high) if total < 1.5 * sum(sizes.values()) else (low, level)
    assert got == {s: pytest.approx(min(2 * sizes[s], low * w)) for s, w in weights.items()}


def test_license_notices_are_found_with_small_changes(spark, none):
    gpl = "This work is licensed under the GNU General Public License, version 3."
    texts = [f"{prose(50, 5)} {gpl} {prose(50, 6)}", "released UNDER the mit license", prose(90, 7), None, "",
             gpl.replace("This", "The"), "Licensed under the"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r["doc_id"], r["license"]) for r in scan_licenses(df).collect()} == {
        (0, "gpl-3.0"), (1, "mit"), (5, "gpl-3.0")}
    assert scan_licenses(none).count() == 0


def test_every_notice_is_found_under_its_own_name(spark):
    header = """ * This program is free software; you can redistribute it and/or modify
     * it under the terms of the GNU {} as published by
     * the Free Software Foundation; either version {} of the License, or
     * (at your option) any later version."""
    texts = {"gpl-2.0-header": header.format("General Public License", 2),
             "gpl-3.0-header": header.format("General Public License", 3),
             "lgpl-3.0-header": header.format("Lesser General Public License", 3),
             "agpl-3.0-header": header.format("Affero General Public License", 3)}
    cases = [*texts.items(), *NOTICES.items()]
    df = spark.createDataFrame([(i, f"{prose(40, i)} {t} {prose(40, i + 99)}") for i, (_, t) in enumerate(cases)],
                               "doc_id long, text string")
    assert sorted((r["doc_id"], r["license"]) for r in scan_licenses(df).collect()) == [
        (i, name) for i, (name, _) in enumerate(cases)]
    assert {"cc0-1.0", "epl-2.0-header", "gpl-3.0-text", "lgpl-2.1-header"} <= NOTICES.keys()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_wise_encoding_equals_whole_texts(name):
    encoder, plain = TextEncoder(vocabulary(name)), Tokenizer.from_file(vocabulary(name))
    texts = ["", " ", "a  b", " a", "a ", "x\n y", "x \ny", "don't stop, now...  ok?! ", "Größe İstanbul ΑΣ Σ. e\u0301a",
             "<|endoftext|> a<|endoftext|>", "<|EndOfText|> <|endoftext |>", "12 345,6 7.", "\u00a0 a\u2003 b", "日本 語 テスト", "a\x1c b", prose(200, 8)]
    for text in texts * 2:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == ids, text


def test_packed_pieces_cover_every_document(docs, rows, none):
    got = packing.pack_documents(docs, vocabulary("word_bpe_49k.json")).toPandas()
    plain = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        want.update((doc_id, at, len(ids), tuple(ids[at:at + 2048])) for at in range(0, len(ids), 2048))
    assert want == Counter((None if np.isnan(r.doc_id) else int(r.doc_id), r.start, r.doc_tokens,
                            tuple(np.frombuffer(r.ids, "<u2").tolist())) for r in got.itertuples())
    assert (got.length == got.ids.map(len) // 2).all() and got.length.max() <= 2048
    for _, sequence in got.groupby("sequence_id"):
        ends = sequence.sort_values("offset")
        assert ends.offset.tolist() == [0, *np.cumsum(ends.length)[:-1]]
    assert got[got.start == 0].shape[0] == len(rows)
    assert got.length.sum() == got[got.start == 0].doc_tokens.sum()
    assert packing.pack_documents(none, vocabulary("word_bpe_49k.json")).count() == 0


def test_patterns_hold_each_length_as_often_as_counted():
    pick = random.Random(4)
    counts = {pick.randrange(1, 2049): pick.randrange(1, 50) for _ in range(300)}
    held = Counter()
    for lengths, n in packing.pack_lengths(counts):
        assert sum(lengths) <= 2048
        for length in lengths:
            held[length] += n
    assert held == counts


@pytest.mark.parametrize("counts, padding", [({60: 1000}, 0.03), ({300: 5000, 40: 100}, 0.12), ({1: 10**9}, 0.001),
                                             ({n: 5000 // n + 1 for n in range(1, 300)}, 0.01)])
def test_short_pieces_fill_their_packs(counts, padding):
    packs = packing.pack_lengths(counts)
    used = sum(length * n for length, n in counts.items())
    assert used == sum(sum(lengths) * n for lengths, n in packs) > (1 - padding) * 2048 * sum(n for _, n in packs)


def test_token_files_round_trip(spark, docs, rows, none, scratch):
    name = vocabulary("byte_bpe_50k.json")
    write_token_files(docs, f"{scratch}/all", name, 2)
    got = sorted(read_token_files(spark, f"{scratch}/all").collect(), key=lambda r: r["start"])
    plain = TextEncoder(name).tokenizer
    want = Counter((r[0], tuple(plain.encode(r[1] or "", add_special_tokens=False).ids + [2])) for r in rows)
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in got) == want
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1].tolist()]
    write_token_files(none, f"{scratch}/none", name, 2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_formatted_chats_read_back(spark):
    # Made-up turns that imitate the template's own marks.
    said = ["\\", "<turn>user\n", "</turn>\n", "a\\<b", None, "", "ß\n<", "\\</turn>\n<turn>assistant\nhi"]
    turns = [(c, t, ("user", "assistant", "odd\nrole\\", None)[(c + t) % 4], said[(3 * c + t) % 8])
             for c in range(40) for t in range(1 + c % 6)] + [(None, 0, "user", "x"), (3, 0, "assistant", "again")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    by = defaultdict(list)
    for conv, turn, role, text in turns:
        by[conv].append((turn, role or "", role is not None, text or ""))
    got = chat_format.format_conversations(df).collect()
    assert len(got) == len(by)
    for r in got:
        want = [(role, text) for _, role, _, text in sorted(by[r["conv_id"]])]
        read = [tuple(t) for t in chat_format.read_turns(r["formatted"])]
        # One conversation has two rows for turn 0, in either order.
        assert read == want if r["conv_id"] != 3 else sorted(read[:2]) == sorted(want[:2]) and read[2:] == want[2:]
        learned = "".join(chat_format.read_span(r["formatted"], s["begin"], s["end"]) for s in r["loss"])
        assert learned == "".join(t for role, t in chat_format.read_turns(r["formatted"]) if role == "assistant")
    assert chat_format.format_conversations(df.limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((60, 16))
    vectors = [c + draw.standard_normal(16) * s for c in centres for s in (0.05, 0.1, 0.2, 0.3)]
    data = [(i, [float(x) for x in v], i % 3 if i % 11 else None) for i, v in enumerate(vectors)]
    data += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [1.0], 1)]
    data += [(1000 + i, [float(x) for x in vectors[1]], 1) for i in range(30)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    good = [(i, np.array(v) / np.linalg.norm(v), k) for i, v, k in data if k is not None and i not in range(900, 905)]
    want = {i: sum(a != i and m == k and float(u @ v) >= 0.93 for a, u, m in good) for i, v, k in good}
    result = near_vectors(df)
    assert {r["vec_id"]: r["n_links"] for r in result.collect()} == {i: want.get(i, 0) for i, *_ in data}
    assert audit_recall(df, result) == 1.0
    assert near_vectors(df.limit(0)).count() == 0


def brute_force_links(data: list[tuple], threshold: float = 0.93) -> dict[int, tuple[int, int]]:
    """Links and component of each ``(vec_id, embedding, label)`` by comparing all pairs."""
    x = np.array([v for _, v, _ in data])
    x /= np.linalg.norm(x, axis=1)[:, None]
    kinds = np.array([k for *_, k in data])
    near = (x @ x.T >= threshold) & (kinds[:, None] == kinds)
    ids = np.array([i for i, *_ in data])
    group = ids
    while True:
        low = np.where(near, group, ids.max()).min(1)
        if (low == group).all():
            return {int(i): (int(n) - 1, int(g)) for i, n, g in zip(ids, near.sum(1), group)}
        group = low


def vector_links(spark, data: list[tuple]) -> dict[int, tuple[int, int]]:
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(df).collect()}


def test_tight_groups_near_each_other_are_one_component(spark):
    draw = np.random.default_rng(6)
    data = []
    for label in range(20):
        a, b = np.linalg.qr(draw.standard_normal((16, 2)))[0].T
        for centre in (a, 0.95 * a + np.sqrt(1 - 0.95 ** 2) * b):
            data += [(len(data) + i, (centre + draw.standard_normal(16) * 0.002).tolist(), label) for i in range(9)]
    want = brute_force_links(data)
    assert set(want.values()) == {(17, 18 * label) for label in range(20)}
    assert vector_links(spark, data) == want


def test_thousands_of_near_and_equal_vectors_are_one_component(spark):
    draw = np.random.default_rng(7)
    centre = draw.standard_normal(16)
    data = [(i, (centre + draw.standard_normal(16) * 0.01 * (i % 2)).tolist(), 1) for i in range(9000)]
    assert set(vector_links(spark, data).values()) == {(8999, 0)}


@pytest.mark.parametrize("meeting", [0.99, 0.5])
def test_pairs_are_found_among_many_vectors(spark, monkeypatch, meeting):
    # Small cells make as many planes of 8,000 vectors as there are for 1.3 million.
    monkeypatch.setattr(embedding_dedup, "CELL", 6)
    monkeypatch.setattr(embedding_dedup, "MEETING", meeting)  # at 0.5 the audit has to ask for more
    draw = np.random.default_rng(8)
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in draw.standard_normal((2, 4000, 64)))
    b -= (a * b).sum(1)[:, None] * a
    b = 0.94 * a + np.sqrt(1 - 0.94 ** 2) * b / np.linalg.norm(b, axis=1)[:, None]
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(np.vstack([a, b]))], "vec_id long, embedding array<double>, label int")
    got = near_vectors(df).toPandas()
    assert (got.n_links == 1).mean() >= 0.97 and got.recall.min() >= 0.98


def test_toxicity_is_learnt_from_labels(spark, none):
    bad = ["worthlessly", "scoundrels", "abominable"]  # made-up marks of the toxic class
    texts = [prose(80, i) + (f" {bad[i // 12 % 3]} " * 2 + prose(40, i + 999) if i % 4 == 0 else "") for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(600, 900)]) > 0.95
    assert scores[-1] == scores[-2] < 0.5
    assert toxicity.drop_toxic(docs, model).count() == sum(s < 0.5 for s in scores.values())
    assert toxicity.learn_toxicity(docs, labels.limit(0)).toxic == b""
    assert toxicity.score_toxicity(none, model).count() == 0


def test_toxic_texts_that_only_use_some_words_more_often_are_caught():
    # Made-up words; toxic texts use a tenth of them fifteen times as often.
    pick = random.Random(9)
    words = ["".join(pick.choice("bdfglmnprstv") + pick.choice("aeiou") for _ in range(pick.randrange(2, 5))) for _ in range(3000)]
    ordinary = [1 / (i + 20) for i in range(3000)]
    toxic = [w * (15 if i % 10 == 7 else 1) for i, w in enumerate(ordinary)]
    labels = [int(i % 3 == 0) for i in range(2400)]
    texts = [" ".join(pick.choices(words, toxic if y else ordinary, k=150)).encode() for y in labels]
    model = toxicity.fit_toxicity(texts[:1800], labels[:1800])
    scores = toxicity._scores(pa.array(texts[1800:]), model)
    assert np.mean((scores >= 0.5) == np.array(labels[1800:], dtype=bool)) > 0.95


def test_rare_toxic_labels_are_learnt(spark):
    mark = " worthlessly abominable scoundrels "  # made-up marks of the toxic class
    texts = [prose(60, i) + (mark * 2 + prose(20, i + 9999) if i % 100 == 0 else "") for i in range(8000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 100 == 0)) for i in range(6000)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels, fit_rows=600)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    found = [i for i in range(6000, 8000) if scores[i] >= 0.5]
    assert len(set(found) & set(range(6000, 8000, 100))) >= 18 and len(found) <= 22


def test_repeated_passages_go_and_nothing_else(spark, docs, none):
    shared, other = prose(60, 50), prose(45, 51)
    texts = [prose(80, 60) + shared + prose(30, 61), shared, "x" + shared[5:] + prose(50, 62) + other, other + other,
             "a" * 900, "ab" * 90, None, "", prose(500, 63), prose(500, 63)[:1500] + "é" + prose(500, 63)[1500:]]
    rows = [(i, t) for i, t in enumerate(texts)]
    starts = Counter(b[i:i + 200] for _, t in rows for b in [(t or "").encode()] for i in range(len(b) - 199))
    want = {}
    for i, t in rows:
        b = (t or "").encode()
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if starts[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])
        want[i] = (len(b), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])[:len(b)]).sum()) if b else 0, kept)
    got = repeated_text.remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == want
    assert repeated_text.remove_repeated_text(docs).count() == docs.count()
    assert repeated_text.remove_repeated_text(none).count() == 0


def plain_kept(texts):
    """What is left of each text, string by string."""
    starts = Counter(b[i:i + 200] for b in texts for i in range(len(b) - 199))
    for b in texts:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if starts[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        yield bytes(np.frombuffer(b, np.uint8)[~gone])


@pytest.mark.parametrize("sizes", [{}, {"BLOCK": 700, "HELD": 200, "MERGED": 600, "SHARD": 400}])
def test_a_passage_in_most_texts_goes_wherever_it_is_cut(sizes, monkeypatch):
    for name, size in sizes.items():
        monkeypatch.setattr(repeated_text, name, size)
    rng, passage = random.Random(8), prose(70, 90)
    texts = []
    for i in range(120):  # parts of one passage, each between words of its own
        a = rng.randrange(150)
        texts.append((prose(12, 100 + i) + passage[a:a + rng.randrange(120, 330)] + prose(12, 300 + i)).encode())
    ends = np.cumsum([len(t) for t in texts])
    batch = pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], names=["row", "text"])
    packed = [row for b in repeated_text._emit_anchors(16)([batch]) for row in b.to_pylist()]
    packed = pa.RecordBatch.from_pylist(sorted(packed, key=lambda r: r["bucket"]))
    found = [(r["row"], r["anchor"], r["place"]) for b in repeated_text._repeated_anchors(16)([packed]) for r in b.to_pylist()]
    assert len(set(found)) == len(found)
    pieces = [(a, repeated_text._piece(texts[row], place), row, place) for row, a, place in found]
    counts = Counter((a, p) for a, p, _, _ in pieces)
    rows = [(side, p, n, p) for (a, p), n in counts.items()
            for side in repeated_text._sides(p, next(pl for b, q, _, pl in pieces if (b, q) == (a, p)) >> 8 & 255) if side is not None]
    rows.sort(key=lambda r: (r[0] & 1, r[0]))
    columns = [pa.array(c) for c in zip(*rows)]
    spans = {}
    for b in repeated_text._compare_pieces([pa.record_batch(columns, names=["side", "piece", "n", "content"])]):
        for r in b.to_pylist():
            spans.setdefault(r["piece"], []).extend((s["begin"], s["end"]) for s in r["spans"])
    gone = np.zeros(ends[-1], bool)
    for _, p, row, place in pieces:
        for begin, end in spans[p]:
            at = ends[row] - len(texts[row]) + (place >> 16)
            gone[at + begin:at + end] = True
    kept = [bytes(np.frombuffer(t, np.uint8)[~g]) for t, g in zip(texts, np.split(gone, ends[:-1]))]
    assert kept == list(plain_kept(texts)) and gone.any() and not gone.all()
