"""Whitening, spelling variants and benchmark leaks on small made-up rows against
plain computations."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm import decontaminate, spelling, whitening
from meterlake.llm.jobs import describe_whitening

VECTORS = "vec_id long, embedding array<double>, whitened string"


def test_leading_eigenpairs_match_the_library():
    draw = np.random.default_rng(1)
    q = np.linalg.qr(draw.standard_normal((40, 40)))[0]
    close = np.r_[5, 5, 5, 5 - 1e-9, np.linspace(3, 0.1, 36)]
    for a in (q * close @ q.T, np.cov(draw.standard_normal((40, 90))), np.diag(close), np.eye(3), np.ones((1, 1)),
              np.zeros((2, 2)), q[:, :3] @ q[:, :3].T, np.kron(np.eye(5), np.ones((8, 8)))):
        k = min(16, len(a))
        values, vectors = whitening.leading_eigenpairs(a, k)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:k], atol=1e-13 * len(a))
        assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-10)
        assert np.allclose(a @ vectors, vectors * values, atol=1e-11)


def test_whitened_vectors_match_a_direct_computation(spark):
    draw = np.random.default_rng(2)
    x = np.floor(draw.standard_normal((700, 20)) * draw.uniform(1, 60, 20)).astype(int) + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900 + i, x[3].tolist()) for i in range(300)]
    odd = [(-1, None), (-2, []), (-3, [None] * 20), (-4, [1, 2])]
    got = describe_whitening(spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>")).toPandas()
    assert len(got) == 16 * len(rows) and set(got.n) == {700}
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ directions[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    for own, other in zip(table.loc[:699].to_numpy().T, want.T):
        assert min(abs(own - other).max(), abs(own + other).max()) < 1e-7
    assert np.allclose(table.loc[900:], table.loc[3])
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:16] / values.sum())
    far = {i: sum((700 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for i, v in rows}
    assert dict(zip(got.vec_id, got.deviation)) == far
    assert got.identity_error.max() < 1e-9


def test_whitening_of_few_or_flat_vectors(spark):
    plain = [(1, [1.0, 2.0, 0.5], "x"), (2, [3.0, 6.0, 0.5], None), (3, [float("nan")] * 3, None), (4, [1.0, float("inf"), 0.0], None)]
    usable = whitening.usable_vectors(spark.createDataFrame(plain, VECTORS))
    model, error = whitening.fit_whitening(usable)
    assert model.n == 2 and model.explained.tolist() == pytest.approx([1.0]) and error < 1e-12
    got = {r["vec_id"]: r["whitened"] for r in whitening.whiten(usable, model).collect()}
    assert sorted(v[0] for v in got.values()) == pytest.approx([-1, 1]) and got.keys() == {1, 2}
    one = usable.where("vec_id = 1")
    model, _ = whitening.fit_whitening(one)
    assert [r["whitened"] for r in whitening.whiten(one, model).collect()] == [[]]
    assert whitening.fit_whitening(usable.limit(0)) is None
    assert describe_whitening(spark.createDataFrame([], "vec_id long, embedding array<long>")).count() == 0


def near(a: str, b: str) -> bool:
    """Whether one letter put in, left out or replaced makes ``b`` of ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("rare", [1, 32])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, rare):
    monkeypatch.setattr(spelling, "RARE", rare)
    pick = random.Random(3)
    parts = ["mé", "ter", "wa", "ga", "ß", "s", "in", "th", "er", "aa"]
    words = ["".join(pick.choice(parts) for _ in range(pick.randrange(2, 7))) for _ in range(500)]
    words += [w[:i] + pick.choice(["", "x", w[i] + "a"]) + w[i + 1:] for w in words for i in [pick.randrange(len(w))]]
    texts = [" ".join(pick.choice(words[: 10 ** pick.randrange(1, 5)]) for _ in range(60)) for _ in range(400)]
    texts += [None, "", "METERwat/meterwatĀmeterwat 日本meterwat_meterwat", "aaaaaaa " * 40, "x" * 5000 + " " + "x" * 4999, *texts[:9]]
    counts = Counter(w for t in texts for w in re.findall("[a-zà-ÿÀ-ß]+", (t or "").encode().lower().decode()) if len(w) > 5)
    counts = {w: n for w, n in counts.items() if n >= 5}
    want = {}
    for w, n in counts.items():
        others = sorted((o for o in counts if near(w, o)), key=lambda o: (-counts[o], o))
        form = others[0] if others and counts[others[0]] >= 5 * n else None
        want[w] = [form, n, len(others), counts.get(form)]
    got = spelling.group_spellings(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n long, text string")).collect()
    assert len(got) == len(want) and {r["word"]: [r["form"], r["n"], r["n_near"], r["form_n"]] for r in got} == want
    assert sum(r["form"] is not None for r in got) > 20
    for r in got:
        root = r["word"]
        while want[root][0]:
            root = want[root][0]
        assert r["root"] == root


def test_no_words_have_no_variants(spark):
    none = spark.createDataFrame([(None,), ("short",)], "text string")
    assert spelling.group_spellings(none).count() == spelling.group_spellings(none.limit(0)).count() == 0


def plain_leaks(text: str | None, items: list[tuple], window: int = 10) -> tuple:
    words = lambda t: re.findall("[0-9a-z\x80-\U0010ffff]+", (t or "").encode().lower().decode())
    own, hit, names = words(text), set(), set()
    for item, said in items:
        said = words(said)
        for i in range(max(1, len(said) - window + 1)):
            run = said[i:i + window]
            for j in range(len(own) - len(run) + 1):
                if run and own[j:j + len(run)] == run:
                    hit |= set(range(j, j + len(run)))
                    names |= {item} - {None}
    return len(own), len(hit), sorted(names)


@pytest.mark.parametrize("part_words", [200_000, 60])
def test_leaks_match_a_plain_search(spark, part_words):
    pick = random.Random(4)
    prose = lambda n, k=4: " ".join(pick.choice(["the", "a", "so", "é1", "b2", "Go"][:k]) for _ in range(n))
    items = [(i, prose(pick.choice([3, 9, 10, 11, 25, 40]), 2 + i % 5)) for i in range(40)]
    items += [(40, "one"), (41, None), (42, " - "), (None, "no id here at all"), items[0], (43, items[1][1] + " end")]
    texts = [prose(pick.randrange(80), 6) for _ in range(60)]
    texts += [f"{prose(20, 6)}, {said.upper()}! {prose(9, 6)}" for _, said in items if said] + [None, "", "..", "One", texts[0]]
    texts += ["x, no ID here\tat all.", "word " * 3000 + items[3][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("leaks", F.lit("x"))
    df = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r["leaks"] for r in decontaminate.with_leaks(docs, df, part_words=part_words).collect()}
    for i, text in enumerate(texts):
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["item_ids"]) == plain_leaks(text, items), text
        assert sum(s["end"] - s["first"] for s in got[i]["spans"]) == got[i]["n_hit"]
    clean = decontaminate.with_leaks(docs, df.limit(0)).where("leaks.n_hit > 0")
    assert clean.count() == decontaminate.with_leaks(docs.limit(0), df).count() == 0


def test_leaks_are_cut_from_texts(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    texts = [f"Before, {item.title()}! and much more text than that after it, so it stays here", item, None, "clean"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontaminate.remove_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {
        0: "Before, ! and much more text than that after it, so it stays here", 2: None, 3: "clean"}
