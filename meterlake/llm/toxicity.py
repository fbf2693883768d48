"""Toxicity scores by compression distance.

Zstandard dictionaries are trained on labelled text, one on toxic and one on
ordinary documents.  What compresses better with the toxic dictionary speaks like
toxic text.  A second pair holds the words that are nearly always of one class, so
that a single one shows in a short window.  The savings over a document's windows are
calibrated to a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 12
PASSAGE_WORDS = 256      # compressed at once with the dictionaries trained on text
TRAINED_BYTES = 8_000    # of each of these dictionaries
LEVEL = 9
COMMON_WORDS = 6000
# Letters in either case and all bytes of non-ASCII characters.
_WORD = re.compile(rb"[a-z\x80-\xff]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries for toxic and ordinary text, trained on texts (``toxic_text``,
    ``ordinary_text``) and made of telling words (``toxic``, ``ordinary``, of equal
    length), and the weights of the calibration: a constant and one weight for each
    value of :func:`savings`."""

    toxic: bytes
    ordinary: bytes
    toxic_text: bytes
    ordinary_text: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=8)
def _compressors(toxic: bytes, ordinary: bytes) -> tuple[zstandard.ZstdCompressor, ...]:
    made = []
    for content in (ordinary, toxic):
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_AUTO)
        words.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=words, level=LEVEL, write_content_size=False))
    return tuple(made)


def _saved(words: list[bytes], toxic: bytes, ordinary: bytes, at_once: int) -> list[int]:
    """Bytes that the toxic dictionary saves against the ordinary one in each window."""
    by_ordinary, by_toxic = (c.compress for c in _compressors(toxic, ordinary))
    windows = (b" ".join(words[i:i + at_once]) for i in range(0, len(words), at_once))
    return [len(by_ordinary(w)) - len(by_toxic(w)) for w in windows]


def savings(text: bytes, model: ToxicityModel) -> tuple[float, float, float, float]:
    """What the toxic dictionaries save over the windows of a whole text.  Telling words:
    the most in a window, the root of the sum of clear savings, and the share of windows
    with clear savings.  Trained on text: all savings, by the root of the words."""
    words = text.lower().split()
    saved = _saved(words, model.toxic, model.ordinary, WINDOW_WORDS)
    clear = [s for s in saved if s > 1]
    passages = _saved(words, model.toxic_text, model.ordinary_text, PASSAGE_WORDS)
    return (max(saved, default=0), math.sqrt(sum(clear)), len(clear) / max(1, len(saved)),
            sum(passages) / math.sqrt(len(words) + 1))


def _trained(texts: list[bytes], toxic: np.ndarray) -> tuple[bytes, bytes]:
    """A dictionary for each class from the texts themselves: the passages that most
    others share.  Both classes give equally many windows.  Where they are too few to
    choose from, the dictionary is plain text."""
    windows: tuple[list[bytes], list[bytes]] = ([], [])
    for text, label in zip(texts, toxic):
        words = text.lower().split()
        windows[int(label)].extend(b" ".join(words[i:i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS))
    n = min(40_000, *map(len, windows))
    made = []
    for own in windows:
        some = [own[i * len(own) // n] for i in range(n)]
        if sum(map(len, some)) > 10 * TRAINED_BYTES:
            made.append(zstandard.train_dictionary(TRAINED_BYTES, some, k=16, d=8, f=20, accel=1, split_point=1.0).as_bytes())
        else:
            made.append(b" ".join(some)[-TRAINED_BYTES:])
    return made[1], made[0]


def _dictionaries(texts: list[bytes], toxic: np.ndarray) -> tuple[bytes, bytes]:
    """Both dictionaries end with the words that all documents share, so these
    cost the same with either.  Before them stand the words that one class uses
    far more often than the other, in a fiftieth of its documents at least."""
    used = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        used[int(label)].update(set(_WORD.findall(text.lower())))
    n = [int((~toxic).sum()), int(toxic.sum())]

    def marks(label: int) -> list[bytes]:
        own, other = used[label], used[1 - label]
        rate = lambda c, k, w: (c[w] + 0.5) / (n[k] + 1)
        return sorted((w for w in own if own[w] >= max(5, n[label] / 50)
                       and rate(own, label, w) > 30 * rate(other, 1 - label, w)), key=lambda w: (own[w], w))

    special = [b" ".join(marks(label)) + b" " for label in (0, 1)]
    both = used[0] + used[1]
    skip = {*special[0].split(), *special[1].split()}
    common = sorted((w for w in both if w not in skip), key=lambda w: (-both[w], w))[:COMMON_WORDS]
    shared = b" ".join(reversed(common)) + b" "
    size = max(map(len, special))
    # Shared words fill the shorter list, so offsets into the shared part agree.
    ordinary, toxic_words = ((shared * (size // len(shared) + 1))[: size - len(s)] + s for s in special)
    return toxic_words + shared, ordinary + shared


def fit_toxicity(texts: list[bytes], toxic: list[int], counts: tuple[int, int] | None = None) -> ToxicityModel:
    """A model from labelled texts.  Two thirds of each class build the dictionaries,
    the rest calibrates.  ``counts`` are the ordinary and toxic documents that the
    texts were drawn from, if not in these shares; scores hold for those.  With fewer
    than ten documents of either class there is nothing to learn and every text gets
    the share of toxic documents as its score."""
    labels = np.array(toxic, dtype=bool)
    ordinary_docs, toxic_docs = counts or (int((~labels).sum()), int(labels.sum()))
    if min(labels.sum(), (~labels).sum()) < 10:
        return ToxicityModel(b"", b"", b"", b"", (math.log((toxic_docs + 0.5) / (ordinary_docs + 1.5)), 0.0, 0.0, 0.0, 0.0))
    later = np.zeros(len(texts), dtype=bool)
    for label in (False, True):
        later[np.flatnonzero(labels == label)[2::3]] = True
    first = [t for t, x in zip(texts, later) if not x]
    model = ToxicityModel(*_dictionaries(first, labels[~later]), *_trained(first, labels[~later]), ())
    x = np.array([(1.0, *savings(t, model)) for t, x in zip(texts, later) if x])
    y, w = labels[later].astype(float), np.zeros(5)
    for _ in range(50):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(5), x.T @ (y - p) - 0.05 * w)
        w = w + np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    w[0] += math.log(toxic_docs / ordinary_docs) - math.log(y.sum() / (1 - y).sum())
    return replace(model, weights=tuple(w))


def learn_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = 6000,
                   fit_chars: int = 20_000) -> ToxicityModel:
    """Fit on a sample of at most ``fit_rows`` rows of ``labels`` (``doc_id``,
    ``toxic``), half of them for each class so that a rare one is learnt too, picked by
    a hash of the id so that reruns agree, with their texts in ``docs`` (``doc_id``,
    ``text``).  Sampled documents without text or of more than ``fit_chars``
    characters are left out, which bounds what the driver holds."""
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("boolean").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    ordinary, toxic = (known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id", F.lit(3))).limit(fit_rows // 2)
                       for label in (False, True))
    sample = ordinary.union(toxic)
    rows = (
        docs.where(F.length("text") <= fit_chars).select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(sample), "doc_id").collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return fit_toxicity([bytes(r["text"]) for r in rows], [r["toxic"] for r in rows],
                        (counts.get(False, 0), counts.get(True, 0)))


def _scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    x = np.zeros((len(texts), 5))
    x[:, 0] = 1
    if model.toxic:
        for i, text in enumerate(texts.cast(pa.binary())):
            x[i, 1:] = savings(text.as_py() or b"", model)
    return 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id``, ``text``), from 0
    to 1, read from the whole text.  Null counts as empty; empty texts save
    nothing and get the score of a text without any sign.  Repeated rows get
    equal scores; an empty table gives no rows."""

    def score(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(_scores(batch.column(1), model))],
                                  names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        score, f"doc_id {id_type}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``least_score``, with all
    their columns, chosen where they lie without a shuffle."""
    text = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text), model) < least_score))

    return docs.mapInArrow(keep, docs.schema)
