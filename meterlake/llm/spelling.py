"""Spelling variants among the words of a corpus.

Two words are near when one edit (a letter put in, left out or replaced) turns one
into the other.  An index of grams of different lengths finds them.  A gram is the
beginning or the end of a word.  The dictionary of common grams says how long a gram
must be to be rare.  Every word is cut into two grams where they are rarest.  One
edit affects one of them at most, so a near word has the other one, at the same end.
Only the lists of words behind these two grams are merged and compared.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import byte_table, stored, word_lists

# The letters of Latin-1 and the two signs that lie among them.
_LETTERS = byte_table({*range(97, 123), *range(192, 256)})
LEAST_LENGTH = 6
LEAST_COUNT = 5
MORE_USUAL = 5           # times as common as a variant, for a form to be taken for the right one
DICTIONARY_GRAMS = 200_000
RARE = 32                # words; a gram of so few need not be longer
MOST_HELD = 500_000      # different words that a task counts before it passes them on


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of all runs of Latin-1 letters in the whole texts of ``docs``, with
    A-Z lower-cased, that are long and common enough."""

    def count(batches):
        def counted():
            return pa.record_batch({"word": [w.decode("latin-1") for w in held], "n": pa.array(held.values(), pa.int64())})

        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Other characters become question marks, which separate words too.
                for words in word_lists((text.as_py() or "").encode("latin-1", "replace"), _LETTERS):
                    held.update(w for w in words if len(w) >= least_length)
                if len(held) > MOST_HELD:
                    yield counted()
                    held.clear()
        yield counted()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _grams(words: DataFrame) -> DataFrame:
    """All beginnings and ends of ``words``, marked as such."""
    lengths = F.sequence(F.lit(1), F.length("word"))
    return words.select(F.explode(F.concat(
        F.transform(lengths, lambda n: F.concat(F.lit("^"), F.substring("word", F.lit(1), n))),
        F.transform(lengths, lambda n: F.concat(F.right("word", n), F.lit("$"))))).alias("gram"))


def common_grams(words: DataFrame, most: int = DICTIONARY_GRAMS) -> tuple[dict[str, int], int]:
    """The dictionary: how many ``words`` have each gram, for those above the number
    returned with it.  That number rises with the words, so that no more than ``most``
    grams are above it."""
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    rare = max(RARE, -(-2 * letters // most))
    kept = _grams(words).groupBy("gram").count().where(F.col("count") > rare)
    return {r["gram"]: r["count"] for r in kept.collect()}, rare


def cut_word(word: str, common: dict[str, int], rare: int) -> tuple[list[str], list[str]]:
    """All dictionary grams of a word, and the two that index it.

    The dictionary's grams grow until they are rare: each is a letter longer than a
    common one.  The two for the index do not overlap and have the fewest words.
    """
    n = len(word)
    starts, ends = [], []
    for grams, gram in ((starts, lambda k: f"^{word[:k]}"), (ends, lambda k: f"{word[n - k:]}$")):
        for k in range(1, n + 1):
            grams.append(gram(k))
            if grams[-1] not in common:
                break
    weight = lambda grams, k: common.get(grams[min(k, len(grams)) - 1], rare / 2)
    cut = min(range(1, n), key=lambda k: weight(starts, k) + weight(ends, n - k))
    return starts + ends, [starts[min(cut, len(starts)) - 1], ends[min(n - cut, len(ends)) - 1]]


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for all pairs of near words in ``words`` (``word``,
    ``n``; no word twice, each of two letters or more), in both orders."""
    common, rare = common_grams(words)
    held = words.sparkSession.sparkContext.broadcast((common, rare))

    def listed(for_index: bool):
        def cut(batches):
            for batch in batches:
                at, grams = [], []
                for i, word in enumerate(batch.column(0).to_pylist()):
                    own = cut_word(word, *held.value)[for_index]
                    grams += own
                    at += [i] * len(own)
                yield pa.record_batch([pa.array(grams, pa.string()), *batch.take(pa.array(at, pa.int64())).columns],
                                      names=["gram", "word", "n"])

        return words.select("word", "n").mapInArrow(cut, "gram string, word string, n long")

    index = listed(True)
    lists = listed(False).select("gram", F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Each pair is compared from its lesser word, whose two grams are complete.
    close = (F.col("word") < F.col("other")) & (F.abs(F.length("word") - F.length("other")) <= 1)
    pairs = (index.join(lists, "gram").where(close & (F.levenshtein("word", "other", 1) == 1))
             .select("word", "n", "other", "other_n").distinct())  # both grams may lead to a pair
    return pairs.select(F.inline(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                 F.col("n").alias("other_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` where following ``form`` from word to word ends.  Each round
    doubles the steps made."""
    ways = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(ways.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                             F.col("next").isNotNull().alias("moved")))
        ways = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return ways


def group_spellings(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per common word of ``docs`` (``text``): ``word, form, root, n, n_near,
    form_n``.

    ``form`` is the commonest near word (of several, the first in code-point order) if
    it is five times as common as the word or more, else null.  ``root`` is where
    following the forms ends; words without a form are their own.  ``n`` and ``form_n``
    count occurrences, ``n_near`` near words.  Null texts have no words; copies of a
    document count each; an empty table gives no rows.
    """
    words = stored(count_words(docs, least_length, least_count))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= MORE_USUAL * F.col("n"), F.col("best")).alias("best")))
    named = found.select("word", F.col("best.other").alias("form"), "n", "n_near", (-F.col("best.less")).alias("form_n"))
    return named.join(_roots(named.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
