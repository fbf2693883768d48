"""Benchmark passages in training text.

A suffix automaton holds all runs of words of the benchmark's items.  A document's
words go through it one by one; it knows at each word how long a passage of some
item ends there.  Passages of a window's length or more are leaks, and so are whole
items that are shorter than a window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import byte_table, free_name, stored, word_lists

WINDOW_WORDS = 10
PART_WORDS = 200_000     # benchmark words held by one automaton, about 100 MB
# Words are runs of digits, letters and all characters beyond ASCII.
_WORD_BYTES = byte_table({*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)})
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


class PassageIndex:
    """All runs of words in a set of items, as a suffix automaton.

    A state stands for runs that end at the same places of the items; ``size`` is the
    longest one's length, and ``link`` leads to the longest shorter run that also ends
    elsewhere.  ``names`` holds the items whose windows end in a state.
    """

    def __init__(self, items: list[tuple[object, bytes]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        texts = [(item, [w for some in word_lists(text, _WORD_BYTES) for w in some]) for item, text in items]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.names: dict[int, set] = {}
        self.short: set[int] = set()  # states of whole items shorter than a window
        for item, words in texts:
            state = 0
            for length, word in enumerate(words, 1):
                state = self.next[state][word]
                if length >= window:
                    self.names.setdefault(self._window_state(state), set()).add(item)
            if 0 < len(words) < window:
                self.short.add(state)
                self.names.setdefault(state, set()).add(item)
        # The least length of a match in a state that holds a window.
        never = 1 << 62
        self.alarm = [never] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            inherited = 0 if self.alarm[self.link[state]] < never else never
            own = self.size[state] if state in self.short else never
            self.alarm[state] = min(inherited, own, window if self.size[state] >= window else never)
        self.known: dict[tuple[int, int], tuple[int, frozenset]] = {}

    def _add(self, size: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state after ``word`` that stands for no longer runs than those that
        ``state`` and the word make; a new one takes them over where needed."""
        after = self.next[state][word]
        if self.size[after] == self.size[state] + 1:
            return after
        own = self._add(self.size[state] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = own
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.size[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _window_state(self, state: int) -> int:
        """The state that the last window of a run in ``state`` belongs to."""
        while self.size[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _leak(self, state: int, length: int) -> tuple[int, frozenset]:
        """Words of the longest leak that ends with a match of ``length`` in
        ``state``, and the items whose windows end there."""
        reach, names = (length if length >= self.window else 0), set()
        if reach:
            names |= self.names.get(self._window_state(state), set())
        while state > 0:
            if state in self.short and self.size[state] <= length:
                reach = max(reach, self.size[state])
                names |= self.names[state]
            state = self.link[state]
        return reach, frozenset(names)

    def leaks(self, text: bytes) -> tuple[int, list[list[int]], set]:
        """Number of words of ``text``, its leaks as ``[first word, word after the
        last]`` without overlaps, and the items they are from."""
        begin, link, size, alarm, known = self.next[0], self.link, self.size, self.alarm, self.known
        spans: list[list[int]] = []
        names: set = set()
        state = length = at = 0
        for words in word_lists(text, _WORD_BYTES):
            for at, word in enumerate(words, at + 1):
                if word not in begin:
                    state = length = 0
                    continue
                after = self.next[state].get(word)
                while after is None:
                    state = link[state]
                    length = size[state]
                    after = self.next[state].get(word)
                state = after
                length += 1
                if length >= alarm[state]:
                    if (state, length) not in known:
                        known[state, length] = self._leak(state, length)
                    reach, items = known[state, length]
                    names |= items
                    first = at - reach
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append([first, at])
        return at, spans, names


def _parts(items: DataFrame, part_words: int) -> Iterator[list[tuple[object, bytes]]]:
    """The items in parts of about ``part_words`` words, one part at a time."""
    texts = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-size // (5 * part_words)))
    for part in range(parts):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield [(r["item_id"], bytes(r["text"])) for r in rows]


def with_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, part_words: int = PART_WORDS,
               into: str = "leaks") -> DataFrame:
    """``docs`` with the column ``into`` (replaced if there is one): ``n_words``,
    ``n_hit`` (words in leaks), ``spans`` (their first words and the words after their
    last) and ``item_ids`` of the ``items`` (``item_id``, ``text``) they are from.

    Case of A-Z and all that stands between words make no difference.  Null texts
    have no words; items without words or without an id name nothing, though the
    latter's passages count.  Repeated rows are read one by one.  Documents are read
    where they lie, once for each part of a benchmark too large for one automaton.
    """
    kind = dict(items.dtypes)["item_id"]
    docs = docs.drop(into).withColumn(into, F.lit(None).cast(
        f"struct<n_words: long, n_hit: long, spans: array<struct<first: long, end: long>>, item_ids: array<{kind}>>"))
    text = docs.columns.index("text")

    def read(index):
        def scan(batches):
            for batch in batches:
                rows = []
                for said, before in zip(batch.column(text).cast(pa.binary()), batch.column(batch.num_columns - 1).to_pylist()):
                    n, spans, names = index.value.leaks(said.as_py() or b"")
                    names.discard(None)
                    if before:
                        spans = _union(spans + [[s["first"], s["end"]] for s in before["spans"]])
                        names |= set(before["item_ids"])
                    rows.append({"n_words": n, "n_hit": sum(b - a for a, b in spans), "item_ids": sorted(names),
                                 "spans": [{"first": a, "end": b} for a, b in spans]})
                yield batch.set_column(batch.num_columns - 1, into, pa.array(rows, batch.schema.field(into).type))

        return scan

    for part, some in enumerate(_parts(items, part_words)):
        docs = stored(docs) if part else docs
        docs = docs.mapInArrow(read(docs.sparkSession.sparkContext.broadcast(PassageIndex(some, window))), docs.schema)
    return docs


def _union(spans: list[list[int]]) -> list[list[int]]:
    joined: list[list[int]] = []
    for first, end in sorted(spans):
        if joined and joined[-1][1] >= first:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([first, end])
    return joined


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, most_share: float = 0.5) -> DataFrame:
    """``docs`` without the passages found in ``items``; documents of which more than
    ``most_share`` of the words are leaks go as a whole."""
    leaks = free_name(docs, "leaks")
    found = with_leaks(docs, items, window, into=leaks).where(f"{leaks}.n_hit <= {most_share} * {leaks}.n_words")

    @F.udf("string")
    def cut(text, spans):
        if not spans:
            return text
        words = [m.span() for m in _WORD.finditer(text)]
        kept, at = [], 0
        for s in spans:
            kept.append(text[at:words[s["first"]][0]])
            at = words[s["end"] - 1][1]
        return "".join(kept) + text[at:]

    return found.withColumn("text", cut("text", f"{leaks}.spans")).select(*docs.columns)
