"""Encoding many texts with a tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

# A space that does not begin a longer run of white space starts a new unit:
# the tokenizers used here never join characters across such a place.
_ODD_SPACE = re.compile(r" (?=\s|$)")
_UNIT_START = re.compile(r" (?=\S)")
_MARKS = frozenset(".,;:!?")
_LATIN = range(0x250)


class TextEncoder:
    """Token ids of texts, as little-endian bytes of ``dtype``.

    Running text repeats its words, so ids are remembered by word (up to
    ``most_words``; common words are met, and kept, early).  Words are encoded
    by the tokenizers library.  A text that spells a special token goes to the
    library whole, which gives that token's id.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.model = self.tokenizer.model
        self.most_words = most_words
        self.known: dict[str, bytes] = {}
        # Case makes no difference to a tokenizer that lower-cases its input.
        self.fold = self._fresh(["QX"]) == self._fresh(["qx"])
        self.marks = dict(zip(sorted(_MARKS), self._fresh(sorted(_MARKS))))
        self.letters, self.before = self._latin()
        self.latin = frozenset(map(chr, self.letters))

    def _fresh(self, texts: list[str]) -> list[bytes]:
        return [array(self.code, e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _latin(self) -> tuple[dict[int, str], str | None]:
        """How the tokenizer spells each Latin letter, and the space before a word.

        A word of such letters is one piece to the tokenizer, so its ids can
        come from the merge model alone, several times faster.  The second value
        is None when trial words show that this tokenizer works differently.
        """
        def spelled(text: str) -> str:
            text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
            return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

        if not self.tokenizer.pre_tokenizer:
            return {}, None
        # Letters that turn into several characters would end a piece.
        letters = {c: spelled(chr(c)) for c in _LATIN if chr(c).isalpha() and chr(c).lower().isalpha()}
        before = spelled(" a")[:-1]
        trial = ["the", "Meterstand", "qxzv", "größe", "çaÉñø", "Łaß"]
        same = [self._ids_of(before + w.translate(letters)) for w in trial] == self._fresh([f" {w}" for w in trial])
        return letters, before if same else None

    def _ids_of(self, spelling: str) -> bytes:
        return array(self.code, [t.id for t in self.model.tokenize(spelling)]).tobytes()

    def _after_space(self, words: set[str]) -> dict[str, bytes]:
        latin = {w for w in words if self.latin.issuperset(w)} if self.before is not None else set()
        found = {w: self._ids_of(self.before + w.translate(self.letters)) for w in latin}
        rest = list(words - latin)
        found.update(zip(rest, self._fresh([f" {w}" for w in rest])))
        return found

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words that follow a space."""
        stems = {w: w[:-1] for w in words if len(w) > 1 and w[-1] in _MARKS and w[-2].isascii() and w[-2].isalpha()}
        found = self._after_space((words - stems.keys()) | {s for s in stems.values() if s not in self.known})
        for word, stem in stems.items():
            found[word] = (found.get(stem) or self.known[stem]) + self.marks[word[-1]]
        if len(self.known) < self.most_words:
            self.known.update(found)
        return found

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        whole = text
        if self.fold:
            text = text.encode().lower().decode()  # A-Z only
        if any(mark in whole or mark in text for mark in self.special):
            return self._fresh([whole])[0]
        units = _UNIT_START.split(text) if _ODD_SPACE.search(text) else text.split(" ")
        ids = list(map(self.known.get, units))
        ids[0] = self._fresh([units[0]])[0] if units[0] else b""
        if None in ids:
            found = self._learn({u for u, i in zip(units, ids) if i is None})
            ids = [found[u] if i is None else i for u, i in zip(units, ids)]
        return b"".join(ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per file and Python worker."""
    return TextEncoder(path)
