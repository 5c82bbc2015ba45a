"""Token ids of whole texts by a public word-level BPE vocabulary, at corpus speed.

The vocabulary drops white space, so a text's ids are those of its words in a
row.  Each word is merged once per worker and then looked up; characters for
which that equality isn't certain send the whole text to the tokenizer itself.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

from parkops.llm.texts import kept_table

#: Characters that normalisation may combine with their neighbours.
_WHOLE = re.compile("[\u0130\u0300-\U0010ffff]")


def _byte_letters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordTokens(dict):
    """``ids(text)``: token ids as unsigned 32-bit integers, equal to the tokenizer's own."""

    def __init__(self, path: str, limit: int = 300_000):
        super().__init__()
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = [*(x["content"] for x in spec["added_tokens"]), *"\x1c\x1d\x1e\x1f"]
        self.merge, self.letters, self.limit = self.whole.model.tokenize, _byte_letters(), limit

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():
            coded = self._merged(piece)
        elif piece[:-1].isalpha() and piece[-1] in ".,":
            coded = self[piece[:-1]] + self._merged(piece[-1])
        else:
            parts = self.words.findall(piece)
            coded = b"".join(map(self.__getitem__, parts)) if len(parts) > 1 else self._merged(piece)
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = coded
        return coded

    def _merged(self, word: str) -> bytes:
        shown = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        return array("I", [x.id for x in self.merge(shown)]).tobytes()

    def ids(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, "<u4")
        if not text.isascii() and _WHOLE.search(text) or any(x in text for x in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, text.lower().split())), "<u4")


def word_tokens(path: str) -> WordTokens:
    """One per vocabulary and Python worker, so that later tasks know the words of earlier ones."""
    return kept_table(path, lambda: WordTokens(path))
