"""Fast coding of texts inside Arrow-batched tasks.

Natural text repeats its words, so a text is cut at blanks and line feeds and
every piece is coded once per worker; afterwards it is a dictionary look-up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Words, in lower-cased text, of the rules that separate at ASCII punctuation.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Words of the rules that separate at ASCII white space only.
SPACED = re.compile(r"[^\x20\x09-\x0D]+")

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def ascii_lower(text: str) -> str:
    """Lower-case A-Z and leave every other character as it is."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


_KEPT: dict = {}


def kept_table(key, make: Callable):
    """The table under ``key`` that an earlier task of this worker made, or a new one.

    A worker keeps the latest table alone, so those of operators that ran
    before don't add up.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


class TextCoder(dict):
    """Code texts as arrays: ``code(piece)`` gives the bytes of one piece between blanks.

    At most ``limit`` pieces are remembered, and none of over 64 characters,
    so memory stays bounded whatever the corpus holds.
    """

    def __init__(self, code: Callable[[str], bytes], dtype, limit: int = 400_000):
        super().__init__()
        _KEPT.clear()  # of another operator; a worker holds one table at a time
        self.code, self.dtype, self.limit = code, np.dtype(dtype), limit

    def __missing__(self, piece: str) -> bytes:
        coded = self.code(piece)
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = coded
        return coded

    def array(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, self.dtype)
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), self.dtype)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in runs of few rows, so that few texts are Python strings at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
