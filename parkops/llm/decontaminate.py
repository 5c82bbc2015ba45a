"""Find and remove passages of benchmark items in training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from parkops.llm.texts import WORD, TextCoder, ascii_lower
from parkops.session import shared_dir

_LEAKS = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("beyond", pa.int64())]))),
                    ("items", pa.list_(pa.string())), ("clean", pa.string())])


class Windows:
    """The n-grams of some benchmark items, over codes that stand for their words."""

    def __init__(self, items: list[tuple[str | None, str | None]], n: int):
        self.codes: dict[str, int] = {}
        self.items: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = [self.codes.setdefault(w, len(self.codes) + 1) for w in WORD.findall(ascii_lower(text or ""))]
            size = min(n, len(words))
            for at in range(len(words) - size + 1 if size else 0):
                self.items[size][np.array(words[at:at + size], "<u4").tobytes()].add(item)
        self.items = {size: dict(windows) for size, windows in self.items.items()}

    def code(self, piece: str) -> bytes:
        return np.array([self.codes.get(w, 0) for w in WORD.findall(ascii_lower(piece))], "<u4").tobytes()

    def find(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set]:
        """The word spans of all occurrences, and the items whose windows occur."""
        known, found, items = np.concatenate([[0], np.cumsum(words != 0)]), [], set()
        for size, windows in self.items.items():
            for at in np.flatnonzero(known[size:] - known[:-size] == size).tolist() if len(words) >= size else ():
                if hit := windows.get(words[at:at + size].tobytes()):
                    found.append((at, at + size))
                    items |= hit
        return found, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, beyond in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(beyond, out[-1][1]))
        else:
            out.append((first, beyond))
    return out


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the characters from each span's first to its last word."""
    places = [m.span() for m in WORD.finditer(ascii_lower(text))]
    kept, at = [], 0
    for first, beyond in spans:
        kept.append(text[at:places[first][0]])
        at = places[beyond - 1][1]
    return "".join([*kept, text[at:]])


def _scan(windows: Windows):
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        coder = TextCoder(windows.code, "<u4")
        for texts, before in batches:
            out = []
            for text, old in zip(texts, before):
                words, old = coder.array(text := text.as_py()), old.as_py() or {"spans": [], "items": []}
                found, items = windows.find(words)
                spans = _merged(found + [(x["first"], x["beyond"]) for x in old["spans"]])
                out.append({"n_words": len(words), "spans": [{"first": a, "beyond": b} for a, b in spans],
                            "items": sorted({*old["items"], *items} - {None}), "clean": _without(text, spans) if spans else None})
            yield pa.array(out, _LEAKS)
    # marked as nondeterministic so that a filter on the leaks doesn't scan each text again, in a second worker
    return F.arrow_udf(scan, from_arrow_type(_LEAKS)).asNondeterministic()


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", leaks: str = "leaks", n: int = 10,
               block_chars: int = 4_000_000) -> DataFrame:
    """Add the struct ``leaks`` (n_words, spans, items, clean) to every row of ``documents``.

    Words are runs of letters and digits, A-Z lower-cased.  A benchmark item
    (item_id, text) gives its windows of ``n`` words, a shorter one a single
    window.  ``spans`` are the document's word ranges inside occurrences,
    ``items`` the sorted ids of items that occur, and ``clean`` is the text
    without the spans (null if there are none).

    The set of windows goes to every task, ``block_chars`` of benchmark text
    at a time; a larger benchmark takes a further pass per block, with the
    rows written to the shared checkpoint folder in between.

    Null and empty texts have no words; repeated rows are judged alike; items
    without an id still mark words but aren't listed; an empty benchmark
    marks nothing.  Other columns stay as they are.
    """
    shared_dir(documents.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("item_text"))
    chars = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    documents = documents.withColumn(leaks, F.lit(None).cast(from_arrow_type(_LEAKS)))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "item_text"), F.lit(blocks)) == block).collect()
        documents = documents.checkpoint() if block else documents
        documents = documents.withColumn(leaks, _scan(Windows([tuple(x) for x in part], n))(F.col(text), F.col(leaks)))
    return documents


def decontaminate(documents: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """``documents`` (text, n_chars and any other columns) without the benchmark passages in their texts.

    Documents that hold nothing else afterwards are dropped; the others,
    those with a null or an empty text too, stay.
    """
    found, own = find_leaks(documents, benchmark, leaks="_leaks", n=n), documents.columns
    clean = F.coalesce(F.col("_leaks.clean"), F.col("text"))
    left = found.where((F.size("_leaks.spans") == 0) | F.col("_leaks.clean").rlike("[0-9A-Za-z\\x{80}-\\x{10FFFF}]"))
    changed = {"text": clean} | ({"n_chars": F.length(clean).cast("long")} if "n_chars" in own else {})
    return left.withColumns(changed).select(own)
