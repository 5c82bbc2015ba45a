"""Tell a text's language by unigram probabilities of word pieces, summed over all segmentations.

The pieces come from a public vocabulary and are the same for every language;
only their probabilities are learned, by expectation maximisation.  A word's
probability is the sum over all ways to cut it into pieces, so no single
segmentation has to be right.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkops.llm.texts import kept_table
from parkops.session import shared_dir

_LETTERS = re.compile(r"[^\W\d_]+")
#: Longer runs of letters are scored in parts of so many characters.
_PART = 24
#: Probability of a character that no piece covers.
_STRANGE = 1e-9


class Model(NamedTuple):
    languages: list[str]
    prior: np.ndarray  # log share of each language among the training documents
    pieces: list[str]
    chances: np.ndarray  # a row per piece and one for strange characters, a column per language
    key: str = ""  # tells models apart


def read_pieces(path: str, longest: int = 12) -> list[str]:
    """The vocabulary's pieces that consist of letters, lower-cased; word starts are marked by a blank."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {vocabulary.id_to_piece(i).replace("▁", " ").lower() for i in range(vocabulary.vocab_size())}
    return sorted(x for x in pieces if len(x) <= longest and (x.strip().isalpha() or x == " "))


def _words(text: str) -> list[str]:
    found = _LETTERS.findall(text.lower())
    if text.isascii():
        return found
    # signs such as a raised 2 or a half count as part of a word in the pattern, but are no letters
    return [part for word in found for part in ([word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split())]


def _parts(word: str) -> list[str]:
    word = f" {word}"
    return [word[i:i + _PART] for i in range(0, len(word), _PART)]


@cache
def _cuts(size: int, longest: int) -> list[tuple[int, int]]:
    """Start and end of every piece that a part of ``size`` characters can hold."""
    return [(start, end) for end in range(1, size + 1) for start in range(max(0, end - longest), end)]


class _Pieces:
    """Find the numbers of pieces by 64-bit codes of their letters, for many words at once."""

    FACTOR = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: list[str]):
        self.none, self.longest = len(pieces) + 1, max(map(len, pieces), default=1)
        codes, sizes = np.empty(len(pieces), np.uint64), np.array([len(x) for x in pieces])
        for size in set(sizes.tolist()):
            own = np.flatnonzero(sizes == size)
            codes[own] = self._codes(np.array([pieces[i] for i in own]), _cuts(size, size))[_cuts(size, size).index((0, size))]
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.marks = np.zeros(1 << 20, bool)  # rules most strings out at once
        self.marks[self._mark(codes)] = True

    def _mark(self, codes: np.ndarray) -> np.ndarray:
        return (codes * self.FACTOR) >> np.uint64(44)

    def _codes(self, parts: np.ndarray, cuts: list[tuple[int, int]]) -> np.ndarray:
        """The code of each cut in each part; a longer cut continues the one before with the same start."""
        letters = parts.view(np.uint32).reshape(len(parts), -1).T.astype(np.uint64)
        found, latest = np.zeros((len(cuts), len(parts)), np.uint64), {}
        for k, (start, end) in enumerate(cuts):
            found[k] = letters[end - 1] if end - start == 1 else found[latest[start]] * self.FACTOR + letters[end - 1]
            latest[start] = k
        return found

    def by_size(self, parts: list[str]) -> Iterator[tuple[np.ndarray, list[tuple[int, int]], np.ndarray]]:
        """The parts of one size at a time: where they stand, their cuts, and for each cut the number of its piece in each part.

        The number after the last piece's is that of strange characters, the next one says that there is no such piece.
        """
        sizes, letters = np.fromiter(map(len, parts), int, len(parts)), np.array(parts, f"U{_PART}")
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            cuts = _cuts(size, self.longest)
            codes = self._codes(letters[own].astype(f"U{size}"), cuts)
            pieces = np.full(codes.shape, self.none, np.int32)
            rows = np.flatnonzero(self.marks[self._mark(codes)])
            at = np.minimum(np.searchsorted(self.codes, codes.ravel()[rows]), len(self.codes) - 1)
            same = self.codes[at] == codes.ravel()[rows]
            pieces.ravel()[rows[same]] = self.order[at[same]]
            single = [k for k, (start, end) in enumerate(cuts) if end - start == 1]
            pieces[single] = np.minimum(pieces[single], self.none - 1)
            yield own, cuts, pieces


def _forward(cuts: list[tuple[int, int]], chances: np.ndarray) -> list[np.ndarray]:
    """For each end the summed probability of all segmentations up to there; ``chances`` has a row per cut."""
    sums = [np.ones(chances.shape[1:])] + [np.zeros(chances.shape[1:]) for _ in range(cuts[-1][1])]
    for (start, end), chance in zip(cuts, chances):
        sums[end] += sums[start] * chance
    return sums


def _backward(cuts: list[tuple[int, int]], chances: np.ndarray) -> list[np.ndarray]:
    """For each start the summed probability of all segmentations from there on."""
    sums = [np.zeros(chances.shape[1:]) for _ in range(cuts[-1][1])] + [np.ones(chances.shape[1:])]
    for (start, end), chance in zip(reversed(cuts), chances[::-1]):
        sums[start] += chance * sums[end]
    return sums


def _with_none(chances: np.ndarray) -> np.ndarray:
    return np.concatenate([chances, np.zeros((1, chances.shape[1]))])


def _expect(languages: list[str], pieces: list[str], chances: np.ndarray):
    """Expected uses of each piece per language, given how often each word occurs."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, padded = _Pieces(pieces), _with_none(chances)
        uses = np.zeros(padded.size)
        for batch in (whole.slice(at, 2_500) for whole in batches for at in range(0, whole.num_rows, 2_500)):
            cut = [(languages.index(lang), part, n) for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)) for part in _parts(word)]
            own, parts, times = zip(*cut)
            own, times = np.array(own), np.array(times)
            for rows, cuts, piece in known.by_size(parts):
                chance = padded[piece, own[rows]]
                before, after = _forward(cuts, chance), _backward(cuts, chance)
                each = times[rows] / before[-1]
                share = np.stack([before[start] * x * after[end] * each for (start, end), x in zip(cuts, chance)])
                uses += np.bincount((piece * len(languages) + own[rows]).ravel(), share.ravel(), len(uses))
        used = np.flatnonzero(uses[:len(pieces) * len(languages)])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["place", "n"])
    return expect


def learn_languages(labelled: DataFrame, vocabulary_path: str, rounds: int = 3) -> Model:
    """Learn from all of ``labelled`` (text, lang).

    Rows without a text or a language teach nothing.  The driver receives a
    number per language and vocabulary piece.
    """
    shared_dir(labelled.sparkSession)
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages, names = sorted(counts), read_pieces(vocabulary_path)
    prior = np.log(np.array([counts[x] for x in languages], float) / max(1, sum(counts.values())))
    if not languages:
        return Model([], prior, [], np.empty((0, 0)))
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    words = (rows.select("lang", F.explode(letters).alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
             .repartition(labelled.sparkSession.sparkContext.defaultParallelism, "word").checkpoint())
    strange = np.full((1, len(languages)), _STRANGE)
    chances = np.concatenate([np.full((len(names), len(languages)), 1 / len(names)), strange])
    for _ in range(rounds):
        uses = words.mapInArrow(_expect(languages, names, chances), "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full(len(names) * len(languages), 0.01)
        counts[uses["place"].to_numpy()] += uses["n"].to_numpy()
        counts = counts.reshape(len(names), -1)
        chances = np.concatenate([counts / counts.sum(axis=0), strange])
    return Model(languages, prior, names, chances, uuid.uuid4().hex)


class _Words(dict):
    """The log probabilities of words in each language, as 32-bit floats; at most about ``limit`` words are remembered."""

    def __init__(self, model: Model, limit: int = 400_000):
        super().__init__()
        self.model, self.limit, self.pieces, self.long = model, limit, _Pieces(model.pieces), []
        self.chances = _with_none(model.chances) if model.languages else model.chances

    def learn(self, words: set[str]) -> None:
        """Add what isn't known of ``words``."""
        if len(self) > self.limit:
            self.clear()
        unknown = [x for x in words if x not in self]
        for new in (unknown[at:at + 4_000] for at in range(0, len(unknown), 4_000)):
            parts = [x for word in new for x in _parts(word)]
            logs = np.empty((len(parts), len(self.model.languages)))
            for rows, cuts, piece in self.pieces.by_size(parts):
                logs[rows] = np.log(_forward(cuts, self.chances[piece])[-1])
            counts = np.fromiter(map(len, new), int, len(new)) // _PART + 1  # a blank stands before each word
            data, size = np.add.reduceat(logs, np.cumsum(counts) - counts).astype("<f4").tobytes(), 4 * logs.shape[1]
            self.update(zip(new, [data[i:i + size] for i in range(0, len(data), size)]))
            self.long += [x for x in new if len(x) > 64]

    def forget_long(self) -> None:
        """Drop the words of over 64 letters, so that memory stays bounded whatever the texts hold."""
        for word in self.long:
            self.pop(word, None)
        self.long.clear()


def identify_language(documents: DataFrame, model: Model, text: str = "text", guess: str = "language") -> DataFrame:
    """Add the struct ``guess``: lang, the likeliest learned language, score, its probability among them, and fit.

    ``fit`` is the mean log probability of a letter in that language: it tells
    how well the language explains the text, whatever the others do.

    A text that is null or has no letter gets ``und``, 0 and null, and so does
    every text if nothing was learned.  The whole text counts, whatever its length;
    repeated rows are judged alike; of equally likely languages the first by name
    counts; a column called as ``guess`` is replaced, other columns stay as they
    are; an empty table gives no rows.
    """
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = kept_table(model.key, lambda: _Words(model))  # later tasks know the words of earlier ones
        for texts in batches:
            langs, scores, fits = [], [], []
            for at in range(0, len(texts), 256):
                found = [_words(text.as_py() or "") if model.languages else [] for text in texts[at:at + 256]]
                known.learn(set().union(*found))
                for words in found:
                    logs = np.frombuffer(b"".join(map(known.__getitem__, words)), "<f4").reshape(len(words), -1 if words else 1)
                    total = model.prior + logs.sum(axis=0, dtype=float) if words else np.zeros(1)
                    langs.append(model.languages[int(total.argmax())] if words else "und")
                    scores.append(float(1 / np.exp(total - total.max()).sum()) if words else 0.0)
                    fits.append(float(logs[:, total.argmax()].sum(dtype=float)) / sum(map(len, words)) if words else None)
                known.forget_long()
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(fits, pa.float64())], ["lang", "score", "fit"])
    # marked as nondeterministic so that a filter on the guess doesn't judge each text again, in a second worker
    return documents.withColumn(guess, F.arrow_udf(judge, "struct<lang: string, score: double, fit: double>").asNondeterministic()(F.col(text)))


def least_fits(judged: DataFrame, model: Model, guess: str = "language", enough: int = 20) -> dict[str, float]:
    """For each learned language the least ``fit`` of a text that is written in it.

    ``judged`` holds the labels (lang) and what ``identify_language`` added as
    ``guess``; every text counts whose label it found.  The limit lies three
    times as far below the median as the first percentile, so that names, code
    and passages in another language don't count against a text.  Fewer than
    ``enough`` documents set no limit.
    """
    right = judged.where(F.col(guess).lang == F.col("lang")).select("lang", F.col(guess).fit.alias("fit"))
    found = right.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("fit", [0.01, 0.5]).alias("fits")).collect()
    known = {r.lang: r.fits[1] - 3 * (r.fits[1] - r.fits[0]) for r in found if r.n >= enough}
    return {lang: known.get(lang, float("-inf")) for lang in model.languages}
