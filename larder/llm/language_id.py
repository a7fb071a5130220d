"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut the word into
pieces (the forward algorithm), so no single segmentation has to be right; a
text's is the product over its words.  The piece probabilities are learnt from
labelled texts by expectation-maximisation: each round is one Spark job that
counts, per language, how often each piece is expected to be used.

A text that is null or has no letter gets the language ``und`` and score 0.
Equally likely languages go to the first by name.  Rows without a language, or
without letters, teach nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text_arrays import STEP, slices

UNKNOWN = "und"
#: Letters are read in runs of this many at most; longer runs count as several words.
LETTERS = regex.compile(r"[\p{L}\p{M}]{1,24}")
LETTER = regex.compile(r"\p{L}")
LONGEST_PIECE = 8
#: Probability of a letter that no piece covers, and the weight each piece has before any count.
FLOOR, PRIOR_COUNT = 1e-7, 0.1
#: Labelled texts that each language's piece probabilities are learnt from, at most about this many.
TRAINING_ROWS = 4_000
CACHED_WORDS = 200_000
#: Rows are picked by a hash below this.
HASHES = 1 << 62


class Pieces:
    """Finds vocabulary pieces in many words at once, by rolling hashes of their letters."""

    def __init__(self, vocabulary: list[str]):
        self.vocabulary = vocabulary
        keys = np.array([list(self.keys(self.letters(p)))[-1][0, 0] for p in vocabulary], np.uint64)
        self.order = np.argsort(keys)
        self.sorted = keys[self.order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[keys >> np.uint64(44)] = True

    @staticmethod
    def letters(*words: str) -> np.ndarray:
        return np.array(words).view("<u4").reshape(len(words), -1)

    @staticmethod
    def keys(letters: np.ndarray) -> Iterator[np.ndarray]:
        """For each length from 1, the hash of the letters that begin at each place."""
        h = np.zeros(letters.shape, np.uint64)
        for size in range(min(LONGEST_PIECE, letters.shape[1])):
            h = (h[:, : letters.shape[1] - size] + letters[:, size:]) * np.uint64(STEP)
            yield h

    def find(self, words: list[str]) -> Lattice:
        """Every piece in every word; letters that are no piece by themselves have the number -1."""
        letters = self.letters(*words)
        found = []
        for size, h in enumerate(self.keys(letters), 1):
            row, start = np.nonzero(self.seen[h >> np.uint64(44)])
            h = h[row, start]
            at = np.minimum(np.searchsorted(self.sorted, h), len(self.sorted) - 1)
            real = self.sorted[at] == h
            row, start, piece = row[real], start[real], self.order[at[real]]
            if size == 1:
                other = letters != 0
                other[row, start] = False
                row, start = (np.concatenate(x) for x in zip((row, start), np.nonzero(other)))
                piece = np.concatenate([piece, np.full(np.count_nonzero(other), -1)])
            found.append((row, start, start + size, piece))
        row, start, end, piece = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(start.astype(np.int8), kind="stable")
        return Lattice(np.array([len(w) for w in words]), row[order], start[order], end[order], piece[order])


@dataclass
class Lattice:
    """Pieces of words, by first letter: the word's row, the first letter, the letter after the last, the piece."""

    lengths: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Sum over all segmentations of each word's beginnings; a column for each language."""
        out = np.zeros((len(self.lengths), self.lengths.max() + 1, probabilities.shape[1]))
        out[:, 0] = 1
        cuts = np.searchsorted(self.start, np.arange(self.lengths.max() + 1))
        for i, now in enumerate(map(slice, cuts, cuts[1:])):  # no word has two pieces with the same start and end
            out[self.row[now], self.end[now]] += out[self.row[now], i] * probabilities[self.piece[now]]
        return out

    def whole(self, forward: np.ndarray) -> np.ndarray:
        return forward[np.arange(len(self.lengths)), self.lengths]

    def expected(self, probabilities: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``times`` copies of each word, in one language."""
        forward = self.forward(probabilities)
        backward = np.zeros(forward.shape[:2])
        backward[np.arange(len(self.lengths)), self.lengths] = times / self.whole(forward)[:, 0]
        for j in range(self.lengths.max(), 0, -1):
            now = self.end == j
            backward[self.row[now], self.start[now]] += backward[self.row[now], j] * probabilities[self.piece[now], 0]
        share = forward[self.row, self.start, 0] * probabilities[self.piece, 0] * backward[self.row, self.end]
        return np.bincount(self.piece % len(probabilities), share, len(probabilities))[:-1]


@dataclass
class LanguageModel:
    languages: list[str]
    prior: list[float]
    pieces: Pieces
    #: A row for each piece, and a last one for letters that no piece covers; a column for each language.
    probabilities: np.ndarray


def letter_pieces(tokens) -> list[str]:
    """Lower-case letter pieces of a byte-level vocabulary; a leading blank marks the start of a word."""
    found = set()
    for token in tokens:
        try:
            piece = token.decode("utf-8").lower()
        except UnicodeDecodeError:
            continue
        if regex.fullmatch(r" ?[\p{L}\p{M}]+", piece) and len(piece) <= LONGEST_PIECE:
            found.add(piece)
    return sorted(found)


def words_of(text: str | None) -> list[str]:
    """Runs of letters with their marks; none where a text has marks alone."""
    return [" " + w for w in LETTERS.findall(text.lower())] if text and LETTER.search(text) else []


def fit(labelled: DataFrame, vocabulary: list[str], rounds: int = 2, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang``: all rows of a language, or about ``max_rows`` picked by a hash where it has more."""
    # Copies of a text differ in other columns, so that they are picked one by one; maps have no hash.
    key = F.pmod(F.xxhash64(*[c for c, kind in labelled.dtypes if "map<" not in kind]), F.lit(HASHES))
    labelled = labelled.select("text", "lang", key.alias("key")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages, total = sorted(counts), sum(counts.values())
    pieces = Pieces(vocabulary)
    model = np.full((len(vocabulary) + 1, max(len(languages), 1)), 1 / len(vocabulary))
    model[-1] = FLOOR
    if not languages:
        return LanguageModel([UNKNOWN], [0.0], pieces, model)
    below = labelled.sparkSession.createDataFrame([(lang, min(HASHES, HASHES * max_rows // n)) for lang, n in counts.items()], "lang string, below bigint")
    sample = labelled.join(F.broadcast(below), "lang").where("key < below").select("text", "lang")
    for _ in range(rounds):
        shared = sample.sparkSession.sparkContext.broadcast((pieces, model))

        def count(batches):
            pieces, model = shared.value
            words: dict[str, Counter] = {}
            for batch in batches:
                for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                    words.setdefault(lang, Counter()).update(words_of(text.as_py()))
            for lang, seen in words.items():
                sums, k = np.zeros(len(model) - 1), languages.index(lang)
                for part in in_parts(list(seen)):
                    sums += pieces.find(part).expected(model[:, k : k + 1], np.array([seen[w] for w in part]))
                used = np.flatnonzero(sums)
                yield pa.record_batch(
                    {"lang": pa.array([k] * len(used), pa.int32()), "piece": pa.array(used, pa.int32()), "times": pa.array(sums[used])}
                )

        sums = sample.mapInArrow(count, "lang int, piece int, times double").groupBy("lang", "piece").agg(F.sum("times").alias("times"))
        times = np.full((len(vocabulary), len(languages)), PRIOR_COUNT)
        for row in sums.toLocalIterator():  # a row for each language and vocabulary piece at most
            times[row["piece"], row["lang"]] += row["times"]
        model = np.vstack([times / times.sum(axis=0), model[-1:]])
    return LanguageModel(languages, [math.log(counts[lang] / total) for lang in languages], pieces, model)


def in_parts(words: list[str], size: int = 5_000) -> Iterator[list[str]]:
    """Words of similar lengths together, since a part takes the width of its longest."""
    words = sorted(words, key=len)
    for a in range(0, len(words), size):
        yield words[a : a + size]


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the prediction's probability among the model's languages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        model = shared.value
        place: dict[str, int] = {}
        table = np.empty((CACHED_WORDS, len(model.languages)))
        for part in (part for batch in batches for part in slices(with_text(batch), max_bytes=1 << 20)):
            texts = [words_of(text.as_py()) for text in part.column("text")]
            new = set().union(*texts).difference(place)
            if len(place) + len(new) > len(table):
                place.clear()
                new = set().union(*texts)
                table = np.empty((max(CACHED_WORDS, len(new)), len(model.languages)))
            for few in in_parts(list(new)):
                lattice = model.pieces.find(few)
                rows = range(len(place), len(place) + len(few))
                table[rows] = np.log(lattice.whole(lattice.forward(model.probabilities)))
                place.update(zip(few, rows))
            best, scores = [], []
            for words in texts:
                total = table[[place[w] for w in words]].sum(axis=0) + model.prior
                k = int(total.argmax())
                best.append(model.languages[k] if words else UNKNOWN)
                scores.append(float(1 / np.exp(total - total[k]).sum()) if words else 0.0)
            yield pa.record_batch({"row": part.column("row"), "lang_pred": pa.array(best, pa.string()), "score": pa.array(scores, pa.float64())})

    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        """The text is read from the row, so that it is sent once."""
        return batch.append_column("text", batch.column("row").field(at))

    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    at = columns.index("text")
    rows = docs.select(F.struct(*columns).alias("row"))
    found = rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
    return found.select("row.*", "lang_pred", "score")
