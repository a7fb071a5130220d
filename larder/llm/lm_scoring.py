"""Language-model scores of whole texts, from word counts and a log-frequency Bloom filter of word pairs.

A word's probability mixes its share after the word before it with its share of all
words.  Counts of words are exact.  Those of pairs are quantised: a pair is put into
the filter once for each level up to that of its count, and is probed level by level
until a probe fails.  A pair takes a few bits a level, whatever its words are.

The filter is cut into segments by a hash, so many that each stays small however
large the corpus is.  Documents are dealt to blocks.  A block sends each of its
distinct words and pairs to their segment once, packed, and gets a count or level for
each in the same order.  No task holds more than a block or a segment, and no level
or pair is left out.

A probe may find what was never put in: about one in 150 pairs gets too high a level.

Words are runs of characters other than ASCII white space, with A-Z folded; every
text ends with an end token, so that null and empty texts have one token.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text_arrays import STEP, mix, packed_texts, split_words, unpack
from larder.session import fresh_path

#: Text of a block, and of the corpus for each segment of the filter.
BLOCK_BYTES, SEGMENT_BYTES = 16 << 20, 16 << 20
#: Counts of one level differ by less than this factor.
LEVEL_STEP = 1.5
#: Places of the filter for each entry, and how many of them an entry marks.
PLACES, MARKS = 12, 4
PAIR_WEIGHT = 0.3
END = np.uint64(0x5851F42D4C957F2D)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and where each text's begin; a text's last one is the end."""
    words = split_words(texts, lower=True)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END)
    keep = np.ones(len(out), bool)
    keep[first[1:] - 1] = False
    out[keep] = words.hashes
    return out, first


def pairs(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; a text's first token follows an end."""
    before = np.roll(found, 1)
    before[first[:-1]] = END
    return mix(found * np.uint64(3) ^ mix(before))


def distinct(found: np.ndarray, trains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, each one's count where ``trains`` holds, and the place of every hash among them."""
    values, at = np.unique(found, return_inverse=True)
    return values, np.bincount(at, trains, len(values)).astype(np.int64), at


def levels_of(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, and one more for each further factor of ``LEVEL_STEP``."""
    return 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(LEVEL_STEP) + 1e-9).astype(np.int64)


#: The middle of the counts of each level; level 0 is a pair that was not seen.
LEVEL_COUNTS = np.array([0.0] + [(np.ceil(LEVEL_STEP**j - 1e-9) + np.ceil(LEVEL_STEP ** (j + 1) - 1e-9) - 1) / 2 for j in range(120)])


class CountFilter:
    """A Bloom filter of (hash, level) entries."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        levels = levels_of(counts)
        self.marked = np.zeros(PLACES * int(levels.sum()) + 1, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for places in self.places(hashes[levels >= level], level):
                self.marked[places] = True

    def places(self, hashes: np.ndarray, level: int):
        for i in range(MARKS):
            yield mix(hashes + np.uint64((level * MARKS + i) * STEP % (1 << 64))) % np.uint64(len(self.marked))

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """The highest level up to which every probe of a hash succeeds."""
        found, left, level = np.zeros(len(hashes), np.uint8), np.arange(len(hashes)), 1
        while len(left) and level < len(LEVEL_COUNTS):
            held = np.ones(len(left), bool)
            for places in self.places(hashes[left], level):
                held &= self.marked[places]
            left = left[held]
            found[left] = level
            level += 1
        return found


def short(hashes: np.ndarray) -> np.ndarray:
    """The upper 40 bits of each hash, in five bytes."""
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, 3:])


def whole(data: bytes) -> np.ndarray:
    """Hashes from what :func:`short` gave, their lower bits 0."""
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view(np.uint64).ravel()


def answer(asked: pa.Table) -> pa.Table:
    """Counts of words and levels of pairs for each block that asks a segment, in the order asked."""
    words = [np.frombuffer(x, np.uint64) for x in asked["words"].to_pylist()]
    times = [np.frombuffer(x, np.int32) for x in asked["word_times"].to_pylist()]
    values, counts, at = distinct(np.concatenate(words), np.concatenate(times))
    counts_back = np.split(counts[at], np.cumsum([len(x) for x in words])[:-1])
    pairs = [whole(x) for x in asked["pairs"].to_pylist()]
    seen = [np.frombuffer(x, np.int32) for x in asked["pair_times"].to_pylist()]
    hashes, totals, _ = distinct(np.concatenate(pairs), np.concatenate(seen))
    model = CountFilter(hashes[totals > 0], totals[totals > 0])
    rest = np.zeros(len(asked) - 1, np.int64)
    return pa.table(
        {
            "block": asked["block"],
            "segment": asked["segment"],
            "counts": pa.array([x.tobytes() for x in counts_back], pa.binary()),
            "levels": pa.array([model.levels(x).tobytes() for x in pairs], pa.binary()),
            "n_tokens": np.append(counts.sum(), rest),
            "n_words": np.append((counts > 0).sum(), rest),
        }
    )


def score(docs: DataFrame, training: str) -> DataFrame:
    """Scores of all ``docs`` under a model of those where the SQL condition ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (log10, each word by its own share, add-one) and ``score`` (log10).
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(F.expr(training), F.lit(False)).alias("training"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = np.uint64(total // SEGMENT_BYTES + 1)
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(total // BLOCK_BYTES + 1))
    packed = packed_texts(docs.withColumn("block", block), "doc_id", "block", "training")

    def block_tokens(texts: pa.Table):
        """Tokens, pairs, whether each is for training, and where each text's begin, in parts of a block."""
        for k in range(0, len(texts), 1000):
            part = texts.slice(k, 1000)
            found, first = tokens(unpack(part["packed"].combine_chunks(), part["size"]))
            yield found, pairs(found, first), np.repeat(part["training"].to_numpy(), np.diff(first)), first

    def ask(texts: pa.Table) -> pa.Table:
        words, both, trains, _ = (np.concatenate(x) for x in zip(*block_tokens(texts)))
        rows = {"segment": np.arange(int(segments))}
        for name, found in (("word", words), ("pair", both)):
            values, times, _ = distinct(found, trains)
            order = np.argsort(values % segments, kind="stable")
            cuts = np.searchsorted((values % segments)[order], rows["segment"].astype(np.uint64))[1:]
            sent = values[order] if name == "word" else short(values[order])
            rows[name + "s"] = pa.array([x.tobytes() for x in np.split(sent, cuts)], pa.binary())
            rows[name + "_times"] = pa.array([x.tobytes() for x in np.split(times[order].astype(np.int32), cuts)], pa.binary())
        return pa.table({"block": pa.array(np.full(int(segments), texts["block"][0].as_py())), **rows})

    asked = packed.groupBy("block").applyInArrow(ask, "block bigint, segment bigint, words binary, word_times binary, pairs binary, pair_times binary")
    path = fresh_path(spark, "word_counts")
    columns = "block bigint, segment bigint, counts binary, levels binary, n_tokens bigint, n_words bigint"
    asked.groupBy("segment").applyInArrow(answer, columns).write.parquet(path)
    answers = spark.read.parquet(path)
    seen = answers.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()

    def rate(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("segment")
        parts = list(block_tokens(texts))
        told = []
        for i, column, kind in ((0, "counts", np.int64), (1, "levels", np.uint8)):
            values, at = np.unique(np.concatenate([part[i] for part in parts]), return_inverse=True)
            back = np.empty(len(values), kind)
            back[np.argsort(values % segments, kind="stable")] = np.frombuffer(b"".join(answers[column].to_pylist()), kind)
            told.append(back[at])
        done, out = 0, []
        for found, _, _, first in parts:
            n, level = (x[done : done + len(found)] for x in told)
            done += len(found)
            base = (n + 1) / (seen[0] + seen[1] + 1)
            before = np.roll(n, 1)
            before[first[:-1]] = n[first[1:] - 1]
            share = np.minimum(LEVEL_COUNTS[level] / np.maximum(before, 1), 1)
            mixed = np.where(before > 0, PAIR_WEIGHT * share + (1 - PAIR_WEIGHT) * base, base)
            out.append([np.add.reduceat(x, first[:-1]) for x in (np.ones(len(n), np.int64), (n > 0).astype(np.int64), np.log10(base), np.log10(mixed))])
        size, hits, base, mixed = (np.concatenate(x) for x in zip(*out))
        columns = {"n_tokens": size.astype(np.int64), "n_known": hits.astype(np.int64), "train_tokens": np.full(len(size), seen[0], np.int64)}
        return pa.table({"doc_id": texts["doc_id"], **columns, "base_score": base, "score": mixed})

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return packed.groupBy("block").cogroup(answers.select("block", "segment", "counts", "levels").groupBy("block")).applyInArrow(rate, columns)
