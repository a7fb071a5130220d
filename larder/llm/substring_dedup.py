"""Removal of passages that repeat across documents, exact to the word.

A repeat is a run of ``length`` words of one document that also begins in a
document with a smaller ``doc_id``.  Every word that a repeat covers goes.

Seed: each run of ``length`` words has an anchor, the least hashed group of
``SEED_WORDS`` words in it, so equal runs have equal anchors.  Documents meet on
anchors, and anchors of a single document end there.  Extend: an anchor is read
with the words around it on both sides, as far as a run can reach.  Documents
that agree on all of them keep the passage in the first document only, which
settles copies without comparing pairs.  Where the surroundings differ, the runs
of the first document of each kind are compared one by one, so that the repeat
found is the longest one.

Words are runs of characters other than ASCII white space, compared as they are.
Texts that are null or shorter than ``length`` words repeat nothing, and a passage
that repeats inside one document only stays.  Documents without ``doc_id`` are
neither searched nor changed.  Rows that share a ``doc_id`` count as one document.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.hot_keys import join_groups
from larder.llm.text_arrays import Sequences, Words, grams, packed_texts, signed, slices, split_words, unpack
from larder.session import fresh_path, remove_own_folder

SEED_WORDS = 8
COVERED, TO_COMPARE = 0, 1


def first_least(values: np.ndarray, n: int) -> np.ndarray:
    """Where the least of each ``n`` consecutive values is, the first of equal ones; in a few arrays of their size."""
    at, width = np.arange(len(values)), 1
    while width < n:
        step = min(width, n - width)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        width += step
    return at


def anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run of ``length`` words inside one text: its first word, its anchor's first word; and all seeds."""
    seeds = grams(words.hashes, SEED_WORDS)
    runs = len(words.hashes) - length + 1
    if runs < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), seeds
    end = np.repeat(words.first[1:], np.diff(words.first))
    starts = np.flatnonzero(np.arange(runs) + length <= end[:runs])
    return starts, first_least(seeds, length - SEED_WORDS + 1)[starts], seeds


def seed_table(docs: DataFrame, length: int) -> DataFrame:
    """``(seed, around, doc_id, place)``: each anchor, its surroundings' hash, and its place among the document's words."""

    def find(batches):
        for batch in batches:
            for part in slices(batch, max_bytes=1 << 20):
                words = split_words(part.column("text"))
                _, at, seeds = anchors(words, length)
                at = np.unique(at)
                text = words.text_of_word()[at]
                low = np.maximum(at - (length - SEED_WORDS), words.first[text])
                high = np.minimum(at + length, words.first[text + 1])
                around = Sequences(words.hashes).hash(low, high) + (at - low).astype(np.uint64)
                yield pa.record_batch(
                    {
                        "seed": signed(seeds[at]),
                        "around": signed(around),
                        "doc_id": part.column("doc_id").take(pa.array(text)),
                        "place": pa.array((at - words.first[text]).astype(np.int32)),
                    }
                )

    return docs.where("doc_id IS NOT NULL").mapInArrow(find, "seed bigint, around bigint, doc_id bigint, place int")


def run_table(marked: DataFrame, length: int) -> DataFrame:
    """``(seed, run, doc_id, place)`` for every run whose anchor is among the document's ``marks``."""

    def find(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                words = split_words(unpack(part.column("packed"), part.column("size")))
                starts, at, seeds = anchors(words, length)
                marks = part.column("marks")
                wanted = np.zeros(len(words.hashes) + 1, bool)
                wanted[np.repeat(words.first[:-1], marks.value_lengths()) + marks.flatten().to_numpy()] = True
                starts, at = starts[wanted[at]], at[wanted[at]]
                text = words.text_of_word()[starts]
                yield pa.record_batch(
                    {
                        "seed": signed(seeds[at]),
                        "run": signed(Sequences(words.hashes).hash(starts, starts + length)),
                        "doc_id": part.column("doc_id").take(pa.array(text)),
                        "place": pa.array((starts - words.first[text]).astype(np.int32)),
                    }
                )

    return marked.mapInArrow(find, "seed bigint, run bigint, doc_id bigint, place int")


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, low, high)``: word ranges that repeats cover; they may overlap and pass the text's end."""
    spark, reach = docs.sparkSession, length - SEED_WORDS
    path = fresh_path(spark, "seeds")
    seed_table(docs, length).write.parquet(path)
    seeds = spark.read.parquet(path)
    seen_in = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")]
    shared = seeds.groupBy("seed").agg(*seen_in, (F.min("around") < F.max("around")).alias("several"))
    seeds = join_groups(seeds, shared, ["seed"], "first < last").drop("first", "last").checkpoint()
    remove_own_folder(spark, path)
    seeds = join_groups(seeds, seeds.groupBy("seed", "around").agg(*seen_in), ["seed", "around"])
    seeds = seeds.where("doc_id > first OR several").withColumn("kind", F.when(F.expr("doc_id > first"), COVERED).otherwise(TO_COMPARE))
    seeds = seeds.select("doc_id", "place", "kind").checkpoint()
    covered = seeds.where(F.col("kind") == COVERED).select(
        "doc_id", F.greatest(F.col("place") - reach, F.lit(0)).alias("low"), (F.col("place") + length).alias("high")
    )
    marks = seeds.where(F.col("kind") == TO_COMPARE).groupBy("doc_id").agg(F.collect_list("place").alias("marks"))
    runs = run_table(packed_texts(docs, "doc_id").join(marks.hint("shuffle_hash"), "doc_id"), length).checkpoint()
    later = join_groups(runs, runs.groupBy("seed", "run").agg(*seen_in), ["seed", "run"], "first < last").where("doc_id > first")
    return covered.union(later.select("doc_id", F.col("place").alias("low"), (F.col("place") + length).alias("high")))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without the words that repeats cover, with ``n_words`` before and ``n_removed``.

    The layout of what stays is kept; texts without repeats stay as they are.
    """
    spans = repeated_spans(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), length)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.shiftleft(F.col("low").cast("bigint"), 32) + F.col("high")).alias("spans"))
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.struct(*[c for c in columns if c != "text"]).alias("rest"), "text")

    def cut(batches):
        for batch in batches:
            out = []
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                for text, spans in zip(unpack(part.column("packed"), part.column("size")), part.column("spans")):
                    text, removed = text.as_py(), 0
                    n = len(text.split()) if text else 0
                    if spans.is_valid:
                        keep = np.ones(n, bool)
                        for span in spans.as_py():
                            keep[span >> 32 : span & 0xFFFFFFFF] = False
                        removed = n - int(keep.sum())
                        words = re.findall(rb"\S+\s*", text)
                        text = b"".join([words[i] for i in np.flatnonzero(keep)])
                    out.append((text, n, removed))
            if out:
                texts, words, removed = zip(*out)
                counts = {"n_words": pa.array(words, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
                yield pa.record_batch({"rest": batch.column("rest"), "text": pa.array(texts, pa.binary()).cast(pa.string()), **counts})

    kept = packed_texts(rows, "doc_id", "rest").join(spans.hint("shuffle_hash"), "doc_id", "left")
    kept = kept.mapInArrow(cut, f"rest {rows.schema['rest'].dataType.simpleString()}, text string, n_words bigint, n_removed bigint")
    return kept.select("rest.*", "text", "n_words", "n_removed").select(*columns, "n_words", "n_removed")
