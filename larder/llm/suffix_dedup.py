"""Repeated passages, found through a sorted array of sparse suffixes; exact to the word.

A full suffix array holds a suffix for every word.  This one keeps those that
begin at minimisers: in every run of ``length`` words, the least hashed group of
``SEED_WORDS`` words.  Equal passages keep equal suffixes, a twentieth of all.

Sort: suffixes are ordered over all tasks by the hash of their first words, then
by that of the words around them, as far as a run can reach, then by document.  So
equal ones lie side by side, and a passage with very many copies may fill several
tasks.  Compare: each suffix looks at the nearest one of another document before
and after it, across the borders of tasks too.  If the words around agree, all of
them repeat.  Extend: where neighbours begin alike and then differ, two documents
of each kind are left, and their runs of ``length`` words are looked up among
those of the others, so that the passage ends where the texts part.

Passages that repeat only inside one document are not reported, nor are documents
without ``doc_id``.  Null and short texts have no suffixes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.hot_keys import join_groups
from larder.llm.substring_dedup import SEED_WORDS, anchors, run_table
from larder.llm.text_arrays import Sequences, packed_texts, signed, slices, split_words
from larder.session import fresh_path, remove_own_folder

SUFFIXES = "seed bigint, around bigint, doc_id bigint, place int, high int"
#: What suffixes are sorted by.
ORDER = ("seed", "around", "doc_id")


def suffix_table(docs: DataFrame, length: int) -> DataFrame:
    """The sparse suffixes, with the hash of the words around each and where these end."""

    def find(batches):
        for part in (part for batch in batches for part in slices(batch)):
            words = split_words(part.column("text"))
            _, at, seeds = anchors(words, length)
            at = np.unique(at)
            text = words.text_of_word()[at]
            begin = words.first[text]
            low = np.maximum(at - (length - SEED_WORDS), begin)
            high = np.minimum(at + length, words.first[text + 1])
            around = Sequences(words.hashes).hash(low, high) + (at - low).astype(np.uint64)
            places = {name: pa.array((x - begin).astype(np.int32)) for name, x in (("place", at), ("high", high))}
            yield pa.record_batch({"seed": signed(seeds[at]), "around": signed(around), "doc_id": part.column("doc_id").take(pa.array(text)), **places})

    return docs.mapInArrow(find, SUFFIXES)


def sorted_suffixes(suffixes: DataFrame) -> DataFrame:
    """``suffixes`` in one order over all tasks; ``part`` is the task's place in it."""
    ordered = suffixes.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    return ordered.withColumn("part", F.spark_partition_id()).checkpoint()


def borders(ordered: DataFrame) -> dict[int, tuple]:
    """For each part, the last key before it and the first one after it; one small row a part."""
    ends = ordered.groupBy("part").agg(F.min(F.struct(*ORDER)).alias("low"), F.max(F.struct(*ORDER)).alias("high"))
    rows = sorted(ends.collect())
    lows, highs = [tuple(r.low) for r in rows], [tuple(r.high) for r in rows]
    return {r.part: near for r, near in zip(rows, zip([None, *highs[:-1]], [*lows[1:], None]))}


def compare_run(rows: pa.RecordBatch, before: tuple | None, after: tuple | None) -> pa.RecordBatch:
    """The suffixes that begin like the nearest of another document, or of other surroundings, on either side.

    ``before`` and ``after`` are the keys next to ``rows``, and differ from the keys in them.
    """
    keys = np.stack([rows.column(name).to_numpy() for name in ORDER])
    before, after = before or (~keys[0, 0], 0, 0), after or (~keys[0, -1], 0, 0)
    keys = np.concatenate([np.array([before]).T, keys, np.array([after]).T], axis=1)
    edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
    sizes = np.diff(edges)
    here, last, following = (np.repeat(keys[:, at], sizes, axis=1) for at in (edges[:-1], edges[:-1] - 1, edges[1:]))
    same_last, same_next = ((here[:2] == near[:2]).all(axis=0) for near in (last, following))
    kept = (here[0] == last[0]) | (here[0] == following[0])
    found = {
        "other_doc_id": pa.array(np.where(same_last, last[2], following[2]), mask=~(same_last | same_next)),
        "outermost": pa.array(~(same_last & same_next)),
    }
    columns = {name: rows.column(name) for name in ("seed", "around", "doc_id", "place", "high")}
    return pa.record_batch(columns | found).filter(pa.array(kept))


def compare_neighbours(ordered: DataFrame) -> DataFrame:
    """Suffixes with a neighbour that begins alike.

    ``other_doc_id`` is a neighbour with the same words around, null if there is none.
    ``outermost`` marks the first and the last document of those with the same words around.
    """
    near = borders(ordered)

    def compare(batches):
        held = before = after = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is None:
                before, after = near[batch.column("part")[0].as_py()]
            rows = batch if held is None else pa.concat_batches([held, batch])
            # The last key's rows wait until what follows them is known.
            keys = np.stack([rows.column(name).to_numpy() for name in ORDER])
            changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
            cut = int(changes[-1]) + 1 if len(changes) else 0
            held = rows.slice(cut)
            if cut:
                yield compare_run(rows.slice(0, cut), before, tuple(keys[:, cut]))
                before = tuple(keys[:, cut - 1])
        if held is not None:
            yield compare_run(held, before, after)

    return ordered.mapInArrow(compare, f"{SUFFIXES}, other_doc_id bigint, outermost boolean")


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, n_repeated, passages, other_doc_ids)`` for each document that shares a passage with another.

    ``passages`` are word ranges from 0, the end excluded, with overlapping ones joined.
    ``other_doc_ids`` names one other document for each piece of a passage, not all that have it.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    path = fresh_path(docs.sparkSession, "suffixes")
    suffix_table(docs, length).write.parquet(path)
    ordered = sorted_suffixes(docs.sparkSession.read.parquet(path))
    remove_own_folder(docs.sparkSession, path)
    suffixes = compare_neighbours(ordered).checkpoint()
    whole = suffixes.where("other_doc_id IS NOT NULL").select("doc_id", F.greatest(F.col("place") - (length - SEED_WORDS), F.lit(0)).alias("low"), "high", "other_doc_id")
    ends = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")]
    outermost = suffixes.where("outermost").select("seed", "around", "doc_id", "place")
    kinds = outermost.groupBy("seed").agg(*ends, (F.min("around") < F.max("around")).alias("several"))
    marks = join_groups(outermost, kinds, ["seed"], "first < last AND several").groupBy("doc_id").agg(F.collect_list("place").alias("marks"))
    runs = run_table(packed_texts(docs, "doc_id").join(marks.hint("shuffle_hash"), "doc_id"), length).checkpoint()
    parts = join_groups(runs, runs.groupBy("seed", "run").agg(*ends), ["seed", "run"], "first < last")
    other = F.when(F.expr("doc_id = first"), F.col("last")).otherwise(F.col("first")).alias("other_doc_id")
    parts = parts.select("doc_id", F.col("place").alias("low"), (F.col("place") + length).alias("high"), other)
    found = whole.union(parts)
    spans = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("spans"), F.array_sort(F.collect_set("other_doc_id")).alias("other_doc_ids"))
    join = """aggregate(spans, cast(array() as array<struct<low: int, high: int>>), (done, s) ->
        if(size(done) > 0 AND element_at(done, -1).high >= s.low,
           concat(slice(done, 1, size(done) - 1), array(named_struct('low', element_at(done, -1).low, 'high', greatest(element_at(done, -1).high, s.high)))),
           concat(done, array(s))))"""
    spans = spans.select("doc_id", F.explode(F.array(F.expr(join))).alias("passages"), "other_doc_ids")
    words = F.expr("aggregate(passages, 0, (n, p) -> n + p.high - p.low)")
    return spans.select("doc_id", words.alias("n_repeated"), "passages", "other_doc_ids")
