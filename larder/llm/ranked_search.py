"""The best documents for each of a set of search texts, found while the documents stream by.

The search is reversed.  An inverted index over the search texts goes to every
task: which texts hold a term, and how often.  Each document's term counts pass
through it once and add to the scores of the texts that share a term.  A task keeps
no more than the best ``k`` documents of each search text, and these short lists are
merged at the end.

Search texts are taken in blocks, so that an index never outgrows a task.  A first
pass over the documents counts what the term weights need: documents, their terms,
and in how many documents each searched term occurs.

A term is a run of ASCII letters and digits and all other characters beyond ASCII,
with A-Z folded.  Null texts have no terms.  Search texts that share an ``item_id``
count as one text; repeated rows count once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.text_arrays import slices, split_words

#: Text of the searches that are looked for in one pass, about.
BLOCK_BYTES = 4 << 20
#: Scores of documents for items that are added up together, about.
CELLS = 1 << 20
#: How much a term's count is damped, and how much of that follows the document's length (percent).
SATURATION, LENGTH_PART = 12, 25
UNIT = 1_000_000_000

SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Index:
    """``items[first[t]:first[t + 1]]`` hold term ``t``, each ``times`` over."""

    ids: pa.Array
    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    times: np.ndarray


def build_index(searches: pa.Table) -> Index:
    """The terms of all ``text`` and which ``item_id`` they belong to."""
    ids = searches["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    words = split_words(searches["text"].combine_chunks(), lower=True, blank=SEPARATORS)
    terms, at = np.unique(words.hashes, return_inverse=True)
    n = len(ids.dictionary)
    entries, times = np.unique(at * n + ids.indices.to_numpy()[words.text_of_word()], return_counts=True)
    return Index(ids.dictionary, terms, np.searchsorted(entries // max(n, 1), np.arange(len(terms) + 1)), entries % max(n, 1), times)


def searched_terms(texts: pa.Array, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then text, searched term and count for each that occurs."""
    words = split_words(texts, lower=True, blank=SEPARATORS)
    at = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    known = index.terms[at] == words.hashes
    both, count = np.unique(words.text_of_word()[known] * len(index.terms) + at[known], return_counts=True)
    return np.diff(words.first), both // len(index.terms), both % len(index.terms), count


def corpus_counts(docs: DataFrame, index: Index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each searched term."""

    def count(batches):
        n_docs = n_terms = 0
        holding = np.zeros(len(index.terms), np.int64)
        for part in (part for batch in batches for part in slices(batch)):
            size, _, term, _ = searched_terms(part.column("text"), index)
            n_docs, n_terms = n_docs + int((size > 0).sum()), n_terms + int(size.sum())
            holding += np.bincount(term, minlength=len(holding))
        found = np.flatnonzero(holding)
        yield pa.record_batch({"term": pa.array([-2, -1, *found.tolist()]), "n": pa.array([n_docs, n_terms, *holding[found].tolist()], pa.int64())})

    rows = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = {r["term"]: r["n"] for r in rows}
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(t, 0) for t in range(len(index.terms))], np.int64)


def best_rows(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best documents of each item, grouped by item."""
    order = np.lexsort((doc, -score, item))
    return order[np.arange(len(order)) - np.searchsorted(item[order], item[order]) < k]


def best_documents(docs: DataFrame, index: Index, k: int, kind: str) -> DataFrame:
    """``(item_id, doc_id, score)``: the best ``k`` documents of every task for each item of ``index``."""
    n_docs, n_terms, holding = corpus_counts(docs, index)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    n_items, holders = len(index.ids), np.diff(index.first)

    def rank(batches):
        item, doc, score = (np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(n_items, np.int64)
        for part in (part for batch in batches for part in slices(batch)):
            size, text, term, count = searched_terms(part.column("text"), index)
            damping = 100 - LENGTH_PART + (LENGTH_PART * size * n_docs) // max(n_terms, 1)
            gain = weight[term] * ((UNIT * count) // (1000 * count + SATURATION * damping[text]))
            ids, many = part.column("doc_id").to_numpy(), holders[term]
            # A few documents at a time, so that their scores for all items fit a small table.
            cells = np.cumsum(np.maximum(np.bincount(text, many, len(size)), n_items)) // CELLS
            for group in np.split(np.arange(len(size)), np.flatnonzero(np.diff(cells)) + 1):
                own = slice(*np.searchsorted(text, [group[0], group[-1] + 1]))
                each = many[own]
                entry = np.repeat(index.first[term[own]] - np.cumsum(each) + each, each) + np.arange(each.sum())
                total = np.zeros((len(group), n_items), np.int64)
                np.add.at(total, (np.repeat(text[own] - group[0], each), index.items[entry]), np.repeat(gain[own], each) * index.times[entry])
                row, found = np.nonzero(total >= least)
                item, doc, score = np.append(item, found), np.append(doc, ids[group[row]]), np.append(score, total[row, found])
                keep = best_rows(item, doc, score, k)
                item, doc, score = item[keep], doc[keep], score[keep]
                held = np.bincount(item, minlength=n_items)
                full = np.flatnonzero(held == k)
                least[full] = np.maximum(score[np.cumsum(held)[full] - 1], 1)
        yield pa.record_batch({"item_id": index.ids.take(pa.array(item)), "doc_id": doc, "score": score})

    return docs.mapInArrow(rank, f"item_id {kind}, doc_id bigint, score bigint")


def top_documents(docs: DataFrame, searches: DataFrame, k: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents with a score above 0, ties to the smaller ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``searches`` has ``item_id`` and ``text``.  Documents without
    ``doc_id`` take no part.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    searches = searches.select("item_id", "text").where("text IS NOT NULL").distinct()
    kind = searches.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {kind}, doc_id bigint, score bigint")
    blocks = (searches.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        index = build_index(searches.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        if len(index.terms):
            found = found.union(best_documents(docs, index, k, kind))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
