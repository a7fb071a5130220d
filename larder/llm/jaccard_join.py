"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with the same set of shingles form one class, which takes part once.
Sets are indexed by their rarest shingles: two sets of the wanted similarity share
at least one of them.  An index entry keeps its position in the set.  All shingles
that two sets share come after their first common one, so the position limits the
size of any partner.  Lists are ordered by size: past that limit the rest of a list
is skipped, and entries left without a possible partner are dropped.

What remains is not compared pair by pair.  One set leads; the others that are close
to it take their links from it, and only sets that are still in different components
are compared later.

Two steps keep this exact.  A parity sketch of each set gives a lower bound for
the number of shingles in which two sets differ, so no similar pair is ever
skipped; and every link is confirmed on the documents' whole texts.

Words are runs of characters other than ASCII white space, with A-Z folded.  A
text with fewer words than a shingle counts as one shingle; a text without words,
or null, has no shingles and no links.  Documents of equal text are always linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.text_arrays import grams, mix, packed_texts, signed, slices, split_words, unpack
from larder.session import fresh_path

#: Sketches have at least this many bits, and at least one for each shingle.
SKETCH_BITS = 64
#: Index lists carry sketches folded to this many bits at most.  Long texts have many entries.
LIST_SKETCH_BITS = 1024
#: Words of sketches that are compared together, about.
SKETCH_WORDS = 1 << 19
#: Shingles this frequent in a slice of text are counted, and the most frequent are indexed last.
FREQUENT, MOST_FREQUENT = 8, 200_000
#: Lists of shingles more frequent than this are dealt out in pairs of parts.
LIST_ROWS = 20_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    found = split_words(texts, lower=True)
    whole = grams(found.hashes, words)
    for a, b in zip(found.first, found.first[1:]):
        yield np.unique(whole[a : b - words + 1]) if b - a >= words else grams(found.hashes[a:b], b - a)[: int(b > a)]


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the corpus' most frequent shingles, rarest first, and how often each occurs.

    This only decides which shingles a set is indexed by.  Any order gives the same links.
    """

    def count(batches):
        for batch in batches:
            for part in slices(batch):
                hashes = [split_words(few.column("text"), lower=True).hashes for few in slices(part, max_bytes=1 << 20)]
                values, times = np.unique(grams(np.concatenate(hashes), words), return_counts=True)
                keep = times >= FREQUENT
                yield pa.record_batch({"shingle": signed(values[keep]), "times": pa.array(times[keep])})

    counts = docs.select("text").mapInArrow(count, "shingle bigint, times bigint").groupBy("shingle").agg(F.sum("times").alias("times"))
    top = counts.orderBy(F.desc("times"), "shingle").limit(MOST_FREQUENT).toPandas()[::-1]
    return top["shingle"].to_numpy(np.int64).view(np.uint64), top["times"].to_numpy(np.int64)


def parity_sketch(s: np.ndarray) -> bytes:
    """For each of a power of two of shares of the hashes, whether the set has an odd number of them."""
    bits = max(SKETCH_BITS, 1 << (len(s) - 1).bit_length()) if len(s) else SKETCH_BITS
    odd = np.bincount((s >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def fold(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches of at most ``words`` 64-bit words, as if made with so few bits."""
    while sketches.shape[1] > words:
        half = sketches.shape[1] // 2
        sketches = sketches[:, :half] ^ sketches[:, half:]
    return sketches


def dealt(shingle: np.uint64, parts: int, own: int) -> np.ndarray:
    """The lists of a frequent shingle for a set of part ``own``: one for each part that it must meet."""
    other = np.arange(parts)
    return mix(shingle ^ mix((np.minimum(own, other) * parts + np.maximum(own, other) + 1).astype(np.uint64)))


def described(docs: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """Each document's number of shingles, a 128-bit name of the set, its index entries and its sketch.

    An entry is a list and a ``limit``, the size of the largest set that its position allows as a partner.
    """
    frequent, times = frequent_shingles(docs, words)
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order, times[order] // LIST_ROWS + 1))
    top, bottom = similarity.numerator, similarity.denominator

    def entries(s: np.ndarray, doc_id: int) -> tuple[np.ndarray, np.ndarray]:
        known, rank, parts = shared.value
        n = len(s)
        size = n - -(-n * top // bottom) + 1 if n else 0
        limit = (top + bottom) * (n - np.arange(size)) // top - n
        if not len(known):
            return s[:size], limit
        at = np.minimum(np.searchsorted(known, s), len(known) - 1)
        found = known[at] == s
        first = np.argsort(np.where(found, rank[at] + 1, 0), kind="stable")[:size]
        split = np.where(found, parts[at], 1)[first]
        if (split == 1).all():
            return s[first], limit
        lists = [dealt(x, k, doc_id % k) if k > 1 else s[i : i + 1] for i, x, k in zip(first, s[first], split)]
        return np.concatenate(lists), np.repeat(limit, split)

    def describe(batches):
        for batch in batches:
            for part in slices(batch, max_bytes=1 << 20):
                rows = []
                for s, doc_id in zip(shingle_sets(part.column("text"), words), part.column("doc_id").to_pylist()):
                    rows.append((len(s), s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64), *entries(s, doc_id), parity_sketch(s)))
                n, a, b, lists, limits, sketch = zip(*rows)
                short = [fold(np.frombuffer(x, np.uint64)[None], LIST_SKETCH_BITS // 64).tobytes() for x in sketch]
                cuts = np.cumsum([0, *map(len, lists)]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_shingles": pa.array(n, pa.int64()),
                        "set_a": signed(np.array(a, np.uint64)),
                        "set_b": signed(np.array(b, np.uint64)),
                        "lists": pa.ListArray.from_arrays(cuts, signed(np.concatenate(lists))),
                        "limits": pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(limits), pa.int64())),
                        "sketch": pa.array(sketch, pa.binary()),
                        "list_sketch": pa.array(short, pa.binary()),
                    }
                )

    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, lists array<bigint>, limits array<bigint>, sketch binary, list_sketch binary"
    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(describe, schema)


def partnered(table: pa.Table, similarity: Fraction) -> np.ndarray:
    """Places of the entries that have a possible partner in their list; lists are ordered by size."""
    n, limit, lists = table["n"].to_numpy(), table["limit"].to_numpy(), table["list"].to_numpy()
    number = np.cumsum(np.append(0, lists[1:] != lists[:-1]))
    scale = int(n.max()) + 1
    # The sets from the entry's own size up to the largest possible one lie together.
    largest = np.minimum(np.minimum(limit, n * similarity.denominator // similarity.numerator), scale - 1)
    end = np.searchsorted(number * scale + n, number * scale + largest, side="right")
    place = np.arange(len(n))
    leads = end > place + 1
    reached = np.zeros(len(n) + 1, np.int64)
    np.add.at(reached, place[leads] + 1, 1)
    np.add.at(reached, end[leads], -1)
    return np.flatnonzero(leads | (np.cumsum(reached)[:-1] > 0))


def index_lists(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """``(list, id, n, limit)`` for all entries with a possible partner; lists of the same sets count once."""

    def skip(batches):
        for table in whole_lists(batches):
            table = table.take(pa.array(partnered(table, similarity)))
            if len(table):
                lists = table["list"].to_numpy()
                first = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
                members = mix(np.add.reduceat(mix(table["id"].to_numpy().view(np.uint64)), first))
                name = signed(np.repeat(members, np.diff(np.append(first, len(lists)))))
                yield from table.set_column(0, "list", name).to_batches()

    entry = F.explode(F.arrays_zip("lists", "limits")).alias("entry")
    rows = sets.select(entry, F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"))
    rows = rows.select(F.col("entry.lists").alias("list"), "id", "n", F.col("entry.limits").alias("limit"))
    rows = rows.repartition("list").sortWithinPartitions("list", "n").mapInArrow(skip, "list bigint, id bigint, n bigint, limit bigint")
    return rows.groupBy("list", "id").agg(F.first("n").alias("n"), F.max("limit").alias("limit"))


def whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches of rows sorted by ``list``, cut so that each list stays in one piece."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        lists = table["list"].to_numpy()
        cut = int(np.searchsorted(lists, lists[-1])) if len(lists) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


class ListRows:
    """Sets of some index lists, and whether two of them may be similar."""

    def __init__(self, table: pa.Table, similarity: Fraction):
        self.id, self.n, self.limit = (table[c].to_numpy() for c in ("id", "n", "limit"))
        sketch = table["sketch"].to_pylist()
        self.words = np.array([len(x) // 8 for x in sketch])
        self.place, self.sketch = np.zeros(len(sketch), np.int64), {}
        for words in np.unique(self.words).tolist():
            own = np.flatnonzero(self.words == words)
            self.place[own] = np.arange(len(own))
            self.sketch[words] = np.frombuffer(b"".join(sketch[i] for i in own), np.uint64).reshape(-1, words)
        lists = table["list"].to_numpy()
        self.first = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
        self.list = np.repeat(np.arange(len(self.first)), np.diff(np.append(self.first, len(lists))))
        self.similarity = similarity

    def fit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sizes and positions let the sets be similar; ``b`` is not the smaller one."""
        possible = (self.n[b] <= self.limit[a]) & (self.n[a] <= self.limit[b])
        return possible & (self.n[b] * self.similarity.numerator <= self.n[a] * self.similarity.denominator)

    def folded(self, rows: np.ndarray, words: int) -> np.ndarray:
        """Sketches at a common length: a longer one folds into a shorter one."""
        out = np.empty((len(rows), words), np.uint64)
        for length in np.unique(self.words[rows]).tolist():
            own = self.words[rows] == length
            out[own] = fold(self.sketch[length][self.place[rows[own]]], words)
        return out

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """In how many shingles two sets differ, at least."""
        out, common = np.zeros(len(a), np.int64), np.minimum(self.words[a], self.words[b])
        for words in np.unique(common).tolist():
            pairs = np.flatnonzero(common == words)
            for some in np.array_split(pairs, len(pairs) * words // SKETCH_WORDS + 1):
                out[some] = np.bitwise_count(self.folded(a[some], words) ^ self.folded(b[some], words)).sum(axis=1, dtype=np.int64)
        return out

    def near(self, a: np.ndarray, b: np.ndarray, apart: np.ndarray) -> np.ndarray:
        top, bottom = self.similarity.numerator, self.similarity.denominator
        return apart * (bottom + top) <= (bottom - top) * (self.n[a] + self.n[b])


def leader_pairs(lists: DataFrame, similarity: Fraction) -> DataFrame:
    """In each list, one set leads the sets near to it, and sets near to none lead in turn; each set with its nearest leader."""

    def lead(batches):
        for table in whole_lists(batches):
            rows = ListRows(table, similarity)
            left = np.arange(len(rows.id))
            while len(left):
                begins = np.append(True, rows.list[left[1:]] != rows.list[left[:-1]])
                leader = left[begins][np.cumsum(begins) - 1]
                others = left != leader
                left, leader = left[others], leader[others]
                fit = np.flatnonzero(rows.fit(leader, left))
                apart = rows.apart(left[fit], leader[fit])
                near = rows.near(left[fit], leader[fit], apart)
                yield pa.record_batch({"a": rows.id[leader[fit][near]], "b": rows.id[left[fit][near]], "apart": apart[near]})
                left = np.delete(left, fit[near])

    pairs = lists.repartition("list").sortWithinPartitions("list", "n", "id").mapInArrow(lead, "a bigint, b bigint, apart bigint")
    return pairs.groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a")).select("a", "b")


def remaining_pairs(lists: DataFrame, similarity: Fraction) -> DataFrame:
    """In each list, all pairs of near sets that lie in different components so far."""

    def compare(batches):
        for table in whole_lists(batches):
            component = table["component"].to_numpy()
            rows = ListRows(table, similarity)
            low, step = np.arange(len(rows.id)), 1
            largest = np.minimum(rows.limit, rows.n * similarity.denominator // similarity.numerator)
            while len(low):
                low = low[low + step < len(rows.id)]
                high = low + step
                # Lists are ordered by size: past an entry's limit, all that follow are skipped.
                ahead = (rows.list[low] == rows.list[high]) & (rows.n[high] <= largest[low])
                low, high, step = low[ahead], high[ahead], step + 1
                apart = (component[low] != component[high]) & rows.fit(low, high)
                a, b = low[apart], high[apart]
                near = rows.near(a, b, rows.apart(a, b))
                yield pa.record_batch({"a": pa.array(rows.id[a[near]]), "b": pa.array(rows.id[b[near]])})

    rows = lists.repartition("list").sortWithinPartitions("list", "n", "id")
    return rows.select("list", "id", "n", "limit", "sketch", "component").mapInArrow(compare, "a bigint, b bigint").distinct()


def written(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` from a table: Spark knows its size, and sends a small one to the other side of a join."""
    path = fresh_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def still_near(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs that may be similar by their whole sketches, too."""

    def compare(batches):
        for batch in batches:
            sketches = (np.frombuffer(x.as_buffer(), np.uint64)[None] for c in "ab" for x in batch.column(f"sketch_{c}"))
            sketches = list(sketches)
            pairs = zip(sketches[: batch.num_rows], sketches[batch.num_rows :])
            apart = [np.bitwise_count(fold(x, y.shape[1]) ^ fold(y, x.shape[1])).sum() for x, y in pairs]
            sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            near = np.array(apart, np.int64) * (similarity.denominator + similarity.numerator) <= (similarity.denominator - similarity.numerator) * sizes
            yield batch.select(["a", "b"]).filter(pa.array(near))

    for x in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")), x)
    return pairs.mapInArrow(compare, "a bigint, b bigint")


def confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """The pairs whose whole texts have the wanted similarity.  Only texts of documents in a pair are moved."""
    pairs = written(still_near(written(pairs, "near_pairs"), sets, similarity), "near_pairs")

    def check(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                one, two = (list(shingle_sets(unpack(part.column(f"packed_{x}"), part.column(f"size_{x}")), words)) for x in "ab")
                both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, two)]
                linked = pa.array([i >= similarity * (len(x) + len(y) - i) for i, x, y in zip(both, one, two)], pa.bool_())
                yield part.select(["a", "b"]).filter(linked)

    leaders = packed_texts(docs.join(pairs.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi"), "doc_id")
    others = packed_texts(docs.join(pairs.withColumn("doc_id", F.col("b")), "doc_id"), "a", "b")
    leaders, others = (t.withColumnsRenamed({"packed": f"packed_{x}", "size": f"size_{x}"}) for t, x in ((leaders, "a"), (others, "b")))
    return others.join(leaders.withColumnRenamed("doc_id", "a"), "a").mapInArrow(check, "a bigint, b bigint")


def similar_groups(docs: DataFrame, words: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over similar pairs."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = written(described(docs, words, similarity), "shingle_sets")
    name = ["set_a", "set_b", "n_shingles"]
    classes = rows.where("n_shingles > 0").groupBy(*name).agg(F.min("doc_id").alias("first"))
    sets = rows.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    lists = index_lists(sets, similarity).checkpoint()
    sketches = sets.select(F.col("doc_id").alias("id"), F.col("list_sketch").alias("sketch"))
    links = confirmed(leader_pairs(lists.join(sketches, "id"), similarity), sets, docs, words, similarity).checkpoint()
    groups = connected_components(links)
    lists = lists.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id")).checkpoint()
    mixed = lists.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("list")
    more = confirmed(remaining_pairs(lists.join(mixed, "list", "left_semi").join(sketches, "id"), similarity), sets, docs, words, similarity)
    groups = connected_components(links.union(more)).select(F.col("node").alias("first"), "component")
    classes = classes.join(groups, "first", "left").select(*name, F.coalesce("component", "first").alias("component_id"))
    return rows.join(classes, name, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
