"""Short codes for integer vectors: each of a few equal parts is named by its nearest codebook entry.

The entries are learnt in rounds, as in k-means: every part goes to its nearest
entry, then every entry moves to the mean of its parts, rounded down.  Within a
batch of rows each dimension has few different values.  They form a dictionary, and
the squared difference of each value to every entry is tabulated once.  The
distances of a part are then rows of these tables, looked up and added.

Distances are whole numbers and exact at any size.  A total too large for 64 bits
decides as it should and is reported as null.  Codebooks are all that a round sends
to the tasks, and sums per entry all that comes back.

Vectors take part that have the most frequent length among those that can be cut
into equal parts, and no null entry.  Entries must lie within ``LARGEST``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 1024
#: Whole numbers up to ``EXACT`` are exact as doubles; differences within ``LARGEST`` fit 64 bits.
EXACT, LARGEST = 1 << 53, 1 << 61


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The nearest entry of each row (the first of equally near ones) and the squared distance to it."""
    reach = int(max(np.abs(values).max(), np.abs(entries).max()))
    kind = np.int32 if 4 * reach * reach * values.shape[1] < 1 << 31 else np.float64
    tables = []
    for own, theirs in zip(values.T, entries.T):
        distinct, code = np.unique(own, return_inverse=True)
        tables.append(((distinct[:, None] - theirs).astype(kind) ** 2, code))
    index, errors = np.zeros(len(values), np.int64), []
    for a in range(0, len(values), ROWS):
        total = sum(table[code[a : a + ROWS]] for table, code in tables)
        best = total.argmin(axis=1)
        least = total[np.arange(len(total)), best]
        error = [int(x) for x in least]
        for i in np.flatnonzero(least >= EXACT):
            near = np.flatnonzero(total[i] <= least[i] * (1 + 1e-9))
            exact = [sum((int(x) - int(y)) ** 2 for x, y in zip(values[a + i], entries[j])) for j in near]
            error[i] = min(exact)
            best[i] = near[exact.index(error[i])]
        index[a : a + ROWS] = best
        errors += error
    return index, errors


def usable(vectors: DataFrame, parts: int) -> tuple[Column, int]:
    """Which rows take part, and how long their vectors are."""
    size = F.size("vector")
    sizes = vectors.where((size > 0) & (size % parts == 0)).groupBy(size.alias("size")).count()
    most = sizes.orderBy(F.desc("count"), "size").first()
    width = most["size"] if most else parts
    return (size == width) & ~F.exists("vector", lambda x: x.isNull()), width


def cut(vectors: pa.Array, parts: int) -> list[np.ndarray]:
    """One table of numbers for each part position."""
    return np.split(vectors.flatten().to_numpy().reshape(len(vectors), -1), parts, axis=1)


def entry_sums(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``(part, entry, size, sums)``: how many parts each entry has, and their sum by component."""

    def add(batches):
        size = [np.zeros(len(book), np.int64) for book in books]
        # Sums of the upper and lower halves of the numbers, as sums of whole ones may not fit.
        high, low = ([np.zeros(book.shape, np.int64) for book in books] for _ in range(2))
        for batch in batches:
            if batch.num_rows:
                for p, values in enumerate(cut(batch.column("vector"), len(books))):
                    index, _ = nearest(values, books[p])
                    size[p] += np.bincount(index, minlength=len(books[p]))
                    np.add.at(high[p], index, values >> 32)
                    np.add.at(low[p], index, values & 0xFFFFFFFF)
        for p, book in enumerate(books):
            used = np.flatnonzero(size[p])
            columns = {"entry": used, "size": size[p][used], "high": list(high[p][used]), "low": list(low[p][used])}
            yield pa.record_batch({"part": pa.array(np.full(len(used), p)), **{c: pa.array(x, pa.list_(pa.int64()) if c in ("high", "low") else pa.int64()) for c, x in columns.items()}})

    sums = vectors.select("vector").mapInArrow(add, "part bigint, entry bigint, size bigint, high array<bigint>, low array<bigint>")
    whole = [F.sum(F.col(c)[i].cast("decimal(38,0)")).alias(f"{c}_{i}") for c in ("high", "low") for i in range(books[0].shape[1])]
    return sums.groupBy("part", "entry").agg(F.sum("size").alias("size"), *whole)


def learn(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """A codebook for each part position, begun with the vectors of the smallest ``id``.

    ``vectors`` has ``id`` and ``vector array<bigint>``.  Entries that no part is nearest to stay as they are.
    """
    fits, width = usable(vectors, parts)
    vectors = vectors.where(fits)
    first = [r["vector"] for r in vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()]
    books = np.split(np.array(first, np.int64).reshape(-1, width), parts, axis=1)
    for _ in range(rounds if first else 0):
        moved = [book.copy() for book in books]
        for row in entry_sums(vectors, books).collect():
            for i in range(width // parts):
                moved[row["part"]][row["entry"], i] = ((int(row[f"high_{i}"]) << 32) + int(row[f"low_{i}"])) // row["size"]
        books = moved
    return books


def encode(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """The rows that take part, with ``code`` (a byte for each part) and ``error`` in place of ``vector``."""
    fits, _ = usable(vectors, len(books))
    keep = [c for c in vectors.columns if c not in ("vector", "code", "error")]

    def name(batches):
        for batch in batches:
            if batch.num_rows:
                found = [nearest(values, book) for values, book in zip(cut(batch.column("vector"), len(books)), books)]
                codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                totals = [sum(errors) for errors in zip(*(errors for _, errors in found))]
                error = pa.array([total if total < 1 << 63 else None for total in totals], pa.int64())
                yield pa.record_batch({**{c: batch.column(c) for c in keep}, "code": pa.array([c.tobytes() for c in codes], pa.binary()), "error": error})

    kept = "".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}, " for c in keep)
    return vectors.where(fits).select(*keep, "vector").mapInArrow(name, kept + "code binary, error bigint")
