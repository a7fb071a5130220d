"""Exact search for the vectors with the greatest inner products, by distance to pivots.

Integer vectors are sorted into levels of similar length, and keyed by the nearest
pivot of their level and their distance to it.  With one more coordinate, which
brings all vectors of a level to the same length, the greatest inner product is the
least distance, so the triangle inequality holds for it.  A query first searches the
group whose pivot scores best.  The k-th best score found there tells which other
groups can still hold a better vector.  Inside a group, vectors lie in rings by
distance; a search begins at the query's own distance, moves outwards both ways and
stops where the bounds rule out everything beyond.

The number of pivots grows with the table, so that groups stay small.  Levels keep a
few very long vectors from blunting the bounds of all others.

Ties go to the smaller id.  A vector is never its own answer.  Vectors that are
null, or have null entries or another number of entries than most, take no part.
Scores are exact; one beyond 64 bits counts as the greatest or least number that fits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows for each further pivot of a level; the least and the greatest number of pivots there.
PIVOT_ROWS, FEWEST_PIVOTS, MOST_PIVOTS = 4000, 8, 1024
#: Rows of a ring, rows of a group that one task searches, queries searched together.
RING, PART_ROWS, TOGETHER = 1024, 20_000, 256
SLACK = 1e-6
GREATEST = (1 << 63) - 1


def integers(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def squares(x: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)


@dataclass
class Pivots:
    """Pivots with their level, and the squared length that all vectors of it are brought to."""

    vectors: np.ndarray
    level: np.ndarray
    longest: np.ndarray

    def of_rows(self, x: np.ndarray, level: np.ndarray) -> np.ndarray:
        """Distance of every vector to every pivot of its own level."""
        lifts = np.sqrt(np.maximum(self.longest - squares(x)[:, None], 0)) * np.sqrt(np.maximum(self.longest - squares(self.vectors), 0))
        away = np.sqrt(np.maximum(2 * (self.longest - x @ self.vectors.T - lifts), 0))
        return np.where(level[:, None] == self.level, away, np.inf)

    def of_queries(self, x: np.ndarray) -> np.ndarray:
        """Distance of every query to every pivot; a query is stretched to the length of the pivot's level."""
        return np.sqrt(np.maximum(2 * (self.longest - x @ self.vectors.T * stretch(squares(x)[:, None], self.longest)), 0))


def stretch(length: np.ndarray, longest: np.ndarray | float) -> np.ndarray:
    return np.sqrt(longest / np.maximum(length, 1))


def reach(length: np.ndarray, least: np.ndarray, longest: np.ndarray | float) -> np.ndarray:
    """How far from a query a vector of this level can be and still have the ``least`` score."""
    return np.sqrt(np.maximum(2 * (longest - least * stretch(length, longest)), 0)) + SLACK * (1 + np.sqrt(longest))


def products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is exact as long as none can pass 2 ** 53."""
    a, b = q.astype(float), x.astype(float)
    if squares(a).max() * squares(b).max() < 2.0**106:
        return a @ b.T
    return np.clip(q.astype(object) @ x.T.astype(object), -GREATEST, GREATEST).astype(np.int64)


def top_rows(row: np.ndarray, score: np.ndarray, ident: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best entries of each row."""
    order = np.lexsort((ident, -score, row))
    row = row[order]
    first = np.searchsorted(row, row)
    return order[np.arange(len(row)) - first < k]


def search_group(vectors: pa.Table, queries: pa.Table, longest: float, k: int) -> pa.Table:
    """The best ``k`` of a group for each query, among those that reach the query's ``least`` score."""
    found = []
    if len(vectors) and len(queries):
        vectors = vectors.sort_by("distance")
        x, ids, ring = integers(vectors["vector"]), vectors["id"].to_numpy(), vectors["distance"].to_numpy()
        queries = queries.sort_by("distance")
        for a in range(0, len(queries), TOGETHER):
            part = queries.slice(a, TOGETHER)
            q, own, at = integers(part["vector"]), part["query_id"].to_numpy(), part["distance"].to_numpy()
            length, least = squares(q.astype(float)), part["least"].to_numpy().copy()
            best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
            up = down = int(np.searchsorted(ring, np.median(at)))
            while up < len(ring) or down > 0:
                # Past these distances to the pivot no vector can reach the least score.
                far = reach(length, least, longest)
                above = ring[up] - at <= far if up < len(ring) else np.zeros(len(at), bool)
                below = at - ring[down - 1] <= far if down > 0 else np.zeros(len(at), bool)
                up = up if above.any() else len(ring)
                down = down if below.any() else 0
                for low, high, active in ((up, min(up + RING, len(ring)), above), (max(down - RING, 0), down, below)):
                    if low >= high:
                        continue
                    rows = np.flatnonzero(active)
                    score = products(q[rows], x[low:high])
                    i, j = np.nonzero((score >= least[rows][:, None]) & (own[rows][:, None] != ids[low:high]))
                    new = rows[i], score[i, j].astype(np.int64), ids[low + j]
                    row, score, ident = (np.concatenate(c) for c in zip(best, new))
                    keep = top_rows(row, score, ident, k)
                    best = row[keep], score[keep], ident[keep]
                    count = np.bincount(best[0], minlength=len(q))
                    full = np.flatnonzero(count == k)
                    least[full] = np.maximum(least[full], best[1][np.cumsum(count)[full] - 1])
                up, down = min(up + RING, len(ring)), max(down - RING, 0)
            found.append((own[best[0]], best[2], best[1]))
    query, ident, score = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    return pa.table({"query_id": query, "id": ident, "score": score})


def choose_pivots(vectors: DataFrame) -> Pivots:
    """Vectors picked by a hash of their id, more of them where a level has more rows."""
    levels = {r["level"]: r for r in vectors.groupBy("level").agg(F.count("*").alias("n"), F.max("length").alias("longest")).collect()}
    wanted = {level: min(FEWEST_PIVOTS + r["n"] // PIVOT_ROWS, MOST_PIVOTS) for level, r in levels.items()}
    order = Window.partitionBy("level").orderBy(F.xxhash64("id"), "id")
    picked = vectors.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= max(wanted.values(), default=1))
    picked = [r for r in picked.select("level", "nth", "vector").collect() if r["nth"] <= wanted[r["level"]]]
    level = [r["level"] for r in picked]
    return Pivots(np.array([r["vector"] for r in picked] or [[0]], float), np.array(level or [0]), np.array([levels[i]["longest"] for i in level] or [0.0]))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, id, score)`` for ``(id, vector array<bigint>)`` tables; ranks begin at 1."""
    widths = vectors.groupBy(F.size("vector").alias("width")).count().where("width > 0").orderBy(F.desc("count"), "width").first()
    usable = (F.size("vector") == (widths["width"] if widths else 1)) & ~F.exists("vector", lambda x: x.isNull())
    vectors, queries = (t.select(F.col("id").cast("bigint").alias("id"), "vector").where(usable & F.col("id").isNotNull()) for t in (vectors, queries))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    vectors = vectors.withColumn("length", length).withColumn("level", F.floor(F.log2(F.greatest("length", F.lit(1.0))) / 2).cast("int"))
    pivots = choose_pivots(vectors)

    def assign(batches):
        for batch in (batch.slice(a, TOGETHER) for batch in batches for a in range(0, batch.num_rows, TOGETHER)):
            away = pivots.of_rows(integers(batch.column("vector")).astype(float), batch.column("level").to_numpy())
            near = away.argmin(axis=1)
            yield pa.record_batch(
                {"pivot": pa.array(near.astype(np.int32)), "distance": pa.array(away[np.arange(len(near)), near]), "id": batch.column("id"), "vector": batch.column("vector")}
            )

    keyed = vectors.select("id", "vector", "level").mapInArrow(assign, "pivot int, distance double, id bigint, vector array<bigint>")
    size, low, high = np.zeros(len(pivots.level), np.int64), np.full(len(pivots.level), np.inf), np.zeros(len(pivots.level))
    for p, *group in keyed.groupBy("pivot").agg(F.count("*"), F.min("distance"), F.max("distance")).collect():
        size[p], low[p], high[p] = group
    parts = F.element_at(F.array(*[F.lit(int(n) // PART_ROWS + 1) for n in size]), F.col("pivot") + 1)
    keyed = keyed.withColumn("part", F.pmod(F.xxhash64("id"), parts))
    first_choice = size > k if (size > k).any() else size > 0

    def send(own_group: bool):
        def to_groups(batches):
            for batch in (batch.slice(a, TOGETHER) for batch in batches for a in range(0, batch.num_rows, TOGETHER)):
                x = integers(batch.column("vector")).astype(float)
                away = pivots.of_queries(x)
                home = np.where(first_choice, x @ pivots.vectors.T, -np.inf).argmax(axis=1)[:, None] == np.arange(len(size))
                far = reach(squares(x)[:, None], batch.column("least").to_numpy()[:, None], pivots.longest)
                meets = home if own_group else ~home & (size > 0) & (away - high <= far) & (low - away <= far)
                rows, group = np.nonzero(meets)
                for a in range(0, len(rows), PART_ROWS):
                    i, p = rows[a : a + PART_ROWS], group[a : a + PART_ROWS]
                    sent = batch.take(pa.array(i))
                    yield pa.record_batch(
                        {"pivot": pa.array(p.astype(np.int32)), "distance": pa.array(away[i, p]), "query_id": sent.column("id"), "least": sent.column("least"), "vector": sent.column("vector")}
                    )

        return to_groups

    def search(queries: DataFrame, own_group: bool) -> DataFrame:
        sent = queries.mapInArrow(send(own_group), "pivot int, distance double, query_id bigint, least bigint, vector array<bigint>")
        sent = sent.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts.cast("bigint") - 1)))
        both = keyed.groupBy("pivot", "part").cogroup(sent.groupBy("pivot", "part"))
        return both.applyInArrow(lambda key, v, q: search_group(v, q, pivots.longest[key[0].as_py()], k), "query_id bigint, id bigint, score bigint")

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    lowest = F.lit(-GREATEST).cast("bigint")
    home = ranked(search(queries.withColumn("least", lowest), True)).checkpoint()
    least = home.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    others = search(queries.join(least, "id", "left").select("id", F.coalesce("least", lowest).alias("least"), "vector"), False)
    return ranked(home.drop("rank").union(others)).select("query_id", "rank", "id", "score")
