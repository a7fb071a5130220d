"""Benchmark passages inside training documents, found with SQL functions alone.

A window is a stretch of a document as long as a benchmark item, laid so that a
shared shingle of ``SHINGLE`` words falls on the item's own place for it.  It is
compared with the items that have the shingle there, and with no others.  A
window as similar to an item as asked for shares most shingles with it, so none
is left out.  Windows and items get a SimHash of 64 bits.  Cut into ``RADIUS + 1``
blocks, two fingerprints that differ in at most ``RADIUS`` bits agree in at least
one block, so a join on blocks finds all of them.  The weighted shingles of each
candidate then decide: the letters in common, as a share of the letters in either.

Words are lower-case runs of letters and digits.  Null or short texts hold no
passage.  Items of fewer than ``SHINGLE`` words can't be told from chance and are
not looked for, nor are items without ``item_id``.  Items of equal text are all
reported.  Rows that share a ``doc_id`` count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import fresh_path

SHINGLE = 5
RADIUS = 16
#: A benchmark of more distinct shingles than this is joined by a shuffle, not sent to every task.
BROADCAST_SHINGLES = 1_000_000

FINGERPRINT = """
aggregate(sequence(0, 63), 0L, (bits, b) -> bits |
    if(aggregate(hashes, 0L, (votes, h) -> votes + if(getbit(h, b) = 1, 1, -1)) > 0, shiftleft(1L, b), 0L))
"""


def words(text: str) -> Column:
    """The words of a text, from a generator, so that Spark splits each text once and not at every use."""
    return F.explode(F.array(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")))


def shingles(column: str) -> Column:
    """The shingles of an array of words, as text, in order."""
    return F.expr(f"transform(sequence(1, size({column}) - {SHINGLE - 1}), i -> array_join(slice({column}, i, {SHINGLE}), ' '))")


def shingle_hashes(column: str) -> Column:
    """The shingles of an array of words, as hashes, in order."""
    parts = ", ".join(f"{column}[i + {j}]" for j in range(SHINGLE))
    return F.expr(f"transform(sequence(0, size({column}) - {SHINGLE}), i -> xxhash64({parts}))")


def fingerprinted(rows: DataFrame) -> DataFrame:
    """``rows`` of ``words`` with their distinct ``shingles``, ``fingerprint`` and its ``blocks``."""
    rows = rows.withColumn("shingles", F.explode(F.array(F.array_distinct(shingles("words")))))
    rows = rows.withColumn("hashes", F.explode(F.array(F.expr("transform(shingles, s -> xxhash64(s))"))))
    rows = rows.withColumn("fingerprint", F.explode(F.array(F.expr(FINGERPRINT))))
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    blocks = [F.expr(f"shiftrightunsigned(fingerprint, {a}) & {(1 << (b - a)) - 1}") for a, b in zip(cuts, cuts[1:])]
    return rows.withColumn("blocks", F.array(*blocks)).drop("hashes")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, similarity, start_word)``: the best window for each document and item."""
    spark = docs.sparkSession
    items = benchmark.select("item_id", words("text").alias("words")).where((F.size("words") >= SHINGLE) & F.col("item_id").isNotNull())
    items = items.withColumn("length", F.size("words"))
    seeds = items.select("item_id", "length", F.posexplode(shingle_hashes("words")).alias("at", "shingle")).distinct().checkpoint()
    known = F.broadcast(seeds) if seeds.count() <= BROADCAST_SHINGLES else seeds

    docs = docs.select("doc_id", "text")
    long_enough = docs.select("doc_id", words("text").alias("words")).where(F.size("words") >= SHINGLE)
    places = long_enough.select("doc_id", F.posexplode(shingle_hashes("words")).alias("place", "shingle"))
    windows = places.join(known, "shingle").select("doc_id", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "length", "item_id")
    windows = windows.groupBy("doc_id", "start", "length").agg(F.collect_set("item_id").alias("items"))
    path = fresh_path(spark, "windows")
    windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "items")).alias("windows")).write.parquet(path)

    windows = docs.join(spark.read.parquet(path), "doc_id").select("doc_id", "windows", words("text").alias("all")).withColumn("window", F.explode("windows"))
    windows = windows.select("doc_id", "window.*", F.slice("all", F.col("window.start") + 1, F.col("window.length")).alias("words"))
    windows = fingerprinted(windows.where(F.size("words") >= SHINGLE))
    windows = windows.withColumn("item_id", F.explode("items"))
    ours = windows.select("doc_id", "item_id", "start", "fingerprint", "shingles", F.posexplode("blocks").alias("block", "bits"))
    theirs = fingerprinted(items).select(
        "item_id", F.col("fingerprint").alias("item_fingerprint"), F.col("shingles").alias("item_shingles"), F.posexplode("blocks").alias("block", "bits")
    )
    near = ours.join(theirs, ["item_id", "block", "bits"]).where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
    letters = "aggregate({}(shingles, item_shingles), 0, (n, s) -> n + length(s))"
    near = near.withColumn("similarity", F.expr(letters.format("array_intersect")) / F.expr(letters.format("array_union")))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    found = near.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best)
    return found.select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start_word"))
