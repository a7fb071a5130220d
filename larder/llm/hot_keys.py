"""Joins that deal the rows of frequent keys over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in this many is frequent, so there are fewer frequent keys than this.
SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], wanted: str = "true") -> DataFrame:
    """``rows`` with the columns of their group, for the groups that are ``wanted``.

    ``groups`` has one row for each key of ``rows`` and counts these rows in ``n``.  Rows of a frequent
    key are dealt by ``doc_id`` and ``place``, and each task gets a copy of the group's row.  The list
    of frequent keys is broadcast; it has fewer than ``SHARE`` rows, whatever the size of the tables.
    """
    most = rows.count() // SHARE + 1
    groups = groups.where(f"({wanted}) OR n > {most}").withColumn("pieces", F.ceil(F.col("n") / most).cast("int")).checkpoint()
    frequent = groups.where("pieces > 1").select(*keys, "pieces")
    piece = F.pmod(F.xxhash64("doc_id", "place"), F.coalesce("pieces", F.lit(1))).cast("int")
    dealt = rows.join(F.broadcast(frequent), keys, "left").withColumn("piece", piece).drop("pieces")
    copies = groups.where(wanted).withColumn("piece", F.explode(F.expr("sequence(0, pieces - 1)"))).drop("n", "pieces")
    return dealt.join(copies, [*keys, "piece"]).drop("piece")
