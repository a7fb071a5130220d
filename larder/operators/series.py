"""Neighbour rows in an ordered series without one task per hot key.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a key holding a third of the data would then be a third of the job in
a single task.  ``neighbour_in_order`` splits each key's series into buckets
(for example calendar days), takes the neighbour inside a bucket with a window
over (key, bucket), and resolves the first row of each bucket from a second
window over one summary row per (key, bucket).  The summaries are the edge
rows of the first window, so the input is shuffled only once for both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_nb_bucket"
_EDGE = "_nb_edge"
_FIRST = "_nb_first"
_NEAR = "_nb_near"


def neighbour_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    carry_cols: Sequence[str],
    bucket: Column,
    direction: str = "previous",
    prefix: str = "prev_",
    ties: bool = False,
) -> DataFrame:
    """Attach the previous (or next) row's ``order_cols`` and ``carry_cols``.

    Rows are ordered per ``keys`` by ``order_cols``, which must be unique per
    key and non-NULL.  ``bucket`` must be monotone in the order (for example
    the calendar day of a timestamp order column).  New columns are
    ``prefix + name``; they are NULL on a key's first (or last) row.

    With ``ties``, rows of a key may be equal in ``order_cols``: they share the
    nearest row that is not equal to them.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    keys, order_cols, carry_cols = list(keys), list(order_cols), list(carry_cols)
    fields = order_cols + [c for c in carry_cols if c not in order_cols]
    previous = direction == "previous"
    shift = F.lag if previous else F.lead

    d = df.withColumn(_BUCKET, bucket)
    w_in = Window.partitionBy(*keys, _BUCKET).orderBy(*[F.col(c) for c in order_cols])
    before = F.lag(F.lit(1)).over(w_in).isNull()
    after = F.lead(F.lit(1)).over(w_in).isNull()
    inner = d.select(
        "*",
        *[shift(F.col(c)).over(w_in).alias(f"{prefix}{c}") for c in fields],
        (before if previous else after).alias(_FIRST),
        (after if previous else before).alias(_EDGE),
    )

    if ties:
        # Looking ahead, equal rows are next to each other and the last one to a greater row, which all of them take.
        equal = Window.partitionBy(*keys, _BUCKET, *order_cols)
        near = F.when(~F.col(_FIRST), F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in fields]))
        inner = inner.withColumn(_NEAR, (F.min if previous else F.max)(near).over(equal))
        still_equal = F.struct(*[F.col(_NEAR)[c] for c in order_cols]) == F.struct(*order_cols)
        inner = inner.withColumn(_FIRST, F.col(_NEAR).isNull() | still_equal)
        inner = inner.withColumns({f"{prefix}{c}": F.col(_NEAR)[c] for c in fields}).drop(_NEAR)

    # One summary row per (key, bucket): its last row (first, looking ahead).
    # It comes from the same windowed rows, so the shuffle above is reused.
    edges = inner.filter(F.col(_EDGE)).select(*keys, _BUCKET, F.struct(*fields).alias(_EDGE))
    w_b = Window.partitionBy(*keys).orderBy(_BUCKET)
    across = edges.select(*keys, _BUCKET, shift(F.col(_EDGE)).over(w_b).alias(_EDGE))

    joined = inner.drop(_EDGE).join(across, [*keys, _BUCKET], "left")
    resolved = [
        F.when(F.col(_FIRST), F.col(_EDGE)[c]).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
        for c in fields
    ]
    base = [c for c in df.columns]
    return joined.select(*base, *resolved)
