"""Heavy hitters in one pass with bounded error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch of n counters is off by at most this share of the rows, divided by n.
SKETCH_ERROR = 3.5


def heavy_hitters(values: DataFrame, column: str, support: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Values holding at least ``support`` of the rows that have a value, with counts within epsilon x N.

    Every value with a share of at least ``support`` is reported; no value with a
    share below ``support - epsilon`` is.  Columns: value, approx_count.  Without
    rows, none is reported.
    """
    if not 0 < epsilon < support:
        raise ValueError("need 0 < epsilon < support")
    # No more values than this can have the least share reported.
    most = math.ceil(1 / (support - epsilon))
    counters = max(most, math.ceil(2 * SKETCH_ERROR / epsilon))
    sketch = values.agg(F.count(column).alias("n"), F.expr(f"approx_top_k({column}, {most}, {counters})").alias("top"))
    found = sketch.select("n", F.inline("top").alias("value", "approx_count"))
    return found.where(F.col("approx_count") >= (support - epsilon / 2) * F.col("n")).select("value", "approx_count")
