"""Comparable prices: offers of different pack sizes, and ingredients over the months.

Both take the cleaned price history.  Only live rows with a finite price above 0 count.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.prices import NAME, PRICE, TS, live_rows, ntz_literal

#: A name that ends with a pack size: product, amount and unit, or the unit of a loose ware; a code may follow.
PACK = r"^(.*),\s*(?:([0-9]+(?:\.[0-9]+)?)\s*(kg|g|ml|l)|per\s*(kg|lb))\s*(?:\[[^\]]*\]\s*)?$"
#: How many of a unit make a kilogram or a litre.
UNITS = {"kg": 1.0, "g": 1000.0, "l": 1.0, "ml": 1000.0, "lb": 1 / 0.45359237}


def priced_rows(prices: DataFrame) -> DataFrame:
    return live_rows(prices).where((F.col(PRICE) > 0) & (F.col(PRICE) < float("inf")))


def unit_prices(prices: DataFrame) -> DataFrame:
    """The latest price of each product per kilogram or litre; names without a pack size give no row."""
    latest = priced_rows(prices).where(F.col(NAME).rlike(PACK)).groupBy(NAME).agg(F.max(F.struct(TS, PRICE))[PRICE].alias(PRICE))
    product, amount, unit, loose = (F.regexp_extract(NAME, PACK, i) for i in range(1, 5))
    named = latest.select(NAME, F.trim(product).alias("product"), PRICE, amount.alias("amount"), F.concat(unit, loose).alias("unit"))
    per_measure = F.element_at(F.create_map(*[F.lit(x) for pair in UNITS.items() for x in pair]), F.col("unit"))
    size = F.when(F.col("amount") == "", 1.0).otherwise(F.expr("try_cast(amount AS double)")) / per_measure
    sized = named.withColumn("size", size)
    measure = F.when(F.col("unit").isin("l", "ml"), "l").otherwise("kg")
    return sized.where("product != '' AND size > 0").select(NAME, "product", measure.alias("measure"), PRICE, (F.col(PRICE) / F.col("size")).alias("unit_price"))


def price_index(prices: DataFrame) -> DataFrame:
    """A chained monthly index: 100 in the first month, then moved by the ingredients priced in both months.

    Each month is compared with the nearest earlier one that has prices.  ``change`` is the geometric
    mean of the price ratios, each ingredient counting the same, so new and vanished ones move nothing.
    """
    monthly = priced_rows(prices).groupBy(NAME, F.date_format(TS, "yyyy-MM").alias("month")).agg(F.avg(PRICE).alias(PRICE))
    # Each name's price in a month next to its price before, then one row for each month:
    # the names whose price before is the newest.
    by_name = Window.partitionBy(NAME).orderBy("month")
    moves = monthly.select("month", PRICE, F.lag("month").over(by_name).alias("since"), F.lag(PRICE).over(by_name).alias("old_price"))
    ratio = F.ln(PRICE) - F.ln("old_price")
    steps = moves.groupBy("month", "since").agg(F.count("old_price").alias("n_matched"), F.avg(ratio).alias("step"))
    newest = steps.groupBy("month").agg(F.max("since").alias("since"), *[F.max_by(c, "since").alias(c) for c in ("n_matched", "step")])
    # With one row for each month, the windows without a partition stay small.
    calendar = Window.orderBy("month")
    matched = F.col("since") == F.lag("month").over(calendar)
    months = newest.select("month", *[F.when(matched, F.col(c)).alias(c) for c in ("n_matched", "step")])
    level = F.sum(F.coalesce("step", F.lit(0.0))).over(calendar)
    return months.select("month", F.coalesce("n_matched", F.lit(0)).alias("n_matched"), F.exp("step").alias("change"), (100 * F.exp(level)).alias("price_index"))


def forecast(prices: DataFrame, cutoff: date, months: int = 3, half_life: float = 2.0, pull: float = 1000.0) -> DataFrame:
    """Each ingredient's expected mean price in the ``months`` from ``cutoff`` on, from earlier rows only.

    Log prices follow a straight line over time; a row counts half as much for every ``half_life``
    years of age.  An ingredient with few rows takes the slope that all ingredients share; ``pull``
    says how much spread (in squared years) it needs for its own slope to count as much.
    """
    start = ntz_literal(datetime.combine(cutoff, time()))
    year = 365.25 * 86400
    x = -F.timestamp_diff("SECOND", F.col(TS), start) / year
    points = priced_rows(prices).where(F.col(TS) < start).select(NAME, x.alias("x"), F.ln(PRICE).alias("y"))
    weighted = points.withColumn("w", F.greatest(F.pow(F.lit(0.5), -F.col("x") / half_life), F.lit(1e-300)))
    sums = weighted.groupBy(NAME).agg(*[F.sum(F.expr(f"w * {term}")).alias(name) for name, term in (("w", "1"), ("x", "x"), ("y", "y"), ("xx", "x * x"), ("xy", "x * y"))])
    lines = sums.select(NAME, F.expr("x / w").alias("at"), F.expr("y / w").alias("level"), F.expr("greatest(xx - x * x / w, 0)").alias("spread"), F.expr("xy - x * y / w").alias("rise"))
    shared = lines.agg(F.coalesce(F.try_divide(F.sum("rise"), F.sum("spread")), F.lit(0.0)).alias("slope")).withColumn("one", F.lit(1))
    ahead = []
    for i in range(months):
        first, after = (date(cutoff.year + m // 12, m % 12 + 1, 1) for m in (cutoff.month - 1 + i, cutoff.month + i))
        middle = first + (after - first) / 2
        ahead.append(F.struct(F.lit(f"{first:%Y-%m}").alias("month"), F.lit((middle - cutoff) / timedelta(seconds=year)).alias("x")))
    slope = (F.col("rise") + pull * F.col("slope")) / (F.col("spread") + pull)
    # Beyond these bounds a price would be infinite or 0.
    log_price = F.greatest(F.least(F.col("level") + slope * (F.col("x") - F.col("at")), F.lit(700.0)), F.lit(-700.0))
    rows = lines.withColumn("one", F.lit(1)).join(F.broadcast(shared), "one").select("*", F.inline(F.array(*ahead)))
    return rows.select(NAME, "month", F.exp(log_price).alias("forecast"))
