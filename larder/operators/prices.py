"""Operators over the ingredient price history with soft deletes.

Names are compared exactly (case, spaces and Unicode form matter).  A row is
*live* when ``deleted = 0``; NULL or other flags are not live.

Scale notes: a single staple name can hold a tenth or more of all rows, so no
operator here puts every row of a name through one task.  Per-name results
come from partial (map-side) aggregates; row-level results are found by
joining back on (name, time_stamp), a key that spreads a hot name's rows over
many tasks.  Windows partitioned by name only run over inputs already reduced
to at most one row per name and calendar day or month.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.names import BLANK, normal_form
from larder.operators.series import neighbour_in_order

NAME, PRICE, TS, DELETED = "ingredient_name", "price", "time_stamp", "deleted"
PRICE_COLUMNS = (NAME, PRICE, TS, DELETED)
ROWS_PER_TASK = 1_000_000


def ntz_literal(moment: datetime) -> Column:
    """A wall-clock timestamp literal with no time zone (independent of session and host zones)."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def is_live() -> Column:
    return F.coalesce(F.col(DELETED) == 0, F.lit(False))


def keyed(prices: DataFrame) -> DataFrame:
    """Rows with a non-NULL name and timestamp."""
    return prices.filter(F.col(NAME).isNotNull() & F.col(TS).isNotNull())


def live_rows(prices: DataFrame) -> DataFrame:
    """Live rows with a non-NULL name and timestamp."""
    return keyed(prices).filter(F.col(DELETED) == 0)


def newest_live(prices: DataFrame) -> DataFrame:
    """Per name with a live row: its newest live timestamp ``T``."""
    return live_rows(prices).groupBy(NAME).agg(F.max(TS).alias(TS))


def rows_at_newest_live(prices: DataFrame, include_deleted: bool = False) -> DataFrame:
    """Rows of each name at its newest live timestamp.

    The per-name maximum is a partial aggregate; the rows are found by an equi
    join on (name, time_stamp).  The maximum side has one row per name, so the
    optimizer may broadcast it when its measured size is below the broadcast
    threshold and shuffle-joins it otherwise.
    """
    side = keyed(prices) if include_deleted else live_rows(prices)
    return side.join(newest_live(prices), [NAME, TS], "left_semi")


def newest_live_rows(prices: DataFrame) -> DataFrame:
    """Each name's live rows at its newest live timestamp, from one scan.

    Every task drops the rows that can't be a name's newest before the shuffle,
    so a name with a tenth of all rows sends few.
    """
    place = F.rank().over(Window.partitionBy(NAME).orderBy(F.desc(TS)))
    return live_rows(prices).withColumn("_place", place).where("_place = 1").drop("_place")


def latest_price(prices: DataFrame) -> DataFrame:
    """Each name's live rows at its newest live timestamp (ties and repeats kept)."""
    return newest_live_rows(prices).select(NAME, PRICE)


def latest_price_as_coded(prices: DataFrame) -> DataFrame:
    """The legacy view: all rows, live or deleted, at the newest live timestamp."""
    return rows_at_newest_live(prices, include_deleted=True).select(NAME, PRICE)


def latest_price_mode_diff(prices: DataFrame) -> DataFrame:
    """(name, price) copies the legacy view returns beyond the corrected one.

    Both views read the same rows at T; the difference is exactly the deleted
    rows at T, counted per (name, price).
    """
    at_t = rows_at_newest_live(prices, include_deleted=True)
    return (
        at_t.groupBy(NAME, PRICE)
        .agg(F.sum(F.when(is_live(), 0).otherwise(1)).alias("n_extra"))
        .filter(F.col("n_extra") > 0)
    )


def price_as_of(prices: DataFrame, as_of: datetime) -> DataFrame:
    """Each name's live rows at its newest live timestamp at or before ``as_of``."""
    cut = prices.filter(F.col(TS) <= ntz_literal(as_of))
    return newest_live_rows(cut).select(NAME, PRICE, TS)


def price_stats(prices: DataFrame) -> DataFrame:
    """Per name: row counts, live price range and mean, first and last live time."""
    live = is_live()
    live_price = F.when(live, F.col(PRICE))
    live_ts = F.when(live, F.col(TS))
    return (
        prices.filter(F.col(NAME).isNotNull())
        .groupBy(NAME)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(live, 1)).alias("n_live"),
            F.min(live_price).alias("min_price"),
            F.max(live_price).alias("max_price"),
            F.avg(live_price).alias("avg_price"),
            F.min(live_ts).alias("first_live"),
            F.max(live_ts).alias("last_live"),
        )
    )


def deleted_share(prices: DataFrame) -> DataFrame:
    """Per name: rows, soft-deleted rows (flag not NULL and not 0) and their share."""
    deleted = F.col(DELETED).isNotNull() & (F.col(DELETED) != 0)
    return (
        prices.filter(F.col(NAME).isNotNull())
        .groupBy(NAME)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(deleted, 1)).alias("n_deleted"))
        .withColumn("share", F.col("n_deleted") / F.col("n_rows"))
    )


def dedupe_prices(prices: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Each distinct row once (all four columns, NULL equal to NULL).

    With ``n_rows``, how many rows there are at most, these are first dealt over as many
    tasks as that takes, so that no task has to hold more than about ``ROWS_PER_TASK``.
    """
    rows = prices.select(*PRICE_COLUMNS)
    if n_rows is not None:
        tasks = n_rows // ROWS_PER_TASK
        # Spark may merge partitions whose number isn't given, down to about one for each core.
        spark = prices.sparkSession
        few = tasks <= min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
        rows = rows.repartition(*PRICE_COLUMNS) if few else rows.repartition(tasks, *PRICE_COLUMNS)
    return rows.distinct()


def price_history_quality(prices: DataFrame) -> DataFrame:
    """Data-quality counts, one row per check (all checks always present).

    One shuffle groups the table into distinct rows with their multiplicity;
    every count is then taken from that much smaller set.
    """
    groups = prices.groupBy(*PRICE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    totals = groups.agg(
        F.sum(F.when(F.col(NAME).isNull(), n).otherwise(0)).alias("null_name"),
        F.sum(F.when(F.col(PRICE).isNull(), n).otherwise(0)).alias("null_price"),
        F.sum(F.when(F.col(TS).isNull(), n).otherwise(0)).alias("null_time_stamp"),
        F.sum(F.when(F.col(DELETED).isNull(), n).otherwise(0)).alias("null_deleted"),
        F.sum(F.when(~F.col(DELETED).isin(0, 1), n).otherwise(0)).alias("other_flag"),
        F.sum(F.when(F.col(PRICE) <= 0, n).otherwise(0)).alias("non_positive_price"),
        (F.coalesce(F.sum(n), F.lit(0)) - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(
            F.when(F.col(NAME).startswith(" ") | F.col(NAME).endswith(" "), n).otherwise(0)
        ).alias("padded_name"),
    )
    ties = (
        groups.filter(F.col(NAME).isNotNull() & F.col(TS).isNotNull() & (F.col(DELETED) == 0))
        .groupBy(NAME, TS)
        .agg(F.countDistinct(PRICE).alias("n_prices"))
        .filter(F.col("n_prices") >= 2)
        .agg(F.count(F.lit(1)).alias("live_ties"))
    )
    checks = [
        "null_name",
        "null_price",
        "null_time_stamp",
        "null_deleted",
        "other_flag",
        "non_positive_price",
        "repeated_rows",
        "padded_name",
    ]
    stacked = ", ".join(f"'{c}', CAST(COALESCE({c}, 0) AS BIGINT)" for c in checks)
    rows = totals.selectExpr(f"stack({len(checks)}, {stacked}) AS (check, n_rows)")
    return rows.unionByName(ties.select(F.lit("live_ties").alias("check"), F.col("live_ties").alias("n_rows")))


def price_at_each_time(prices: DataFrame) -> DataFrame:
    """Live, non-NULL prices reduced to one price per (name, timestamp): the largest."""
    return (
        live_rows(prices)
        .filter(F.col(PRICE).isNotNull())
        .groupBy(NAME, TS)
        .agg(F.max(PRICE).alias(PRICE))
    )


def price_changes(prices: DataFrame) -> DataFrame:
    """Each change of a name's price between consecutive live timestamps."""
    per_time = price_at_each_time(prices)
    with_prev = neighbour_in_order(
        per_time, [NAME], [TS], [PRICE], F.to_date(F.col(TS)), direction="previous"
    )
    old, new = F.col("prev_price"), F.col(PRICE)
    return with_prev.filter(F.col("prev_time_stamp").isNotNull() & (old != new)).select(
        NAME,
        TS,
        old.alias("old_price"),
        new.alias("new_price"),
        F.when(old == 0, F.lit(None).cast("double"))
        .otherwise((new - old) / old * 100.0)
        .alias("pct_change"),
    )


def price_change_alerts(prices: DataFrame, threshold_pct: float = 20.0) -> DataFrame:
    """Names whose latest live price differs from the one before by more than ``threshold_pct`` percent.

    A change from 0 has no percentage and is always reported.  Each task keeps
    only a name's two newest times before the shuffle by name.
    """
    place = F.row_number().over(Window.partitionBy(NAME).orderBy(F.desc(TS)))
    newest = price_at_each_time(prices).withColumn("place", place).where("place <= 2")

    def at(n: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == n, F.col(column)))

    pairs = newest.groupBy(NAME).agg(
        at(2, TS).alias("old_time"),
        at(2, PRICE).alias("old_price"),
        at(1, TS).alias("new_time"),
        at(1, PRICE).alias("new_price"),
    )
    old, new = F.col("old_price"), F.col("new_price")
    pct = F.when(old != 0, (new - old) / old * 100.0)
    jump = F.when(old == 0, new != 0).otherwise(F.abs(F.round("pct_change", 6)) > threshold_pct)
    return pairs.where("old_time IS NOT NULL").withColumn("pct_change", pct).where(jump)


def cleaned_prices(prices: DataFrame) -> DataFrame:
    """All rows with ``normal_name``, and in ``reason`` why a row is unusable (NULL if it isn't).

    Every row is judged where it is read: no shuffle gathers the rows of a name.  The reason
    comes from the columns as they are, so selecting rows by it normalises no name.
    """
    reason = F.lit(None).cast("string")
    for column in reversed(PRICE_COLUMNS):
        reason = F.when(F.col(column).isNull(), f"missing:{column}").otherwise(reason)
    named = prices.select(*PRICE_COLUMNS).withColumn("normal_name", normal_form(NAME))
    return named.withColumn("reason", F.when(F.col(NAME).rlike(BLANK), "empty_name").otherwise(reason))


def price_validity_intervals(prices: DataFrame) -> DataFrame:
    """Slowly changing dimension (type 2) of live prices.

    One row per distinct live (name, price, time_stamp); the interval runs to
    the name's next distinct live timestamp, open for the newest one.
    """
    # One shuffle by name and day serves both the search for repeats and that for the next time.
    # As in any grouping, a price of -0.0 is 0.0, which adding 0.0 makes of it.
    price = (F.col(PRICE) + 0.0).alias(PRICE)
    live = live_rows(prices).select(NAME, price, TS, F.to_date(TS).alias("day")).repartition(NAME, "day")
    copy = F.row_number().over(Window.partitionBy(NAME, "day", TS, PRICE).orderBy(PRICE))
    rows = live.withColumn("copy", copy).where("copy = 1")
    with_next = neighbour_in_order(
        rows, [NAME], [TS], [], F.col("day"), direction="next", prefix="next_", ties=True
    )
    return with_next.select(
        NAME,
        PRICE,
        F.col(TS).alias("valid_from"),
        F.col("next_time_stamp").alias("valid_to"),
        F.col("next_time_stamp").isNull().alias("is_current"),
    )


def daily_close(prices: DataFrame) -> DataFrame:
    """Per name and calendar day with live prices: the close (price at the last time)."""
    live = live_rows(prices).filter(F.col(PRICE).isNotNull())
    last = live.groupBy(NAME, F.to_date(F.col(TS)).alias("day")).agg(
        F.max(F.struct(F.col(TS), F.col(PRICE))).alias("last")
    )
    return last.select(NAME, "day", F.col("last")[PRICE].alias("close"))


def daily_price_series(prices: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """A gap-filled daily close per name over [start_date, end_date].

    Each day's close carries the latest live price at or before the end of the
    day forward, also from before ``start_date``.  Per name the window runs over
    at most one row per calendar day, and the fill is an explode of a bounded
    date sequence per row, so no name-by-day grid is ever joined.
    """
    start, end = F.lit(start_date), F.lit(end_date)
    closes = daily_close(prices).filter(F.col("day") <= end)
    # Before the range only the last close matters: keep one row per name.
    before = (
        closes.filter(F.col("day") < start)
        .groupBy(NAME)
        .agg(F.max(F.struct("day", "close")).alias("c"))
        .select(NAME, F.col("c.day").alias("day"), F.col("c.close").alias("close"))
    )
    inside = closes.filter(F.col("day") >= start)
    series = before.unionByName(inside)
    w = Window.partitionBy(NAME).orderBy("day")
    nxt = F.lead("day").over(w)
    spans = series.select(
        NAME,
        "close",
        F.greatest(F.col("day"), start).alias("from_day"),
        F.coalesce(F.date_sub(nxt, 1), end).alias("to_day"),
    ).filter(F.col("from_day") <= F.col("to_day"))
    return spans.select(
        NAME,
        F.explode(F.sequence(F.col("from_day"), F.col("to_day"))).alias("day"),
        "close",
    ).filter(F.col("day") <= end)


def price_moving_average(prices: DataFrame, days: int = 7) -> DataFrame:
    """Mean and count of a name's live prices over the ``days`` days ending on each update day."""
    live = live_rows(prices).filter(F.col(PRICE).isNotNull())
    per_day = live.groupBy(NAME, F.to_date(F.col(TS)).alias("day")).agg(
        F.sum(PRICE).alias("s"), F.count(F.lit(1)).alias("n")
    )
    day_no = F.unix_date(F.col("day"))
    w = Window.partitionBy(NAME).orderBy(day_no).rangeBetween(-(days - 1), 0)
    return per_day.select(
        NAME,
        "day",
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("avg_7d"),
        F.sum("n").over(w).cast("bigint").alias("n_7d"),
    )


def price_volatility_top(prices: DataFrame, k: int = 20, min_prices: int = 10) -> DataFrame:
    """The k names whose live prices vary most relative to their mean (sample cv)."""
    live = live_rows(prices).filter(F.col(PRICE).isNotNull())
    stats = (
        live.groupBy(NAME)
        .agg(
            F.count(F.lit(1)).alias("n_prices"),
            F.avg(PRICE).alias("mean"),
            F.stddev_samp(PRICE).alias("sd"),
        )
        .filter((F.col("n_prices") >= min_prices) & (F.col("mean") > 0))
        .withColumn("cv", F.col("sd") / F.col("mean"))
    )
    top = stats.orderBy(F.desc("cv"), F.asc(NAME)).limit(k)
    # At most k rows remain, so a single ordered window is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("cv"), F.asc(NAME)))
    return top.select(NAME, "n_prices", "cv", rank.cast("int").alias("rank"))


def price_outliers(prices: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Live rows whose price is further than ``tolerance`` x median from the median.

    The exact median is found from (name, price) counts: each name contributes
    one row per distinct price, and a running count over them locates the two
    middle values.  No name's raw rows are gathered in one place.
    """
    live = live_rows(prices).filter(F.col(PRICE).isNotNull())
    counts = live.groupBy(NAME, PRICE).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(NAME).orderBy(PRICE)
    w_all = Window.partitionBy(NAME)
    ranked = counts.select(
        NAME,
        PRICE,
        (F.sum("c").over(w) - F.col("c")).alias("below"),
        F.sum("c").over(w).alias("upto"),
        F.sum("c").over(w_all).alias("n"),
    )
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    def covers(pos: Column) -> Column:
        return (F.col("below") < pos) & (pos <= F.col("upto"))

    medians = ranked.groupBy(NAME).agg(
        (
            (F.max(F.when(covers(lo), F.col(PRICE))) + F.max(F.when(covers(hi), F.col(PRICE))))
            / 2.0
        ).alias("median_price")
    )
    return (
        live.join(medians, NAME, "inner")
        .filter(F.abs(F.col(PRICE) - F.col("median_price")) > tolerance * F.col("median_price"))
        .select(NAME, TS, PRICE, "median_price")
    )


def monthly_price_snapshots(prices: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Each name's live rows at its newest live timestamp up to the end of each month.

    Months are 'yyyy-MM' from ``first_month`` through ``last_month``.  A name's
    newest live time per month with updates is a partial aggregate; each such
    month is carried forward to the months before the name's next update.
    """
    live = live_rows(prices)
    first = F.to_date(F.lit(first_month + "-01"))
    last = F.to_date(F.lit(last_month + "-01"))
    month_of = F.trunc(F.col(TS), "month")
    newest = (
        live.filter(month_of <= last)
        .groupBy(NAME, month_of.alias("m"))
        .agg(F.max(TS).alias(TS))
    )
    w = Window.partitionBy(NAME).orderBy("m")
    spans = newest.select(
        NAME,
        TS,
        F.greatest(F.col("m"), first).alias("from_m"),
        F.coalesce(F.add_months(F.lead("m").over(w), -1), last).alias("to_m"),
    ).filter(F.col("from_m") <= F.col("to_m"))
    months = spans.select(
        NAME,
        TS,
        F.explode(F.sequence("from_m", "to_m", F.expr("INTERVAL 1 MONTH"))).alias("m"),
    )
    return live.select(NAME, PRICE, TS).join(months, [NAME, TS], "inner").select(
        F.date_format("m", "yyyy-MM").alias("month"), NAME, PRICE, TS
    )


def stale_prices(prices: DataFrame, as_of: datetime, max_age_days: int = 180) -> DataFrame:
    """Names whose newest live timestamp is more than ``max_age_days`` whole days before ``as_of``."""
    last = newest_live(prices).withColumnRenamed(TS, "last_live")
    with_as_of = last.withColumn("_as_of", ntz_literal(as_of))
    micros = F.expr("timestampdiff(MICROSECOND, last_live, _as_of)")
    days = F.floor(micros / 86_400_000_000).cast("int")
    return with_as_of.select(NAME, "last_live", days.alias("days_stale")).filter(
        F.col("days_stale") > max_age_days
    )


def approx_distinct_names_monthly(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct names with live rows per month (HyperLogLog++), exact row count."""
    live = live_rows(prices)
    return live.groupBy(F.date_format(TS, "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct(NAME, rsd).cast("double").alias("approx_names"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_price_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each name's live prices.

    ``percentile_approx`` keeps a bounded mergeable sketch per name and task
    (rank error about 1/accuracy), so no name's prices are gathered whole.
    """
    live = prices.filter(F.col(NAME).isNotNull() & F.col(PRICE).isNotNull() & is_live())
    q = F.percentile_approx(PRICE, [0.5, 0.9], accuracy)
    return live.groupBy(NAME).agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q")).select(
        NAME, "n_prices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )
