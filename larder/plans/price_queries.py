"""Named queries over the ingredient price history (``ingredient_prices``).

Every function takes the session and the folder that holds the tables and
returns a DataFrame.  Parameter defaults are fixed dates so that repeated runs
agree; pass others as needed.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.operators import offers
from larder.operators import prices as P
from larder.session import fresh_path, read_table

LATEST_PRICE_VIEW = "latest_ingredient_prices"
LEGACY_VIEW = "recent_ingredient_prices"


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price history (aggregations reduce it inside each scan task)."""
    return read_table(spark, tables_dir, "ingredient_prices")


def latest_price(spark: SparkSession, tables_dir: str, view: str = LATEST_PRICE_VIEW) -> DataFrame:
    """Each ingredient's price at its newest live timestamp, published as a view."""
    P.latest_price(price_history(spark, tables_dir)).createOrReplaceTempView(view)
    return spark.table(view)


def latest_price_as_coded(
    spark: SparkSession, tables_dir: str, view: str = LEGACY_VIEW
) -> DataFrame:
    """The legacy latest-price view, deleted rows at the newest live time included."""
    P.latest_price_as_coded(price_history(spark, tables_dir)).createOrReplaceTempView(view)
    return spark.table(view)


def latest_price_mode_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the legacy view returns beyond the corrected one, per (name, price)."""
    return P.latest_price_mode_diff(price_history(spark, tables_dir))


def price_history_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts of the price history."""
    return P.price_history_quality(price_history(spark, tables_dir))


def price_dedupe(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the price history without exact repeats and return the written table."""
    path = output or fresh_path(spark, "price_dedupe")
    P.dedupe_prices(price_history(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def price_stats_per_ingredient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingredient: row counts, live price range and mean, first and last live time."""
    return P.price_stats(price_history(spark, tables_dir))


def price_as_of(
    spark: SparkSession, tables_dir: str, as_of: datetime = datetime(2022, 6, 30)
) -> DataFrame:
    """Each ingredient's latest live price at or before ``as_of``."""
    return P.price_as_of(price_history(spark, tables_dir), as_of)


def price_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of live prices per ingredient (SCD type 2)."""
    return P.price_validity_intervals(price_history(spark, tables_dir))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of an ingredient's live price, with percentage change."""
    return P.price_changes(price_history(spark, tables_dir))


def price_change_alerts(spark: SparkSession, tables_dir: str, threshold_pct: float = 20.0) -> DataFrame:
    """Ingredients whose latest live price jumped by more than a given percentage, to alert buyers."""
    return P.price_change_alerts(price_history(spark, tables_dir), threshold_pct)


def clean_price_history(
    spark: SparkSession, tables_dir: str, output: str | None = None, rejects: str | None = None
) -> DataFrame:
    """Write the price history with one spelling per ingredient and no repeats; unusable rows go to ``rejects``."""
    output = output or fresh_path(spark, "clean_prices")
    history = price_history(spark, tables_dir)
    # The rows are counted while the unusable ones are looked for.
    counted = Observation()
    rows = P.cleaned_prices(history.observe(counted, F.count(F.lit(1)).alias("n_rows")))
    unusable = rows.where("reason IS NOT NULL").select(*P.PRICE_COLUMNS, "reason")
    unusable.write.parquet(rejects or fresh_path(spark, "price_rejects"))
    usable = P.cleaned_prices(history).where("reason IS NULL").withColumn(P.NAME, F.col("normal_name"))
    P.dedupe_prices(usable, counted.get["n_rows"]).write.parquet(output)
    return spark.read.parquet(output)


def product_unit_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's latest price per kilogram or litre, to compare offers across pack sizes."""
    return offers.unit_prices(clean_price_history(spark, tables_dir))


def food_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A monthly price index over all ingredients, to measure inflation."""
    return offers.price_index(clean_price_history(spark, tables_dir))


def price_forecast(spark: SparkSession, tables_dir: str, cutoff: date = date(2024, 10, 1)) -> DataFrame:
    """Each ingredient's expected price in the three months from ``cutoff`` on, to plan menus and contracts."""
    return offers.forecast(clean_price_history(spark, tables_dir), cutoff)


def publish_price_view(spark: SparkSession, table: str, view: str = LEGACY_VIEW) -> str:
    """Create or replace a lasting view of the latest prices over a catalog table; return its full name.

    The view holds no rows: it follows the table, and later sessions on the same
    catalog find it.  It shows what :func:`latest_price_as_coded` returns.  If
    ``table`` isn't in the catalog, this fails and an older view stays.
    """
    table, view = (n if "." in n else f"{spark.catalog.currentDatabase()}.{n}" for n in (table, view))
    if not spark.catalog.tableExists(table):
        raise ValueError(f"{table} is not a table of the catalog")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT p.ingredient_name, p.price FROM {table} p
        LEFT SEMI JOIN (
            SELECT ingredient_name, max(time_stamp) AS time_stamp FROM {table}
            WHERE deleted = 0 GROUP BY ingredient_name
        ) newest ON p.ingredient_name = newest.ingredient_name AND p.time_stamp = newest.time_stamp""")
    return view


def daily_price_series(
    spark: SparkSession,
    tables_dir: str,
    start_date: date = date(2024, 10, 1),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Gap-filled daily closing price per ingredient over a date range."""
    return P.daily_price_series(price_history(spark, tables_dir), start_date, end_date)


def price_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving average of live prices per ingredient and update day."""
    return P.price_moving_average(price_history(spark, tables_dir))


def deleted_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingredient, how many of its rows are soft-deleted."""
    return P.deleted_share(price_history(spark, tables_dir))


def price_volatility_top(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k ingredients whose live prices vary most relative to their mean."""
    return P.price_volatility_top(price_history(spark, tables_dir), k)


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live price rows far from their ingredient's median live price."""
    return P.price_outliers(price_history(spark, tables_dir))


def monthly_price_snapshots(
    spark: SparkSession,
    tables_dir: str,
    first_month: str = "2019-01",
    last_month: str = "2024-12",
) -> DataFrame:
    """Each ingredient's latest live price at the end of every month."""
    return P.monthly_price_snapshots(price_history(spark, tables_dir), first_month, last_month)


def stale_prices(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = datetime(2025, 1, 1),
    max_age_days: int = 180,
) -> DataFrame:
    """Ingredients whose latest live price is older than ``max_age_days``."""
    return P.stale_prices(price_history(spark, tables_dir), as_of, max_age_days)


def approx_distinct_ingredients_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ingredients with live updates per month."""
    return P.approx_distinct_names_monthly(price_history(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each ingredient's live prices."""
    return P.approx_price_quantiles(price_history(spark, tables_dir))


def ingredient_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only by case, spacing or Unicode form."""
    from larder.operators.names import name_variants

    return name_variants(price_history(spark, tables_dir))



# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each query returns; the tests compare the queries with them.

_LIVE = (
    "SELECT * FROM ingredient_prices WHERE deleted = 0 "
    "AND ingredient_name IS NOT NULL AND time_stamp IS NOT NULL"
)

LATEST_PRICE_SQL = f"""
WITH live AS ({_LIVE}),
newest AS (SELECT ingredient_name, max(time_stamp) AS ts FROM live GROUP BY ingredient_name)
SELECT l.ingredient_name, l.price
FROM live l JOIN newest n ON l.ingredient_name = n.ingredient_name AND l.time_stamp = n.ts
"""

LATEST_PRICE_AS_CODED_SQL = f"""
WITH newest AS (
  SELECT ingredient_name, max(time_stamp) AS ts FROM ({_LIVE}) GROUP BY ingredient_name)
SELECT p.ingredient_name, p.price
FROM ingredient_prices p JOIN newest n
  ON p.ingredient_name = n.ingredient_name AND p.time_stamp = n.ts
"""

LATEST_PRICE_MODE_DIFF_SQL = f"""
WITH a AS (SELECT ingredient_name, price, count(*) AS n FROM ({LATEST_PRICE_AS_CODED_SQL}) GROUP BY ALL),
b AS (SELECT ingredient_name, price, count(*) AS n FROM ({LATEST_PRICE_SQL}) GROUP BY ALL)
SELECT a.ingredient_name, a.price, a.n - coalesce(b.n, 0) AS n_extra
FROM a LEFT JOIN b ON a.ingredient_name = b.ingredient_name AND a.price IS NOT DISTINCT FROM b.price
WHERE a.n - coalesce(b.n, 0) > 0
"""

PRICE_HISTORY_QUALITY_SQL = """
WITH t AS (SELECT * FROM ingredient_prices),
c AS (
  SELECT
    count(*) FILTER (WHERE ingredient_name IS NULL) AS null_name,
    count(*) FILTER (WHERE price IS NULL) AS null_price,
    count(*) FILTER (WHERE time_stamp IS NULL) AS null_time_stamp,
    count(*) FILTER (WHERE deleted IS NULL) AS null_deleted,
    count(*) FILTER (WHERE deleted IS NOT NULL AND deleted NOT IN (0, 1)) AS other_flag,
    count(*) FILTER (WHERE price <= 0) AS non_positive_price,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) AS repeated_rows,
    count(*) FILTER (WHERE ingredient_name LIKE ' %' OR ingredient_name LIKE '% ') AS padded_name,
    (SELECT count(*) FROM (
        SELECT ingredient_name, time_stamp FROM t
        WHERE deleted = 0 AND ingredient_name IS NOT NULL AND time_stamp IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT price) >= 2)) AS live_ties
  FROM t)
UNPIVOT c ON COLUMNS(*) INTO NAME "check" VALUE n_rows
"""

PRICE_DEDUPE_SQL = "SELECT DISTINCT ingredient_name, price, time_stamp, deleted FROM ingredient_prices"

PRICE_STATS_PER_INGREDIENT_SQL = """
SELECT ingredient_name, count(*) AS n_rows,
  count(*) FILTER (WHERE deleted = 0) AS n_live,
  min(price) FILTER (WHERE deleted = 0) AS min_price,
  max(price) FILTER (WHERE deleted = 0) AS max_price,
  avg(price) FILTER (WHERE deleted = 0) AS avg_price,
  min(time_stamp) FILTER (WHERE deleted = 0) AS first_live,
  max(time_stamp) FILTER (WHERE deleted = 0) AS last_live
FROM ingredient_prices WHERE ingredient_name IS NOT NULL GROUP BY ingredient_name
"""

PRICE_AS_OF_SQL = f"""
WITH live AS ({_LIVE} AND time_stamp <= TIMESTAMP '2022-06-30 00:00:00'),
newest AS (SELECT ingredient_name, max(time_stamp) AS ts FROM live GROUP BY ingredient_name)
SELECT l.ingredient_name, l.price, l.time_stamp
FROM live l JOIN newest n ON l.ingredient_name = n.ingredient_name AND l.time_stamp = n.ts
"""

PRICE_VALIDITY_INTERVALS_SQL = f"""
WITH live AS ({_LIVE}),
times AS (
  SELECT ingredient_name, time_stamp,
    lead(time_stamp) OVER (PARTITION BY ingredient_name ORDER BY time_stamp) AS valid_to
  FROM (SELECT DISTINCT ingredient_name, time_stamp FROM live))
SELECT DISTINCT l.ingredient_name, l.price, l.time_stamp AS valid_from, t.valid_to,
  t.valid_to IS NULL AS is_current
FROM live l JOIN times t USING (ingredient_name, time_stamp)
"""

PRICE_CHANGES_SQL = f"""
WITH per_time AS (
  SELECT ingredient_name, time_stamp, max(price) AS price
  FROM ({_LIVE} AND price IS NOT NULL) GROUP BY ALL),
w AS (
  SELECT *, lag(price) OVER (PARTITION BY ingredient_name ORDER BY time_stamp) AS old_price
  FROM per_time)
SELECT ingredient_name, time_stamp, old_price, price AS new_price,
  CASE WHEN old_price = 0 THEN NULL ELSE (price - old_price) / old_price * 100 END AS pct_change
FROM w WHERE old_price IS NOT NULL AND old_price <> price
"""

PRICE_CHANGE_ALERTS_SQL = f"""
WITH per_time AS (
  SELECT ingredient_name, time_stamp, max(price) AS price
  FROM ({_LIVE} AND price IS NOT NULL) GROUP BY ALL),
w AS (
  SELECT ingredient_name, lag(time_stamp) OVER names AS old_time, lag(price) OVER names AS old_price,
    time_stamp AS new_time, price AS new_price
  FROM per_time WINDOW names AS (PARTITION BY ingredient_name ORDER BY time_stamp)
  QUALIFY row_number() OVER (PARTITION BY ingredient_name ORDER BY time_stamp DESC) = 1),
p AS (SELECT *, CASE WHEN old_price <> 0 THEN (new_price - old_price) / old_price * 100 END AS pct_change
  FROM w WHERE old_time IS NOT NULL)
SELECT * FROM p WHERE abs(round(pct_change, 6)) > 20 OR (old_price = 0 AND new_price <> 0)
"""

DAILY_PRICE_SERIES_SQL = f"""
WITH live AS ({_LIVE} AND price IS NOT NULL),
days AS (SELECT unnest(generate_series(DATE '2024-10-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day),
names AS (SELECT DISTINCT ingredient_name FROM live),
grid AS (SELECT * FROM names, days),
best AS (
  SELECT g.ingredient_name, g.day,
    arg_max(l.price, (l.time_stamp, l.price)) AS close
  FROM grid g JOIN live l
    ON l.ingredient_name = g.ingredient_name AND l.time_stamp < g.day + INTERVAL 1 DAY
  GROUP BY ALL)
SELECT ingredient_name, day, close FROM best
"""

PRICE_MOVING_AVERAGE_SQL = f"""
WITH live AS ({_LIVE} AND price IS NOT NULL),
d AS (SELECT DISTINCT ingredient_name, time_stamp::DATE AS day FROM live)
SELECT d.ingredient_name, d.day, avg(l.price) AS avg_7d, count(*) AS n_7d
FROM d JOIN live l ON l.ingredient_name = d.ingredient_name
  AND l.time_stamp::DATE BETWEEN d.day - 6 AND d.day
GROUP BY ALL
"""

DELETED_SHARE_SQL = """
SELECT ingredient_name, count(*) AS n_rows,
  count(*) FILTER (WHERE deleted IS NOT NULL AND deleted <> 0) AS n_deleted,
  (count(*) FILTER (WHERE deleted IS NOT NULL AND deleted <> 0)) / count(*) AS share
FROM ingredient_prices WHERE ingredient_name IS NOT NULL GROUP BY ingredient_name
"""

PRICE_VOLATILITY_TOP_SQL = f"""
WITH s AS (
  SELECT ingredient_name, count(*) AS n_prices, stddev_samp(price) / avg(price) AS cv
  FROM ({_LIVE} AND price IS NOT NULL) GROUP BY ingredient_name
  HAVING count(*) >= 10 AND avg(price) > 0)
SELECT ingredient_name, n_prices, cv,
  CAST(row_number() OVER (ORDER BY cv DESC, ingredient_name) AS INTEGER) AS rank
FROM s ORDER BY cv DESC, ingredient_name LIMIT 20
"""

PRICE_OUTLIERS_SQL = f"""
WITH live AS ({_LIVE} AND price IS NOT NULL),
m AS (SELECT ingredient_name, median(price) AS median_price FROM live GROUP BY ingredient_name)
SELECT l.ingredient_name, l.time_stamp, l.price, m.median_price
FROM live l JOIN m USING (ingredient_name)
WHERE abs(l.price - m.median_price) > 0.5 * m.median_price
"""

MONTHLY_PRICE_SNAPSHOTS_SQL = f"""
WITH live AS ({_LIVE}),
months AS (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS m),
newest AS (
  SELECT mo.m, l.ingredient_name, max(l.time_stamp) AS ts
  FROM months mo JOIN live l ON l.time_stamp < mo.m + INTERVAL 1 MONTH
  GROUP BY ALL)
SELECT strftime(n.m, '%Y-%m') AS month, l.ingredient_name, l.price, l.time_stamp
FROM newest n JOIN live l ON l.ingredient_name = n.ingredient_name AND l.time_stamp = n.ts
"""

STALE_PRICES_SQL = f"""
SELECT ingredient_name, max(time_stamp) AS last_live,
  CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(max(time_stamp))) / 86400000000) AS INTEGER) AS days_stale
FROM ({_LIVE}) GROUP BY ingredient_name
HAVING floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(max(time_stamp))) / 86400000000) > 180
"""
