"""Price-history queries against reference SQL run by DuckDB on the same tables."""

import unicodedata

import pytest

from helpers import assert_same_rows, duck
from larder.operators import prices as P
from larder.plans import price_queries as pq

CASES = [
    (pq.latest_price, pq.LATEST_PRICE_SQL),
    (pq.latest_price_as_coded, pq.LATEST_PRICE_AS_CODED_SQL),
    (pq.latest_price_mode_diff, pq.LATEST_PRICE_MODE_DIFF_SQL),
    (pq.price_history_quality, pq.PRICE_HISTORY_QUALITY_SQL),
    (pq.price_dedupe, pq.PRICE_DEDUPE_SQL),
    (pq.price_stats_per_ingredient, pq.PRICE_STATS_PER_INGREDIENT_SQL),
    (pq.price_as_of, pq.PRICE_AS_OF_SQL),
    (pq.price_validity_intervals, pq.PRICE_VALIDITY_INTERVALS_SQL),
    (pq.price_changes, pq.PRICE_CHANGES_SQL),
    (pq.daily_price_series, pq.DAILY_PRICE_SERIES_SQL),
    (pq.price_moving_average, pq.PRICE_MOVING_AVERAGE_SQL),
    (pq.deleted_share, pq.DELETED_SHARE_SQL),
    (pq.price_volatility_top, pq.PRICE_VOLATILITY_TOP_SQL),
    (pq.price_outliers, pq.PRICE_OUTLIERS_SQL),
    (pq.monthly_price_snapshots, pq.MONTHLY_PRICE_SNAPSHOTS_SQL),
    (pq.stale_prices, pq.STALE_PRICES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_price_query_matches_sql(spark, query, sql, folder):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_variants_against_python(spark, folder):
    import os
    import re
    from collections import defaultdict

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    counts = duck(tables).execute(
        "SELECT ingredient_name, count(*) FROM ingredient_prices "
        "WHERE ingredient_name IS NOT NULL GROUP BY 1"
    ).fetchall()
    groups = defaultdict(lambda: [set(), 0])
    for name, n in counts:
        norm = unicodedata.normalize("NFKC", name)
        norm = re.sub(r"\s+", " ", norm.strip(" \t\n\r\f\v")).lower()
        groups[norm][0].add(name)
        groups[norm][1] += n
    want = sorted(
        (k, tuple(sorted(v[0], key=lambda s: s.encode("utf-8"))), v[1])
        for k, v in groups.items()
        if len(v[0]) >= 2
    )
    got = sorted(
        (r.norm_name, tuple(r.variants), r.n_rows)
        for r in pq.ingredient_name_variants(spark, tables).collect()
    )
    assert got == want


def test_cleaning_takes_more_tasks_for_more_rows(spark):
    rows = [("Salt ", 1.0, "2024-01-01", 0), ("salt", 1.0, "2024-01-01", 0), ("\u2002 ", 1.0, "2024-01-01", 0), ("a  B\n", 2.0, "2024-01-01", 0)]
    prices = spark.createDataFrame(rows, "ingredient_name string, price double, time_stamp string, deleted int")
    cleaned = P.cleaned_prices(prices)
    assert [(r.normal_name, r.reason) for r in cleaned.collect()] == [("salt", None), ("salt", None), ("", "empty_name"), ("a b", None)]
    # Rows of a frequent name stay where they are read.
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    distinct = P.dedupe_prices(prices.limit(2), 20 * P.ROWS_PER_TASK)
    assert distinct.count() == 2 and distinct.rdd.getNumPartitions() == 20


def test_each_usable_name_is_normalised_once_and_no_other(spark):
    spaces = [c for c in map(chr, [*range(0xD800), *range(0xE000, 0x110000)]) if not unicodedata.normalize("NFKC", c).strip(" \t\n\r\f\v")]
    names = ["", "".join(spaces), *spaces, *(f"{c}x" for c in spaces), "\u00b4", "\u200b", "-", None]
    prices = spark.createDataFrame([(n, 1.0, "2024-01-01", 0) for n in names], "ingredient_name string, price double, time_stamp string, deleted int")
    cleaned = P.cleaned_prices(prices)
    assert all((r.reason == "empty_name") == (r.normal_name == "") for r in cleaned.collect())

    def normalisations(rows):
        return rows._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")

    assert normalisations(cleaned.where("reason IS NOT NULL").select(*P.PRICE_COLUMNS, "reason")) == 0
    assert normalisations(cleaned.where("reason IS NULL").select("normal_name")) == 1


def test_cleaning_many_rows_keeps_its_tasks_where_spark_would_merge_them(spark):
    prices = spark.createDataFrame([("salt", 1.0, "2024-01-01", 0)] * 2, "ingredient_name string, price double, time_stamp string, deleted int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        distinct = P.dedupe_prices(prices, 20 * P.ROWS_PER_TASK)
        assert distinct.count() == 1 and distinct.rdd.getNumPartitions() == 20
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
