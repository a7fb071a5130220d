"""Prices per kilogram or litre, and the monthly price index."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from larder.operators import offers
from larder.plans import price_queries as pq
from larder.plans import store_queries as sq
from larder.plans.feed_queries import latest_recipe_version
from larder.schemas import PRICE_SCHEMA


def test_unit_prices(spark):
    want = {
        "smoked paprika, 250 g [0012345]": ("smoked paprika", "kg", 10.0),
        "milk,1.5l": ("milk", "l", 2.5 / 1.5),
        "oil, extra , 500 ml": ("oil, extra", "l", 5.0),
        "beef, per kg": ("beef", "kg", 2.5),
        "beef, per lb [7]": ("beef", "kg", 2.5 / 0.45359237),
    }
    others = ["eggs, 12", "salt", ", 5 g", "salt 5 g", "salt, 0 g", "salt, 5 g, fine", ""]
    rows = [(n, p, datetime(2024, 1, d), 0) for n in [*want, *others] for p, d in ((9.0, 1), (2.0, 2), (2.5, 2))]
    rows += [("milk,1.5l", p, datetime(2024, 2, 1), gone) for p, gone in ((7.0, 1), (-1.0, 0), (float("nan"), 0), (float("inf"), 0))]
    got = {r.ingredient_name: r for r in offers.unit_prices(spark.createDataFrame(rows, PRICE_SCHEMA)).collect()}
    assert set(got) == set(want)
    for name, (product, measure, price) in want.items():
        assert (got[name].product, got[name].measure, got[name].price) == (product, measure, 2.5)
        assert got[name].unit_price == pytest.approx(price)


def test_only_ingredients_of_both_months_move_the_index(spark):
    months = {1: {"a": 1, "b": 10}, 3: {"a": 2, "b": 5, "new": 900}, 4: {"a": 4, "b": 5}, 5: {"other": 3}}
    rows = [(n, float(p), datetime(2024, m, 3), 0) for m, prices in months.items() for n, p in prices.items()]
    got = [tuple(r) for r in offers.price_index(spark.createDataFrame(rows, PRICE_SCHEMA)).orderBy("month").collect()]
    assert [r[:2] for r in got] == [("2024-01", 0), ("2024-03", 2), ("2024-04", 2), ("2024-05", 0)]
    assert got[0][2] is None and got[3][2] is None
    assert [r[2] for r in got[1:3]] == pytest.approx([1, 2**0.5])
    assert [r[3] for r in got] == pytest.approx([100, 100, 100 * 2**0.5, 100 * 2**0.5])
    assert offers.price_index(spark.createDataFrame([], PRICE_SCHEMA)).count() == 0


def test_the_index_skips_no_month_and_reads_its_prices_once(spark):
    months = {1: {"a": 1, "gap": 1}, 2: {"a": 2}, 3: {"a": 4, "gap": 900}, 4: {"gap": 900}, 5: {"a": 7}}
    rows = [(n, float(p), datetime(2024, m, 3), 0) for m, prices in months.items() for n, p in prices.items()]
    odd = [(None, 5.0, datetime(2024, 2, 3), 0), ("a", None, datetime(2024, 2, 3), 0), ("a", 5.0, None, 0), ("a", 5.0, datetime(2024, 2, 3), None), ("a", 5.0, datetime(2024, 6, 3), 1)]
    index = offers.price_index(spark.createDataFrame(rows * 2 + odd, PRICE_SCHEMA))
    got = {r.month: (r.n_matched, r.change and round(r.change, 9), round(r.price_index, 9)) for r in index.collect()}
    assert got == {"2024-01": (0, None, 100), "2024-02": (1, 2, 200), "2024-03": (1, 2, 400), "2024-04": (1, 1, 400), "2024-05": (0, None, 400)}
    assert index._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_queries_on_odd_rows(spark, odd):
    assert all(r.unit_price > 0 for r in pq.product_unit_prices(spark, odd).collect())
    months = [r.month for r in pq.food_price_index(spark, odd).collect()]
    assert len(months) == len(set(months)) > 0


def test_forecast_reads_earlier_rows_only_and_beats_the_latest_price(spark, sf001):
    prices = pq.clean_price_history(spark, sf001)
    cutoff = date(2023, 7, 1)
    got = {(r.ingredient_name, r.month): r.forecast for r in offers.forecast(prices, cutoff).collect()}
    early = prices.where("time_stamp < '2023-07-01'")
    assert {k: pytest.approx(v) for k, v in got.items()} == {(r.ingredient_name, r.month): r.forecast for r in offers.forecast(early, cutoff).collect()}
    assert {month for _, month in got} == {"2023-07", "2023-08", "2023-09"}
    live = offers.priced_rows(prices)
    means = live.groupBy("ingredient_name", F.date_format("time_stamp", "yyyy-MM").alias("month")).agg(F.avg("price").alias("price"))
    latest = {r.ingredient_name: r.v.price for r in offers.priced_rows(early).groupBy("ingredient_name").agg(F.max(F.struct("time_stamp", "price")).alias("v")).collect()}
    known = [(r.price, got[r.ingredient_name, r.month], latest[r.ingredient_name]) for r in means.collect() if (r.ingredient_name, r.month) in got]
    errors = [sum(abs(guess[i] - guess[0]) / guess[0] for guess in known) for i in (1, 2)]
    assert errors[0] < 0.8 * errors[1]


def test_forecasts_stay_finite(spark):
    # Made-up extreme prices.
    rows = [("a", 1e308, datetime(2024, 1, 2), 0), ("a", 1e-300, datetime(2020, 1, 2), 0), ("old", 2.0, datetime(1, 1, 2), 0), ("late", 1.0, datetime(2024, 12, 1), 0)]
    got = offers.forecast(spark.createDataFrame(rows, PRICE_SCHEMA), date(2024, 12, 1)).collect()
    assert sorted((r.ingredient_name, r.month) for r in got) == [(n, m) for n in ("a", "old") for m in ("2024-12", "2025-01", "2025-02")]
    assert all(0 < r.forecast < float("inf") for r in got)
    assert offers.forecast(spark.createDataFrame([], PRICE_SCHEMA), date(2024, 12, 1)).count() == 0


def test_every_current_recipe_has_a_cost_row(spark, odd):
    got = sq.recipe_cost_per_serving(spark, odd)
    assert sorted(r.url for r in got.collect()) == sorted(r.url for r in latest_recipe_version(spark, odd).collect())
