"""Approximate queries against exact brute-force answers, within their stated bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from helpers import duck
from larder.operators.sketches import heavy_hitters
from larder.plans import feed_queries as fq
from larder.plans import price_queries as pq


def tables(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_tokens_bounds(spark, folder):
    rows = fq.recipe_tokens(spark, tables(folder))
    n = rows.count()
    exact = {r.token: r.c for r in rows.groupBy("token").agg(F.count("*").alias("c")).collect()}
    got = {r.token: r.approx_count for r in fq.approx_top_tokens(spark, tables(folder)).collect()}
    for token, c in exact.items():
        if c >= 0.01 * n:
            assert token in got
        if c < 0.005 * n:
            assert token not in got
    for token, est in got.items():
        assert abs(est - exact[token]) <= 0.005 * n


def test_heavy_hitters_leave_out_rare_values(spark):
    # Made-up skewed values: one value holds a third of the rows, many are rare.
    values = [("hot",)] * 3000 + [(f"v{i % 50}",) for i in range(3000)] + [(f"r{i}",) for i in range(3000)]
    df = spark.createDataFrame(values, "token string").repartition(7)
    got = {r.value: r.approx_count for r in heavy_hitters(df, "token", 0.05, 0.02).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.02 * 9000
    assert heavy_hitters(df.limit(0), "token").count() == 0


def test_approx_distinct_monthly_within_five_percent(spark):
    got = {r.month: (r.approx_names, r.n_rows) for r in pq.approx_distinct_ingredients_monthly(spark, tables("sf0.01")).collect()}
    exact = duck(tables("sf0.01")).execute(
        "SELECT strftime(time_stamp, '%Y-%m'), count(DISTINCT ingredient_name), count(*) "
        "FROM ingredient_prices WHERE deleted = 0 AND ingredient_name IS NOT NULL "
        "AND time_stamp IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(exact) == len(got)
    for month, names, n_rows in exact:
        approx, rows = got[month]
        assert rows == n_rows
        assert abs(approx - names) <= 0.05 * names


def test_approx_quantiles_rank_bounds(spark):
    got = {r.ingredient_name: r for r in pq.approx_price_quantiles(spark, tables("sf0.01")).collect()}
    prices = duck(tables("sf0.01")).execute(
        "SELECT ingredient_name, list_sort(list(price)) FROM ingredient_prices "
        "WHERE deleted = 0 AND ingredient_name IS NOT NULL AND price IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(prices) == len(got)
    for name, values in prices:
        n = len(values)
        row = got[name]
        assert row.n_prices == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and any(abs(r - target) <= slack for r in ranks)


def test_difficulty_classifier_learns_planted_words(spark):
    from larder.operators.classify import predict_difficulty, train_difficulty_model

    # Made-up recipes: the word "stew" marks hard ones, "salad" easy ones.
    train = spark.createDataFrame(
        [(["stew", "beef", f"w{i}"], "HARD") for i in range(40)]
        + [(["salad", "lime", f"w{i}"], "EASY") for i in range(40)]
        + [(["pie", "flour", f"w{i}"], "MEDIUM") for i in range(40)],
        "tokens array<string>, difficulty string",
    )
    model = train_difficulty_model(train, num_features=1 << 10)
    test = spark.createDataFrame(
        [("a", 1, ["stew", "onion"]), ("b", 2, ["salad"]), ("c", 3, ["pie", "w1"])],
        "url string, line_id long, tokens array<string>",
    )
    got = {r.url: r.predicted_difficulty for r in predict_difficulty(model, test).collect()}
    assert got == {"a": "HARD", "b": "EASY", "c": "MEDIUM"}


def test_difficulty_from_ingredients_covers_unknown_recipes(spark):
    out = fq.difficulty_from_ingredients(spark, tables("sf0.01"))
    current = fq.current_recipes(spark, tables("sf0.01"))
    assert out.count() == current.filter(F.col("difficulty") == "UNKNOWN").count()
    assert out.filter(~F.col("predicted_difficulty").isin("EASY", "MEDIUM", "HARD")).count() == 0


def test_holdout_accuracy_on_planted_words(spark):
    from larder.operators.classify import holdout_accuracy

    # Made-up recipes whose difficulty follows one planted word.
    words = {"HARD": "stew", "EASY": "salad", "MEDIUM": "pie"}
    rows = [
        (f"u{label}{i}", [words[label], f"w{i % 7}", "salt"], label)
        for label in words
        for i in range(60)
    ]
    df = spark.createDataFrame(rows, "url string, tokens array<string>, difficulty string")
    row = holdout_accuracy(df, num_features=1 << 10).first()
    assert row.n_test > 0
    assert row.accuracy >= 0.95
    assert row.accuracy > row.majority_accuracy
