"""Price alerts, the cleaned price history, the lasting price view, servings and ingredient parts."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from larder.functions.ingredients import ingredient_parts
from larder.operators import prices as P
from larder.operators.recipes import servings
from larder.plans import feed_queries as fq
from larder.plans import price_queries as pq
from larder.schemas import PRICE_SCHEMA
from larder.session import fresh_name, fresh_path
from test_deliveries import recipe

DAYS = [datetime(2024, 1, d) for d in range(1, 5)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_sql(spark, folder):
    where = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(pq.price_change_alerts(spark, where), duck(where), pq.PRICE_CHANGE_ALERTS_SQL)


def test_alerts_begin_above_the_threshold(spark):
    steps = {"same": (9, 10, 12), "up": (9, 10, 12.1), "down": (1, 10, 7), "free": (1, 0, 5), "none": (1, 0, 0), "once": (4,)}
    rows = [(name, float(p), DAYS[i], 0) for name, ps in steps.items() for i, p in enumerate(ps)]
    found = P.price_change_alerts(spark.createDataFrame(rows + [("same", 99.0, DAYS[3], 1)], PRICE_SCHEMA))
    got = {r.ingredient_name: r.pct_change and round(r.pct_change, 6) for r in found.collect()}
    assert got == {"up": 21.0, "down": -30.0, "free": None}


def test_clean_history_sets_unusable_rows_aside(spark):
    folder, rejects = fresh_path(spark, "prices"), fresh_path(spark, "rejects")
    names = ["Salt ", "salt", " SALT\u00a0", "salt", None, " \u00a0"]
    rows = [(n, 1.0, DAYS[0], 0) for n in names] + [("salt", None, DAYS[0], 0), ("salt", 1.0, DAYS[0], 1)]
    spark.createDataFrame(rows, PRICE_SCHEMA).write.parquet(f"{folder}/ingredient_prices.parquet")
    kept = pq.clean_price_history(spark, folder, rejects=rejects)
    assert sorted(map(tuple, kept.collect())) == [("salt", 1.0, DAYS[0], 0), ("salt", 1.0, DAYS[0], 1)]
    reasons = sorted(r.reason for r in spark.read.parquet(rejects).collect())
    assert reasons == ["empty_name", "missing:ingredient_name", "missing:price"]


def test_clean_history_of_an_empty_table(spark):
    folder, rejects = fresh_path(spark, "prices"), fresh_path(spark, "rejects")
    spark.createDataFrame([], PRICE_SCHEMA).write.parquet(f"{folder}/ingredient_prices.parquet")
    assert pq.clean_price_history(spark, folder, rejects=rejects).count() == spark.read.parquet(rejects).count() == 0


def test_the_lasting_view_follows_its_table(spark):
    table, view = fresh_name("price_table"), fresh_name("price_view")
    with pytest.raises(ValueError):
        pq.publish_price_view(spark, table, view)
    spark.createDataFrame([("salt", 1.0, DAYS[0], 0)], PRICE_SCHEMA).write.saveAsTable(table)
    name = pq.publish_price_view(spark, table, view)
    spark.createDataFrame([("salt", 2.0, DAYS[1], 0), ("salt", 3.0, DAYS[1], 1)], PRICE_SCHEMA).write.insertInto(table)
    assert sorted(r.price for r in spark.newSession().table(name).collect()) == [2.0, 3.0]


def test_servings(spark):
    want = {"4": 4, "4-6": 5, "4 – 6 servings": 5, "SERVES 4 to 6": 5, "Makes 2 loaves": 2, "2.5 cups": 2.5, "": None}
    want |= {"a crowd": None, "0 servings": None, "4 or 6": 4, "2 tons": 2}
    rows = [(i, recipe(1).replace('"recipeYield": "4"', f'"recipeYield": "{t}"')) for i, t in enumerate(want)]
    got = {r.line_id: r.servings for r in servings(spark.createDataFrame(rows, "line_id bigint, line string")).collect()}
    assert [got[i] for i in range(len(want))] == list(want.values())


PARTS = {
    "1 1/2 cups of rice, rinsed": (1.5, "cup", "rice"),
    "3 ½ lb Beef": (3.5, "lb", "beef"),
    "3½ lb beef": (3.5, "lb", "beef"),
    "11/2 onions": (5.5, None, "onions"),
    "½ tsp salt": (0.5, "tsp", "salt"),
    "500g flour": (500.0, "g", "flour"),
    "2.5 kg": (2.5, "kg", None),
    "pinch OF salt": (None, "pinch", "salt"),
    "2 cups offal": (2.0, "cup", "offal"),
    "salt": (None, None, "salt"),
    "2 cans, drained": (2.0, "can", None),
    "1/0 cup milk": (None, "cup", "milk"),
    "0/5 cup milk": (0.0, "cup", "milk"),
    "/2 cups oats": (None, None, "/2 cups oats"),
    "½": (0.5, None, None),
    "": (None, None, None),
}


def test_ingredient_parts(spark):
    rows = spark.createDataFrame([(t,) for t in PARTS], "t string").select("t", *ingredient_parts(F.col("t")))
    assert {r.t: (r.quantity, r.unit, r.item) for r in rows.collect()} == PARTS


def test_ingredients_are_numbered_within_each_recipe(spark, odd):
    rows = fq.ingredient_lines(spark, odd)
    per_url = rows.groupBy("url").agg(F.max("position").alias("last"), F.countDistinct("position").alias("n"))
    assert rows.count() > 0 and per_url.where("last != n").isEmpty()
