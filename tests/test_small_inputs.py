"""Small hand-built inputs with odd rows: price ties and deletes, bad feed lines, loads."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from larder.operators import feed as feed_ops
from larder.operators import prices as P
from larder.operators.series import neighbour_in_order
from larder.plans import jobs
from larder.schemas import FEED_LINE_SCHEMA, PRICE_SCHEMA

# name, price, time_stamp, deleted, in as-coded view, in corrected view
PRICE_ROWS = [
    ("beef", 10.0, datetime(2024, 1, 1), 0, False, False),
    ("beef", 12.0, datetime(2024, 1, 2), 0, True, True),
    ("salt", 1.0, datetime(2024, 1, 1), 0, True, True),
    ("salt", 1.5, datetime(2024, 1, 2), 1, False, False),
    ("rice", 2.0, datetime(2024, 1, 1), 0, True, True),
    ("rice", 2.5, datetime(2024, 1, 1), 0, True, True),
    ("oil", 5.0, datetime(2024, 1, 1), 0, True, True),
    ("oil", 6.0, datetime(2024, 1, 1), 1, True, False),
    ("lard", 3.0, datetime(2024, 1, 1), 1, False, False),
    (None, 4.0, datetime(2024, 1, 1), 0, False, False),
    ("mint", 7.0, None, 0, False, False),
    ("sage", 8.0, datetime(2024, 1, 1), None, False, False),
    ("Salt ", 9.0, datetime(2024, 1, 3), 0, True, True),
    ("rice", None, datetime(2024, 1, 1), 0, True, True),
    ("rice", 2.0, datetime(2024, 1, 1), 0, True, True),
]


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame([r[:4] for r in PRICE_ROWS], PRICE_SCHEMA)


def _pairs(df):
    return sorted((r[0], r[1] if r[1] is not None else -1.0) for r in df.collect())


def test_latest_price_views(prices):
    want_coded = sorted((r[0], r[1] if r[1] is not None else -1.0) for r in PRICE_ROWS if r[4])
    want_fixed = sorted((r[0], r[1] if r[1] is not None else -1.0) for r in PRICE_ROWS if r[5])
    assert _pairs(P.latest_price_as_coded(prices)) == want_coded
    assert _pairs(P.latest_price(prices)) == want_fixed
    diff = P.latest_price_mode_diff(prices).collect()
    assert [(r.ingredient_name, r.price, r.n_extra) for r in diff] == [("oil", 6.0, 1)]


def test_adding_deleted_rows_never_changes_latest_price(spark, prices):
    extra = spark.createDataFrame(
        [("beef", 99.0, datetime(2030, 1, 1), 1), ("rice", 1.0, datetime(2024, 1, 1), 1)], PRICE_SCHEMA
    )
    assert _pairs(P.latest_price(prices.unionByName(extra))) == _pairs(P.latest_price(prices))


def test_price_changes_and_intervals(spark):
    rows = [
        ("a", 1.0, datetime(2024, 1, 1, 10), 0),
        ("a", 1.0, datetime(2024, 1, 1, 12), 0),
        ("a", 2.0, datetime(2024, 1, 3), 0),
        ("a", 3.0, datetime(2024, 1, 3), 0),
        ("a", 0.0, datetime(2024, 1, 9), 0),
        ("a", 5.0, datetime(2024, 1, 10), 0),
        ("a", 9.0, datetime(2024, 1, 11), 1),
    ]
    df = spark.createDataFrame(rows, PRICE_SCHEMA)
    changes = [
        (r.time_stamp, r.old_price, r.new_price, r.pct_change)
        for r in P.price_changes(df).orderBy("time_stamp").collect()
    ]
    assert changes == [
        (datetime(2024, 1, 3), 1.0, 3.0, 200.0),
        (datetime(2024, 1, 9), 3.0, 0.0, -100.0),
        (datetime(2024, 1, 10), 0.0, 5.0, None),
    ]
    intervals = P.price_validity_intervals(df).orderBy("valid_from", "price").collect()
    assert [(r.price, r.valid_from, r.valid_to, r.is_current) for r in intervals] == [
        (1.0, datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 12), False),
        (1.0, datetime(2024, 1, 1, 12), datetime(2024, 1, 3), False),
        (2.0, datetime(2024, 1, 3), datetime(2024, 1, 9), False),
        (3.0, datetime(2024, 1, 3), datetime(2024, 1, 9), False),
        (0.0, datetime(2024, 1, 9), datetime(2024, 1, 10), False),
        (5.0, datetime(2024, 1, 10), None, True),
    ]


def test_intervals_of_odd_prices_take_one_shuffle_of_the_rows(spark):
    first, second, later = datetime(2024, 1, 1, 8), datetime(2024, 1, 1, 9), datetime(2024, 1, 5)
    prices = [(None, first), (0.0, first), (-0.0, first), (float("nan"), first), (2.0, first), (2.0, second), (1.0, later), (2.0, later)]
    rows = [("a", p, t, 0) for p, t in prices] * 2 + [("b", None, first, 0), (None, 1.0, second, 0), ("a", 1.0, None, 0), ("a", 9.0, datetime(2024, 1, 3), None)]
    intervals = P.price_validity_intervals(spark.createDataFrame(rows, PRICE_SCHEMA))
    want = [("a", p, first, second, False) for p in ("None", "0.0", "nan", "2.0")] + [("a", "2.0", second, later, False)]
    want += [("a", p, later, None, True) for p in ("1.0", "2.0")] + [("b", "None", first, None, True)]
    assert sorted((r[0], str(r[1]), *r[2:]) for r in intervals.collect()) == sorted(want)
    # Both sides of the lookup share the rows as they were dealt out.
    plan = intervals._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Scan ExistingRDD") == plan.count("ReusedExchange") == 1


@pytest.mark.parametrize("direction,near", [("previous", {1: None, 2: 1, 7: 2, 8: 7}), ("next", {1: 2, 2: 7, 7: 8, 8: None})])
def test_equal_rows_share_their_neighbour(spark, direction, near):
    rows = [("k", t) for t in (1, 1, 2, 7, 7, 7, 8, 8)]
    found = neighbour_in_order(spark.createDataFrame(rows, "k string, t int"), ["k"], ["t"], [], F.floor(F.col("t") / 5), direction, "near_", ties=True)
    assert sorted((r.k, r.t, r.near_t or 0) for r in found.collect()) == [(k, t, near[t] or 0) for k, t in rows]


# Feed lines made up for the test, including broken and odd ones.
GOOD = (
    '{"name": "Winter stew", "ingredients": "500 g beef shin", "url": "stew/17", "image": "stew.png", '
    '"cookTime": "PT2H", "recipeYield": "5", "datePublished": "2019-11-23", '
    '"prepTime": "PT25M", "description": "Slow and warm"}'
)
FEED = [
    (1, GOOD, "valid"),
    (2, '{"name":', "malformed_json"),
    (3, GOOD.replace('"name": "Winter stew", ', ""), "missing:name"),
    (4, GOOD.replace('"description": "Slow and warm"', '"description": null'), "missing:description"),
    (5, GOOD.replace('"recipeYield": "5"', '"recipeYield": 5'), "valid"),
    (6, "", "blank"),
    (7, "  \t ", "blank"),
    (8, "[" + GOOD + "]", "malformed_json"),
    (9, "42", "malformed_json"),
    (10, GOOD.replace('"url": "stew/17", "image": "stew.png", ', ""), "missing:url"),
    (11, GOOD.replace('"prepTime": "PT25M", ', ""), "valid"),
    (12, GOOD + " xyz", "malformed_json"),
    (13, GOOD + GOOD, "malformed_json"),
    (14, GOOD + "]", "malformed_json"),
    (15, GOOD + ",", "malformed_json"),
    (16, GOOD + " \t\r", "valid"),
]


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(i, "f.jsonl", i, datetime(2024, 1, 1), line) for i, line, _ in FEED]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def test_reject_reasons(feed):
    got = {r.line_id: r.reason for r in feed_ops.reject_report(feed).collect()}
    want = {i: why for i, _, why in FEED if why not in ("valid", "blank")}
    assert got == want


def test_quarantine_load_and_failing_load(spark, feed, tmp_path):
    table = "quarantine_case"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql("DROP TABLE IF EXISTS quarantine_rejects")
    from larder.sources.tables import ensure_table

    ensure_table(spark, table, location=str(tmp_path / "t"))
    jobs.load_recipes(
        spark, feed, table, datetime(2024, 1, 1), target="shin", on_error="quarantine",
        reject_table="quarantine_rejects",
    )
    rows = spark.table(table).collect()
    assert len(rows) == 4
    first = [r for r in rows if r.preparation_time == 1500][0]
    assert (first.difficulty, first.cooking_time, first.date_of_execution, first.summary) == (
        "HARD", 7200, "2024-01-01 00:00:00", None
    )
    assert spark.table("quarantine_rejects").count() == sum(why not in ("valid", "blank") for _, _, why in FEED)

    with pytest.raises(jobs.RecipeLoadError):
        jobs.load_recipes(spark, feed, table, datetime(2024, 1, 2), target="shin")
    assert spark.table(table).count() == 4

    quoted = feed.filter("line_id = 1").withColumn("line", F.translate("line", '"', "'"))
    with pytest.raises(jobs.RecipeLoadError):
        jobs.load_recipes(spark, quoted, table, datetime(2024, 1, 2), target="shin")

    clean = feed.filter(F.col("line_id").isin(1, 5, 6, 7, 11))
    jobs.load_recipes(spark, clean, table, datetime(2024, 1, 2), target="shin")
    jobs.load_recipes(spark, clean, table, datetime(2024, 1, 3), target="beef", semantics="as_coded")
    assert spark.table(table).count() == 10


def test_empty_load_succeeds(spark, feed, tmp_path):
    from larder.sources.tables import ensure_table

    ensure_table(spark, "empty_case", location=str(tmp_path / "e"))
    clean = feed.filter(F.col("line_id") == 1)
    jobs.load_recipes(spark, clean, "empty_case", datetime(2024, 1, 1), target="chicken")
    assert spark.table("empty_case").count() == 0


def test_partition_overwrite_is_idempotent(spark, tmp_path):
    from larder.sources.tables import ensure_partitioned_table, overwrite_partition
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    ensure_partitioned_table(spark, "batches_case", schema, "batch", str(tmp_path / "b"))
    rows = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    overwrite_partition(rows, "batches_case", "batch", 0)
    overwrite_partition(rows, "batches_case", "batch", 0)
    overwrite_partition(rows.limit(1), "batches_case", "batch", 1)
    spark.catalog.refreshTable("batches_case")
    got = sorted((r.k, r.v, r.batch) for r in spark.table("batches_case").collect())
    assert got == [("a", 1, 0), ("a", 1, 1), ("b", 2, 0)] or got == [("a", 1, 0), ("b", 2, 0), ("b", 2, 1)]
