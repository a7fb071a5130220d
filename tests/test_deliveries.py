"""Loads from raw files and from files that were delivered again."""

from datetime import datetime

import json

from pyspark.sql import functions as F

from larder.operators.feed import latest_delivery
from larder.plans import jobs
from larder.schemas import LOAD_ATTEMPT_SCHEMA
from larder.session import build_session, fresh_name, fresh_path
from larder.sources.feed import read_landing_files


def recipe(i: int) -> str:
    """A feed line made up for the test."""
    fields = {"name": f"Stew {i}", "ingredients": "beef", "url": f"stew/{i}", "image": "-", "cookTime": "PT1H"}
    return json.dumps(fields | {"recipeYield": "4", "datePublished": "", "prepTime": "PT5M", "description": "-"})


def test_every_line_of_a_raw_file_is_loaded(spark):
    folder = fresh_path(spark, "landing")
    spark.createDataFrame([(recipe(i),) for i in range(10)], "value string").coalesce(1).write.text(folder)
    table, rejects, attempts = (fresh_name(x) for x in ("stews", "stew_rejects", "stew_attempts"))
    none = spark.createDataFrame([], LOAD_ATTEMPT_SCHEMA)
    n = jobs.load_files(spark, read_landing_files(spark, folder), none, table, rejects, attempts, 1, datetime(2024, 1, 1))
    assert n == 1
    assert spark.table(table).count() == 10
    assert spark.table(rejects).count() == 0


def test_a_shorter_redelivery_leaves_no_old_lines(spark):
    rows = [("a", 1, 1, "old1"), ("a", 2, 1, "old2"), ("a", 3, 1, "old3"), ("a", 1, 5, "new1"), ("a", 2, 6, "new2"), ("b", 1, 2, "only")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, second int, line string")
    lines = lines.withColumn("landed_at", F.timestamp_seconds("second"))
    assert sorted(r.line for r in latest_delivery(lines).collect()) == ["new1", "new2", "only"]


def test_a_session_keeps_its_partition_count(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        assert build_session().conf.get("spark.sql.shuffle.partitions") == "2000"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_the_time_histogram_shuffles_no_text(spark, sf0001):
    from larder.plans.feed_queries import total_time_histogram

    plan = total_time_histogram(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.splitlines() if "Aggregate" in line and "landed_at" in line]
    assert exchanged and not any("description" in line or "ingredients" in line for line in exchanged)
