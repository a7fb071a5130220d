"""Recipe-feed queries against reference SQL run by DuckDB on the same tables."""

import os

import pytest

from helpers import assert_same_rows, duck
from larder.plans import feed_queries as fq

CASES = [
    (fq.normalize_recipes, fq.NORMALIZE_RECIPES_SQL),
    (fq.recipe_durations, fq.RECIPE_DURATIONS_SQL),
    (fq.recipe_difficulty, fq.RECIPE_DIFFICULTY_SQL),
    (fq.recipe_tokens, fq.RECIPE_TOKENS_SQL),
    (fq.recipes_by_ingredient, fq.RECIPES_BY_INGREDIENT_SQL),
    (fq.multi_target_counts, fq.MULTI_TARGET_COUNTS_SQL),
    (fq.ingredient_token_frequency, fq.INGREDIENT_TOKEN_FREQUENCY_SQL),
    (fq.top_ingredient_tokens, fq.TOP_INGREDIENT_TOKENS_SQL),
    (fq.latest_recipe_version, fq.LATEST_RECIPE_VERSION_SQL),
    (fq.difficulty_distribution, fq.DIFFICULTY_DISTRIBUTION_SQL),
    (fq.total_time_histogram, fq.TOTAL_TIME_HISTOGRAM_SQL),
    (fq.recipes_published_by_month, fq.RECIPES_PUBLISHED_BY_MONTH_SQL),
    (fq.recipe_change_feed, fq.RECIPE_CHANGE_FEED_SQL),
    (fq.reject_report, fq.REJECT_REPORT_SQL),
    (fq.reject_reasons_summary, fq.REJECT_REASONS_SUMMARY_SQL),
    (fq.dedupe_feed_lines, fq.DEDUPE_FEED_LINES_SQL),
    (fq.load_failure_alerts, fq.LOAD_FAILURE_ALERTS_SQL),
    (fq.file_load_status, fq.FILE_LOAD_STATUS_SQL),
    (fq.load_run_summary, fq.LOAD_RUN_SUMMARY_SQL),
    (fq.feed_delivery_delays, fq.FEED_DELIVERY_DELAYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_query_matches_sql(spark, query, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, tables), duck(tables), sql)


def test_recipe_json_summary_fields(spark):
    import json

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duck(tables)
    fields = {r[0]: r[1:] for r in con.execute(
        f"SELECT line_id, name, url, image, ingredients FROM ({fq.NORMALIZE_RECIPES_SQL})"
    ).fetchall()}
    beef = {r[0] for r in con.execute(f"SELECT line_id FROM ({fq.RECIPES_BY_INGREDIENT_SQL})").fetchall()}
    got = fq.recipe_json_summary(spark, tables).collect()
    assert len(got) == len(fields)
    for row in got:
        summary = json.loads(row.summary)
        assert set(summary) == {"name", "url", "image", "ingredients", "is_beef_receipe"}
        name, url, image, ingredients = fields[row.line_id]
        assert (summary["name"], summary["url"], summary["image"], summary["ingredients"]) == (
            name, url, image, ingredients
        )
        assert summary["is_beef_receipe"] is (row.line_id in beef)


def test_schema_drift_counts(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_same_rows(fq.recipe_feed_schema_drift(spark, tables), duck(tables), fq.RECIPE_FEED_SCHEMA_DRIFT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lines_split_into_valid_rejected_and_blank(spark, folder):
    from pyspark.sql import functions as F

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    total = fq.feed_lines(spark, tables).count()
    valid = fq.normalize_recipes(spark, tables).count()
    rejected = fq.reject_lines(spark, tables).count()
    blank = fq.feed_lines(spark, tables).filter(F.col("line").rlike(r"^\s*$")).count()
    assert valid + rejected + blank == total
    status = fq.file_load_status(spark, tables)
    assert status.filter("n_lines <> n_blank + n_valid + n_rejected").count() == 0
