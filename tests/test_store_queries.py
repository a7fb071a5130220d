"""Recipe-table jobs and queries against reference SQL run by DuckDB."""

import os

import pytest

from helpers import assert_same_rows, duck, rows_of_spark
from larder.plans import jobs
from larder.plans import store_queries as sq

CASES = [
    (sq.recipe_load_quarantine, sq.RECIPE_LOAD_QUARANTINE_SQL),
    (sq.export_parquet_flat, sq.EXPORT_PARQUET_FLAT_SQL),
    (sq.snapshot_export, sq.SNAPSHOT_EXPORT_SQL),
    (sq.snapshot_read_partition, sq.SNAPSHOT_READ_PARTITION_SQL),
    (sq.snapshot_verify, sq.SNAPSHOT_VERIFY_SQL),
    (sq.idempotent_recipe_load, sq.IDEMPOTENT_RECIPE_LOAD_SQL),
    (sq.incremental_load, sq.INCREMENTAL_LOAD_SQL),
    (sq.restart_after_stop, sq.RESTART_AFTER_STOP_SQL),
    (sq.recipe_upsert, sq.RECIPE_UPSERT_SQL),
    (sq.dedupe_recipe_store, sq.DEDUPE_RECIPE_STORE_SQL),
    (sq.regrade_recipe_store, sq.REGRADE_RECIPE_STORE_SQL),
    (sq.load_completeness, sq.LOAD_COMPLETENESS_SQL),
    (sq.load_audit, sq.LOAD_AUDIT_SQL),
    (sq.recipe_store_history, sq.RECIPE_STORE_HISTORY_SQL),
    (sq.store_query, sq.STORE_QUERY_SQL),
    (sq.read_recipe_table, sq.READ_RECIPE_TABLE_SQL),
    (sq.recipe_cost_at_latest_prices, sq.RECIPE_COST_AT_LATEST_PRICES_SQL),
    (sq.ingredient_price_coverage, sq.INGREDIENT_PRICE_COVERAGE_SQL),
]


def tables(folder: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_store_query_matches_sql(spark, query, sql, folder):
    where = tables(folder)
    assert_same_rows(query(spark, where), duck(where), sql)


@pytest.mark.parametrize("query", [sq.recipe_load, sq.recipe_load_as_coded])
def test_load_fails_on_invalid_line_and_appends_nothing(spark, query):
    with pytest.raises(jobs.RecipeLoadError):
        query(spark, tables("sf0.01"))


def test_default_run_reports_failure_and_writes_no_snapshot(spark):
    with pytest.raises(jobs.RunFailed) as info:
        sq.default_run(spark, tables("sf0.01"))
    statuses = [(o.name, o.status) for o in info.value.report.outcomes]
    assert statuses == [("load", "failed"), ("export", "skipped")]


def test_second_snapshot_leaves_first_untouched(spark, tmp_path):
    table = sq.stored_recipes(spark, tables("sf0.01"))
    base = str(tmp_path / "snapshots")
    first = jobs.export_snapshot(table, base, 1)
    before = rows_of_spark(jobs.read_snapshot(spark, first))
    second = jobs.export_snapshot(table, base, 2)
    assert rows_of_spark(jobs.read_snapshot(spark, first)) == before
    assert rows_of_spark(jobs.read_snapshot(spark, second)) == before
    with pytest.raises(Exception):
        jobs.export_snapshot(table, base, 1)
    assert rows_of_spark(jobs.read_snapshot(spark, first)) == before
    folders = sorted(p.name for p in (tmp_path / "snapshots" / "1" / "recipes_proto.parquet").iterdir() if p.is_dir())
    assert folders and all(f.startswith("difficulty=") for f in folders)


def test_flat_export_refuses_existing_path(spark, tmp_path):
    path = str(tmp_path / "flat")
    first = rows_of_spark(sq.export_parquet_flat(spark, tables("sf0.01"), output=path))
    with pytest.raises(Exception):
        sq.export_parquet_flat(spark, tables("sf0.01"), output=path)
    assert rows_of_spark(spark.read.parquet(path)) == first


def test_idempotent_load_appends_again_for_a_new_run(spark):
    from datetime import datetime

    from larder.schemas import REJECT_SCHEMA

    lines = sq.feed_lines(spark, tables("sf0.01"))
    table = sq.new_table(spark, "recipes")
    commits = "commits_case"
    spark.sql(f"DROP TABLE IF EXISTS {commits}")
    rejects = sq.new_table(spark, "rejects", schema=REJECT_SCHEMA)
    assert jobs.load_recipes_once(spark, lines, table, commits, rejects, 1, datetime(2024, 1, 1))
    n = spark.table(table).count()
    assert not jobs.load_recipes_once(spark, lines, table, commits, rejects, 1, datetime(2024, 1, 1))
    assert spark.table(table).count() == n
    assert jobs.load_recipes_once(spark, lines, table, commits, rejects, 2, datetime(2024, 1, 2))
    assert spark.table(table).count() == 2 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_as_coded_rows_match_sql(spark, folder):
    from datetime import datetime

    from larder.plans import feed_queries as fq

    where = tables(folder)
    rows = jobs.load_rows(fq.feed_lines(spark, where), datetime(2024, 1, 1), semantics="as_coded")
    assert_same_rows(rows, duck(where), fq.AS_CODED_LOAD_ROWS_SQL)


def test_incremental_load_takes_only_new_files(spark):
    from datetime import datetime

    from pyspark.sql import functions as F

    from larder.schemas import LOAD_ATTEMPT_SCHEMA, REJECT_SCHEMA

    lines = sq.feed_lines(spark, tables("sf0.1"))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first_batch = files[: len(files) // 2]
    no_attempts = spark.createDataFrame([], LOAD_ATTEMPT_SCHEMA)

    table = sq.new_table(spark, "recipes")
    rejects = sq.new_table(spark, "rejects", schema=REJECT_SCHEMA)
    attempts = sq.new_table(spark, "attempts", schema=LOAD_ATTEMPT_SCHEMA)
    early = lines.filter(F.col("file_name").isin(first_batch))
    assert jobs.load_files(spark, early, no_attempts, table, rejects, attempts, 1, datetime(2024, 1, 1)) == len(first_batch)
    assert jobs.load_files(spark, early, no_attempts, table, rejects, attempts, 2, datetime(2024, 1, 1)) == 0
    assert jobs.load_files(spark, lines, no_attempts, table, rejects, attempts, 3, datetime(2024, 1, 1)) == len(files) - len(first_batch)

    whole = sq.new_table(spark, "recipes")
    jobs.load_files(
        spark, lines, no_attempts, whole, sq.new_table(spark, "rejects", schema=REJECT_SCHEMA),
        sq.new_table(spark, "attempts", schema=LOAD_ATTEMPT_SCHEMA), 1, datetime(2024, 1, 1),
    )
    assert rows_of_spark(spark.table(table)) == rows_of_spark(spark.table(whole))


def test_create_table_twice_keeps_rows(spark):
    from larder.sources.tables import ensure_table

    table = sq.new_table(spark, "recipes", sq.stored_recipes(spark, tables("sf0.01")))
    n = spark.table(table).count()
    ensure_table(spark, table)
    assert spark.table(table).count() == n
