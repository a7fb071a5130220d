"""Loads that stop midway and are retried, and changes to a whole recipe table."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from larder.plans import jobs
from larder.schemas import FEED_LINE_SCHEMA, LOAD_ATTEMPT_SCHEMA, RECIPE_TABLE_SCHEMA, REJECT_SCHEMA
from larder.session import fresh_name, fresh_path
from larder.sources import tables as T
from test_deliveries import recipe

RUN_TS = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def lines(spark):
    """Two recipes and a broken line, made up for the test."""
    rows = [(i, "a.jsonl", i, RUN_TS, line) for i, line in enumerate([recipe(1), recipe(2), "{"], 1)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def stopped(*_args, **_more):
    raise KeyboardInterrupt


def test_a_load_stopped_before_its_commit_is_stored_once(spark, lines, monkeypatch):
    table, rejects, commits = (fresh_name(x) for x in ("once", "once_rejects", "once_commits"))
    run = (spark, lines, table, commits, rejects, 7, RUN_TS)
    load = jobs.load_recipes
    monkeypatch.setattr(jobs, "load_recipes", lambda *a, **k: (load(*a, **k), stopped()))
    with pytest.raises(KeyboardInterrupt):
        jobs.load_recipes_once(*run)
    monkeypatch.undo()
    assert jobs.load_recipes_once(*run)
    assert not jobs.load_recipes_once(*run)
    assert (spark.table(table).count(), spark.table(rejects).count()) == (2, 1)


def test_a_stopped_file_load_is_stored_once_by_the_next_run(spark, lines, monkeypatch):
    table, rejects, attempts = (fresh_name(x) for x in ("files", "files_rejects", "files_attempts"))
    none = spark.createDataFrame([], LOAD_ATTEMPT_SCHEMA)
    load = jobs.load_recipes
    monkeypatch.setattr(jobs, "load_recipes", lambda *a, **k: (load(*a, **k), stopped()))
    with pytest.raises(KeyboardInterrupt):
        jobs.load_files(spark, lines, none, table, rejects, attempts, 1, RUN_TS)
    monkeypatch.undo()
    assert jobs.load_files(spark, lines, none, table, rejects, attempts, 2, RUN_TS) == 1
    assert jobs.load_files(spark, lines, none, table, rejects, attempts, 3, RUN_TS) == 0
    assert (spark.table(table).count(), spark.table(rejects).count()) == (2, 1)
    states = {(r.run_id, r.status) for r in spark.table(attempts).collect()}
    assert states == {(1, "RUNNING"), (1, "FAILED"), (2, "RUNNING"), (2, "SUCCEEDED")}
    more = lines.withColumn("file_name", F.lit("b.jsonl"))
    with pytest.raises(ValueError):
        jobs.load_files(spark, more, none, table, rejects, attempts, 2, RUN_TS)


def test_replacing_rows_changes_the_table_or_leaves_it(spark):
    store = fresh_name("whole")
    T.create_store(spark, store)
    row = ("beef", None, "Stew", "stew/1", "-", 100, 2000, "2023-01-01 00:00:00", None)
    rows = spark.createDataFrame([row, row, row[:5] + (-1, 2000) + row[7:]], RECIPE_TABLE_SCHEMA)
    T.append_to_table(spark, rows, store)
    jobs.regrade_recipes(spark, store)
    assert sorted(r.difficulty for r in spark.table(store).collect()) == ["MEDIUM", "MEDIUM", "UNKNOWN"]
    bad = spark.table(store).withColumn("name", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        T.replace_rows(spark, bad, store)
    assert spark.table(store).count() == 3
    for _ in range(2):
        jobs.dedupe_recipes(spark, store)
        # Among rows of one load the greatest difficulty wins.
        assert [r.difficulty for r in spark.table(store).collect()] == ["UNKNOWN"]
    T.append_to_table(spark, rows, store)
    assert spark.table(store).count() == 4


def test_files_are_loaded_from_a_folder(spark):
    folder = fresh_path(spark, "partner")
    for part in ("x/1", "y"):
        text = spark.createDataFrame([(recipe(1),), (recipe(2) + "\r",), ("{}{}",), (" ",)], "value string")
        text.coalesce(1).write.text(f"{folder}/{part}")
    table, rejects = fresh_name("folder"), fresh_name("folder_rejects")
    jobs.load_recipe_files(spark, folder, table, rejects, RUN_TS)
    assert (spark.table(table).count(), spark.table(rejects).count()) == (4, 2)
    assert spark.table(rejects).where("file_name LIKE '%/x/1/%' AND reason = 'malformed_json'").count() == 1
    with pytest.raises(jobs.RecipeLoadError):
        jobs.load_recipe_files(spark, folder, table, on_error="fail")
    empty = fresh_path(spark, "nothing")
    with pytest.raises(Exception):
        jobs.load_recipe_files(spark, empty, table, rejects)
    assert spark.table(table).count() == 4


def test_a_reject_report_counts_its_own_lines_only(spark, lines):
    rejects = fresh_name("report")
    T.create_store(spark, rejects, REJECT_SCHEMA)
    assert [jobs.write_reject_report(spark, lines, rejects) for _ in range(2)] == [1, 1]
