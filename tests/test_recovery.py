"""Loads that are put right later: recipes in rejected lines, and undone loads."""

from datetime import datetime

import pytest

from larder.plans import jobs
from larder.plans import store_queries as sq
from larder.schemas import FEED_LINE_SCHEMA, LOAD_ATTEMPT_SCHEMA, REJECT_SCHEMA
from larder.session import fresh_path

RECIPE = '{"name":"%s","url":"http://a/%s","ingredients":"1 lb beef","prepTime":"PT20M","cookTime":"PT20M"}'
WHOLE = RECIPE[:-1] + ',"image":"i","recipeYield":"2","description":"d"}'


def feed(spark, texts, file_name="f"):
    rows = [(i, file_name, i, datetime(2024, 1, 1), text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def test_recipes_of_rejected_lines(spark):
    # Lines made up for the test, most of them damaged on purpose.
    a, b, c, d, e, f = (RECIPE % (n, n) for n in "abcdef")
    lines = {
        a: "a", f"[{b}]": "b", f"x {c} end": "c", f"{d}{d}": "dd", f'{e} {{"name":1}} {{{f}': "e",
        WHOLE % ("g", "g"): None, "": None, None: None, '{"name":"no url","ingredients":"beef"}': "", f"{{ {a}": "", "no brace": "",
        a.replace("beef", "rice"): None, a.replace("20M", "20M\\n").replace('"a"', "NaN"): "",
    }
    table, rejects = sq.new_table(spark, "recipes"), sq.new_table(spark, "rejects", schema=REJECT_SCHEMA)
    jobs.recover_rejects(spark, feed(spark, list(lines)), table, rejects, datetime(2024, 1, 1))
    rows = spark.table(table).collect()
    assert sorted(r.name for r in rows) == sorted("".join(n or "" for n in lines.values()))
    assert {(r.image, r.preparation_time, r.difficulty) for r in rows} == {("-", 1200, "MEDIUM")}
    left = {r.line: r.reason for r in spark.table(rejects).collect()}
    assert set(left) == {line for line, names in lines.items() if names == ""} and all(left.values())


def test_an_undone_load_leaves_no_rows_and_loads_again(spark):
    table, rejects = sq.new_table(spark, "recipes"), sq.new_table(spark, "rejects", schema=REJECT_SCHEMA)
    attempts, base = sq.new_table(spark, "attempts", schema=LOAD_ATTEMPT_SCHEMA), fresh_path(spark, "snapshots")
    early, late = feed(spark, [WHOLE % ("a", "a"), "bad"], "early"), feed(spark, [WHOLE % ("b", "b"), "bad"], "late")
    none_before = spark.createDataFrame([], LOAD_ATTEMPT_SCHEMA)

    def load(lines, run_id):
        return jobs.load_files(spark, lines, none_before, table, rejects, attempts, run_id, datetime(2024, 1, run_id))

    def stored():
        return sorted((r.name, r.date_of_execution[:10]) for r in spark.table(table).collect())

    load(early, 1)
    jobs.export_snapshot(spark.table(table), base, 7, attempts=spark.table(attempts))
    load(early.union(late), 2)
    before = stored()
    assert len(before) == 2
    jobs.export_snapshot(spark.table(table), base, 8)
    for missing in (8, 9):
        with pytest.raises(ValueError, match="no finished snapshot"):
            jobs.undo_loads(spark, base, missing, table, rejects, attempts)
    assert stored() == before
    for _ in range(2):
        jobs.undo_loads(spark, base, 7, table, rejects, attempts)
        assert stored() == before[:1] and spark.table(rejects).count() == 1
    assert load(early.union(late), 3) == 1
    assert [n for n, _ in stored()] == ["a", "b"] and stored()[1] != before[1] and spark.table(rejects).count() == 2


def test_undo_load_on_odd_rows(spark, odd):
    rows = sq.undo_load(spark, odd)
    old = sq.stored_recipes(spark, odd)
    assert old.exceptAll(rows).isEmpty()
    new = rows.exceptAll(old)
    assert {r.day for r in new.selectExpr("left(date_of_execution, 10) AS day").distinct().collect()} == {"2024-01-02"}
