"""Physical-plan properties: single parse, no shuffle in the load, pruning and pushdown."""

import contextlib
import io
import os
from datetime import datetime

from larder.plans import feed_queries as fq
from larder.plans import jobs
from larder.plans import price_queries as pq
from larder.plans import store_queries as sq


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_load_parses_once_without_shuffle_or_python(spark):
    rows = jobs.load_rows(fq.feed_lines(spark, tables()), datetime(2024, 1, 1), fail_on_invalid=True)
    plan = plan_of(rows)
    assert plan.count("from_json") == 1 and "json_array_length" not in plan
    # A small input may be spread round-robin over the cores; nothing is hashed or sorted.
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert "EvalPython" not in plan


def test_latest_price_pushes_live_filter_to_scan(spark):
    plan = plan_of(pq.latest_price(spark, tables()))
    assert "EqualTo(deleted,0)" in plan
    assert "EvalPython" not in plan
    # One scan, cut to each name's newest rows before the shuffle.
    assert plan.count("Scan parquet") == 2 and "WindowGroupLimit" in plan


def test_snapshot_partition_read_prunes(spark):
    plan = plan_of(sq.snapshot_read_partition(spark, tables()))
    assert "PartitionFilters: [isnotnull(difficulty" in plan
    assert "(difficulty" in plan and "= HARD)" in plan


def test_price_scan_reads_only_needed_columns(spark):
    plan = plan_of(pq.deleted_share(spark, tables()))
    assert "ReadSchema: struct<ingredient_name:string,deleted:int>" in plan


def test_quarantine_staging_parses_once(spark):
    staged = jobs.staged_load(fq.feed_lines(spark, tables()), datetime(2024, 1, 1))
    plan = plan_of(staged)
    assert plan.count("from_json") == 1
    assert "hashpartitioning" not in plan and "EvalPython" not in plan
