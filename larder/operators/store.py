"""Operators over the stored recipe table: audits, history, deduplication, checks, merges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.difficulty import difficulty
from larder.operators.recipes import matching, recipe_rows
from larder.functions.text import clean_text
from larder.functions.tokens import ingredient_tokens, mentions
from larder.schemas import RECIPE_TABLE_COLUMNS
from larder.sources.feed import classify_lines, cleaned_ingredients


def load_audit(store: DataFrame) -> DataFrame:
    """Stored rows per load run (date_of_execution) and difficulty, NULLs grouped."""
    return store.groupBy("date_of_execution", "difficulty").agg(F.count(F.lit(1)).alias("n_rows"))


def store_history(store: DataFrame) -> DataFrame:
    """Per stored url: rows, distinct runs, first and last load."""
    return (
        store.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("date_of_execution").alias("n_runs"),
            F.min("date_of_execution").alias("first_loaded"),
            F.max("date_of_execution").alias("last_loaded"),
        )
    )


def dedupe_store(store: DataFrame) -> DataFrame:
    """One row per url from its most recent load; rows without a url are kept as they are.

    Among a url's rows of the latest load, one with a difficulty wins over one
    without; remaining ties go to the greatest row, column by column in the
    table's order.  The pick is a partial aggregate over a struct.
    """
    rest = [c for c in RECIPE_TABLE_COLUMNS if c not in ("url", "date_of_execution")]
    key = F.struct(
        F.col("date_of_execution"),
        F.col("difficulty").isNotNull().alias("_graded"),
        *[F.col(c) for c in rest],
    )
    best = store.filter(F.col("url").isNotNull()).groupBy("url").agg(F.max(key).alias("b"))
    kept = best.select(
        *[
            (F.col("url") if c == "url" else F.col(f"b.{c}")).alias(c)
            for c in RECIPE_TABLE_COLUMNS
        ]
    )
    no_url = store.filter(F.col("url").isNull()).select(*RECIPE_TABLE_COLUMNS)
    return kept.unionByName(no_url)


def regraded(store: DataFrame) -> DataFrame:
    """The table with every difficulty graded from the stored times; a negative time is unknown."""
    prep, cook = F.col("preparation_time"), F.col("cooking_time")
    grade = F.when((prep < 0) | (cook < 0), "UNKNOWN").otherwise(difficulty(prep, cook))
    return store.withColumn("difficulty", grade)


def missing_recipes(lines: DataFrame, attempts: DataFrame, store: DataFrame, target: str = "beef") -> DataFrame:
    """Per file loaded successfully: its ``target`` recipes (distinct urls), and how many the store lacks.

    Lines count as first delivered.  Only keys, urls and flags are shuffled.
    """
    classified = classify_lines(lines)
    hit = (F.col("status") == "valid") & mentions(ingredient_tokens(cleaned_ingredients()), target)
    url = F.when(hit, clean_text(F.col("rec")["url"]))
    rows = classified.select("file_name", "line_no", F.struct("landed_at", "line_id", url.alias("url")).alias("d"))
    loaded = attempts.where("status = 'SUCCEEDED'").select("file_name").distinct()
    first = rows.join(loaded, "file_name", "left_semi").groupBy("file_name", "line_no").agg(F.min("d").alias("d"))
    expected = first.select("file_name", F.col("d.url").alias("url")).distinct()
    stored = store.where("url IS NOT NULL").select("url").distinct().withColumn("stored", F.lit(True))
    return expected.join(stored, "url", "left").groupBy("file_name").agg(
        F.count("url").alias("n_expected"),
        F.count(F.when(F.col("url").isNotNull() & F.col("stored").isNull(), 1)).alias("n_missing"),
    )


def verify_snapshot(table: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Multiset comparison of a table and its snapshot, per difficulty.

    Both sides are reduced to (row, count) with partial aggregates and merged
    by a union and one grouping, which treats NULLs as equal without a join.
    """
    cols = list(RECIPE_TABLE_COLUMNS)
    t = table.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("nt"), F.lit(0).cast("bigint").alias("ns"))
    s = snapshot.select(*cols).groupBy(*cols).agg(F.lit(0).cast("bigint").alias("nt"), F.count(F.lit(1)).alias("ns"))
    rows = t.unionByName(s).groupBy(*cols).agg(F.sum("nt").alias("nt"), F.sum("ns").alias("ns"))
    return rows.groupBy("difficulty").agg(
        F.sum("nt").cast("bigint").alias("n_table"),
        F.sum("ns").cast("bigint").alias("n_snapshot"),
        F.sum(F.greatest(F.col("nt") - F.col("ns"), F.lit(0))).cast("bigint").alias("n_missing"),
        F.sum(F.greatest(F.col("ns") - F.col("nt"), F.lit(0))).cast("bigint").alias("n_extra"),
    )


def upsert_by_url(
    store: DataFrame, current: DataFrame, run_ts: datetime, target: str = "beef"
) -> DataFrame:
    """The table after merging the current versions of ``target`` recipes by url.

    Stored rows of merged urls are replaced by one row built from the url's
    current line; all other stored rows (NULL urls included) stay unchanged.
    Merging the same input twice gives the same table.
    """
    fresh = recipe_rows(matching(current, target), run_ts).withColumn(
        "summary", F.lit(None).cast("string")
    )
    kept = store.select(*RECIPE_TABLE_COLUMNS).join(
        fresh.select("url").distinct(), "url", "left_anti"
    )
    return kept.select(*RECIPE_TABLE_COLUMNS).unionByName(fresh.select(*RECIPE_TABLE_COLUMNS))
