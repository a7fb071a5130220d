"""Operators over recipe feed lines: cleaning, durations, grading, tokens, versions.

Every operator here is a narrow projection or filter, except where noted: the
per-url and per-token reports aggregate with map-side partial aggregation, so
a url or token holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import publication_date
from larder.functions.difficulty import (
    difficulty,
    difficulty_as_coded,
    stored_time_as_coded,
    total_time,
)
from larder.functions.durations import duration_seconds, duration_seconds_as_coded
from larder.functions.ingredients import ingredient_parts
from larder.functions.text import clean_text, truncate_text
from larder.functions.tokens import ingredient_tokens, mentions
from larder.schemas import RECIPE_ROW_COLUMNS
from larder.sources.feed import classify_lines, cleaned_fields, decode_line, json_objects

INTENDED = "intended"
AS_CODED = "as_coded"
LINE_KEYS = ("line_id", "file_name", "line_no", "landed_at")


def _check_semantics(semantics: str) -> None:
    if semantics not in (INTENDED, AS_CODED):
        raise ValueError(f"semantics must be {INTENDED!r} or {AS_CODED!r}")


#: The first number of a text, and the second one of a range that begins with it.
YIELD_PATTERN = r"(?i)([0-9]+(?:\.[0-9]+)?)(?:[\s\p{Z}]*(?:[-–—]|to)[\s\p{Z}]*([0-9]+(?:\.[0-9]+)?))?"
INVALID_LINE_MESSAGE = "invalid recipe feed line"


def valid_recipes(lines: DataFrame, newline: str = " ", fail_on_invalid: bool = False) -> DataFrame:
    """Valid feed lines with cleaned fields; one row per valid line, repeats kept.

    Columns: line_id, file_name, line_no, landed_at, name, url, image,
    recipe_yield, ingredients, description, prep_text, cook_text,
    date_published (the last three raw).

    With ``fail_on_invalid`` the first invalid line met by any task raises an
    error inside the job, so a write fed by this frame aborts without
    committing anything, at no cost of a separate validation scan.
    """
    classified = classify_lines(lines)
    keys = [c for c in LINE_KEYS if c in lines.columns]
    keep = F.col("status") == "valid"
    if fail_on_invalid:
        where = F.concat_ws(
            " ",
            F.lit(INVALID_LINE_MESSAGE),
            F.coalesce(F.col("file_name").cast("string"), F.lit("?")) if "file_name" in lines.columns else F.lit("?"),
            F.coalesce(F.col("line_no").cast("string"), F.lit("?")) if "line_no" in lines.columns else F.lit("?"),
            F.col("reason"),
        )
        keep = F.when(F.col("status") == "invalid", F.raise_error(where)).otherwise(keep)
    return classified.filter(keep).select(*keys, *cleaned_fields(newline))


def with_durations(recipes: DataFrame, semantics: str = INTENDED) -> DataFrame:
    """Add preparation_time and cooking_time in seconds."""
    _check_semantics(semantics)
    parse = duration_seconds if semantics == INTENDED else duration_seconds_as_coded
    return recipes.withColumn("preparation_time", parse(F.col("prep_text"))).withColumn(
        "cooking_time", parse(F.col("cook_text"))
    )


def with_difficulty(recipes: DataFrame, semantics: str = INTENDED) -> DataFrame:
    """Add total_time and difficulty (the times must already be in seconds).

    Under ``as_coded`` the stored times follow the legacy loader: an
    unreadable time next to a missing (-1) one is stored as 0.
    """
    _check_semantics(semantics)
    p, c = F.col("preparation_time"), F.col("cooking_time")
    if semantics == INTENDED:
        return recipes.withColumn("total_time", total_time(p, c)).withColumn(
            "difficulty", difficulty(p, c)
        )
    return (
        recipes.withColumn("difficulty", difficulty_as_coded(p, c))
        .withColumn("total_time", total_time(p, c))
        .withColumn("preparation_time", stored_time_as_coded(p, c))
        .withColumn("cooking_time", stored_time_as_coded(c, p))
    )


def with_tokens(recipes: DataFrame, column: str = "ingredients") -> DataFrame:
    """Add ``tokens``: the distinct ingredient tokens of the whole cleaned text."""
    return recipes.withColumn("tokens", ingredient_tokens(F.col(column)))


def graded_recipes(
    lines: DataFrame, semantics: str = INTENDED, fail_on_invalid: bool = False
) -> DataFrame:
    """Valid lines with seconds, difficulty and tokens, cleaned per ``semantics``.

    ``intended`` replaces each LF in ingredients and description by a space;
    ``as_coded`` deletes it, as the legacy loader did.
    """
    _check_semantics(semantics)
    newline = " " if semantics == INTENDED else ""
    valid = valid_recipes(lines, newline, fail_on_invalid)
    return with_tokens(with_difficulty(with_durations(valid, semantics), semantics))


def matching(recipes: DataFrame, target: str = "beef") -> DataFrame:
    """Recipes whose tokens include the lower-cased target word."""
    return recipes.filter(mentions(F.col("tokens"), target))


def execution_stamp(run_ts: datetime) -> Column:
    """The run time as 'yyyy-MM-dd HH:mm:ss' text (UTC wall clock)."""
    return F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S"))


def recipe_row_columns(run_ts: datetime, max_ingredients: int = 500) -> list[Column]:
    """The eight output columns of a load, computed from graded recipe columns."""
    return [
        truncate_text(F.col("ingredients"), max_ingredients).alias("ingredients"),
        F.col("difficulty"),
        F.col("name"),
        F.col("url"),
        F.col("image"),
        F.col("preparation_time").cast("int").alias("preparation_time"),
        F.col("cooking_time").cast("int").alias("cooking_time"),
        execution_stamp(run_ts).alias("date_of_execution"),
    ]


def recipe_rows(recipes: DataFrame, run_ts: datetime, max_ingredients: int = 500) -> DataFrame:
    """Project graded recipes to the eight output columns of a load."""
    return recipes.select(*recipe_row_columns(run_ts, max_ingredients)).select(*RECIPE_ROW_COLUMNS)


def recipe_json_summary(recipes: DataFrame, target: str = "beef") -> DataFrame:
    """A JSON summary per valid line: name, url, image, ingredients and is_beef_receipe.

    The key name ``is_beef_receipe`` keeps the legacy spelling so existing
    consumers of the summary keep working.
    """
    flag = F.coalesce(mentions(F.col("tokens"), target), F.lit(False))
    summary = F.to_json(
        F.struct(
            F.col("name"),
            F.col("url"),
            F.col("image"),
            F.col("ingredients"),
            flag.alias("is_beef_receipe"),
        )
    )
    return recipes.select("line_id", summary.alias("summary"))


def token_rows(recipes: DataFrame) -> DataFrame:
    """One row per recipe line and distinct token."""
    return recipes.select("line_id", F.explode("tokens").alias("token"))


def latest_versions(recipes: DataFrame) -> DataFrame:
    """Per cleaned url, the valid line that landed last (ties: greatest line_id).

    Uses a max over a struct, which Spark aggregates partially on the map side,
    so a url with very many versions costs one row per task before the shuffle.
    """
    payload = [c for c in recipes.columns if c not in ("url", "landed_at", "line_id")]
    latest = recipes.groupBy("url").agg(
        F.max(F.struct("landed_at", "line_id", *payload)).alias("v")
    )
    return latest.select("url", *[F.col("v")[c].alias(c) for c in ("landed_at", "line_id", *payload)])


def recipes_in_rejects(lines: DataFrame) -> DataFrame:
    """Invalid lines with their reason, and in ``recs`` the recipes that can still be read from them.

    A recipe here is any JSON object in the line with a name, a url and ingredients;
    the recipe table needs no more.  A missing image is empty.
    """
    invalid = classify_lines(lines).where("status = 'invalid'").drop("rec", "status")
    decoded = F.transform("texts", lambda text: F.element_at(decode_line(text), 1))
    wanted = F.filter(decoded, lambda r: r["name"].isNotNull() & r["url"].isNotNull() & r["ingredients"].isNotNull())
    recs = F.transform(wanted, lambda r: r.withField("image", F.coalesce(r["image"], F.lit(""))))
    return invalid.withColumn("texts", json_objects("line")).withColumn("recs", recs).drop("texts")


def servings_in(text: Column) -> Column:
    """The servings that a recipeYield names: its first number, or a range's mean."""
    low, high = (F.regexp_extract(text, YIELD_PATTERN, i).try_cast("double") for i in (1, 2))
    return F.nullif((low + F.coalesce(high, low)) / 2, F.lit(0.0)).alias("servings")


def servings(lines: DataFrame) -> DataFrame:
    """``line_id`` and the servings of each valid line."""
    return classify_lines(lines).where("status = 'valid'").select("line_id", servings_in(F.col("rec")["recipeYield"]))


def current_servings(lines: DataFrame) -> DataFrame:
    """``url`` and the servings of each current recipe."""
    valid = classify_lines(lines).where("status = 'valid'")
    url = clean_text(F.col("rec")["url"]).alias("url")
    return latest_versions(valid.select(url, "landed_at", "line_id", servings_in(F.col("rec")["recipeYield"]))).select("url", "servings")


def ingredient_lines(lines: DataFrame) -> DataFrame:
    """``url, position, quantity, unit, item`` for each ingredient of the current recipes, from uncleaned text."""
    valid = classify_lines(lines).where("status = 'valid'")
    texts = valid.select(clean_text(F.col("rec")["url"]).alias("url"), "landed_at", "line_id", F.col("rec")["ingredients"].alias("text"))
    pieces = F.filter(F.transform(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(" \t\r"))), lambda x: x != "")
    rows = latest_versions(texts).select("url", F.posexplode(pieces).alias("position", "piece"))
    return rows.select("url", (F.col("position") + 1).alias("position"), *ingredient_parts(F.col("piece")))


def multi_target_counts(recipes: DataFrame, targets: list[str]) -> DataFrame:
    """Matching valid lines per target word and difficulty, in one scan.

    Each line is expanded only to the targets it mentions, then counted.
    """
    wanted = sorted({t.lower() for t in targets})
    hits = F.filter(F.array(*[F.lit(t) for t in wanted]), lambda t: F.array_contains(F.col("tokens"), t))
    return (
        recipes.select(F.explode(hits).alias("target"), "difficulty")
        .groupBy("target", "difficulty")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def token_recipe_counts(recipes: DataFrame) -> DataFrame:
    """Number of distinct cleaned urls whose valid lines contain each token.

    The (token, url) pairs are made distinct first (partially per task), then
    counted per token, so a frequent token is never one big group of rows.
    """
    pairs = recipes.select(F.explode("tokens").alias("token"), "url").distinct()
    return pairs.groupBy("token").agg(F.count(F.lit(1)).alias("n_recipes"))


def top_tokens(frequencies: DataFrame, k: int = 100) -> DataFrame:
    """The k tokens with the most recipes; ties by token; rank 1..k without gaps."""
    top = frequencies.orderBy(F.desc("n_recipes"), F.asc("token")).limit(k)
    # The input is already cut to k rows, so one ordered window partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("n_recipes"), F.asc("token")))
    return top.select("token", "n_recipes", rank.cast("int").alias("rank"))


def difficulty_distribution(current: DataFrame, target: str = "beef") -> DataFrame:
    """Distinct current recipes per difficulty, for all recipes and for the target."""
    scoped = current.select(
        "difficulty",
        F.when(mentions(F.col("tokens"), target), F.array(F.lit("all"), F.lit(target)))
        .otherwise(F.array(F.lit("all")))
        .alias("scopes"),
    )
    return (
        scoped.select(F.explode("scopes").alias("scope"), "difficulty")
        .groupBy("scope", "difficulty")
        .agg(F.count(F.lit(1)).alias("n_recipes"))
    )


def total_time_histogram(current: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """Current recipes per total-time bucket; NULL total time is its own bucket."""
    bucket = (F.floor(F.col("total_time") / bucket_seconds) * bucket_seconds).try_cast("int")
    return current.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("n_recipes"))


def published_by_month(current: DataFrame) -> DataFrame:
    """Current recipes per month of publication; unreadable dates form a NULL month."""
    month = F.date_format(publication_date(F.col("date_published")), "yyyy-MM")
    return current.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("n_recipes"))


CHANGE_FIELDS = (
    "name",
    "image",
    "ingredients",
    "description",
    "recipe_yield",
    "preparation_time",
    "cooking_time",
)
