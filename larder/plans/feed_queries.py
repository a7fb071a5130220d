"""Named queries over the recipe feed (``recipe_lines``) and load attempts (``load_runs``).

Every function takes the session and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import feed as feed_ops
from larder.operators import recipes as rec
from larder.operators.series import neighbour_in_order
from larder.session import fresh_name, fresh_path, read_table

DEFAULT_TARGET = "beef"
DEFAULT_TARGETS = ("beef", "chicken", "pork", "lamb", "tofu")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed lines."""
    return read_table(spark, tables_dir, "recipe_lines")


def load_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_runs")


def graded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.graded_recipes(feed_lines(spark, tables_dir))


def current_recipes(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The current version of each recipe (per url) with seconds, grade and tokens.

    With ``columns``, only these are carried through the shuffle by url.
    """
    recipes = graded(spark, tables_dir)
    return rec.latest_versions(recipes.select("url", "landed_at", "line_id", *columns) if columns else recipes)


def normalize_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid feed line, validated and cleaned; one row per valid line."""
    valid = rec.valid_recipes(feed_lines(spark, tables_dir))
    return valid.select(
        "line_id", "name", "url", "image", "recipe_yield", "ingredients", "description"
    )


def recipe_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """prepTime and cookTime of every valid line in whole seconds."""
    valid = rec.with_durations(rec.valid_recipes(feed_lines(spark, tables_dir)))
    return valid.select("line_id", "preparation_time", "cooking_time")


def recipe_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid line graded EASY, MEDIUM, HARD or UNKNOWN by total time."""
    valid = rec.with_difficulty(rec.with_durations(rec.valid_recipes(feed_lines(spark, tables_dir))))
    return valid.select(
        "line_id",
        "preparation_time",
        "cooking_time",
        F.col("total_time").try_cast("int").alias("total_time"),
        "difficulty",
    )


def recipe_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case ingredient tokens, one row per valid line and distinct token."""
    valid = rec.with_tokens(rec.valid_recipes(feed_lines(spark, tables_dir)))
    return rec.token_rows(valid)


def recipes_by_ingredient(
    spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Valid lines whose ingredients mention ``target`` as a whole token."""
    valid = rec.with_tokens(rec.valid_recipes(feed_lines(spark, tables_dir)))
    return rec.matching(valid, target).select("line_id", "url", "name")


def recipe_json_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A JSON summary per valid line, flagging beef recipes."""
    valid = rec.with_tokens(rec.valid_recipes(feed_lines(spark, tables_dir)))
    return rec.recipe_json_summary(valid, "beef")


def multi_target_counts(
    spark: SparkSession, tables_dir: str, targets: tuple[str, ...] = DEFAULT_TARGETS
) -> DataFrame:
    """Matching valid lines per target word and difficulty, in one pass."""
    return rec.multi_target_counts(graded(spark, tables_dir), list(targets))


def ingredient_token_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct recipes (cleaned urls) per ingredient token across the whole feed."""
    valid = rec.with_tokens(rec.valid_recipes(feed_lines(spark, tables_dir)))
    return rec.token_recipe_counts(valid)


def top_ingredient_tokens(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k tokens used by the most distinct recipes, ranked."""
    return rec.top_tokens(ingredient_token_frequency(spark, tables_dir), k)


def recipe_yield_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """recipeYield of every valid line of the feed and of the partner's files as a number of servings."""
    feeds = [
        rec.servings(read_table(spark, tables_dir, name).select("line_id", "line")).withColumn("feed", F.lit(name))
        for name in ("recipe_lines", "partner_lines")
    ]
    return feeds[0].unionByName(feeds[1]).select("feed", "line_id", "servings")


def ingredient_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, unit and item of every ingredient of each current recipe."""
    return rec.ingredient_lines(feed_lines(spark, tables_dir))


def latest_recipe_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per url, the valid line that landed last, with its seconds and grade."""
    shown = ("name", "ingredients", "preparation_time", "cooking_time", "difficulty")
    return current_recipes(spark, tables_dir, *shown).select("url", "line_id", "landed_at", *shown)


def difficulty_distribution(
    spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Distinct current recipes per difficulty, for all recipes and for ``target``."""
    return rec.difficulty_distribution(current_recipes(spark, tables_dir, "difficulty", "tokens"), target)


def total_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current recipes per 15-minute total-time bucket."""
    return rec.total_time_histogram(current_recipes(spark, tables_dir, "total_time"))


def recipes_published_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current recipes per month of publication."""
    return rec.published_by_month(current_recipes(spark, tables_dir, "date_published"))


def recipe_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per url, each valid version that differs from the previous one, with the changed fields."""
    # Long texts are compared by hash, so that the shuffle doesn't carry them.
    fields = [F.sha2(c, 256).alias(c) if c in ("ingredients", "description") else c for c in rec.CHANGE_FIELDS]
    versions = rec.with_durations(rec.valid_recipes(feed_lines(spark, tables_dir))).select("url", "line_id", "landed_at", *fields)
    with_prev = neighbour_in_order(
        versions,
        ["url"],
        ["landed_at", "line_id"],
        list(rec.CHANGE_FIELDS),
        F.to_date(F.col("landed_at")),
    )
    diffs = F.array_compact(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c))
                for c in sorted(rec.CHANGE_FIELDS)
            ]
        )
    )
    return (
        with_prev.filter(F.col("prev_line_id").isNotNull())
        .select("url", "line_id", F.col("prev_line_id"), diffs.alias("changed"))
        .filter(F.size("changed") > 0)
    )


def approx_top_tokens(
    spark: SparkSession, tables_dir: str, support: float = 0.01, epsilon: float = 0.001
) -> DataFrame:
    """Ingredient tokens held by at least ``support`` of the (line, token) rows, in one pass."""
    from larder.operators.sketches import heavy_hitters

    rows = recipe_tokens(spark, tables_dir)
    found = heavy_hitters(rows, "token", support, epsilon)
    return found.select(F.col("value").alias("token"), "approx_count")


def difficulty_from_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted difficulty for current recipes with missing times, learnt from their words."""
    from larder.operators.classify import difficulty_from_ingredients as predict

    return predict(current_recipes(spark, tables_dir, "tokens", "difficulty"))


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unusable non-blank feed line with its first reason, written to a reject table.

    The count of rejected lines is logged as an error when non-zero.
    """
    from larder.plans.jobs import write_reject_report
    from larder.schemas import REJECT_SCHEMA
    from larder.sources.tables import ensure_table

    table = fresh_name("feed_rejects")
    ensure_table(spark, table, REJECT_SCHEMA, fresh_path(spark, "feed_rejects"))
    write_reject_report(spark, feed_lines(spark, tables_dir), table)
    return spark.table(table).select("line_id", "file_name", "line_no", "reason")


def reject_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable feed lines with their first reason, without writing them anywhere."""
    return feed_ops.reject_report(feed_lines(spark, tables_dir))


def reject_reasons_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines and files per reason."""
    return feed_ops.reject_reasons_summary(reject_lines(spark, tables_dir))


def dedupe_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file line from its first delivery only."""
    return feed_ops.first_delivery(feed_lines(spark, tables_dir)).select(
        "file_name", "line_no", "line_id", "landed_at", "line"
    )


def file_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: line outcome counts and the status of its latest load attempt."""
    return feed_ops.file_load_status(feed_lines(spark, tables_dir), load_attempts(spark, tables_dir))


def load_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose latest load attempt failed or never finished; the alert is sent as JSON lines."""
    from larder.plans.jobs import send_alerts

    alerts = feed_ops.load_failure_alerts(load_attempts(spark, tables_dir))
    folder = fresh_path(spark, "load_alerts")
    send_alerts(alerts, folder)
    return alerts


def feed_delivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: path date, first landing, delay in days and number of deliveries."""
    return feed_ops.delivery_delays(feed_lines(spark, tables_dir))


def load_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load run: attempts, files, outcomes and its time span."""
    return feed_ops.load_run_summary(load_attempts(spark, tables_dir))


def recipe_feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unexpected JSON keys and expected keys with non-string types in the feed."""
    return feed_ops.feed_schema_drift(feed_lines(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each query returns; the tests compare the queries with them.
# Shared pieces are built from the same rules the queries follow.

_REQUIRED = ("name", "url", "image", "recipeYield", "ingredients", "description")


def _reason_sql() -> str:
    parts = [
        r"WHEN line IS NULL OR regexp_matches(line, '^\s*$') THEN 'blank'",
        "WHEN NOT coalesce(json_valid(line), false) THEN 'malformed_json'",
        "WHEN json_type(TRY_CAST(line AS JSON)) <> 'OBJECT' THEN 'malformed_json'",
    ]
    for f in _REQUIRED:
        parts.append(f"WHEN json_extract_string(line, '$.{f}') IS NULL THEN 'missing:{f}'")
    return "CASE " + " ".join(parts) + " ELSE 'valid' END"


def _clean_sql(field: str, multiline: bool) -> str:
    x = rf"regexp_replace(json_extract_string(line, '$.{field}'), '[^\x00-\x7F]', '', 'g')"
    if multiline:
        x = f"replace({x}, chr(10), ' ')"
    return f"CASE WHEN {x} = '' THEN '-' ELSE {x} END"


_NUM = r"(\d+(?:\.\d+)?)"


def _unit_sql(words: str, last: bool = False) -> str:
    sep = "" if last else r"[\s,]*"
    return rf"(?:{_NUM}\s*(?:{words}){sep})?"


_ISO_RE = rf"^p(?:{_NUM}w)?(?:{_NUM}d)?(?:t(?:{_NUM}h)?(?:{_NUM}m)?(?:{_NUM}s)?)?$"
_UNIT_RE = (
    rf"^(?:{_NUM}\s*(?:weeks|week|wks|wk|w|days|day|d|hours|hour|hrs|hr|h|"
    r"minutes|minute|mins|min|m|seconds|second|secs|sec|s)[\s,]*)+$"
)
_CLOCK_RE = r"^(?:(\d+):(\d{2})|(\d+)):(\d{2})$"


def _unit_sum_sql(s: str) -> str:
    terms = [
        rf"coalesce(list_sum(list_transform(regexp_extract_all({s}, '{_NUM}\s*{letter}', 1), "
        rf"lambda x: TRY_CAST(x AS DECIMAL(24,6)))), 0) * {weight}"
        for letter, weight in zip("wdhms", (604800, 86400, 3600, 60, 1))
    ]
    return "(" + " + ".join(terms) + ")"


def _weighted_sql(s: str, pattern: str, weights: tuple[int, ...]) -> str:
    terms = [
        f"coalesce(TRY_CAST(NULLIF(regexp_extract({s}, '{pattern}', {i}), '') AS DECIMAL(24,6)), 0) * {w}"
        for i, w in enumerate(weights, start=1)
    ]
    return "(" + " + ".join(terms) + ")"


def _seconds_sql(field: str) -> str:
    s = rf"lower(regexp_replace(json_extract_string(line, '$.{field}'), '^\s+|\s+$', '', 'g'))"
    iso = _weighted_sql(s, _ISO_RE, (604800, 86400, 3600, 60, 1))
    unit = _unit_sum_sql(s)
    clock = _weighted_sql(s, _CLOCK_RE, (3600, 60, 60, 1))
    total = (
        rf"CASE WHEN NOT regexp_matches({s}, '\d') THEN NULL "
        rf"WHEN regexp_matches({s}, '{_ISO_RE}') THEN {iso} "
        rf"WHEN regexp_matches({s}, '{_UNIT_RE}') THEN {unit} "
        rf"WHEN regexp_matches({s}, '{_CLOCK_RE}') THEN {clock} END"
    )
    return f"TRY_CAST(floor({total}) AS INTEGER)"


_UNIT_NO_DAYS_RE = (
    "^"
    + _unit_sql("hours|hour|hrs|hr|h")
    + _unit_sql("minutes|minute|mins|min|m")
    + _unit_sql("seconds|second|secs|sec|s", last=True)
    + "$"
)


def _seconds_as_coded_sql(field: str) -> str:
    raw = f"json_extract_string(line, '$.{field}')"
    s = rf"lower(regexp_replace(replace({raw}, 'PT', ''), '^\s+|\s+$', '', 'g'))"
    unit = _weighted_sql(s, _UNIT_NO_DAYS_RE, (3600, 60, 1))
    clock = _weighted_sql(s, _CLOCK_RE, (3600, 60, 60, 1))
    parsed = (
        rf"CASE WHEN NOT regexp_matches({s}, '\d') THEN NULL "
        rf"WHEN regexp_matches({s}, '{_UNIT_NO_DAYS_RE}') THEN {unit} "
        rf"WHEN regexp_matches({s}, '{_CLOCK_RE}') THEN {clock} END"
    )
    return f"CASE WHEN {raw} IS NULL OR {raw} = '' THEN -1 ELSE TRY_CAST(floor({parsed}) AS INTEGER) END"


_TOKENS_SQL = (
    r"list_distinct(list_filter(list_transform("
    r"string_split_regex(lower(ingredients), '[^a-z0-9/''\-]+'), "
    r"lambda x: regexp_replace(x, '(''s|'')$', '')), lambda x: regexp_matches(x, '[a-z0-9]')))"
)

_GRADE_SQL = (
    "CASE WHEN total_time > 3600 THEN 'HARD' WHEN total_time >= 1800 THEN 'MEDIUM' "
    "WHEN total_time >= 0 THEN 'EASY' ELSE 'UNKNOWN' END"
)

VALID_RECIPES_CTE = f"""
classified AS (SELECT *, {_reason_sql()} AS reason FROM recipe_lines),
valid AS (
  SELECT line_id, file_name, line_no, landed_at,
    {_clean_sql("name", False)} AS name,
    {_clean_sql("url", False)} AS url,
    {_clean_sql("image", False)} AS image,
    {_clean_sql("recipeYield", False)} AS recipe_yield,
    {_clean_sql("ingredients", True)} AS ingredients,
    {_clean_sql("description", True)} AS description,
    {_seconds_sql("prepTime")} AS preparation_time,
    {_seconds_sql("cookTime")} AS cooking_time,
    json_extract_string(line, '$.datePublished') AS date_published
  FROM classified WHERE reason = 'valid'),
graded AS (
  SELECT *, {_TOKENS_SQL} AS tokens, {_GRADE_SQL} AS difficulty
  FROM (SELECT *, CAST(preparation_time AS BIGINT) + cooking_time AS total_time FROM valid)),
current AS (
  SELECT * FROM graded QUALIFY row_number() OVER (
    PARTITION BY url ORDER BY landed_at DESC, line_id DESC) = 1)
"""

NORMALIZE_RECIPES_SQL = f"""WITH {VALID_RECIPES_CTE}
SELECT line_id, name, url, image, recipe_yield, ingredients, description FROM valid"""

RECIPE_DURATIONS_SQL = f"""WITH {VALID_RECIPES_CTE}
SELECT line_id, preparation_time, cooking_time FROM valid"""

RECIPE_DIFFICULTY_SQL = f"""WITH {VALID_RECIPES_CTE}
SELECT line_id, preparation_time, cooking_time, TRY_CAST(total_time AS INTEGER) AS total_time, difficulty
FROM graded"""

RECIPE_TOKENS_SQL = f"""WITH {VALID_RECIPES_CTE}
SELECT line_id, unnest(tokens) AS token FROM graded"""

RECIPES_BY_INGREDIENT_SQL = f"""WITH {VALID_RECIPES_CTE}
SELECT line_id, url, name FROM graded WHERE list_contains(tokens, 'beef')"""

MULTI_TARGET_COUNTS_SQL = f"""WITH {VALID_RECIPES_CTE},
targets AS (SELECT unnest(['beef', 'chicken', 'pork', 'lamb', 'tofu']) AS target)
SELECT target, difficulty, count(*) AS n_lines
FROM graded JOIN targets ON list_contains(tokens, target) GROUP BY ALL"""

INGREDIENT_TOKEN_FREQUENCY_SQL = f"""WITH {VALID_RECIPES_CTE}
SELECT token, count(DISTINCT url) AS n_recipes
FROM (SELECT url, unnest(tokens) AS token FROM graded) GROUP BY token"""

TOP_INGREDIENT_TOKENS_SQL = f"""WITH f AS ({INGREDIENT_TOKEN_FREQUENCY_SQL})
SELECT token, n_recipes, CAST(row_number() OVER (ORDER BY n_recipes DESC, token) AS INTEGER) AS rank
FROM f ORDER BY n_recipes DESC, token LIMIT 100"""

LATEST_RECIPE_VERSION_SQL = f"""WITH {VALID_RECIPES_CTE}
SELECT url, line_id, landed_at, name, ingredients, preparation_time, cooking_time, difficulty
FROM current"""

DIFFICULTY_DISTRIBUTION_SQL = f"""WITH {VALID_RECIPES_CTE}
SELECT 'all' AS scope, difficulty, count(*) AS n_recipes FROM current GROUP BY ALL
UNION ALL
SELECT 'beef', difficulty, count(*) FROM current WHERE list_contains(tokens, 'beef') GROUP BY ALL"""

TOTAL_TIME_HISTOGRAM_SQL = f"""WITH {VALID_RECIPES_CTE}
SELECT CAST(floor(total_time / 900) * 900 AS INTEGER) AS bucket_start, count(*) AS n_recipes
FROM current GROUP BY ALL"""

RECIPES_PUBLISHED_BY_MONTH_SQL = rf"""WITH {VALID_RECIPES_CTE},
d AS (SELECT *, regexp_replace(date_published, '^\s+|\s+$', '', 'g') AS s FROM current)
SELECT strftime(CASE
    WHEN regexp_matches(s, '^\d{{4}}-\d{{2}}-\d{{2}}$') THEN try_strptime(s, '%Y-%m-%d')
    WHEN regexp_matches(s, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(?::\d{{2}}(?:\.\d+)?)?(?:Z|[+-]\d{{2}}:?\d{{2}})?$')
      THEN try_strptime(left(s, 10), '%Y-%m-%d')
    WHEN regexp_matches(s, '^\d{{2}}/\d{{2}}/\d{{4}}$') THEN try_strptime(s, '%m/%d/%Y')
  END, '%Y-%m') AS month, count(*) AS n_recipes
FROM d GROUP BY ALL"""

RECIPE_CHANGE_FEED_SQL = f"""WITH {VALID_RECIPES_CTE},
w AS (
  SELECT url, line_id, name, image, ingredients, description, recipe_yield,
    preparation_time, cooking_time,
    lag(line_id) OVER o AS prev_line_id, lag(name) OVER o AS p_name, lag(image) OVER o AS p_image,
    lag(ingredients) OVER o AS p_ingredients, lag(description) OVER o AS p_description,
    lag(recipe_yield) OVER o AS p_recipe_yield, lag(preparation_time) OVER o AS p_preparation_time,
    lag(cooking_time) OVER o AS p_cooking_time
  FROM valid WINDOW o AS (PARTITION BY url ORDER BY landed_at, line_id)),
c AS (
  SELECT url, line_id, prev_line_id, list_filter([
    CASE WHEN cooking_time IS DISTINCT FROM p_cooking_time THEN 'cooking_time' END,
    CASE WHEN description IS DISTINCT FROM p_description THEN 'description' END,
    CASE WHEN image IS DISTINCT FROM p_image THEN 'image' END,
    CASE WHEN ingredients IS DISTINCT FROM p_ingredients THEN 'ingredients' END,
    CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END,
    CASE WHEN preparation_time IS DISTINCT FROM p_preparation_time THEN 'preparation_time' END,
    CASE WHEN recipe_yield IS DISTINCT FROM p_recipe_yield THEN 'recipe_yield' END], lambda x: x IS NOT NULL) AS changed
  FROM w WHERE prev_line_id IS NOT NULL)
SELECT * FROM c WHERE len(changed) > 0"""

REJECT_REPORT_SQL = f"""WITH {VALID_RECIPES_CTE}
SELECT line_id, file_name, line_no, reason FROM classified WHERE reason NOT IN ('valid', 'blank')"""

REJECT_REASONS_SUMMARY_SQL = f"""WITH r AS ({REJECT_REPORT_SQL})
SELECT reason, count(*) AS n_lines, count(DISTINCT file_name) AS n_files FROM r GROUP BY reason"""

DEDUPE_FEED_LINES_SQL = """
SELECT file_name, line_no, line_id, landed_at, line FROM recipe_lines
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at, line_id) = 1"""

LOAD_FAILURE_ALERTS_SQL = """
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC, attempt_id DESC) AS rn,
    count(*) OVER (PARTITION BY file_name) AS n_attempts,
    bool_or(status = 'SUCCEEDED') OVER (PARTITION BY file_name) AS ever_succeeded
  FROM load_runs)
SELECT file_name, run_id, status, started_at, n_attempts, ever_succeeded
FROM a WHERE rn = 1 AND status IS DISTINCT FROM 'SUCCEEDED'"""

FILE_LOAD_STATUS_SQL = f"""WITH {VALID_RECIPES_CTE},
first AS ({DEDUPE_FEED_LINES_SQL}),
c0 AS (SELECT f.file_name, f.line, {_reason_sql()} AS reason FROM first f),
c1 AS (SELECT file_name, reason, CASE WHEN reason = 'valid' THEN line END AS line FROM c0),
c AS (SELECT file_name, reason, {_clean_sql("ingredients", True)} AS ingredients FROM c1),
t AS (SELECT *, {_TOKENS_SQL} AS tokens FROM c),
counts AS (
  SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (WHERE reason = 'blank') AS n_blank,
    count(*) FILTER (WHERE reason = 'valid') AS n_valid,
    count(*) FILTER (WHERE reason NOT IN ('valid', 'blank')) AS n_rejected,
    count(*) FILTER (WHERE reason = 'valid' AND list_contains(tokens, 'beef')) AS n_beef
  FROM t GROUP BY file_name),
att AS (
  SELECT file_name, count(*) AS n_attempts,
    arg_max(status, (started_at, attempt_id)) AS last_status
  FROM load_runs GROUP BY file_name)
SELECT c.file_name, n_lines, n_blank, n_valid, n_rejected, n_beef,
  coalesce(n_attempts, 0) AS n_attempts, last_status
FROM counts c LEFT JOIN att USING (file_name)"""

LOAD_RUN_SUMMARY_SQL = """
SELECT run_id, count(*) AS n_attempts, count(DISTINCT file_name) AS n_files,
  count(*) FILTER (WHERE status = 'SUCCEEDED') AS n_succeeded,
  count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
  count(*) FILTER (WHERE status = 'RUNNING') AS n_running,
  min(started_at) AS first_started, max(finished_at) AS last_finished
FROM load_runs GROUP BY run_id"""

RECIPE_FEED_SCHEMA_DRIFT_SQL = r"""
WITH objs AS (
  SELECT file_name, line::JSON AS j FROM recipe_lines
  WHERE coalesce(json_valid(line), false) AND NOT regexp_matches(line, '^\s*$')
    AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT'),
kv AS (SELECT file_name, unnest(json_keys(j)) AS key, j FROM objs),
typed AS (
  SELECT file_name, key, CASE json_type(j, '$."' || key || '"')
    WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM kv)
SELECT key, json_type, count(*) AS n_lines, count(DISTINCT file_name) AS n_files FROM typed
WHERE key NOT IN ('name', 'ingredients', 'url', 'image', 'cookTime', 'recipeYield',
                  'datePublished', 'prepTime', 'description')
   OR json_type NOT IN ('string', 'null')
GROUP BY ALL"""

AS_CODED_LOAD_ROWS_SQL = rf"""
WITH classified AS (SELECT *, {_reason_sql()} AS reason FROM recipe_lines),
valid AS (
  SELECT
    {_clean_sql("name", False)} AS name,
    {_clean_sql("url", False)} AS url,
    {_clean_sql("image", False)} AS image,
    {_clean_sql("ingredients", True).replace("chr(10), ' '", "chr(10), ''")} AS ingredients,
    {_seconds_as_coded_sql("prepTime")} AS p,
    {_seconds_as_coded_sql("cookTime")} AS c
  FROM classified WHERE reason = 'valid'),
graded AS (
  SELECT *, {_TOKENS_SQL} AS tokens,
    CASE WHEN p = -1 OR c = -1 THEN
      CASE WHEN coalesce(p, 0) + coalesce(c, 0) > 3600 THEN 'HARD'
           WHEN coalesce(p, 0) + coalesce(c, 0) > 1800 THEN 'MEDIUM'
           WHEN coalesce(p, 0) + coalesce(c, 0) > 0 THEN 'EASY'
           ELSE 'UNKNOWN' END
    ELSE 'UNKNOWN' END AS difficulty
  FROM valid)
SELECT left(ingredients, 500) AS ingredients, difficulty, name, url, image,
  CASE WHEN c = -1 THEN coalesce(p, 0) ELSE p END AS preparation_time,
  CASE WHEN p = -1 THEN coalesce(c, 0) ELSE c END AS cooking_time,
  '2024-01-01 00:00:00' AS date_of_execution
FROM graded WHERE list_contains(tokens, 'beef')"""

FEED_DELIVERY_DELAYS_SQL = r"""
WITH per_line AS (
  SELECT file_name, line_no, count(*) AS landings, min(landed_at) AS first
  FROM recipe_lines GROUP BY ALL),
per_file AS (
  SELECT file_name, min(first) AS first_landed_at, max(landings) AS n_deliveries
  FROM per_line GROUP BY file_name)
SELECT file_name,
  try_strptime(regexp_extract(file_name, '/(\d{4}/\d{2}/\d{2})/', 1), '%Y/%m/%d')::DATE AS path_date,
  first_landed_at,
  CAST(date_diff('day',
    try_strptime(regexp_extract(file_name, '/(\d{4}/\d{2}/\d{2})/', 1), '%Y/%m/%d')::DATE,
    (first_landed_at AT TIME ZONE 'UTC')::DATE) AS INTEGER) AS delay_days,
  n_deliveries
FROM per_file"""
