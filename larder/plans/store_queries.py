"""Named jobs and queries over the recipe table: loads, exports, merges and audits.

Writing jobs put their tables and files in fresh locations under the shared
work folder (see :func:`larder.session.work_root`), so repeated calls never
see each other's output.  The fixed default run time and run id make repeated
runs produce equal rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.operators import store as S
from larder.operators.cost import cost_per_serving, price_coverage, recipe_cost
from larder.operators.prices import latest_price
from larder.operators.recipes import AS_CODED, INTENDED, current_servings, ingredient_lines, matching
from larder.plans import jobs
from larder.plans.feed_queries import VALID_RECIPES_CTE as _VALID
from larder.plans.feed_queries import current_recipes, feed_lines, load_attempts
from larder.plans.price_queries import product_unit_prices
from larder.schemas import (
    LOAD_ATTEMPT_SCHEMA,
    RECIPE_ROW_COLUMNS,
    RECIPE_TABLE_COLUMNS,
    RECIPE_TABLE_SCHEMA,
    REJECT_SCHEMA,
)
from larder.session import fresh_name, fresh_path, read_table, work_root
from larder.sources.tables import append_to_table, create_store, ensure_table, read_dataset

RUN_TS = datetime(2024, 1, 1, 0, 0, 0)
RUN_ID = 1704067200
DEFAULT_STORE_QUERY = (
    "SELECT difficulty, COUNT(*) AS n_rows, COUNT(DISTINCT url) AS n_urls "
    "FROM recipe_store GROUP BY difficulty"
)


def stored_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recipe_store").select(*RECIPE_TABLE_COLUMNS)


def new_table(
    spark: SparkSession,
    label: str,
    initial: DataFrame | None = None,
    schema: StructType = RECIPE_TABLE_SCHEMA,
) -> str:
    """Create a fresh store under the work folder (optionally holding ``initial`` rows)."""
    name = fresh_name(label)
    create_store(spark, name, schema, fresh_path(spark, label))
    if initial is not None:
        append_to_table(spark, initial, name)
    return name


def _load(spark, tables_dir, run_ts, target, semantics, on_error) -> DataFrame:
    table = new_table(spark, "recipes")
    rejects = new_table(spark, "recipe_rejects", schema=REJECT_SCHEMA)
    jobs.load_recipes(
        spark, feed_lines(spark, tables_dir), table, run_ts, target=target,
        semantics=semantics, on_error=on_error, reject_table=rejects,
    )
    return spark.table(table).select(*RECIPE_ROW_COLUMNS)


def recipe_load(
    spark: SparkSession, tables_dir: str, run_ts: datetime = RUN_TS, target: str = "beef"
) -> DataFrame:
    """The recipe load: fails, appending nothing, if any non-blank line is invalid."""
    return _load(spark, tables_dir, run_ts, target, INTENDED, "fail")


def recipe_load_as_coded(
    spark: SparkSession, tables_dir: str, run_ts: datetime = RUN_TS, target: str = "beef"
) -> DataFrame:
    """The recipe load with the legacy loader's cleaning, durations and grading."""
    return _load(spark, tables_dir, run_ts, target, AS_CODED, "fail")


def recipe_load_quarantine(
    spark: SparkSession, tables_dir: str, run_ts: datetime = RUN_TS, target: str = "beef"
) -> DataFrame:
    """The recipe load that sets invalid lines aside in a reject table and keeps going."""
    return _load(spark, tables_dir, run_ts, target, INTENDED, "quarantine")


def recover_rejects(
    spark: SparkSession, tables_dir: str, run_ts: datetime = RUN_TS, target: str = "beef"
) -> DataFrame:
    """Load the beef recipes that can still be read from invalid lines of the feed and the partner's files."""
    keys = ("line_id", "file_name", "line_no", "line")
    feeds = [read_table(spark, tables_dir, name).select(*keys) for name in ("recipe_lines", "partner_lines")]
    table = new_table(spark, "recipes")
    rejects = new_table(spark, "recipe_rejects", schema=REJECT_SCHEMA)
    jobs.recover_rejects(spark, feeds[0].unionByName(feeds[1]), table, rejects, run_ts, target)
    return spark.table(table).select(*RECIPE_ROW_COLUMNS)


def undo_load(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID) -> DataFrame:
    """Load the feed, undo that load from the snapshot taken before it, and load the same files a day later."""
    table = new_table(spark, "recipes", stored_recipes(spark, tables_dir))
    rejects = new_table(spark, "recipe_rejects", schema=REJECT_SCHEMA)
    attempts = new_table(spark, "load_attempts", schema=LOAD_ATTEMPT_SCHEMA)
    base = fresh_path(spark, "snapshots")
    jobs.export_snapshot(spark.table(table), base, run_id, attempts=spark.table(attempts))
    lines, none_before = feed_lines(spark, tables_dir), spark.createDataFrame([], LOAD_ATTEMPT_SCHEMA)
    jobs.load_files(spark, lines, none_before, table, rejects, attempts, run_id, RUN_TS)
    jobs.undo_loads(spark, base, run_id, table, rejects, attempts)
    jobs.load_files(spark, lines, none_before, table, rejects, attempts, run_id + 1, RUN_TS + timedelta(days=1))
    return spark.table(table)


def export_parquet_flat(
    spark: SparkSession, tables_dir: str, output: str | None = None, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Write the valid beef recipe rows as one unpartitioned Parquet dataset; refuse to overwrite."""
    path = output or fresh_path(spark, "beef_recipes")
    rows = jobs.load_rows(feed_lines(spark, tables_dir), run_ts)
    rows.write.mode("errorifexists").parquet(path)
    return read_dataset(spark, path, rows.schema)


def snapshot_export(
    spark: SparkSession, tables_dir: str, base: str | None = None, run_id: int = RUN_ID
) -> DataFrame:
    """Export the whole recipe table as a difficulty-partitioned snapshot under ``base/run_id``."""
    base = base or fresh_path(spark, "snapshots")
    path = jobs.export_snapshot(stored_recipes(spark, tables_dir), base, run_id)
    return jobs.read_snapshot(spark, path)


def snapshot_read_partition(
    spark: SparkSession, tables_dir: str, difficulty: str = "HARD", run_id: int = RUN_ID
) -> DataFrame:
    """Read only one difficulty's partition folder of a freshly exported snapshot."""
    base = fresh_path(spark, "snapshots")
    path = jobs.export_snapshot(stored_recipes(spark, tables_dir), base, run_id)
    return jobs.read_snapshot(spark, path, difficulty)


def snapshot_verify(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID) -> DataFrame:
    """Export a snapshot and compare it with its table, per difficulty."""
    table = stored_recipes(spark, tables_dir)
    path = jobs.export_snapshot(table, fresh_path(spark, "snapshots"), run_id)
    return S.verify_snapshot(table, jobs.read_snapshot(spark, path))


def default_run(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime = RUN_TS,
    run_id: int = RUN_ID,
    tasks: tuple[str, ...] = jobs.DEFAULT_TASKS,
) -> DataFrame:
    """Load the feed into the recipe table, then export a snapshot; stop at the first failure.

    Raises :class:`larder.plans.jobs.RunFailed` when a task fails.
    """
    table = new_table(spark, "recipes", stored_recipes(spark, tables_dir))
    base = fresh_path(spark, "snapshots")
    _, path = jobs.default_run(
        spark, feed_lines(spark, tables_dir), table, base, run_id, run_ts, tasks
    )
    if path is None:
        return spark.table(table)
    return jobs.read_snapshot(spark, path)


def idempotent_recipe_load(
    spark: SparkSession, tables_dir: str, run_ts: datetime = RUN_TS, run_id: int = RUN_ID
) -> DataFrame:
    """Apply the same load run twice; the run's rows are stored once."""
    table = new_table(spark, "recipes", stored_recipes(spark, tables_dir))
    commits = fresh_name("recipe_commits")
    jobs.ensure_commit_log(spark, commits, fresh_path(spark, "recipe_commits"))
    rejects = new_table(spark, "recipe_rejects", schema=REJECT_SCHEMA)
    lines = feed_lines(spark, tables_dir)
    for _ in range(2):
        jobs.load_recipes_once(spark, lines, table, commits, rejects, run_id, run_ts)
    return spark.table(table)


def _file_load(spark, tables_dir, rule, run_ts, run_id) -> DataFrame:
    table = new_table(spark, "recipes")
    rejects = new_table(spark, "recipe_rejects", schema=REJECT_SCHEMA)
    attempts = new_table(spark, "load_attempts", schema=LOAD_ATTEMPT_SCHEMA)
    lines = feed_lines(spark, tables_dir)
    prior = load_attempts(spark, tables_dir)
    for _ in range(2):
        jobs.load_files(spark, lines, prior, table, rejects, attempts, run_id, run_ts, rule)
    return spark.table(table).select(*RECIPE_ROW_COLUMNS)


def incremental_load(
    spark: SparkSession, tables_dir: str, run_ts: datetime = RUN_TS, run_id: int = RUN_ID
) -> DataFrame:
    """Load only files not yet loaded successfully; a second run adds nothing."""
    return _file_load(spark, tables_dir, "new", run_ts, run_id)


def restart_after_stop(
    spark: SparkSession, tables_dir: str, run_ts: datetime = RUN_TS, run_id: int = RUN_ID
) -> DataFrame:
    """Reload files whose attempts failed or never finished; a second run adds nothing."""
    return _file_load(spark, tables_dir, "restart", run_ts, run_id)


def recipe_upsert(
    spark: SparkSession, tables_dir: str, run_ts: datetime = RUN_TS, target: str = "beef"
) -> DataFrame:
    """Merge the current beef recipes into the recipe table by url, in one commit."""
    table = new_table(spark, "recipes", stored_recipes(spark, tables_dir))
    stored = ("ingredients", "difficulty", "name", "image", "preparation_time", "cooking_time")
    jobs.merge_recipes(spark, table, current_recipes(spark, tables_dir, *stored, "tokens"), run_ts, target)
    return spark.table(table)


def dedupe_recipe_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the recipe table without rerun duplicates."""
    table = new_table(spark, "recipes", stored_recipes(spark, tables_dir))
    jobs.dedupe_recipes(spark, table)
    return spark.table(table)


def regrade_recipe_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair difficulties that earlier loads stored wrongly, from the stored times."""
    table = new_table(spark, "recipes", stored_recipes(spark, tables_dir))
    jobs.regrade_recipes(spark, table)
    return spark.table(table)


def load_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipes lost by loads that reported success: per loaded file, beef recipes that the table lacks."""
    return S.missing_recipes(
        feed_lines(spark, tables_dir), load_attempts(spark, tables_dir), stored_recipes(spark, tables_dir)
    )


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per load run and difficulty."""
    return S.load_audit(stored_recipes(spark, tables_dir))


def recipe_store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored recipe: how often and when it was loaded."""
    return S.store_history(stored_recipes(spark, tables_dir))


def store_query(
    spark: SparkSession, tables_dir: str, statement: str = DEFAULT_STORE_QUERY
) -> DataFrame:
    """Run a SQL statement against the recipe table, visible as the view ``recipe_store``."""
    stored_recipes(spark, tables_dir).createOrReplaceTempView("recipe_store")
    return spark.sql(statement)


def read_recipe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the whole recipe table from the catalog in parallel slices.

    Spark deals the table's files out in splits, as many as its size asks for;
    every row, NULLs included, is in exactly one.
    """
    name = fresh_name("recipes")
    ensure_table(spark, name, RECIPE_TABLE_SCHEMA, fresh_path(spark, "recipes"))
    append_to_table(spark, stored_recipes(spark, tables_dir), name)
    return spark.table(name)


def recipe_cost_at_latest_prices(
    spark: SparkSession, tables_dir: str, target: str = "beef"
) -> DataFrame:
    """Rough cost of each current beef recipe from the latest live prices of its words."""
    current = matching(current_recipes(spark, tables_dir, "tokens"), target)
    prices = read_table(spark, tables_dir, "ingredient_prices")
    return recipe_cost(current, latest_price(prices))


def recipe_cost_per_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a serving of each current recipe costs with the cheapest offers, to plan menus within a budget."""
    lines = feed_lines(spark, tables_dir)
    # The items are read twice: to find their products, and to price the lines.
    work_root(spark)
    ingredients = ingredient_lines(lines).select("url", "quantity", "unit", "item").checkpoint()
    return cost_per_serving(current_servings(lines), ingredients, product_unit_prices(spark, tables_dir))


def ingredient_price_coverage(
    spark: SparkSession, tables_dir: str, target: str = "beef"
) -> DataFrame:
    """Which ingredient words of current beef recipes have a latest live price, and how common they are."""
    current = matching(current_recipes(spark, tables_dir, "tokens"), target)
    prices = read_table(spark, tables_dir, "ingredient_prices")
    return price_coverage(current, latest_price(prices))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each query returns; the tests compare the queries with them.


_RUN_STAMP = "'2024-01-01 00:00:00'"

_LOAD_ROWS = f"""
  SELECT left(ingredients, 500) AS ingredients, difficulty, name, url, image,
    preparation_time, cooking_time, {_RUN_STAMP} AS date_of_execution
  FROM graded WHERE list_contains(tokens, 'beef')"""

RECIPE_LOAD_QUARANTINE_SQL = f"WITH {_VALID} {_LOAD_ROWS}"

EXPORT_PARQUET_FLAT_SQL = RECIPE_LOAD_QUARANTINE_SQL

SNAPSHOT_EXPORT_SQL = "SELECT * FROM recipe_store"

SNAPSHOT_READ_PARTITION_SQL = "SELECT * FROM recipe_store WHERE difficulty = 'HARD'"

SNAPSHOT_VERIFY_SQL = """
SELECT difficulty, count(*) AS n_table, count(*) AS n_snapshot, 0 AS n_missing, 0 AS n_extra
FROM recipe_store GROUP BY difficulty"""

IDEMPOTENT_RECIPE_LOAD_SQL = f"""WITH {_VALID}
SELECT * FROM recipe_store
UNION ALL
SELECT *, NULL AS summary FROM ({_LOAD_ROWS})"""

def _file_load_sql(chosen: str) -> str:
    """Rows a file load produces for the files that ``chosen`` selects (latest delivery)."""
    valid = _VALID.replace("FROM recipe_lines", "FROM lines")
    return f"""WITH per_file AS (
  SELECT file_name, bool_or(status = 'SUCCEEDED') AS done,
    bool_or(status IN ('FAILED', 'RUNNING')) AS unfinished
  FROM load_runs GROUP BY file_name),
chosen AS ({chosen}),
lines AS (
  SELECT * FROM recipe_lines WHERE file_name IN (SELECT file_name FROM chosen)
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at DESC, line_id DESC) = 1),
{valid} {_LOAD_ROWS}"""


INCREMENTAL_LOAD_SQL = _file_load_sql(
    "SELECT DISTINCT file_name FROM recipe_lines "
    "WHERE file_name NOT IN (SELECT file_name FROM per_file WHERE done)"
)

RESTART_AFTER_STOP_SQL = _file_load_sql(
    "SELECT file_name FROM per_file WHERE unfinished AND NOT done"
)

RECIPE_UPSERT_SQL = f"""WITH {_VALID},
fresh AS ({_LOAD_ROWS.replace("FROM graded", "FROM current")})
SELECT * FROM recipe_store WHERE url IS NULL OR url NOT IN (SELECT url FROM fresh)
UNION ALL
SELECT *, NULL AS summary FROM fresh"""

DEDUPE_RECIPE_STORE_SQL = """
SELECT * FROM recipe_store WHERE url IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY url ORDER BY date_of_execution DESC NULLS LAST, (difficulty IS NOT NULL) DESC,
    ingredients DESC NULLS LAST, difficulty DESC NULLS LAST, name DESC NULLS LAST,
    image DESC NULLS LAST, preparation_time DESC NULLS LAST, cooking_time DESC NULLS LAST) = 1
UNION ALL
SELECT * FROM recipe_store WHERE url IS NULL"""

REGRADE_RECIPE_STORE_SQL = """
SELECT * REPLACE (CASE
  WHEN preparation_time < 0 OR cooking_time < 0 OR preparation_time IS NULL OR cooking_time IS NULL THEN 'UNKNOWN'
  WHEN preparation_time::BIGINT + cooking_time > 3600 THEN 'HARD'
  WHEN preparation_time::BIGINT + cooking_time >= 1800 THEN 'MEDIUM'
  ELSE 'EASY' END AS difficulty) FROM recipe_store"""

LOAD_COMPLETENESS_SQL = f"""WITH first AS (SELECT * FROM recipe_lines QUALIFY row_number() OVER
  (PARTITION BY file_name, line_no ORDER BY landed_at, line_id) = 1),
{_VALID.replace("FROM recipe_lines", "FROM first")},
files AS (SELECT DISTINCT file_name FROM recipe_lines
  WHERE file_name IN (SELECT file_name FROM load_runs WHERE status = 'SUCCEEDED')),
beef AS (SELECT DISTINCT file_name, url FROM graded WHERE list_contains(tokens, 'beef'))
SELECT file_name, count(url) AS n_expected,
  count(url) FILTER (WHERE url NOT IN (SELECT url FROM recipe_store WHERE url IS NOT NULL)) AS n_missing
FROM files LEFT JOIN beef USING (file_name) GROUP BY file_name"""

LOAD_AUDIT_SQL = """
SELECT date_of_execution, difficulty, count(*) AS n_rows FROM recipe_store GROUP BY ALL"""

RECIPE_STORE_HISTORY_SQL = """
SELECT url, count(*) AS n_rows, count(DISTINCT date_of_execution) AS n_runs,
  min(date_of_execution) AS first_loaded, max(date_of_execution) AS last_loaded
FROM recipe_store WHERE url IS NOT NULL GROUP BY url"""

STORE_QUERY_SQL = DEFAULT_STORE_QUERY

READ_RECIPE_TABLE_SQL = "SELECT * FROM recipe_store"

RECIPE_COST_AT_LATEST_PRICES_SQL = f"""WITH {_VALID},
live AS (SELECT * FROM ingredient_prices WHERE deleted = 0
  AND ingredient_name IS NOT NULL AND time_stamp IS NOT NULL),
newest AS (SELECT ingredient_name, max(time_stamp) AS ts FROM live GROUP BY ingredient_name),
latest AS (SELECT l.ingredient_name, l.price FROM live l
  JOIN newest n ON l.ingredient_name = n.ingredient_name AND l.time_stamp = n.ts),
priced AS (SELECT ingredient_name AS token, max(price) AS price FROM latest
  WHERE price IS NOT NULL GROUP BY ALL),
beef AS (SELECT url, tokens FROM current WHERE list_contains(tokens, 'beef')),
toks AS (SELECT url, unnest(tokens) AS token FROM beef)
SELECT b.url, CAST(count(p.price) AS INTEGER) AS n_priced, coalesce(sum(p.price), 0.0) AS est_cost
FROM beef b LEFT JOIN toks t ON t.url = b.url LEFT JOIN priced p ON p.token = t.token
GROUP BY b.url"""

INGREDIENT_PRICE_COVERAGE_SQL = f"""WITH {_VALID},
live AS (SELECT * FROM ingredient_prices WHERE deleted = 0
  AND ingredient_name IS NOT NULL AND time_stamp IS NOT NULL),
newest AS (SELECT ingredient_name, max(time_stamp) AS ts FROM live GROUP BY ingredient_name),
latest AS (SELECT l.ingredient_name, l.price FROM live l
  JOIN newest n ON l.ingredient_name = n.ingredient_name AND l.time_stamp = n.ts),
priced AS (SELECT ingredient_name AS token, max(price) AS price FROM latest
  WHERE price IS NOT NULL GROUP BY ALL),
toks AS (SELECT url, unnest(tokens) AS token FROM current WHERE list_contains(tokens, 'beef')),
per AS (SELECT token, count(DISTINCT url) AS n_recipes FROM toks GROUP BY token)
SELECT per.token, n_recipes, p.price IS NOT NULL AS priced, p.price
FROM per LEFT JOIN priced p ON p.token = per.token"""
