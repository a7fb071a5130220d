"""Batch jobs: recipe loads, snapshot export, task runs, incremental and restart loads.

Each job takes DataFrames and table names or paths as arguments.  Writes go
through Spark's file committer, so one append is one commit: readers of a table
see all of a job's rows or none of them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.operators.feed import latest_delivery
from larder.functions.tokens import mentions
from larder.operators.recipes import (
    INTENDED,
    INVALID_LINE_MESSAGE,
    graded_recipes,
    matching,
    recipe_row_columns,
    recipe_rows,
    recipes_in_rejects,
    with_difficulty,
    with_durations,
    with_tokens,
)
from larder.operators import store as S
from larder.session import fresh_path, remove_own_folder, subfolders_with, work_root
from larder.schemas import (
    LOAD_ATTEMPT_SCHEMA,
    RECIPE_TABLE_COLUMNS,
    RECIPE_TABLE_SCHEMA,
    REJECT_SCHEMA,
)
from larder.sources.feed import classify_lines, cleaned_fields, read_landing_files
from larder.sources.tables import (
    append_to_table,
    create_store,
    ensure_table,
    read_dataset,
    replace_rows,
    rows_table,
    write_partitioned,
    write_run,
)

SNAPSHOT_NAME = "recipes_proto.parquet"
LOADED_FILES = "loaded_files.parquet"
LOG = logging.getLogger("larder.jobs")


class RecipeLoadError(RuntimeError):
    """The feed held an invalid line, so the load appended nothing."""


class RunFailed(RuntimeError):
    """A task of a run failed; ``report`` lists each task's outcome."""

    def __init__(self, report: RunReport):
        super().__init__(report.summary())
        self.report = report


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def load_rows(
    lines: DataFrame,
    run_ts: datetime,
    target: str = "beef",
    semantics: str = INTENDED,
    fail_on_invalid: bool = False,
) -> DataFrame:
    """The rows a recipe load appends: valid lines matching ``target``, graded and projected."""
    graded = graded_recipes(lines, semantics, fail_on_invalid)
    return recipe_rows(matching(graded, target), run_ts)


def reject_rows(lines: DataFrame, run_id: int | None = None) -> DataFrame:
    """Invalid, non-blank lines with their first reason, as reject-table rows."""
    classified = classify_lines(lines).filter(F.col("status") == "invalid")
    cols = {c for c in lines.columns}
    return classified.select(
        (F.col("line_id") if "line_id" in cols else F.lit(None)).cast("bigint").alias("line_id"),
        (F.col("file_name") if "file_name" in cols else F.lit(None)).cast("string").alias("file_name"),
        (F.col("line_no") if "line_no" in cols else F.lit(None)).cast("int").alias("line_no"),
        "reason",
        "line",
        F.lit(run_id).cast("bigint").alias("run_id"),
    )


def staged_load(
    lines: DataFrame,
    run_ts: datetime,
    target: str = "beef",
    semantics: str = INTENDED,
    run_id: int | None = None,
) -> DataFrame:
    """One pass over the feed: each line becomes a recipe row, a reject row, or nothing.

    ``kind`` is 'row' for a valid line matching ``target`` (with the load's
    eight columns) and 'reject' for an invalid line (with the reject columns);
    blank lines and valid lines of other recipes are dropped.
    """
    classified = classify_lines(lines)
    keys = [c for c in ("line_id", "file_name", "line_no", "landed_at") if c in lines.columns]
    newline = " " if semantics == INTENDED else ""
    fields = classified.select(*keys, "status", "reason", "line", *cleaned_fields(newline))
    graded = with_tokens(with_difficulty(with_durations(fields, semantics), semantics))
    status = F.col("status")
    hit = F.coalesce(mentions(F.col("tokens"), target), F.lit(False))
    kept = graded.filter((status == "invalid") | ((status == "valid") & hit))
    cols = set(lines.columns)
    return kept.select(
        F.when(status == "valid", "row").otherwise("reject").alias("kind"),
        *recipe_row_columns(run_ts),
        (F.col("line_id") if "line_id" in cols else F.lit(None)).cast("bigint").alias("line_id"),
        (F.col("file_name") if "file_name" in cols else F.lit(None)).cast("string").alias("file_name"),
        (F.col("line_no") if "line_no" in cols else F.lit(None)).cast("int").alias("line_no"),
        "reason",
        F.when(status == "invalid", F.col("line")).alias("line"),
        F.lit(run_id).cast("bigint").alias("run_id"),
    )


def load_recipes(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    run_ts: datetime | None = None,
    target: str = "beef",
    semantics: str = INTENDED,
    on_error: str = "fail",
    reject_table: str | None = None,
    run_id: int | None = None,
    replace_run: bool = False,
) -> datetime:
    """Load feed lines into the recipe table: validate, clean, keep ``target`` recipes, grade, append.

    ``on_error='fail'`` aborts on the first invalid line and appends nothing;
    the check runs inside the write job itself.  ``on_error='quarantine'``
    decodes the feed once into a small staging dataset under the work folder
    (matching rows and rejects only), then appends the good rows to ``table``
    and the invalid lines with their reason to ``reject_table``.  Blank lines
    are skipped either way.  Each call appends, so running twice stores the
    rows twice, unless ``replace_run`` is set: then the rows and rejects take
    the place of those that an earlier attempt of ``run_id`` left (quarantine
    only; the tables must be stores).  Returns the run time used.
    """
    if replace_run and (run_id is None or on_error != "quarantine"):
        raise ValueError("replace_run needs a run_id and on_error='quarantine'")
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    run_ts = run_ts or utc_now()
    ensure_table(spark, table, RECIPE_TABLE_SCHEMA)
    if on_error == "quarantine":
        if not reject_table:
            raise ValueError("quarantine needs a reject_table")
        ensure_table(spark, reject_table, REJECT_SCHEMA)
        staged = staged_load(lines, run_ts, target, semantics, run_id)
        staging = fresh_path(spark, "load-staging")
        staged.write.partitionBy("kind").parquet(staging)
        back = spark.read.schema(staged.schema).parquet(staging)
        for kind, goal in (("reject", reject_table), ("row", table)):
            part = back.filter(F.col("kind") == kind)
            if replace_run:
                write_run(spark, part, goal, run_id)
            else:
                append_to_table(spark, part, goal)
        remove_own_folder(spark, staging)
        return run_ts
    rows = load_rows(lines, run_ts, target, semantics, fail_on_invalid=True)
    try:
        append_to_table(spark, rows, table)
    except Exception as exc:
        if INVALID_LINE_MESSAGE in str(exc):
            raise RecipeLoadError(_first_line_with(str(exc), INVALID_LINE_MESSAGE)) from exc
        raise
    return run_ts


def recover_rejects(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    reject_table: str,
    run_ts: datetime,
    target: str = "beef",
    run_id: int | None = None,
) -> None:
    """Append the ``target`` recipes that can still be read from invalid ``lines``; valid lines add nothing.

    Lines without any recipe go to ``reject_table`` with their reason.
    """
    ensure_table(spark, table, RECIPE_TABLE_SCHEMA)
    ensure_table(spark, reject_table, REJECT_SCHEMA)
    work_root(spark)
    found = recipes_in_rejects(lines).checkpoint()
    append_to_table(spark, found.where("size(recs) = 0").withColumn("run_id", F.lit(run_id)), reject_table)
    recipes = found.select(F.explode("recs").alias("rec")).select(*cleaned_fields())
    graded = with_tokens(with_difficulty(with_durations(recipes)))
    append_to_table(spark, recipe_rows(matching(graded, target), run_ts), table)


def load_recipe_files(
    spark: SparkSession,
    path: str,
    table: str,
    reject_table: str | None = None,
    run_ts: datetime | None = None,
    target: str = "beef",
    on_error: str | None = None,
) -> datetime:
    """Load every JSON-lines file under ``path`` (a file, folder or pattern) into the recipe table.

    A path without files is an error.  Invalid lines go to ``reject_table`` with
    their file and reason.  Without such a table, or with ``on_error='fail'``, they
    fail the whole load.
    """
    on_error = on_error or ("quarantine" if reject_table else "fail")
    lines = read_landing_files(spark, path)
    if not lines.inputFiles():
        raise FileNotFoundError(f"no files under {path}")
    return load_recipes(
        spark, lines, table, run_ts, target=target, on_error=on_error, reject_table=reject_table
    )


def merge_recipes(
    spark: SparkSession, store: str, current: DataFrame, run_ts: datetime, target: str = "beef"
) -> None:
    """Replace the store's rows of the ``target`` recipes in ``current`` by their current versions."""
    replace_rows(spark, S.upsert_by_url(spark.table(store), current, run_ts, target), store)


def dedupe_recipes(spark: SparkSession, store: str) -> None:
    """Leave one row of each recipe in the store, from its latest load."""
    replace_rows(spark, S.dedupe_store(spark.table(store)), store)


def regrade_recipes(spark: SparkSession, store: str) -> None:
    """Grade every row of the store anew from its stored times."""
    replace_rows(spark, S.regraded(spark.table(store)), store)


def write_reject_report(spark: SparkSession, lines: DataFrame, reject_table: str, run_id: int | None = None) -> int:
    """Write every unusable feed line with its first reason to ``reject_table``.

    Returns the number of rejected lines and logs an error when there are any,
    so a scheduler watching the log (or the return value) can raise an alert.
    """
    ensure_table(spark, reject_table, REJECT_SCHEMA)
    written = Observation()
    rows = reject_rows(lines, run_id).observe(written, F.count(F.lit(1)).alias("rejected"))
    append_to_table(spark, rows, reject_table)
    rejected = written.get["rejected"]
    if rejected:
        LOG.error("%d feed lines rejected; see table %s", rejected, reject_table)
    return rejected


def send_alerts(alerts: DataFrame, folder: str) -> int:
    """Deliver alert rows as JSON lines into ``folder`` (one new folder per call).

    A mail or chat hook can watch the folder.  Returns the number of alerts and
    logs them at warning level.
    """
    alerts.write.mode("errorifexists").json(folder)
    n = alerts.count()
    if n:
        LOG.warning("%d load alerts written to %s", n, folder)
    return n


def _first_line_with(text: str, marker: str) -> str:
    for line in text.splitlines():
        if marker in line:
            return line.strip()
    return marker


def snapshot_path(base: str, run_id: int, name: str = SNAPSHOT_NAME) -> str:
    return f"{base.rstrip('/')}/{run_id}/{name}"


def export_snapshot(
    table_rows: DataFrame, base: str, run_id: int, name: str = SNAPSHOT_NAME, attempts: DataFrame | None = None
) -> str:
    """Write the whole recipe table as Parquet partitioned by difficulty under ``base/run_id``.

    An existing folder for the same run is never overwritten, so earlier
    snapshots stay untouched.  With the load ``attempts`` so far, the files that
    the table holds are listed beside it, as :func:`undo_loads` needs them.
    Returns the snapshot path.
    """
    path = snapshot_path(base, run_id, name)
    if attempts is not None:
        loaded = attempts.where("status = 'SUCCEEDED'").select("run_id", "file_name").distinct()
        loaded.write.parquet(snapshot_path(base, run_id, LOADED_FILES))
    write_partitioned(table_rows.select(*RECIPE_TABLE_COLUMNS), path, ["difficulty"])
    return path


def read_snapshot(spark: SparkSession, path: str, difficulty: str | None = None) -> DataFrame:
    """Read a snapshot back; with ``difficulty`` only that partition folder is scanned."""
    df = read_dataset(spark, path, RECIPE_TABLE_SCHEMA)
    if difficulty is not None:
        df = df.filter(F.col("difficulty") == difficulty)
    return df


def undo_loads(
    spark: SparkSession, base: str, run_id: int, table: str, reject_table: str, attempt_table: str
) -> None:
    """Restore the recipe table from snapshot ``run_id`` and let the files loaded since load again.

    Readers see the table as it was until it is restored as a whole.  Later attempts count as
    FAILED, and their rejects go.  Doing it again changes nothing, so a call that was stopped can
    be repeated.  A snapshot that is missing, unfinished or without its list of loaded files is an
    error, and nothing is changed.  No load should run meanwhile.
    """
    finished = subfolders_with(spark, f"{base.rstrip('/')}/{run_id}", "_SUCCESS")
    if not {SNAPSHOT_NAME, LOADED_FILES} <= set(finished):
        raise ValueError(f"{base} has no finished snapshot {run_id} with a list of loaded files")
    plain = [name for name in (table, reject_table, attempt_table) if rows_table(spark, name) == name]
    if plain:
        raise ValueError(f"only tables made by create_store can be restored, not {', '.join(plain)}")
    replace_rows(spark, read_snapshot(spark, snapshot_path(base, run_id)), table)
    loaded = spark.read.parquet(snapshot_path(base, run_id, LOADED_FILES)).withColumn("kept", F.lit(True))
    attempts = spark.table(attempt_table).join(loaded, ["run_id", "file_name"], "left")
    for row in attempts.where("kept IS NULL").select("run_id").distinct().collect():
        write_run(spark, spark.createDataFrame([], REJECT_SCHEMA), reject_table, row.run_id)
    status = F.when(F.col("kept"), F.col("status")).otherwise("FAILED")
    replace_rows(spark, attempts.withColumn("status", status), attempt_table)


@dataclass
class TaskOutcome:
    name: str
    status: str  # 'succeeded', 'failed' or 'skipped'
    error: str | None = None


@dataclass
class RunReport:
    outcomes: list[TaskOutcome] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        return all(o.status == "succeeded" for o in self.outcomes)

    def summary(self) -> str:
        return "; ".join(
            f"{o.name}: {o.status}" + (f" ({o.error})" if o.error else "") for o in self.outcomes
        )


def run_tasks(tasks: Sequence[tuple[str, Callable[[], object]]]) -> RunReport:
    """Run named tasks in order; stop at the first failure and mark the rest skipped."""
    report = RunReport()
    failed = False
    for name, task in tasks:
        if failed:
            report.outcomes.append(TaskOutcome(name, "skipped"))
            continue
        try:
            task()
            report.outcomes.append(TaskOutcome(name, "succeeded"))
        except Exception as exc:
            failed = True
            report.outcomes.append(TaskOutcome(name, "failed", str(exc)))
    return report


DEFAULT_TASKS = ("load", "export")


def default_run(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    snapshot_base: str,
    run_id: int,
    run_ts: datetime,
    tasks: Sequence[str] = DEFAULT_TASKS,
    target: str = "beef",
) -> tuple[RunReport, str | None]:
    """The default run: the recipe load, then the snapshot export, stopping at the first failure.

    ``tasks`` names a subset or order.  Raises :class:`RunFailed` (with the
    per-task report) when a task fails, so a failed run never looks like a
    success.  Returns the report and the snapshot path when one was written.
    """
    known = {"load", "export"}
    unknown = [t for t in tasks if t not in known]
    if unknown:
        raise ValueError(f"unknown tasks: {unknown}")
    written: dict[str, str] = {}

    def load() -> None:
        load_recipes(spark, lines, table, run_ts, target=target, on_error="fail")

    def export() -> None:
        written["path"] = export_snapshot(spark.table(table), snapshot_base, run_id)

    steps = {"load": load, "export": export}
    report = run_tasks([(t, steps[t]) for t in tasks])
    if not report.succeeded:
        raise RunFailed(report)
    return report, written.get("path")


COMMIT_LOG_COLUMNS = "run_id BIGINT, committed_at TIMESTAMP"


def ensure_commit_log(spark: SparkSession, commit_table: str, location: str | None = None) -> None:
    """Create the table of committed run ids if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {commit_table} ({COMMIT_LOG_COLUMNS}) USING parquet{where}")


def load_recipes_once(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    commit_table: str,
    reject_table: str,
    run_id: int,
    run_ts: datetime,
    target: str = "beef",
) -> bool:
    """A retry-safe load: a run_id already committed is skipped.

    The run's rows and rejects are written as its own part of the two stores,
    then the run_id is recorded in ``commit_table``.  A run that stopped in
    between replaces that part when it is retried.  Returns True if rows were written.
    """
    ensure_commit_log(spark, commit_table)
    create_store(spark, table)
    create_store(spark, reject_table, REJECT_SCHEMA)
    done = spark.table(commit_table).filter(F.col("run_id") == run_id).limit(1).count() > 0
    if done:
        return False
    load_recipes(
        spark, lines, table, run_ts, target=target, on_error="quarantine",
        reject_table=reject_table, run_id=run_id, replace_run=True,
    )
    record = spark.range(1).select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.current_timestamp().alias("committed_at"),
    )
    record.write.insertInto(commit_table)
    return True


def files_to_load(attempts: DataFrame, feed_files: DataFrame, rule: str) -> DataFrame:
    """File names a load should take, from all recorded attempts.

    ``rule='new'``: files without a SUCCEEDED attempt.  ``rule='restart'``:
    files with a FAILED or RUNNING attempt and no SUCCEEDED one.
    """
    per_file = attempts.groupBy("file_name").agg(
        F.max(F.col("status") == "SUCCEEDED").alias("done"),
        F.max(F.col("status").isin("FAILED", "RUNNING")).alias("unfinished"),
    )
    if rule == "new":
        done = per_file.filter(F.col("done")).select("file_name")
        return feed_files.join(done, "file_name", "left_anti")
    if rule == "restart":
        return per_file.filter(F.col("unfinished") & ~F.col("done")).select("file_name")
    raise ValueError("rule must be 'new' or 'restart'")


def load_files(
    spark: SparkSession,
    lines: DataFrame,
    prior_attempts: DataFrame,
    table: str,
    reject_table: str,
    attempt_table: str,
    run_id: int,
    run_ts: datetime,
    rule: str = "new",
    target: str = "beef",
) -> int:
    """Load whole feed files chosen by ``rule`` and record them as SUCCEEDED.

    A file delivered more than once is read from its latest delivery.  Attempts
    already recorded in ``attempt_table`` count as well as ``prior_attempts``,
    so a rerun after the commit adds nothing.  Rows are appended in one commit;
    rejects go to ``reject_table``.  Returns the number of files loaded.

    The attempt is recorded as RUNNING before anything is written.  The next
    call, whatever its ``run_id``, first removes what a stopped run left in the
    two stores, so only one load may work on them at a time.
    """
    ensure_table(spark, attempt_table, LOAD_ATTEMPT_SCHEMA)
    create_store(spark, table)
    create_store(spark, reject_table, REJECT_SCHEMA)
    _clear_stopped_runs(spark, table, reject_table, attempt_table)
    attempts = prior_attempts.select(*LOAD_ATTEMPT_SCHEMA.fieldNames()).unionByName(
        spark.table(attempt_table)
    )
    feed_files = lines.select("file_name").distinct()
    chosen = files_to_load(attempts, feed_files, rule).join(feed_files, "file_name", "left_semi")
    # Fix the choice before anything is written: the attempts recorded below
    # would otherwise change it if it were recomputed.
    work_root(spark)
    chosen = chosen.checkpoint(eager=True)
    n_files = chosen.count()
    if n_files == 0:
        return 0
    if not spark.table(attempt_table).where((F.col("run_id") == run_id) & (F.col("status") == "SUCCEEDED")).isEmpty():
        raise ValueError(f"run {run_id} has loaded other files already; give each run its own run_id")
    started = F.lit(run_ts.replace(tzinfo=run_ts.tzinfo or timezone.utc))

    def record(status: str, finished: Column) -> None:
        attempt = chosen.select(
            F.xxhash64(F.lit(run_id), F.col("file_name")).alias("attempt_id"),
            F.lit(run_id).cast("bigint").alias("run_id"),
            "file_name",
            started.alias("started_at"),
            finished.alias("finished_at"),
            F.lit(status).alias("status"),
        )
        append_to_table(spark, attempt, attempt_table)

    record("RUNNING", F.lit(None).cast("timestamp"))
    selected = latest_delivery(lines.join(chosen, "file_name", "left_semi"))
    load_recipes(
        spark, selected, table, run_ts, target=target, on_error="quarantine",
        reject_table=reject_table, run_id=run_id, replace_run=True,
    )
    record("SUCCEEDED", F.current_timestamp())
    return n_files


def _clear_stopped_runs(spark: SparkSession, table: str, reject_table: str, attempt_table: str) -> None:
    """Remove the rows of runs that began and never ended, and record these as FAILED."""
    attempts = spark.table(attempt_table)
    ended = attempts.where("status != 'RUNNING'").select("run_id").distinct()
    stopped = attempts.join(ended, "run_id", "left_anti")
    runs = [r.run_id for r in stopped.select("run_id").distinct().collect()]
    for run_id in runs:
        for store in (table, reject_table):
            write_run(spark, spark.createDataFrame([], spark.table(store).schema), store, run_id)
    if runs:
        failed = stopped.withColumn("status", F.lit("FAILED")).withColumn("finished_at", F.current_timestamp())
        append_to_table(spark, failed.checkpoint(), attempt_table)
