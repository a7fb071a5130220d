"""Operators over landed feed lines and load attempts: rejects, deliveries, drift.

Per-file and per-key results use partial aggregates (``min``/``max`` over a
struct, counts), so a file or key holding a large share of the lines is reduced
inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.tokens import ingredient_tokens, mentions
from larder.schemas import FEED_FIELDS
from larder.sources.feed import classify_lines, cleaned_ingredients


def reject_report(lines: DataFrame) -> DataFrame:
    """Every non-blank line that is not a valid recipe, with its first reason."""
    return (
        classify_lines(lines)
        .filter(F.col("status") == "invalid")
        .select("line_id", "file_name", "line_no", "reason")
    )


def reject_reasons_summary(rejects: DataFrame) -> DataFrame:
    """Rejected lines and distinct files per reason."""
    return rejects.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("file_name").alias("n_files")
    )


def first_delivery(lines: DataFrame) -> DataFrame:
    """Each (file_name, line_no) from its first delivery (then smallest line_id)."""
    chosen = lines.groupBy("file_name", "line_no").agg(
        F.min(F.struct("landed_at", "line_id", "line")).alias("d")
    )
    return chosen.select(
        "file_name",
        "line_no",
        F.col("d.line_id").alias("line_id"),
        F.col("d.landed_at").alias("landed_at"),
        F.col("d.line").alias("line"),
    )


def latest_delivery(lines: DataFrame) -> DataFrame:
    """Each file's lines from its latest delivery only, however long earlier ones were.

    A delivery begins when the file's first line lands.  Files read without line
    numbers keep all lines that landed at the file's latest time.
    """
    first_line = F.struct((-F.col("line_no")).alias("first"), "landed_at")
    begun = lines.groupBy("file_name").agg(F.max(first_line).alias("begun"))
    begun = begun.select("file_name", F.col("begun.landed_at").alias("begun"))
    return lines.join(begun, "file_name").where("landed_at >= begun").drop("begun")


def last_attempts(attempts: DataFrame) -> DataFrame:
    """Per file: its latest attempt (greatest started_at, then attempt_id) and totals."""
    agg = attempts.groupBy("file_name").agg(
        F.max(F.struct("started_at", "attempt_id", "run_id", "status")).alias("last"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(F.col("status") == "SUCCEEDED").alias("ever_succeeded"),
    )
    return agg.select(
        "file_name",
        F.col("last.run_id").alias("run_id"),
        F.col("last.status").alias("status"),
        F.col("last.started_at").alias("started_at"),
        "n_attempts",
        F.coalesce(F.col("ever_succeeded"), F.lit(False)).alias("ever_succeeded"),
    )


def load_failure_alerts(attempts: DataFrame) -> DataFrame:
    """Files whose latest attempt did not succeed (failed or never finished)."""
    return last_attempts(attempts).filter(
        F.col("status").isNull() | (F.col("status") != "SUCCEEDED")
    )


PATH_DATE = r"/(\d{4})/(\d{2})/(\d{2})/"


def utc_date(ts: Column) -> Column:
    """Calendar date (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def delivery_delays(lines: DataFrame) -> DataFrame:
    """Per feed file: the date in its path, its first landing, the delay in days and its deliveries.

    A delivery is one landing of the whole file; the number of deliveries is
    the most landings any one of its lines has.  Files whose path holds no
    date get a NULL path date and delay.
    """
    path_date = F.try_to_date(
        F.concat_ws(
            "-",
            F.regexp_extract("file_name", PATH_DATE, 1),
            F.regexp_extract("file_name", PATH_DATE, 2),
            F.regexp_extract("file_name", PATH_DATE, 3),
        ),
        "yyyy-MM-dd",
    )
    per_line = lines.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("landings"), F.min("landed_at").alias("first")
    )
    per_file = per_line.groupBy("file_name").agg(
        F.min("first").alias("first_landed_at"), F.max("landings").alias("n_deliveries")
    )
    with_date = per_file.withColumn("path_date", path_date)
    return with_date.select(
        "file_name",
        "path_date",
        "first_landed_at",
        F.datediff(utc_date(F.col("first_landed_at")), F.col("path_date")).alias("delay_days"),
        "n_deliveries",
    )


def load_run_summary(attempts: DataFrame) -> DataFrame:
    """Per load run: attempts, distinct files, outcomes, first start and last finish."""
    status = F.col("status")
    return attempts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.countDistinct("file_name").alias("n_files"),
        F.count(F.when(status == "SUCCEEDED", 1)).alias("n_succeeded"),
        F.count(F.when(status == "FAILED", 1)).alias("n_failed"),
        F.count(F.when(status == "RUNNING", 1)).alias("n_running"),
        F.min("started_at").alias("first_started"),
        F.max("finished_at").alias("last_finished"),
    )


def file_load_status(lines: DataFrame, attempts: DataFrame, target: str = "beef") -> DataFrame:
    """Per file (first delivery): blank, valid, rejected and matching line counts,
    and the status of its latest load attempt.

    Every landed line is classified where it is read; only its keys and two
    small flags are shuffled to pick each line's first delivery, so the line
    text never crosses the network.
    """
    classified = classify_lines(lines)
    is_valid = F.col("status") == "valid"
    ingredients = cleaned_ingredients(" ")
    hit = is_valid & F.coalesce(mentions(ingredient_tokens(ingredients), target), F.lit(False))
    flags = classified.select(
        "file_name",
        "line_no",
        F.struct("landed_at", "line_id", "status", hit.alias("hit")).alias("d"),
    )
    first = flags.groupBy("file_name", "line_no").agg(F.min("d").alias("d"))
    status = F.col("d.status")
    counts = first.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(status == "blank", 1)).alias("n_blank"),
        F.count(F.when(status == "valid", 1)).alias("n_valid"),
        F.count(F.when(status == "invalid", 1)).alias("n_rejected"),
        F.count(F.when(F.col("d.hit"), 1)).alias("n_beef"),
    )
    last = last_attempts(attempts).select(
        "file_name", "n_attempts", F.col("status").alias("last_status")
    )
    return counts.join(last, "file_name", "left").select(
        "file_name",
        "n_lines",
        "n_blank",
        "n_valid",
        "n_rejected",
        "n_beef",
        F.coalesce(F.col("n_attempts"), F.lit(0)).cast("bigint").alias("n_attempts"),
        "last_status",
    )


def json_type(variant_type: str = "t") -> Column:
    """Name of a JSON value's type from the text of ``schema_of_variant``."""
    t = F.col(variant_type)
    return (
        F.when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def feed_schema_drift(lines: DataFrame, expected: tuple[str, ...] = FEED_FIELDS) -> DataFrame:
    """Keys outside the expected fields, and expected fields with a non-string type.

    Only lines that are one JSON object are read.  Each key's JSON type comes
    from the line parsed as a variant, so numbers, booleans, objects and arrays
    are told apart without a schema.
    """
    objects = classify_lines(lines).filter(F.col("rec").isNotNull())
    members = F.expr("try_variant_get(try_parse_json(line), '$', 'map<string,variant>')")
    fields = objects.select("file_name", F.explode(members).alias("key", "value"))
    typed = fields.select(
        "file_name", "key", F.expr("schema_of_variant(value)").alias("t")
    ).select("file_name", "key", json_type("t").alias("json_type"))
    drift = typed.filter(~F.col("key").isin(*expected) | ~F.col("json_type").isin("string", "null"))
    return drift.groupBy("key", "json_type").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("file_name").alias("n_files"),
    )
