"""The recipe load as a stream over landing files.

Landing layout: every delivery of a feed file is stored as
``<landing_root>/<delivery>/<file_name>``, where ``<delivery>`` is one folder
per delivery (any name) and ``<file_name>`` is the feed's logical file name.
A file delivered again lands under a new delivery folder with the same
``<file_name>``; it is loaded once, from its first delivery.  Deliveries written by
Spark, partitioned by ``file_name``, have the name in a folder's name instead.

The stream reads the files in modification-time order with an explicit text
schema.  Each micro-batch writes the beef recipes to the recipe table, the
invalid lines to the reject table, and the loaded file names to a file log,
which is how later batches know which files are done.  All three tables are
partitioned by the micro-batch id and each batch replaces only its own
partition, so a batch replayed after a failure rewrites the same rows instead
of adding them twice.  The Structured Streaming checkpoint records which
landing files were consumed, so a restart resumes where the last committed
batch ended.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larder.plans.jobs import load_rows, reject_rows
from larder.session import work_root
from larder.sources.tables import ensure_partitioned_table, overwrite_partition
from larder.schemas import RECIPE_TABLE_SCHEMA, REJECT_SCHEMA

FILE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("delivery_path", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)


def logical_file_name(path: Column, landing_root: str) -> Column:
    """The feed file name: the path below ``<landing_root>/<delivery>/``, or what a folder ``file_name=`` says."""
    root = landing_root.rstrip("/").split("://")[-1].lstrip("/")
    pattern = "^.*?" + _escape(root) + "/[^/]+/"
    named = F.regexp_extract(path, "/file_name=([^/]+)/", 1)
    # Encoded once by the writer and once more in the path.
    return F.when(named != "", F.url_decode(F.url_decode(named))).otherwise(F.regexp_replace(path, pattern, ""))


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in text)


def landing_lines(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed lines with their delivery path, logical file name and landing time."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(landing_root)
    return raw.select(
        F.col("_metadata.file_path").alias("delivery_path"),
        logical_file_name(F.col("_metadata.file_path"), landing_root).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )


def first_deliveries(batch: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Lines of each file's first delivery in the batch, for files not loaded before."""
    first = batch.groupBy("file_name").agg(
        F.min(F.struct("landed_at", "delivery_path")).alias("d")
    )
    keep = first.select("file_name", F.col("d.delivery_path").alias("delivery_path"))
    fresh = keep.join(loaded_files.select("file_name"), "file_name", "left_anti")
    return batch.join(fresh, ["file_name", "delivery_path"], "left_semi")


BATCH = "load_batch"


def create_stream_tables(
    spark: SparkSession,
    table: str,
    reject_table: str,
    file_log: str,
    location: str | None = None,
) -> None:
    """Create the stream's recipe, reject and file-log tables, partitioned by micro-batch."""
    where = (lambda name: f"{location.rstrip('/')}/{name}") if location else (lambda name: None)
    ensure_partitioned_table(spark, table, RECIPE_TABLE_SCHEMA, BATCH, where("recipes"))
    ensure_partitioned_table(spark, reject_table, REJECT_SCHEMA, BATCH, where("rejects"))
    ensure_partitioned_table(spark, file_log, FILE_LOG_SCHEMA, BATCH, where("files"))


def start_recipe_stream(
    spark: SparkSession,
    landing_root: str,
    table: str,
    reject_table: str,
    file_log: str,
    checkpoint: str,
    run_ts: datetime,
    target: str = "beef",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming recipe load; returns the running query.

    ``table``, ``reject_table`` and ``file_log`` are catalog tables made by
    :func:`create_stream_tables` (created here if absent).  With
    ``available_now`` the query processes every landed file and stops;
    otherwise it keeps running and picks up files as they land.
    """
    create_stream_tables(spark, table, reject_table, file_log)
    work_root(spark)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # The stream runs in its own session; refresh so that earlier batches'
        # writes are visible.
        session = batch.sparkSession
        for name in (file_log, table, reject_table):
            session.catalog.refreshTable(name)
        # Only earlier batches count as loaded, so a replay of this batch
        # computes exactly the rows its first attempt did.
        # The file names are checkpointed so that the log can be rewritten
        # below without the batch reading the table it overwrites.  Only names
        # that occur in the batch are kept.
        earlier = (
            session.table(file_log)
            .filter(F.col(BATCH) < batch_id)
            .join(batch.select("file_name").distinct(), "file_name", "left_semi")
            .select("file_name")
            .distinct()
            .checkpoint(eager=True)
        )
        # Three writes read the batch; keep it cached (a lost block is simply
        # recomputed from the same landing files).
        lines = first_deliveries(batch, earlier).persist()
        try:
            overwrite_partition(reject_rows(lines, batch_id), reject_table, BATCH, batch_id)
            overwrite_partition(load_rows(lines, run_ts, target), table, BATCH, batch_id)
            record = lines.groupBy("file_name", "delivery_path").agg(
                F.min("landed_at").alias("landed_at")
            )
            overwrite_partition(record, file_log, BATCH, batch_id)
        finally:
            lines.unpersist()

    writer = (
        landing_lines(spark, landing_root, max_files_per_trigger)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
