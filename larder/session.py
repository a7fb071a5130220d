"""Session settings and the shared work folder used by writing jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC wall clock, adaptive execution with
# skew-join splitting and partition coalescing, and Arrow for pandas batches.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (for example counts per ingredient and day) lives in
    # RocksDB on local disk rather than in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "larder",
    shuffle_partitions: int | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Leave ``master`` unset under ``spark-submit``, which supplies master and
    resources (a bare ``python`` run then defaults to local mode).  The shuffle
    partition count stays as the session or cluster has it unless one is passed.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    return current or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for job output, tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    one gets a fresh private folder, which is then also used as the RDD
    checkpoint folder.  A cluster session without the setting is an error,
    because executors cannot share a machine-local folder.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    root = tempfile.mkdtemp(prefix="larder-work-")
    spark.sparkContext.setCheckpointDir(root)
    return _configured_checkpoint_dir(spark).rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the work root, unique per call."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job got from :func:`fresh_path` and no longer needs."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def subfolders_with(spark: SparkSession, path: str, file_name: str) -> list[str]:
    """Names of the folders in ``path`` that hold a file of this name; none if ``path`` doesn't exist."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/{file_name}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().getParent().getName() for status in found or []]


def fresh_name(label: str) -> str:
    """A new catalog table or view name, unique per call."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
