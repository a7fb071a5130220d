"""Catalog tables, Parquet datasets and JDBC tables used as job sinks and sources."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.schemas import RECIPE_TABLE_SCHEMA


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType = RECIPE_TABLE_SCHEMA,
    location: str | None = None,
) -> None:
    """Create a Parquet catalog table if it does not exist; an existing one is kept."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema)}) USING parquet{where}")


def ensure_partitioned_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_column: str,
    location: str | None = None,
) -> None:
    """Create a Parquet catalog table partitioned by one bigint column if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    columns = ddl(schema) + f", `{partition_column}` BIGINT"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"PARTITIONED BY ({partition_column}){where}"
    )


def overwrite_partition(df: DataFrame, table: str, column: str, value: int) -> None:
    """Replace the rows of one partition (``column = value``) with ``df``.

    Writing the same rows again leaves the table unchanged, so a retried write
    of a partition never duplicates rows.  ``df`` holds the other columns.
    """
    spark = df.sparkSession
    target = [f for f in spark.table(table).schema.fields if f.name != column]
    have = set(df.columns)
    row = [
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target
    ]
    view = f"_partition_rows_{uuid.uuid4().hex[:12]}"
    df.select(*row).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = {int(value)}) SELECT * FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


#: Partition column of a store's rows: the run that wrote them, NULL outside of runs.
RUN_COLUMN = "load_run"
_ROWS_PROPERTY = "larder.rows"


def create_store(
    spark: SparkSession,
    name: str,
    schema: T.StructType = RECIPE_TABLE_SCHEMA,
    location: str | None = None,
) -> None:
    """Create a store unless ``name`` exists: a view that readers use, over a table of rows.

    The rows are partitioned by the run that wrote them, so a retried run
    replaces its own rows (:func:`write_run`).  :func:`replace_rows` gives the
    view other content in one step.
    """
    if not spark.catalog.tableExists(name):
        _show_rows(spark, name, _rows_table(spark, name, schema, location), schema)


def _rows_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None) -> str:
    table = f"{name}_rows_{uuid.uuid4().hex[:12]}"
    ensure_partitioned_table(spark, table, schema, RUN_COLUMN, location)
    return table


def _show_rows(spark: SparkSession, name: str, table: str, schema: T.StructType) -> None:
    columns = ", ".join(f"`{c}`" for c in schema.fieldNames())
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_ROWS_PROPERTY}' = '{table}') "
        f"AS SELECT {columns} FROM {table}"
    )


def rows_table(spark: SparkSession, name: str) -> str:
    """The table that takes the rows written to ``name``: a store's own, or ``name`` itself."""
    found = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return found.get(_ROWS_PROPERTY, name)


def write_run(spark: SparkSession, df: DataFrame, store: str, run_id: int) -> None:
    """Make ``df`` the rows of one run in a store; doing it again changes nothing."""
    table = rows_table(spark, store)
    if table == store:
        raise ValueError(f"{store} is a plain table; runs need one made by create_store")
    overwrite_partition(df, table, RUN_COLUMN, run_id)


def replace_rows(spark: SparkSession, df: DataFrame, store: str, location: str | None = None) -> None:
    """Give a store the rows of ``df``, which may be computed from its present ones.

    The rows go to a new table first and the view moves to it in one step, so a
    write that fails leaves readers with the old rows.  The old table stays for
    readers still in it.  No load should write to the store meanwhile.
    """
    if rows_table(spark, store) == store:
        raise ValueError(f"{store} is a plain table; only one made by create_store can be replaced")
    schema = spark.table(store).schema
    table = _rows_table(spark, store, schema, location)
    append_to_table(spark, df, table)
    _show_rows(spark, store, table, schema)


def append_to_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append rows by column name; table columns missing from ``df`` are NULL.

    The append is one write job, committed as a whole or not at all.
    """
    table = rows_table(spark, table)
    target = spark.table(table).schema
    have = set(df.columns)
    row = [
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ]
    df.select(*row).write.insertInto(table)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one unpartitioned Parquet dataset; by default refuse an existing path."""
    df.write.mode(mode).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, columns: Sequence[str], mode: str = "errorifexists"
) -> None:
    """Write Parquet with one folder per value of ``columns`` (NULL gets the default folder).

    No shuffle is added: each task writes its own rows into the few folders
    they belong to, so the write scales with the input's partitioning.
    """
    df.write.mode(mode).partitionBy(*columns).parquet(path)


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a (possibly partitioned) Parquet dataset with a fixed schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def jdbc_create_table(
    spark: SparkSession, url: str, table: str, schema: T.StructType, properties: dict
) -> None:
    """Create a database table over JDBC unless it exists; existing rows are kept.

    An empty frame is written in ``ignore`` mode, which creates the table only
    when it is absent.
    """
    empty = spark.createDataFrame([], schema)
    empty.write.jdbc(url, table, mode="ignore", properties=properties)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append rows to a database table over JDBC (one connection per task)."""
    df.write.jdbc(url, table, mode="append", properties=properties)


def jdbc_slices(column: str, lower: int, upper: int, n: int) -> list[str]:
    """Predicates splitting a numeric column into ``n`` ranges that cover every row.

    The first slice also takes NULLs and everything below ``lower``; the last
    takes everything from its start upwards, so no row is lost or read twice.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    step = max(1, -(-(upper - lower + 1) // n))
    bounds = [lower + i * step for i in range(1, n)]
    bounds = [b for b in bounds if b <= upper]
    preds = []
    prev = None
    for b in bounds:
        if prev is None:
            preds.append(f"{column} < {b} OR {column} IS NULL")
        else:
            preds.append(f"{column} >= {prev} AND {column} < {b}")
        prev = b
    preds.append(f"{column} >= {prev}" if prev is not None else "1 = 1")
    return preds


def jdbc_read_sliced(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    n: int,
    properties: dict,
) -> DataFrame:
    """Read a database table in ``n`` parallel slices of a numeric column."""
    return spark.read.jdbc(url, table, predicates=jdbc_slices(column, lower, upper, n), properties=properties)
