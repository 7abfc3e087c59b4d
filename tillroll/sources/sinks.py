"""Writing warehouse tables: full replaces, keyed merges and batch loads.

A replace writes a new version of the table into a folder of its own and then
adds a small pointer file that makes it current.  Until then readers see the
version before, so a failed write loses nothing and can simply be repeated, and
loads that run side by side never mix.  Earlier versions stay for those still
reading them; ``table_versions`` tells which folders these are, so that a clean-up
by age spares the current one.  Merges write versions too, so loads, merges and
streams can share a table.  A batch load writes each batch to its own partition so that
rerunning a batch replaces it instead of adding it twice.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import last_by

# File marking a folder as a table this library wrote; only such folders are ever replaced.
TABLE_MARKER = "_tillroll_table"
# Folder of pointer files: the last name in order is the folder of the current version.
CURRENT = "_current"
VERSIONS = "_versions"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path, jvm


def claim_table(spark: SparkSession, path: str) -> None:
    """Check that ``path`` may be written as a table: absent, empty, or marked as one of ours.

    A merge replaces earlier files of the table, so a folder that holds anything
    this library did not write is refused.  A free folder is marked at once, so
    that a write that fails later can be repeated.
    """
    fs, hadoop_path, jvm = _hadoop(spark, path)
    if fs.exists(hadoop_path) and not fs.getFileStatus(hadoop_path).isDirectory():
        raise ValueError(f"refusing to write a table over the file {path}")
    if not fs.exists(hadoop_path) or len(fs.listStatus(hadoop_path)) == 0:
        mark_table(spark, path)
    elif not fs.exists(jvm.org.apache.hadoop.fs.Path(hadoop_path, TABLE_MARKER)):
        raise ValueError(f"refusing to replace {path}: it holds data this library did not write")


def mark_table(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as a table written by this library."""
    fs, hadoop_path, jvm = _hadoop(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(hadoop_path, TABLE_MARKER), True).close()


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` and return it as written.

    The returned rows stay those of this write, whatever later writes do.
    """
    spark = df.sparkSession
    claim_table(spark, path)
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    folder = posixpath.join(path, VERSIONS, version)
    df.write.parquet(folder)
    fs, pointer, _ = _hadoop(spark, posixpath.join(path, CURRENT, version))
    fs.create(pointer, True).close()
    return spark.read.parquet(folder)


def write_counted(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df`` and return how many rows were written.

    The rows are counted from the written files (a scan that reads no
    columns), which stays exact when tasks or stages are retried; metrics
    gathered during the write could count a re-run stage twice.
    """
    return replace_table(df, path).count()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    fs, hadoop_path, _ = _hadoop(spark, path)
    return fs.exists(hadoop_path)


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of all complete versions of the table at ``path``, the current one last.

    All but the last may be removed once nobody reads them any more.
    """
    fs, pointers, _ = _hadoop(spark, posixpath.join(path, CURRENT))
    names = [status.getPath().getName() for status in fs.listStatus(pointers)] if fs.exists(pointers) else []
    return [posixpath.join(path, VERSIONS, name) for name in sorted(names)]


def current_folder(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version of the table at ``path``, if it has any."""
    return next(reversed(table_versions(spark, path)), None)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``, or None when nothing has been written there yet."""
    folder = current_folder(spark, path)
    if folder:
        return spark.read.parquet(folder)
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_latest(updates: DataFrame, path: str, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into the table at ``path``: per key, the latest row by ``order_by`` wins.

    The table may have been written by a load, a merge or a stream.  Rows
    without one of the columns in ``order_by`` count as older than all others.
    Merging the same updates twice, or in any split into batches, gives the same
    table.  The merged rows become a new version, so a merge that stops midway
    leaves the table as it was.
    """
    newest = last_by(updates, keys, order_by)
    current = read_table(updates.sparkSession, path)
    if current is not None:
        newest = last_by(current.unionByName(newest, allowMissingColumns=True), keys, order_by)
    return replace_table(newest, path)


def name_table(spark: SparkSession, path: str, database: str, name: str) -> None:
    """Let ``database``.``name`` in Spark's catalog read the current version of the table at ``path``.

    One statement moves an existing name to the new version, so a query by
    name sees either version whole.  A name that stands for another table, or
    for other columns, is refused.
    """
    folder, full = current_folder(spark, path), f"`{database}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if not spark.catalog.tableExists(full):
        spark.catalog.createTable(full, path=folder, source="parquet")
        spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ('{TABLE_MARKER}' = '{path}')")
        return
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
    if properties.get(TABLE_MARKER) != path:
        raise ValueError(f"refusing to move {full}: it does not stand for the table at {path}")
    if spark.table(full).dtypes != spark.read.parquet(folder).dtypes:
        raise ValueError(f"the columns of {full} have changed: drop the name before loading them")
    spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(full)
