"""Session helpers: sensible defaults, and where shared state lives.

A job never chooses a machine-local folder for state that must survive an
executor loss.  Checkpoints go where the session's ``spark.checkpoint.dir``
points; warehouse tables go to ``spark.tillroll.warehouse.dir`` or, failing that,
under Spark's own ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.tillroll.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    AQE stays on so joins re-plan at run time (broadcast when a side turns out
    small, split skewed partitions), and the session time zone is UTC so that
    zone-free timestamps never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(base: str, *parts: str) -> str:
    return posixpath.join(base.rstrip("/"), *parts)


def warehouse_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """Folder holding the warehouse tables this library writes."""
    if explicit:
        return explicit
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "tillroll")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir``; when the session names none, a folder
    inside the warehouse (which is shared storage by construction) is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def state_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint area for one run's state."""
    return _join(checkpoint_dir(spark), "tillroll", f"{name}-{uuid.uuid4().hex}")


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which a job over one source keeps its target and progress, the same in every run."""
    return _join(warehouse_dir(spark), "_jobs", f"{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a plan would otherwise be recomputed (a check before a write)
    or grow without bound (iterations); lost executors cannot lose it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
