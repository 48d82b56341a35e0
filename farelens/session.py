"""Session helpers: building a session, the shared work folder, and
size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Defaults for a session built by this library. Jobs on a cluster take the
# caller's session instead and keep the deployment's settings.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "farelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir``, or the
    SparkContext's checkpoint directory). Only a local-mode session without
    one gets a fresh private folder; a cluster session without one is an
    error, because a machine-local folder is not visible to every executor.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if root:
        if not context_dir:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "that every executor can reach")
    root = tempfile.mkdtemp(prefix="farelens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([checkpoint_root(spark), "farelens", *parts])


def new_run_path(spark: SparkSession, kind: str) -> str:
    """A path under the shared work folder that no earlier run has used."""
    return work_path(spark, kind, uuid.uuid4().hex)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared work folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int, materialize: bool = False) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a
    dimension table. A table derived from a large input should be passed
    with ``materialize=True``: it is then checkpointed to the shared work
    folder first, so the check and the join read the stored rows instead of
    computing the derivation twice, and a lost executor re-reads them
    rather than recomputing. A larger input is returned unhinted and Spark
    chooses a shuffle join, with adaptive execution splitting skewed
    partitions.
    """
    if materialize:
        df = stored(df)
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


__all__ = [
    "build_session", "checkpoint_root", "work_path", "new_run_path",
    "stored", "bounded_broadcast",
    "DEFAULT_CONF",
]
