"""Versioned storage for tables and models.

A stored table or model at ``path`` is a folder of versions,
``path/_versions/<time>-<id>``. A write always creates a new version and
never deletes anything; a version counts once it is committed (Spark's
``_SUCCESS`` marker for tables, a ``_COMMITTED`` marker written after a
model is fully saved). Readers take the newest committed version, so a rerun
replaces the output as a whole, and a write stopped midway is never seen:
no partial or doubled rows. Old versions stay until an operator removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

VERSIONS = "_versions"
TABLE_MARKER = "_SUCCESS"
MODEL_MARKER = "_COMMITTED"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def children(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if it does not exist."""
    fs, hadoop_path = _hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()]


def new_version(path: str) -> str:
    """A fresh version folder under ``path``, ordered by creation time."""
    return f"{path.rstrip('/')}/{VERSIONS}/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def mark_committed(spark: SparkSession, version: str, marker: str = MODEL_MARKER) -> None:
    """Write the empty marker that makes ``version`` visible to readers."""
    fs, marker_path = _hadoop_path(spark, f"{version}/{marker}")
    fs.create(marker_path, False).close()


def current(spark: SparkSession, path: str, marker: str = TABLE_MARKER) -> str | None:
    """The newest committed version of ``path``, or None when there is none."""
    for name in sorted(children(spark, f"{path.rstrip('/')}/{VERSIONS}"), reverse=True):
        candidate = f"{path.rstrip('/')}/{VERSIONS}/{name}"
        if exists(spark, f"{candidate}/{marker}"):
            return candidate
    return None


def resolve(spark: SparkSession, path: str, marker: str = TABLE_MARKER) -> str:
    """The folder to read for ``path``: its newest committed version, or
    ``path`` itself when it is a plain table or file."""
    version = current(spark, path, marker)
    return version if version is not None else path
