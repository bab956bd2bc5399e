"""File-system helpers that work on any Hadoop-compatible store (local, HDFS, object stores).

Spark writes a folder of part files per table and marks a finished write with
a ``_SUCCESS`` file at job commit.  These helpers read that marker, and turn
a one-part folder into a single named file for reports that must be one file.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def write_finished(spark: SparkSession, folder: str) -> bool:
    """True when a write job into ``folder`` committed (its success marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def promote_single_part(spark: SparkSession, folder: str, target: str, suffix: str) -> str:
    """Move the one ``part-*<suffix>`` file of ``folder`` to ``target`` and drop ``folder``.

    ``folder`` must be a staging folder this run just wrote for the purpose.
    An existing ``target`` is never replaced: the call fails instead.
    """
    p, fs = _path(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")
             and s.getPath().getName().endswith(suffix)]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    t, tfs = _path(spark, target)
    if tfs.exists(t):
        raise FileExistsError(f"{target} already exists; write reports into a fresh folder")
    tfs.mkdirs(t.getParent())
    if not fs.rename(parts[0], t):
        raise RuntimeError(f"could not move {parts[0]} to {target}")
    fs.delete(p, True)
    return target


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it does not exist)."""
    p, fs = _path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
