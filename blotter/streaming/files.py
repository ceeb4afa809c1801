"""Small file-system helpers for stored tables and streaming state, using Spark's own Hadoop file-system API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files and partition folders of a table's folder into another folder, made if absent."""
    (path, fs), (into, _) = _fs(spark, source), _fs(spark, target)
    if not fs.exists(into):
        if not fs.rename(path, into):
            raise OSError(f"cannot move {source} to {target}")
        return
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name != "_SUCCESS" and not fs.rename(status.getPath(), into):
            raise OSError(f"cannot move {name} to {target}")


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made in this run, if it is still there."""
    path, fs = _fs(spark, folder)
    fs.delete(path, True)


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """Number of the newest version folder ``<folder>/v=<n>`` (n below ``before``) whose write completed, if any.

    The folder is listed once; only the newest versions are looked into.
    """
    path, fs = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    numbers = sorted((int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit()), reverse=True)
    candidates = (n for n in numbers if before is None or n < before)
    return next((n for n in candidates if exists(spark, f"{folder}/v={n}/_SUCCESS")), None)
