"""Numbered table versions on any Hadoop-compatible file system.

A versioned table is a folder of ``v00000001``, ``v00000002``, ... subfolders;
a version counts only once its ``_COMPLETE`` marker exists.  Writers create
the next number, readers take the highest complete one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, table: str):
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            out.append((int(name[1:]), st.getPath().toString()))
    return sorted(out)


def latest_version(spark: SparkSession, table: str):
    """Path of the highest complete version, or None."""
    fs, _, jvm = _fs(spark, table)
    for _, path in reversed(_versions(spark, table)):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{MARKER}")):
            return path
    return None


def next_version_path(spark: SparkSession, table: str) -> str:
    versions = _versions(spark, table)
    n = versions[-1][0] + 1 if versions else 1
    return f"{table.rstrip('/')}/v{n:08d}"


def mark_complete(spark: SparkSession, path: str) -> None:
    fs, _, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{MARKER}"), True).close()


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run made for its own intermediate tables."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)
