"""File-system metadata calls: existence, folders, listings.

They go through the cluster's Hadoop file system, so HDFS and object stores
work as well as local disks. A session that cannot reach it, such as a remote
client, gets an error: the client's own disk would answer for other files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    context = spark.sparkContext
    hpath = context._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(context._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _hadoop(spark, path)
    fs.mkdirs(hpath)


def glob_files(spark: SparkSession, pattern: str) -> list[tuple[str, str, int, int]]:
    """``(path, name, length, modified_ms)`` of the files matching a glob pattern."""
    fs, hpath = _hadoop(spark, pattern)
    statuses = fs.globStatus(hpath) or []
    return [
        (s.getPath().toString(), s.getPath().getName(), int(s.getLen()), int(s.getModificationTime()))
        for s in statuses
        if s.isFile()
    ]
