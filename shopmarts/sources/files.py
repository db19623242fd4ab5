"""Folders on whatever file system the session's paths name."""

from __future__ import annotations

from pyspark.sql import SparkSession


def on_file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``; none if it doesn't exist."""
    fs, where = on_file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(where) if s.isDirectory()] if fs.exists(where) else []


def stored_bytes(spark: SparkSession, path: str) -> int:
    fs, where = on_file_system(spark, path)
    return fs.getContentSummary(where).getLength()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for folders that the caller made in the same run."""
    fs, where = on_file_system(spark, path)
    fs.delete(where, True)
