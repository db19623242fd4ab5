"""Streaming readers for the shop's Parquet feeds.

A feed may be delivered as a folder that new files land in, or as one file.
Spark's file stream source needs a folder or a glob; a single file is read
through a one-name glob (``{name}``), which matches exactly that file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmarts.sources.feeds import feed_path


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hp) and fs.getFileStatus(hp).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` itself for a folder; a glob that matches only it for a single file."""
    if _is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return f"{parent}/{{{name}}}"
    return path


def read_parquet_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Files under ``path`` as a stream, oldest first, with a fixed schema."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def read_feed_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One feed of ``folder`` as a stream, with the schema of its current files."""
    path = feed_path(folder, name)
    schema = spark.read.parquet(path).schema
    return read_parquet_stream(spark, path, schema, max_files_per_trigger)
