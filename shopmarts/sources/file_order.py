"""Read CSV exports and number their rows in file order.

First-in-file rules (keep the first payment of each id) need each row's
position in the export. Spark reads a file in splits and packs splits into
partitions in its own order, so the position is rebuilt from where a row was
read: the file (its index in the list the caller gives), the byte offset of
its split, and its rank inside the split.

``monotonically_increasing_id()`` taken at the scan increases by one per row
inside a read task, and a split is read whole by one task. So a row's rank in
its split is its id minus the smallest id of that split. One small aggregate
counts the rows of every split; a running sum over splits in file order gives
each split's first line. No step shuffles the rows themselves, and the
per-split table has one row per split, not per data row.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts.sources.csv import read_csv_text


# Some URIs have one slash after the scheme and some three; compared are those with one.
_SCHEME = "^([^:/]+):/+"


def name_order(name: str) -> list:
    """Sort key of a file name in which numbers count as numbers: part-99999 before part-100000."""
    return [int(part) if part.isdigit() else part for part in re.split("([0-9]+)", name)] + [name]


def list_files_in_order(spark: SparkSession, paths: list[str]) -> list[tuple[str, str]]:
    """Expand folders into their data files, sorted by name, keeping path order.

    Each file comes as its path and as the URI by which a scan reports it, in
    which spaces, ``%`` and the like are escaped. Hidden files and those
    starting with ``_`` (such as ``_SUCCESS``) are skipped, as Spark's readers
    skip them.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files: list[tuple[str, str]] = []

    def both(path) -> tuple[str, str]:
        return path.toString(), re.sub(_SCHEME, r"\1:/", path.toUri().toString())

    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        status = fs.getFileStatus(hp)
        if status.isDirectory():
            found = [st.getPath() for st in fs.listStatus(hp) if st.isFile()]
            data = [f for f in found if not f.getName().startswith((".", "_"))]
            files.extend(both(f) for f in sorted(data, key=lambda f: name_order(f.getName())))
        else:
            files.append(both(status.getPath()))
    return files


def read_csv_in_file_order(
    spark: SparkSession,
    paths: list[str],
    *,
    line_col: str = "line",
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files as text and add ``line_col``, the 1-based data row position.

    Rows are numbered across the files in the order given (a folder counts as
    its files in name order, numbers in names compared as numbers). Header rows are not counted.
    """
    files = list_files_in_order(spark, paths)
    if not files:
        raise ValueError(f"no data files under {paths!r}")
    text = read_csv_text(spark, [path for path, _ in files], sep=sep, multi_line=multi_line)
    data_cols = [F.col(f"`{c}`") for c in text.columns]
    scanned = text.select(
        *data_cols,
        F.regexp_replace("_metadata.file_path", _SCHEME, "$1:/").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    file_index = spark.createDataFrame(
        [(i, uri) for i, (_, uri) in enumerate(files)], "_file_index int, _file string"
    )
    unknown = F.raise_error(F.concat(F.lit("rows of a file that was not listed: "), "_file"))
    splits = (
        scanned.groupBy("_file", "_block")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first_mono"))
        .join(file_index, "_file", "left")
        .withColumn("_file_index", F.coalesce("_file_index", unknown.cast("int")))
    )
    in_order = Window.orderBy("_file_index", "_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "_file",
        "_block",
        "_first_mono",
        F.coalesce(F.sum("_rows").over(in_order), F.lit(0)).alias("_offset"),
    )
    return scanned.join(offsets, ["_file", "_block"]).select(
        *[F.col(f"`{c}`") for c in text.columns],
        (F.col("_offset") + F.col("_mono") - F.col("_first_mono") + 1).alias(line_col),
    )
