"""CSV sinks and sources that keep every text value exactly.

Spark's CSV writer trims leading and trailing white space by default, which
would silently clean a raw layer; these helpers turn that off on both sides.
NULL is written as an empty unquoted field and an empty string as ``""``, and
both are read back as what they were. Values with line breaks need
``multi_line=True`` to be read; such files are not split between tasks. Files are read by header names: a header that lacks
a required column fails the read instead of shifting columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmarts.sources.files import on_file_system

# Reading gives unquoted empty fields this value, which then counts as NULL.
_MISSING = "\0missing\0"

_KEEP_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, *, sep: str = ",", single_file: bool = False) -> None:
    """Replace ``path`` with ``df`` as CSV part files with a header row.

    ``single_file`` gathers the output into one file; use it only for outputs
    known to be small, such as a one-row summary.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**_KEEP_TEXT)
        .option("header", "true")
        .option("sep", sep)
        .option("escape", '"')
        .option("quoteAll", "false")
        .csv(path)
    )


def replace_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Replace ``path`` as :func:`write_csv` does, but only once all of ``df`` is written.

    The new files are written beside the old ones and then take their name, so a job that fails
    meanwhile leaves the earlier output as it was. That is kept under a name of its own,
    ``<path>.replaced-...``, for the folder's retention rule.
    """
    path, run = path.rstrip("/"), uuid.uuid4().hex[:12]
    write_csv(df, f"{path}.new-{run}", single_file=single_file)
    fs, target = on_file_system(df.sparkSession, path)
    _, new = on_file_system(df.sparkSession, f"{path}.new-{run}")
    _, old = on_file_system(df.sparkSession, f"{path}.replaced-{run}")
    if fs.exists(target) and not fs.rename(target, old):
        raise OSError(f"cannot move {path} aside")
    if not fs.rename(new, target):
        raise OSError(f"cannot give the new output the name {path}")


def read_csv_text(
    spark: SparkSession, paths: str | list[str], *, sep: str = ",", multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header, every column as text, values untouched."""
    return (
        spark.read.options(**_KEEP_TEXT)
        .option("header", "true")
        .option("sep", sep)
        .option("escape", '"')
        .option("nullValue", _MISSING)
        .option("emptyValue", "")
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "FAILFAST")
        .csv(paths)
    )


def read_csv_feed(
    spark: SparkSession,
    paths: str | list[str],
    schema: str | StructType,
    *,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files by header name and cast each column strictly to ``schema``.

    Columns are matched by name, not position; a missing column raises
    ``ValueError`` and a value that cannot be cast fails the job. Extra columns
    in the file are ignored.
    """
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    text = read_csv_text(spark, paths, sep=sep, multi_line=multi_line)
    missing = sorted(set(target.fieldNames()) - set(text.columns))
    if missing:
        raise ValueError(f"CSV input {paths!r} lacks required columns: {missing}")
    return text.select(
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target.fields]
    )
