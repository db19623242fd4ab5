"""A stored table that grows by small batches and stays quick to read.

Every batch is a folder of its own, and counts once Spark has marked its write
as complete. Merging writes all batches up to the newest into a few large files, again
as a folder that counts once it is complete. A reader takes the newest merge and
the batches after it, so it sees every row exactly once at any moment, also while
a merge runs or after one was cut off.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopmarts.sources.files import folder_names, on_file_system, remove_own, stored_bytes

BATCH_COLUMN = "_batch"
_BATCH, _MERGED = f"{BATCH_COLUMN}=", "merged="
FILE_BYTES = 128 << 20


class BatchTable:
    """The batches below ``root``, with rows of ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: set[str] = set()
        self._replaced: dict[str, float] = {}

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch; a batch sent again under its id replaces itself. Ids must grow from batch to batch."""
        name = f"{_BATCH}{batch_id}"
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}")
        self._written.add(name)

    def read(self) -> DataFrame:
        """All rows, with the number of their batch in ``_batch``; merged rows have that of the newest merged."""
        merged, batches = self._current()
        empty = self.spark.createDataFrame([], self.schema).withColumn(BATCH_COLUMN, F.lit(0).cast("bigint"))
        parts = []
        if merged is not None:
            rows = self.spark.read.schema(self.schema).parquet(f"{self.root}/{_MERGED}{merged}")
            parts.append(rows.withColumn(BATCH_COLUMN, F.lit(merged).cast("bigint")))
        if batches:
            with_batch = StructType([*self.schema.fields, StructField(BATCH_COLUMN, LongType())])
            reader = self.spark.read.schema(with_batch).option("basePath", self.root)
            parts.append(reader.parquet(*[f"{self.root}/{_BATCH}{b}" for b in batches]))
        if not parts:
            return empty
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def merge(self, fold: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Write all batches so far into files of about 128 MB.

        ``fold`` may drop rows that later ones replace; it gets what :meth:`read`
        returns. Batches that arrive meanwhile stay batches.
        """
        merged, batches = self._current()
        if not batches:
            return
        used = [f"{_BATCH}{b}" for b in batches] + ([] if merged is None else [f"{_MERGED}{merged}"])
        files = 1 + sum(stored_bytes(self.spark, f"{self.root}/{name}") for name in used) // FILE_BYTES
        rows = self.read().where(F.col(BATCH_COLUMN) <= batches[-1])
        rows = (fold(rows) if fold else rows).select(*self.schema.fieldNames())
        name = f"{_MERGED}{batches[-1]}"
        rows.coalesce(int(files)).write.mode("overwrite").parquet(f"{self.root}/{name}")
        self._written.add(name)
        for old in used:
            if old in self._written and old != name:
                self._replaced.setdefault(old, time.monotonic())

    def remove_merged(self, unused_for: float = 3600.0) -> None:
        """Remove what this object wrote and merged over ``unused_for`` seconds ago.

        Readers that began before that may still need it. Folders of earlier runs are left to the
        folder's retention rule; no reader opens them.
        """
        for name in [n for n, since in self._replaced.items() if time.monotonic() - since >= unused_for]:
            remove_own(self.spark, f"{self.root}/{name}")
            self._written.discard(name)
            del self._replaced[name]

    def _current(self) -> tuple[int | None, list[int]]:
        """The newest complete merge, and the complete batches after it."""

        def complete(prefix: str) -> list[int]:
            fs, _ = on_file_system(self.spark, self.root)
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
            found = [name for name in folder_names(self.spark, self.root) if name.startswith(prefix)]
            return sorted(int(n[len(prefix) :]) for n in found if fs.exists(path(f"{self.root}/{n}/_SUCCESS")))

        batches, merges = complete(_BATCH), complete(_MERGED)
        merged = merges[-1] if merges else None
        return merged, [b for b in batches if merged is None or b > merged]


def compact(table: BatchTable, unused_for: float = 3600.0) -> DataFrame:
    """Merge the files of ``table``; its rows, and the files that a reader opens before and after."""
    before = len(table.read().inputFiles())
    table.merge()
    table.remove_merged(unused_for)
    rows = table.read()
    counts = [(rows.count(), before, len(rows.inputFiles()))]
    return table.spark.createDataFrame(counts, "row_count bigint, files_before bigint, files_after bigint")
