"""A keyed log: the sink and the reader behind every streaming mart.

A stateful aggregation in update mode emits, per micro-batch, the current
value of every key that changed. :func:`keyed_log_sink` stores those rows as a
batch under the micro-batch's id, so a batch that Spark replays after a failure
replaces itself instead of counting twice. After every few batches the log is
merged to the newest row of each key, so it grows with the keys and not with
the batches. :func:`latest` reads the newest row of every key: a group-by on
the key, so it spreads over all partitions and never gathers a key's history in
one place beyond its own versions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.sources.batch_table import BATCH_COLUMN, BatchTable

MERGE_EVERY = 20


def keyed_log_sink(root: str, keys: Sequence[str], ddl: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that logs each batch and merges the log now and then.

    Batches that were merged are removed an hour later, when no reader of the older log is left.
    """
    tables: list[BatchTable] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if not tables:
            tables.append(BatchTable(batch.sparkSession, root, ddl))
        log = tables[0]
        log.append(batch, batch_id)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            log.merge(lambda rows: _newest(rows, keys))
            log.remove_merged()

    return write


def latest(spark: SparkSession, root: str, keys: Sequence[str], ddl: str) -> DataFrame:
    """The newest logged row of every key; an empty frame when nothing was logged yet.

    ``ddl`` is the schema of the logged rows. NULL is a key value like any
    other, as in the aggregation that fed the log.
    """
    log = BatchTable(spark, root, ddl)
    return _newest(log.read(), keys).select(*log.schema.fieldNames())


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    fields = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*fields), F.col(BATCH_COLUMN)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{f}").alias(f) for f in fields])
