"""Arrow batches in and out of Spark tasks, and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopmarts.sources.scratch import shared_folder, stored

__all__ = ["map_batches", "map_partition", "shared_folder", "slices", "stored", "texts", "with_columns"]


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict | None], ddl: str) -> DataFrame:
    """Apply ``fn`` to every non-empty Arrow batch; it returns the columns of ``ddl``."""
    return map_partition(df, lambda batches: (fn(b) for b in batches if b.num_rows), ddl)


def map_partition(
    df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict | None]], ddl: str
) -> DataFrame:
    """Apply ``fn`` to the stream of Arrow batches of every partition."""
    schema = StructType.fromDDL(ddl)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in fn(batches):
            if columns is not None:
                yield pa.RecordBatch.from_pydict(columns, schema=arrow)

    return df.mapInArrow(run, schema)


def with_columns(
    df: DataFrame, fn: Callable[[pa.RecordBatch], dict], ddl: str, keep: list[str] | None = None
) -> DataFrame:
    """``df`` with the columns of ``ddl``, which ``fn`` computes from each batch.

    A column of ``df`` that has the name of a new one is replaced. ``keep``
    names the columns to carry on; by default all are.
    """
    new = StructType.fromDDL(ddl)
    kept = [f for f in df.schema if f.name not in new.names and (keep is None or f.name in keep)]
    schema = StructType([*kept, *new])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                columns = {f.name: b.column(f.name) for f in kept} | fn(b)
                yield pa.RecordBatch.from_pydict(columns, schema=arrow)

    return df.mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def texts(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The texts of a batch; NULL reads as the empty text."""
    return [t or "" for t in batch.column(name).to_pylist()]
