"""Number the rows of groups of any size, in order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.llm.frames import stored

# Rows of a table that may go to every task as a whole.
LIGHT_ROWS = 10_000


def light(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has few rows; otherwise the join shuffles, and splits hot keys."""
    return F.broadcast(df) if df.limit(LIGHT_ROWS + 1).count() <= LIGHT_ROWS else df


def numbered(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with ``place``, from 0 in the order of each group, and ``members``, the size of the group.

    The columns of ``group`` must not be NULL. The table is sorted over all
    partitions and stored once; a group that spans several partitions goes on
    counting where it ended in the one before.
    """
    by = [*group, *order]
    rows = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_id", F.monotonically_increasing_id())
    rows = stored(rows, name).withColumn("_part", F.shiftright("_id", 33))
    runs = rows.groupBy(*group, "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*group)
    before = F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        *group,
        "_part",
        (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("members"),
    )
    placed = rows.join(light(stored(runs, f"{name}-runs")), [*group, "_part"])
    return placed.select(*df.columns, (F.col("_id") + F.col("_shift")).alias("place"), "members")
