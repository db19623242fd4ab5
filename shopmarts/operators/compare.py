"""Compare tables as multisets of rows, shuffling only where they differ.

Both sides are tagged +1 and -1 and dealt into slices by a hash of the row. Per
slice the tagged hashes are summed, 128 bits of each row; where the sums
are zero, both sides hold the same rows. Rows of the other slices are
grouped on every column and summed: one whose sum is not zero occurs a different number
of times on the two sides. Grouping treats NULLs as equal values, as a multiset
comparison should. So equal tables, however large, exchange a few sums per task.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

SLICES = 4096


def _in_differing_slices(tagged: DataFrame, cols: list[str]) -> DataFrame:
    """The rows of ``tagged`` in slices where the two sides differ."""
    # A hash passes over NULLs, so where they are is hashed, too. Within nested values that is unknown.
    if any(isinstance(tagged.schema[c].dataType, (ArrayType, MapType, StructType, VariantType)) for c in cols):
        return tagged
    row = [*(F.col(c) for c in cols), *(F.col(c).isNull() for c in cols)]
    hashed = tagged.select("_side", F.xxhash64(*row).alias("_one"), F.xxhash64(F.lit(1), *row).alias("_two"))
    # Halves of the hashes, so that the sums fit.
    halves = [h for c in ("_one", "_two") for h in (F.col(c).bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(c, 32))]
    sums = [F.sum("_side").alias("_rows"), *(F.sum(F.col("_side") * h).alias(f"_sum{i}") for i, h in enumerate(halves))]
    totals = hashed.groupBy(F.pmod("_one", F.lit(SLICES)).alias("_slice")).agg(*sums)
    differ = totals.where(" OR ".join(f"{c} <> 0" for c in totals.columns[1:])).select("_slice")
    sliced = tagged.withColumn("_slice", F.pmod(F.xxhash64(*row), F.lit(SLICES)))
    return sliced.join(F.broadcast(differ), "_slice", "left_semi")


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose count differs, with ``surplus`` = count in left minus count in right.

    Columns are matched by name; both sides must have the same column names.
    """
    if sorted(left.columns) != sorted(right.columns):
        raise ValueError(f"column names differ: {left.columns} vs {right.columns}")
    cols = list(left.columns)
    tagged = left.select(*cols, F.lit(1).alias("_side")).unionByName(
        right.select(*cols, F.lit(-1).alias("_side"))
    )
    counts = _in_differing_slices(tagged, cols).groupBy(*cols).agg(F.sum("_side").alias("surplus"))
    return counts.where(F.col("surplus") != 0)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """True when both frames hold the same rows the same number of times."""
    return multiset_difference(left, right).limit(1).count() == 0


def differing_rows(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """For each named pair of tables, the number of distinct rows whose counts differ.

    One row per name (``table_name``, ``differing_rows``); 0 means the pair is
    equal as multisets. All pairs run as one job, so comparing many tables
    costs one round of scheduling rather than one per table.
    """
    if not pairs:
        raise ValueError("differing_rows needs at least one pair")
    per_table = [
        multiset_difference(left, right).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("differing_rows")
        )
        for name, (left, right) in pairs.items()
    ]
    return functools.reduce(DataFrame.unionByName, per_table)
