"""Repeatable pseudo-random choices keyed by a column value and a seed.

``rand(seed)`` depends on how rows are split into partitions; a hash of the
key does not, so the same key and seed always make the same choice on any
cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1 << 31


def seeded_fraction(key: str | Column, seed: int, stream: str = "") -> Column:
    """A number in [0, 1) that depends only on ``key``, ``seed`` and ``stream``.

    ``stream`` separates independent draws for the same key, such as whether
    to pad a value and whether to upper-case it.
    """
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(f"{seed}:{stream}"), k.cast("string"))
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))
