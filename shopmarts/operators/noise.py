"""Inject repeatable dirt into a table, to rehearse cleaning at scale.

Choices depend only on a key value and a seed (a hash, not ``rand``), so the
same parameters dirty the same rows on any cluster layout, and rows that
share a key are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.noise import seeded_fraction


def inject_duplicates(df: DataFrame, key: str, rate: float = 0.02, seed: int = 42) -> DataFrame:
    """Every row, plus one exact copy of each row whose key is selected.

    About ``rate`` of the distinct key values are selected; there is no
    minimum of one.
    """
    chosen = df.where(seeded_fraction(key, seed, "duplicate") < rate)
    return df.unionByName(chosen)


def inject_text_noise(
    df: DataFrame,
    column: str,
    key: str,
    seed: int = 42,
    pad_rate: float = 0.20,
    two_space_rate: float = 0.05,
    upper_rate: float = 0.10,
) -> DataFrame:
    """Pad and upper-case a seeded share of ``column``; other columns are unchanged.

    Padding puts one space on each side for ``pad_rate - two_space_rate`` of
    the keys and two spaces for ``two_space_rate``; independently,
    ``upper_rate`` of the keys are upper-cased (full Unicode, so ß becomes SS).
    NULL stays NULL.
    """
    if not 0 <= two_space_rate <= pad_rate <= 1:
        raise ValueError("need 0 <= two_space_rate <= pad_rate <= 1")
    pad_draw = seeded_fraction(key, seed, "pad")
    upper_draw = seeded_fraction(key, seed, "upper")
    value = F.col(column)
    cased = F.when(upper_draw < upper_rate, F.upper(value)).otherwise(value)
    padded = (
        F.when(pad_draw < two_space_rate, F.concat(F.lit("  "), cased, F.lit("  ")))
        .when(pad_draw < pad_rate, F.concat(F.lit(" "), cased, F.lit(" ")))
        .otherwise(cased)
    )
    return df.select(*[padded.alias(c) if c == column else F.col(c) for c in df.columns])
