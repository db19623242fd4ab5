"""Money expressions: cents from doubles and text, and averages in cents.

Money is held as ``decimal(p, 2)``. Spark casts a double to a decimal from the
double's shortest decimal form and rounds half up (away from zero), so 12.345
becomes 12.35 and 1.005 becomes 1.01. Sums are widened to ``decimal(18, 2)``
before they are divided, so averages keep enough scale to round once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmarts.functions.text import WHITESPACE, strip_whitespace

MONEY = "decimal(18,2)"

# A plain decimal number: optional sign, digits, then an optional point and
# fraction. No exponent, infinity or NaN.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c: str | Column, precision: int = 10) -> Column:
    """Round a double (or any number) half up to cents as ``decimal(precision, 2)``."""
    return _col(c).cast(f"decimal({precision},2)")


def is_plain_decimal(c: str | Column) -> Column:
    """True when the text, stripped of white space, is a plain decimal number.

    NULL text gives false, so a missing amount counts as invalid.
    """
    stripped = strip_whitespace(c)
    return F.coalesce(stripped.rlike(PLAIN_DECIMAL), F.lit(False))


def parse_money(c: str | Column) -> Column:
    """Read decimal text as money, rounded half up to cents.

    The cast is strict: text that is not a number fails the job, so callers
    validate first with :func:`is_plain_decimal`.
    """
    return strip_whitespace(c).cast(MONEY)


def average_to_cents(total: str | Column, count: str | Column) -> Column:
    """``total / count`` as an exact quotient rounded half up to cents.

    NULL when ``count`` is 0 or NULL. ``total`` should be ``decimal(18, 2)``.
    """
    return F.try_divide(_col(total), _col(count)).cast("decimal(12,2)")


__all__ = [
    "MONEY",
    "PLAIN_DECIMAL",
    "WHITESPACE",
    "average_to_cents",
    "is_plain_decimal",
    "parse_money",
    "to_cents",
]
