"""Text cleaning expressions.

Two kinds of trimming are needed. Staging trims Unicode space separators
(ordinary and no-break spaces) and keeps tabs and line breaks, so a tab that
arrived in a feed stays visible downstream. The finance exports are matched on
ids stripped of every kind of white space. Both are expressed with Spark's
``trim(chars FROM s)``, which stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode general category Zs (space separators), in code point order.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004"
    "\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f"
    "\u3000"
)

# Every character that Python's str.isspace() accepts, in code point order:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators, space, next line, no-break space and the other
# space separators, line separator and paragraph separator.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e"
    "\u001f\u0020\u0085\u00a0\u1680\u2000\u2001\u2002"
    "\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space separators; keep tabs and line breaks."""
    return F.trim(_col(c), F.lit(SPACE_SEPARATORS))


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.trim(_col(c), F.lit(WHITESPACE))
