"""Calendar expressions over zone-less times (``timestamp_ntz``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column | str) -> Column:
    """The time truncated to its hour, as ``timestamp_ntz``; NULL stays NULL.

    Built from the time's own date and hour, so no session time zone is
    involved: ``date_trunc`` would pass through a zoned timestamp and move a
    wall-clock time that falls in a daylight-saving gap.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def microseconds(ts: Column | str) -> Column:
    """Microseconds from 1970 to the zone-less time, counting every day as 24 hours."""
    t = F.col(ts) if isinstance(ts, str) else ts
    seconds = (F.unix_date(t.cast("date")).cast("bigint") * 24 + F.hour(t)) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


# ``yyyy-MM-dd``; and with a time, ``T`` or a space between, and up to six digits of a second.
DATE = r"^\d{4}-\d{2}-\d{2}\z"
TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _readable(name: str, pattern: str, kind: str) -> Column:
    text = F.col(name).cast("string")
    return text.isNull() | (text.rlike(pattern) & text.try_cast(kind).isNotNull())


def is_date(name: str) -> Column:
    """Whether :func:`strict_date` can read the value; NULL counts as readable."""
    return _readable(name, DATE, "date")


def is_timestamp(name: str) -> Column:
    """Whether :func:`strict_timestamp` can read the value; NULL counts as readable."""
    return _readable(name, TIMESTAMP, "timestamp_ntz")


def _strict(name: str, pattern: str, kind: str) -> Column:
    text = F.col(name).cast("string")
    unreadable = F.raise_error(F.concat(F.lit(f"unreadable {name}: "), text)).cast(kind)
    return F.when(text.isNull() | text.rlike(pattern), text.cast(kind)).otherwise(unreadable)


def strict_date(name: str) -> Column:
    """``yyyy-MM-dd`` text as a date; any other text fails the job, also a partial date."""
    return _strict(name, DATE, "date")


def strict_timestamp(name: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a time without a zone; any other text fails the job.

    ``T`` may stand between date and time, and up to six digits of a second may follow.
    """
    return _strict(name, TIMESTAMP, "timestamp_ntz")
