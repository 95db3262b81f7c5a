"""Post-time expressions.

Posts carry ``created_at`` as an ISO string such as
``2021-06-01T12:00:00.000Z``. A time is valid when the string has more than
ten characters (a bare date is not a post time) and parses as a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def post_time(c="created_at") -> Column:
    """created_at as a UTC timestamp, or NULL when it is not a valid time."""
    s = _col(c)
    return F.when(F.length(s) > 10, s.try_cast("timestamp"))


def month_label(ts) -> Column:
    """'yyyy-MM' of a UTC timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def in_range(ts, start, end) -> Column:
    """Start inclusive, end exclusive; NULL times are outside."""
    t = _col(ts)
    return F.coalesce((t >= F.lit(start).cast("timestamp")) & (t < F.lit(end).cast("timestamp")), F.lit(False))
