"""Event time of a post from its ``created_at`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The provider's creation-time layout, e.g. "Sat Mar 14 09:00:01 +0000 2026".
CREATED_AT_SHAPE = r"^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$"
CREATED_AT_PATTERN = "MMM dd HH:mm:ss xx yyyy"


def event_time(created_at: Column) -> Column:
    """TIMESTAMP in UTC, to the second; NULL for any other layout.

    Spark cannot parse a weekday name, and the weekday is not checked, so the
    first four characters are dropped after the whole shape has been checked.
    The offset is parsed, not assumed, so the session time zone plays no part.
    """
    parsed = F.try_to_timestamp(F.substring(created_at, 5, 64), F.lit(CREATED_AT_PATTERN))
    return F.when(F.regexp_like(created_at, F.lit(CREATED_AT_SHAPE)), parsed)


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)
