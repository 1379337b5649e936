"""Arithmetic on wall-clock timestamps (``timestamp_ntz``), independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. Intervals and ``window`` do not.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, discarding any time zone."""
    return F.lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def seconds(n_seconds: int | Column) -> Column:
    """Return an interval to add to a timestamp or compare with a timestamp difference."""
    return F.make_dt_interval(secs=F.lit(n_seconds))


def interval_seconds(interval: Column) -> Column:
    """Return the number of whole seconds in an interval."""
    return interval.cast("bigint")


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the start of the timestamp's tumbling window. Spark allows one per projection."""
    return F.window(timestamp, f"{period_seconds} seconds")["start"]


def catalog_time(text: Column) -> Column:
    """Parse a catalog timestamp; null unless it is valid and exactly ``yyyy-MM-dd HH:mm:ss``."""
    matches_format = text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return F.when(matches_format, text.try_cast("timestamp_ntz"))
