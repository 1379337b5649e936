"""Sessionizes activity without sorting each key's records.

Records in a time bucket no longer than the session gap always share a session, so each bucket is
pre-aggregated into one *span* before the shuffle. The window that merges spans then processes at
most one row per bucket: 288 per day for a five-minute gap, even for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsight.functions import clock

SESSION_GAP_SECONDS = 300


def span_period(gap_seconds: int) -> Column:
    """Return the ``period`` time bucket, which together with the key identifies a record's span."""
    return clock.period_start("logged_at", gap_seconds).alias("period")


def activity_spans(
    records: DataFrame, keys: Sequence[str], gap_seconds: int, *aggregations: Column
) -> DataFrame:
    """Compute ``started_at``, ``ended_at`` and the given aggregations per key and ``period``."""
    return records.groupBy(*keys, span_period(gap_seconds)).agg(
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
        *aggregations
    )


def label_sessions(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int | Column
) -> DataFrame:
    """Add ``session``, the start time of each span's session. Spans may overlap."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("started_at") - max_previous_end <= clock.seconds(gap_seconds)
    with_starts = spans.withColumn(
        "session", F.when(is_within_gap, None).otherwise(F.col("started_at"))
    )
    return with_starts.withColumn("session", F.max("session").over(window))


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap_seconds: int | Column,
    *aggregations: Column
) -> DataFrame:
    """Merge spans into one row per session: keys, ``started_at``, ``ended_at`` and aggregations."""
    return (
        label_sessions(spans, keys, gap_seconds)
        .groupBy(*keys, "session")
        .agg(F.max("ended_at").alias("ended_at"), *aggregations)
        .withColumnRenamed("session", "started_at")
    )
