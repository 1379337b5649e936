"""Hourly partitioning for tables that micro-batches query by time range.

Rows are partitioned by hour and sorted by timestamp. A batch reads only the partitions it overlaps,
and Parquet predicate pushdown skips the files and pages outside its time ranges.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsight.functions import clock
from crawlsight.sources.stored_table import StoredTable

HOUR = "_hour"

_MAX_RANGES = 32


def partition_by_hour(rows: DataFrame, time_col: str) -> DataFrame:
    """Add the hour column, rebalance on it and sort each partition by hour and ``time_col``."""
    hourly_df = rows.withColumn(HOUR, _epoch_hour(F.col(time_col)))
    return hourly_df.hint("rebalance", HOUR).sortWithinPartitions(HOUR, time_col)


class BatchTimeRanges:
    """A batch's ``logged_at`` ranges, one per hour, padded by ``margin_seconds`` on both sides."""

    def __init__(self, rows: DataFrame, margin_seconds: int = 0):
        margin = clock.seconds(margin_seconds)
        start = F.min("logged_at") - margin
        end = F.max("logged_at") + margin
        hours = F.sequence(_epoch_hour(start), _epoch_hour(end))
        # Collect timestamps as strings, since Python's datetime cannot represent every year.
        bounds = start.cast("string"), end.cast("string")
        ranges = sorted(
            rows.groupBy(_epoch_hour(F.col("logged_at"))).agg(*bounds, hours).collect()
        )
        self._hours = {str(hour) for *_, hours in ranges for hour in hours}
        self._ranges = [(start, end) for _, start, end, _ in ranges]

    def read(self, table: StoredTable, time_col: str) -> DataFrame:
        """Read the rows in these ranges. With many ranges, rows between them may be included."""
        step = len(self._ranges) // _MAX_RANGES + 1
        chunks = (
            self._ranges[start : start + step]
            for start in range(0, len(self._ranges), step)
        )
        predicates = (
            F.col(time_col).between(
                _timestamp_literal(chunk[0][0]), _timestamp_literal(chunk[-1][1])
            )
            for chunk in chunks
        )
        return table.read(self._hours).where(reduce(or_, predicates, F.lit(False)))


def _timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _epoch_hour(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date")) * 24 + F.hour(timestamp)
