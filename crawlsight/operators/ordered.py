"""Window functions for keys with more rows than one task can sort.

``Window.partitionBy(client)`` sends all of a busy client's rows to one task. Here the rows are
range-partitioned on the key *and* order columns instead, which gives evenly sized *slices* despite
skewed keys or tied timestamps. The window runs within each slice, and the carry-over from preceding
slices comes from a summary with one row per slice. There is one slice per shuffle partition or
core, regardless of data size, so that summary is safe to broadcast.

Key and order columns are given by name and must not be null. Sampling the range bounds scans the
input an extra time, so an input that is expensive to compute should be materialized first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crawlsight.sources.scratch import materialize

_SLICE = "_slice"
_CARRY = "_carry"


def running_total(
    rows: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row."""
    slices = _RangeSlices(rows, order_by)
    partial = slices.rows.withColumn(
        output_col, F.sum(value).over(_cumulative_window((), order_by))
    )
    with_carry = slices.carry_into(partial, F.sum, value)
    return _finalize_result(
        with_carry, output_col, F.col(output_col) + F.coalesce(_CARRY, F.lit(0))
    )


def running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative maximum of ``value`` per key, including the current row."""
    slices = _RangeSlices(rows, [*keys, *order_by])
    partial = slices.rows.withColumn(
        output_col, F.max(value).over(_cumulative_window(keys, order_by))
    )
    with_carry = slices.carry_into(partial, F.max, _keyed_value(keys, (), value))
    return _finalize_result(
        with_carry, output_col, F.greatest(output_col, _carried_value(keys))
    )


def previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the nearest non-null ``value`` from the preceding rows with the same key."""
    return _nearest_value(rows, keys, order_by, value, output_col, F.asc, F.max)


def next_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the nearest non-null ``value`` from the following rows with the same key."""
    return _nearest_value(rows, keys, order_by, value, output_col, F.desc, F.min)


def summarize_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag: Column,
    *agg_exprs: Column
) -> DataFrame:
    """Return the keys and ``agg_exprs`` for each run of consecutive rows where ``flag`` is true.

    The aggregates also include the unflagged row that ends the run, if there is one.
    """
    sort_cols = [*keys, *order_by]
    slices = _RangeSlices(rows, sort_cols)
    is_end = (~flag).cast("bigint")
    may_end_run = F.lag(flag, default=True).over(
        Window.partitionBy(_SLICE).orderBy(*sort_cols)
    )
    partial = slices.rows.withColumns(
        {
            "_run": F.sum(is_end).over(_cumulative_window((), sort_cols)) - is_end,
            "_needed": flag | may_end_run,
        }
    )
    with_carry = slices.carry_into(partial.where("_needed"), F.sum, is_end)
    numbered = _finalize_result(
        with_carry, "_run", F.col("_run") + F.coalesce(_CARRY, F.lit(0))
    )
    runs = numbered.groupBy(*keys, "_run").agg(
        F.bool_or(flag).alias("_flagged"), *agg_exprs
    )
    return runs.where("_flagged").drop("_run", "_flagged")


class _RangeSlices:
    """Rows range-partitioned into consecutive slices of a sort order."""

    def __init__(self, rows: DataFrame, order_by: Sequence[str]):
        spark = rows.sparkSession
        # Without an explicit count, Spark would coalesce slices of duplicates, which compress well.
        n_slices = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        # Range bounds come from a sample. Materializing the slices keeps them consistent across
        # readers and task retries.
        partitioned = rows.repartitionByRange(n_slices, *order_by)
        self._stored = materialize(
            partitioned.withColumn(_SLICE, F.spark_partition_id())
        )
        self.rows = self._stored.repartitionById(n_slices, _SLICE)

    def carry_into(
        self,
        target: DataFrame,
        agg_fn: Callable,
        value: Column,
        direction: Callable = F.asc,
    ) -> DataFrame:
        """Add the aggregate of ``value`` over the preceding slices to each row of ``target``."""
        summary = self._stored.groupBy(_SLICE).agg(agg_fn(value).alias(_CARRY))
        preceding = Window.orderBy(direction(_SLICE)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_aggs = summary.withColumn(_CARRY, agg_fn(_CARRY).over(preceding))
        return target.join(F.broadcast(prefix_aggs), _SLICE)


def _nearest_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    direction: Callable,
    agg_fn: Callable,
) -> DataFrame:
    slices = _RangeSlices(rows, [*keys, *order_by])
    window = Window.partitionBy(_SLICE, *keys).orderBy(*map(direction, order_by))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    partial = slices.rows.withColumn(
        output_col, F.last(value, ignorenulls=True).over(preceding)
    )
    with_carry = slices.carry_into(
        partial, agg_fn, _keyed_value(keys, order_by, value), direction
    )
    return _finalize_result(
        with_carry, output_col, F.coalesce(output_col, _carried_value(keys))
    )


def _cumulative_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _keyed_value(keys: Sequence[str], order_by: Sequence[str], value: Column) -> Column:
    """Wrap a value to sort by key first. Only a slice's boundary key can continue into the next."""
    sortable = F.struct(F.struct(*keys).alias("_key"), *order_by, value.alias("_value"))
    return F.when(value.isNotNull(), sortable)


def _carried_value(keys: Sequence[str]) -> Column:
    carry = F.col(_CARRY)
    return F.when(carry["_key"] == F.struct(*keys), carry["_value"])


def _finalize_result(df: DataFrame, output_col: str, result: Column) -> DataFrame:
    return df.withColumn(output_col, result).drop(_SLICE, _CARRY)
