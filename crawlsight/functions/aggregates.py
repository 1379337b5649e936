"""Aggregate and arithmetic expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def time_range_columns() -> list[Column]:
    """Return the minimum and maximum of ``logged_at`` as ``first_at`` and ``last_at``."""
    return [F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at")]


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null value with the highest count, breaking ties by smallest value.

    The input must be pre-aggregated to one row per value.
    """
    candidate = F.struct((-count).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts without overflow, so ratios can be compared by cross-multiplication."""
    return left.cast("decimal(19, 0)") * right.cast("decimal(19, 0)")
