"""Counts and rankings. Map-side partial aggregation keeps hot keys from adding cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsight.operators.ordered import running_total


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``n``."""
    return df.agg(F.count("*").alias("n"))


def match_count(df: DataFrame, predicate: Column) -> DataFrame:
    """Return a single row with the number of rows matching the predicate as ``n``."""
    return row_count(df.where(predicate))


def distinct_count(df: DataFrame, column: Column | str) -> DataFrame:
    """Return a single row with the exact number of distinct non-null values as ``n``."""
    return df.agg(F.count_distinct(column).alias("n"))


def value_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return each distinct key with its row count as ``n``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def most_frequent(df: DataFrame, key: Column | str, k: int = 1) -> DataFrame:
    """Return the ``k`` most frequent keys with their count ``n``. Ties go to the smallest key."""
    return top_k_counts(value_counts(df, key), k)


def top_k_counts(counts: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` rows of a (key, ``n``) table by count, without a full sort."""
    return counts.orderBy(F.desc("n"), counts.columns[0]).limit(k)


def rank_by_frequency(df: DataFrame, key: str) -> DataFrame:
    """Return each key with its count ``n`` and rank ``position``, where 1 is the most frequent."""
    counts = value_counts(df, key).withColumn("rarity", -F.col("n"))
    return running_total(counts, ["rarity", key], F.lit(1), "position").drop("rarity")


def top_k_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``position``.

    Spark applies the limit before the shuffle too, so a task sends at most ``k`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)
