"""Skew-tolerant joins for when the large side cannot be pre-aggregated by the join key.

Neither join forces a broadcast. Spark broadcasts a side whose measured size is under its threshold,
and otherwise shuffles both sides and splits skewed partitions across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsight.sources.scratch import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with skewed keys to an aggregated lookup table.

    Spark does not split a skewed partition of a join that directly follows an aggregation by the
    same key. Materializing the lookup table removes that limitation, and lets Spark detect a small
    table before shuffling ``df``.
    """
    return df.join(materialize(lookup_df), on, how)


def salted_join(
    left: DataFrame, right: DataFrame, join_key: str, entries_per_salt: int = 64
) -> DataFrame:
    """Inner-join two DataFrames whose join key may be skewed on both sides.

    Spark balances tasks by input size, but a key with many right rows multiplies the output. Those
    rows are therefore salted into small groups, and the matching left rows are replicated to each
    salt. This keeps a task's output proportional to its input. Duplicate right rows are collapsed
    into counts, which are distributed round-robin across salts and expanded after the join.
    """
    n_salts_agg = F.ceil(F.count("*") / entries_per_salt).alias("_salts")
    hot_keys = materialize(
        right.groupBy(join_key).agg(n_salts_agg).where(F.col("_salts") > 1)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    n_copies, chunk = F.col("_copies"), F.col("_turn")
    n_chunks = F.ceil(n_copies / entries_per_salt)
    salted_right = (
        materialize(right.groupBy(*right.columns).agg(F.count("*").alias("_copies")))
        .join(hot_keys, join_key, "left")
        .withColumn("_turn", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
        .select(
            *right.columns,
            F.pmod(F.hash(*right.columns) + chunk, n_salts).alias("_salt"),
            F.least(n_copies - chunk * entries_per_salt, F.lit(entries_per_salt)).alias(
                "_copies"
            ),
        )
    )
    salted_left = left.join(hot_keys, join_key, "left").select(
        *left.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    joined = salted_left.join(salted_right, [join_key, "_salt"])
    return joined.withColumn("_copies", F.explode(F.sequence(F.lit(1), n_copies))).drop(
        "_salt", "_copies"
    )
