"""Approximate repository statistics using mergeable sketches to avoid shuffling by repository."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsight.functions import record
from crawlsight.functions.aggregates import sum_columns
from crawlsight.operators.projection import api_repo_records
from crawlsight.sources import tables
from crawlsight.sources.scratch import scratch_folder
from crawlsight.sources.stored_table import Batch, StoredTable, read_table

# A HyperLogLog sketch with 2^15 registers takes 32 KB and has a standard error of 0.6 percent.
_REGISTER_BITS = 15
# A frequent-items sketch tracking 8,192 values is accurate to 0.05 percent of the total row count.
_TRACKED_REPOS = 8192
_MERGE_GROUPS = 256


def store_daily_sketches(records: DataFrame, table_dir: str, batch: Batch) -> None:
    """Append one HyperLogLog sketch of API repositories per date. Idempotent per batch."""
    sketches = (
        api_repo_records(records)
        .groupBy(record.log_date())
        .agg(
            F.count("*").alias("n_records"),
            F.hll_sketch_agg("repo", _REGISTER_BITS).alias("repos"),
        )
    )
    StoredTable(records.sparkSession, table_dir).append(sketches, batch)


def estimate_distinct_repos(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct repositories from stored sketches."""
    hll_union = F.hll_union_agg("repos")
    by_date = read_table(spark, table_dir).groupBy("log_date")
    # The unpartitioned windows are safe because there is only one row per date.
    date_window = Window.orderBy(F.unix_date("log_date"))
    return by_date.agg(*sum_columns("n_records"), hll_union.alias("repos")).select(
        "log_date",
        "n_records",
        F.hll_sketch_estimate("repos").alias("repos_day"),
        F.hll_sketch_estimate(hll_union.over(date_window.rangeBetween(-6, 0))).alias(
            "repos_week"
        ),
        F.hll_sketch_estimate(hll_union.over(date_window)).alias("repos_to_date"),
    )


def estimate_heavy_repos(records: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find repositories whose estimated share of API calls is at least ``min_share``, in one pass.

    The count error is at most 0.05 percent of all calls, regardless of input order. Per-task
    sketches are merged in two stages so that no single task has to merge them all.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"the sketch resolves shares from 0.001 to 1, not {min_share}")
    sketches = (
        api_repo_records(records)
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.count("*").alias("n_total"),
            F.expr(f"approx_top_k_accumulate(repo, {_TRACKED_REPOS})").alias("sketch"),
        )
    )
    # Without a grouping key, Spark would fail trying to merge zero sketches in an empty partition.
    merged = sketches.groupBy(F.lit("all")).agg(
        *sum_columns("n_total"),
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_REPOS})").alias("sketch"),
    )
    # Fewer than 2 / min_share estimates can reach the threshold, so this limit includes them all.
    top_repos = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    estimates = merged.select(
        F.inline(top_repos).alias("repo", "n_estimate"), "n_total"
    )
    return estimates.where(F.col("n_estimate") >= min_share * F.col("n_total"))


def approx_distinct_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct API repositories per day, per trailing week and to date."""
    table_dir = scratch_folder(spark, "repo-sketches")
    store_daily_sketches(
        tables.log_records(spark, data_dir), table_dir, Batch("log_records")
    )
    return estimate_distinct_repos(spark, table_dir)


def approx_heavy_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters in API traffic without exact per-repository counts."""
    return estimate_heavy_repos(tables.log_records(spark, data_dir))
