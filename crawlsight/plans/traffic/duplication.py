"""Detects duplicate crawler work that wastes API quota and time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsight.functions import clock, request
from crawlsight.functions.aggregates import time_range_columns, total, sum_columns
from crawlsight.operators.counting import value_counts
from crawlsight.operators.joins import lookup_join
from crawlsight.operators.ordered import previous_value
from crawlsight.operators.overlap import set_overlaps
from crawlsight.operators.projection import api_repo_records, api_requests, repo_records
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize


def measure_refetches(records: DataFrame, fresh_seconds: int) -> DataFrame:
    """Count successful fetches within ``fresh_seconds`` of the URL's previous one, per endpoint."""
    successes = api_requests(records.where(request.is_successful_request()))
    fetches = materialize(
        successes.select("url", "logged_at", "record_id", "download_id", "latency_ms")
    )
    with_previous = previous_value(
        fetches,
        ["url"],
        ["logged_at", "record_id"],
        F.struct("logged_at", "download_id"),
        "before",
    )
    is_redundant = F.col("logged_at") - F.col("before.logged_at") <= clock.seconds(
        fresh_seconds
    )
    is_other_client = F.col("download_id") != F.col("before.download_id")
    return with_previous.groupBy(
        request.extract_endpoint(F.col("url")).alias("endpoint")
    ).agg(
        F.count("*").alias("n_fetches"),
        F.count_if(is_redundant).alias("n_redundant"),
        F.count_if(is_redundant & is_other_client).alias("n_other_client"),
        total(F.when(is_redundant, F.col("latency_ms"))).alias("wasted_ms"),
    )


def find_contested_repos(records: DataFrame, within_seconds: int) -> DataFrame:
    """Count API calls made within ``within_seconds`` of another client's call, per repository.

    To avoid a pairwise self-join, calls are bucketed into periods of that length and each call is
    compared with a single summary row for its period.
    """
    period = clock.period_start("logged_at", within_seconds).alias("period")
    time = F.col("logged_at")
    calls = materialize(
        value_counts(api_repo_records(records), "repo", period, "download_id", time)
    )
    is_concurrent = (
        F.col("is_shared") | (time <= F.col("until")) | (time >= F.col("again_from"))
    )
    per_client = (
        lookup_join(
            calls, _contested_periods(calls, within_seconds), ["repo", "period"]
        )
        .groupBy("repo", "download_id")
        .agg(
            total("n").alias("n_records"),
            total(F.when(is_concurrent, F.col("n"))).alias("n_contested"),
            F.min(F.when(is_concurrent, time)).alias("first_at"),
        )
    )
    per_repo = per_client.groupBy("repo").agg(
        *sum_columns("n_records", "n_contested"),
        F.count("first_at").alias("n_clients"),
        F.min("first_at").alias("first_at"),
    )
    return per_repo.where(F.col("n_contested") > 0)


def compare_client_repos(records: DataFrame) -> DataFrame:
    """Return the shared repository count and Jaccard similarity per overlapping client pair."""
    visits = repo_records(records).select("download_id", "repo").toDF("set_id", "item")
    return set_overlaps(visits).withColumnsRenamed(
        {"set_a": "client_a", "set_b": "client_b"}
    )


def redundant_fetches(
    spark: SparkSession, data_dir: str, fresh_seconds: int = clock.HOUR
) -> DataFrame:
    """Report the calls and time spent refetching URLs that any client had recently fetched."""
    return measure_refetches(tables.log_records(spark, data_dir), fresh_seconds)


def concurrent_repo_crawls(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find repositories crawled concurrently by multiple clients."""
    return find_contested_repos(tables.log_records(spark, data_dir), within_seconds)


def client_repo_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise repository overlap between clients."""
    return compare_client_repos(tables.log_records(spark, data_dir))


def _contested_periods(calls: DataFrame, period_seconds: int) -> DataFrame:
    """Return each repository's periods in which a call may be concurrent with another client's.

    If multiple clients are active in a period (``is_shared``), all its calls are concurrent.
    Otherwise, calls up to ``until`` are concurrent with another client's call in the previous
    period, and calls from ``again_from`` onward with one in the next period.
    """
    interval = clock.seconds(period_seconds)
    shift = F.col("shift")
    shifted_ranges = (
        calls.groupBy("repo", "period", "download_id")
        .agg(*time_range_columns())
        .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .withColumn("period", F.col("period") + shift * interval)
    )
    reference_client = F.min(F.when(shift == 0, F.col("download_id")))
    return (
        shifted_ranges.withColumn(
            "resident", reference_client.over(Window.partitionBy("repo", "period"))
        )
        .where(F.col("download_id") != F.col("resident"))
        .groupBy("repo", "period")
        .agg(
            F.bool_or(shift == 0).alias("is_shared"),
            (F.max(F.when(shift == 1, F.col("last_at"))) + interval).alias("until"),
            (F.min(F.when(shift == -1, F.col("first_at"))) - interval).alias(
                "again_from"
            ),
        )
    )
