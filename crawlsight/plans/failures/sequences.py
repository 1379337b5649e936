"""Request sequence analysis: failure streaks, quota outages and recovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import clock
from crawlsight.functions.aggregates import sum_columns
from crawlsight.operators.ordered import next_value, summarize_runs
from crawlsight.operators.projection import api_requests, filter_not_null
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize

_ORDER = ("logged_at", "record_id")


def find_streaks(records: DataFrame, min_length: int) -> DataFrame:
    """Find runs of consecutive failed requests per client and flag those followed by a success."""
    failed = F.col("failed")
    streaks = summarize_runs(
        materialize(api_requests(records).select("download_id", *_ORDER, "failed")),
        ["download_id"],
        _ORDER,
        failed,
        F.min(F.struct(*_ORDER)).alias("first"),
        F.max(F.when(failed, F.col("logged_at"))).alias("ended_at"),
        F.count_if(failed).alias("n_failed"),
        F.bool_or(~failed).alias("recovered"),
    )
    return streaks.where(F.col("n_failed") >= min_length).select(
        F.col("first.record_id").alias("first_record_id"),
        "download_id",
        F.col("first.logged_at").alias("started_at"),
        "ended_at",
        "n_failed",
        "recovered",
    )


def measure_quota_outages(records: DataFrame) -> DataFrame:
    """Compute the count and duration of periods with no remaining quota for each client.

    An outage ends at the next request with quota, or at its last request if quota never returns.
    """
    quota_requests = filter_not_null(api_requests(records), "remaining")
    is_exhausted = F.col("remaining") == 0
    outages = summarize_runs(
        materialize(
            quota_requests.select("download_id", *_ORDER, "failed", "remaining")
        ),
        ["download_id"],
        _ORDER,
        is_exhausted,
        F.count_if(is_exhausted & F.col("failed")).alias("n_refused"),
        clock.interval_seconds(F.max("logged_at") - F.min("logged_at")).alias(
            "seconds"
        ),
    )
    return outages.groupBy("download_id").agg(
        F.count("*").alias("n_outages"),
        *sum_columns("n_refused"),
        F.sum("seconds").alias("total_seconds"),
        F.max("seconds").alias("longest_seconds"),
    )


def find_recoveries(records: DataFrame) -> DataFrame:
    """Match each failed request to the next success for its URL from any client, if one exists."""
    requests = materialize(
        api_requests(records).select("url", *_ORDER, "download_id", "failed")
    )
    success = F.when(~F.col("failed"), F.struct(*_ORDER, "download_id"))
    failures = next_value(requests, ["url"], _ORDER, success, "recovery").where(
        "failed"
    )
    return failures.select(
        "record_id",
        "url",
        F.col("recovery.record_id").alias("recovery_record_id"),
        clock.interval_seconds(F.col("recovery.logged_at") - F.col("logged_at")).alias(
            "wait_seconds"
        ),
        (F.col("recovery.download_id") == F.col("download_id")).alias("same_client"),
    )


def failure_streaks(
    spark: SparkSession, data_dir: str, min_length: int = 3
) -> DataFrame:
    """Report each client's streaks of consecutive failed requests."""
    return find_streaks(tables.log_records(spark, data_dir), min_length)


def quota_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and for how long each client ran out of API quota."""
    return measure_quota_outages(tables.log_records(spark, data_dir))


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when the URL of each failed request was next fetched successfully."""
    return find_recoveries(tables.log_records(spark, data_dir))
