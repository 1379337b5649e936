"""Latency statistics for successful requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsight.functions import record, request
from crawlsight.operators.counting import value_counts
from crawlsight.operators.projection import api_requests, filter_not_null
from crawlsight.sources import tables

PERCENTILES = (50, 95, 99)


def daily_latency_percentiles(records: DataFrame) -> DataFrame:
    """Compute exact nearest-rank latency percentiles, mean and maximum per date and endpoint.

    Requests are pre-aggregated into a histogram, so the window processes one row per distinct
    latency instead of one per request.
    """
    keys = ["log_date", "endpoint"]
    latency = F.col("latency_ms")
    window = Window.partitionBy(*keys)
    histogram = value_counts(
        _requests_with_latency(records), record.log_date(), "endpoint", "latency_ms"
    )
    cumulative = histogram.withColumns(
        {
            "n_up_to": F.sum("n").over(window.orderBy(latency)),
            "n_all": F.sum("n").over(window),
        }
    )
    percentiles = (
        F.min(F.when(F.col("n_up_to") * 100 >= F.col("n_all") * p, latency)).alias(
            f"p{p}_ms"
        )
        for p in PERCENTILES
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        (F.sum(latency.cast("double") * F.col("n")) / F.sum("n")).alias("mean_ms"),
        *percentiles,
        F.max(latency).alias("max_ms"),
    )


def estimate_client_latency(
    records: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate latency percentiles per client, with relative rank error at most ``rank_error``.

    Each task maintains one mergeable, bounded-size quantile sketch per client.
    """
    probabilities = [p / 100 for p in PERCENTILES]
    estimates = F.percentile_approx("latency_ms", probabilities, int(1 / rank_error))
    return (
        _requests_with_latency(records)
        .groupBy("download_id")
        .agg(
            F.count("*").alias("n"),
            *(estimates[i].alias(f"p{p}_ms") for i, p in enumerate(PERCENTILES)),
        )
    )


def endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily latency percentiles for each API endpoint."""
    return daily_latency_percentiles(tables.log_records(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each client's median and tail latency in bounded memory."""
    return estimate_client_latency(tables.log_records(spark, data_dir))


def _requests_with_latency(records: DataFrame) -> DataFrame:
    return filter_not_null(
        api_requests(records.where(request.is_successful_request())), "latency_ms"
    )
