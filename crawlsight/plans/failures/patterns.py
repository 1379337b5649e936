"""Failure analysis by time window, traffic segment and message pattern."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import clock, record
from crawlsight.functions.aggregates import (
    exact_product,
    time_range_columns,
    sum_columns,
)
from crawlsight.functions.messages import shape_of
from crawlsight.operators.projection import api_requests
from crawlsight.sources import tables

PROBLEM_LEVELS = ("WARN", "ERROR", "FATAL")

_QUARTER_HOUR = 15 * clock.MINUTE


def find_hotspots(records: DataFrame, min_requests: int, min_lift: int) -> DataFrame:
    """Find traffic slices whose failure rate is at least ``min_lift`` times the overall rate.

    Slices come from a cube over client, endpoint and date; rolled-up dimensions are null.
    """
    dimensions = ["download_id", "endpoint", "log_date"]
    n_requests = F.col("n_requests")
    n_failed = F.col("n_failed")
    counts = (
        api_requests(records)
        .groupBy("download_id", "endpoint", record.log_date())
        .agg(F.count("*").alias("n_requests"), F.count_if("failed").alias("n_failed"))
    )
    totals = counts.agg(F.struct(*sum_columns("n_requests", "n_failed"))).scalar()
    slices = (
        counts.cube(*dimensions)
        .agg(*sum_columns("n_requests", "n_failed"))
        .withColumn("all", totals)
    )
    observed = exact_product(n_failed, F.col("all.n_requests"))
    threshold = exact_product(n_requests * min_lift, F.col("all.n_failed"))
    lift = (n_failed / n_requests) / (F.col("all.n_failed") / F.col("all.n_requests"))
    return (
        slices.dropna(how="all", subset=dimensions)
        .where((n_requests >= min_requests) & (n_failed > 0) & (observed >= threshold))
        .select(*dimensions, "n_requests", "n_failed", lift.alias("lift"))
    )


def find_spikes(records: DataFrame, min_failures: int, min_ratio: int) -> DataFrame:
    """Count API failures per 15-minute window and flag spikes against the trailing 24-hour rate.

    The baseline is built by exploding each window's counts into the 96 windows that follow it.
    """
    start = clock.period_start("logged_at", _QUARTER_HOUR).alias("start")
    window_counts = (
        records.where(record.in_stage())
        .groupBy(start)
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(record.is_api_failure()).alias("n_failed"),
        )
    )
    n_records = F.col("n_records")
    n_failed = F.col("n_failed")
    age = F.col("age")
    with_baseline = (
        window_counts.withColumn(
            "age", F.explode(F.expr(f"sequence(0, {clock.DAY}, {_QUARTER_HOUR})"))
        )
        .groupBy((F.col("start") + clock.seconds(age)).alias("window_start"))
        .agg(
            F.sum(F.when(age == 0, n_records)).alias("n_records"),
            F.sum(F.when(age == 0, n_failed)).alias("n_failed"),
            F.sum(F.when(age > 0, n_records)).alias("base_records"),
            F.sum(F.when(age > 0, n_failed)).alias("base_failed"),
        )
    )
    observed = exact_product(n_failed, F.col("base_records"))
    threshold = exact_product(n_records * min_ratio, F.col("base_failed"))
    is_spike = F.coalesce(
        (n_failed >= min_failures) & (observed >= threshold), F.lit(False)
    )
    return with_baseline.where(n_records.isNotNull()).select(
        "window_start",
        "n_records",
        "n_failed",
        (F.col("base_failed") / F.col("base_records")).alias("baseline_rate"),
        is_spike.alias("is_spike"),
    )


def group_by_message_pattern(records: DataFrame) -> DataFrame:
    """Group warnings and errors by stage and message ``shape`` (numbers, paths and URLs masked)."""
    return (
        records.where(F.col("debug_level").isin(*PROBLEM_LEVELS))
        .groupBy("retrieval_stage", shape_of(F.col("rest")).alias("shape"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("download_id").alias("n_clients"),
            *time_range_columns(),
            F.min("record_id").alias("example_record_id"),
        )
    )


def failure_hotspots(
    spark: SparkSession, data_dir: str, min_requests: int = 20, min_lift: int = 2
) -> DataFrame:
    """Report the client, endpoint and date combinations with unusually high failure rates."""
    return find_hotspots(tables.log_records(spark, data_dir), min_requests, min_lift)


def failure_spikes(
    spark: SparkSession, data_dir: str, min_failures: int = 5, min_ratio: int = 2
) -> DataFrame:
    """Report API failures across all clients per 15-minute window, with spikes flagged."""
    return find_spikes(tables.log_records(spark, data_dir), min_failures, min_ratio)


def message_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and time range of each warning and error message pattern."""
    return group_by_message_pattern(tables.log_records(spark, data_dir))
