"""Compares a trial release of the crawler with the baseline release."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsight.functions.aggregates import total
from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.operators.projection import api_requests
from crawlsight.plans.loading.files import read_log_records
from crawlsight.sources import tables
from crawlsight.sources.archive import restored_log_folder, write_lines
from crawlsight.sources.scratch import scratch_folder
from crawlsight.sources.stored_table import publish

_SIDES = ("base", "trial")


def compare_releases(base: DataFrame, trial: DataFrame) -> DataFrame:
    """Compare the request count, failure rate and median latency of two releases per endpoint.

    ``p_slower`` is the probability that a successful trial request is slower than a successful
    baseline request, with ties counted as half. It is computed from a joint latency histogram to
    avoid a pairwise join.
    """
    requests = api_requests(
        base.withColumn("side", F.lit("base")).unionByName(
            trial.withColumn("side", F.lit("trial"))
        )
    )
    latency = F.col("latency_ms")
    failed = F.col("failed")
    success_latency = F.when(~failed, latency).alias("latency_ms")
    histogram = requests.groupBy("endpoint", "failed", success_latency).agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in _SIDES)
    )
    window = Window.partitionBy("endpoint")
    sample_counts = {side: F.when(latency.isNotNull(), F.col(side)) for side in _SIDES}
    cumulative = histogram.select(
        "*",
        *(
            F.sum(sample_counts[side])
            .over(window.orderBy(latency))
            .alias(f"{side}_so_far")
            for side in _SIDES
        ),
        *(
            F.sum(sample_counts[side]).over(window).alias(f"{side}_timed")
            for side in _SIDES
        ),
    )
    rates = (
        F.try_divide(total(F.when(failed, F.col(side))), total(side)) for side in _SIDES
    )
    medians = (
        F.min(
            F.when(F.expr(f"{side} > 0 AND 2 * {side}_so_far >= {side}_timed"), latency)
        )
        for side in _SIDES
    )
    n_slower = F.sum(
        sample_counts["trial"] * (F.col("base_so_far") - sample_counts["base"] / 2)
    )
    n_pairs = F.sum(sample_counts["trial"]).cast("double") * F.sum(
        sample_counts["base"]
    )
    return cumulative.groupBy("endpoint").agg(
        *(total(side).alias(f"n_{side}") for side in _SIDES),
        *(rate.alias(f"{side}_failure_rate") for side, rate in zip(_SIDES, rates)),
        *(median.alias(f"{side}_p50_ms") for side, median in zip(_SIDES, medians)),
        F.try_divide(n_slower, n_pairs).alias("p_slower"),
    )


def write_release_report(
    spark: SparkSession,
    log_dir: str,
    trial_dir: str,
    output_dir: str,
    client_tag: str = CLIENT_TAG,
) -> DataFrame:
    """Compare raw baseline and trial log files and write the result to ``output_dir/report``."""
    logs = (
        read_log_records(spark, input_dir, client_tag)
        for input_dir in (log_dir, trial_dir)
    )
    return publish(compare_releases(*logs), f"{output_dir}/report")


def compare_trial_release(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Compare the trial release's failure rate and latency with the baseline, per endpoint."""
    trial_dir = scratch_folder(spark, "trial-files")
    output_dir = scratch_folder(spark, "releases")
    write_lines(tables.trial_lines(spark, data_dir), trial_dir)
    log_dir = restored_log_folder(spark, data_dir)
    return write_release_report(spark, log_dir, trial_dir, output_dir, client_tag)
