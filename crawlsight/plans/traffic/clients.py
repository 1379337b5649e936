"""Activity, session and request rate metrics per crawler client."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsight.functions import clock, record
from crawlsight.functions.aggregates import most_frequent, total, sum_columns
from crawlsight.operators.counting import top_k_per_group, value_counts
from crawlsight.operators.projection import api_repo_records, repo_records
from crawlsight.operators.sessions import (
    SESSION_GAP_SECONDS,
    activity_spans,
    label_sessions,
    span_period,
)
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize


def score_clients(records: DataFrame) -> DataFrame:
    """Compute the standard metrics for every client in a single pass over the log."""
    conditions = {
        "n_records": F.lit(True),
        "n_warn": record.has_level(),
        "n_api": record.in_stage(),
        "n_failed": record.is_api_failure(),
    }
    repo = F.nullif("repo", F.lit(""))
    hour = F.col("hour")
    grouped_counts = (
        records.withColumns(
            {"repo": record.repo(), "hour": record.hour(), **conditions}
        )
        .groupingSets(
            [["download_id", "repo"], ["download_id", "hour"]],
            "download_id",
            "repo",
            "hour",
        )
        .agg(*(F.count_if(name).alias(name) for name in conditions))
    )
    scorecards = grouped_counts.groupBy("download_id").agg(
        *(
            total(F.when(hour.isNotNull(), F.col(name))).alias(name)
            for name in conditions
        ),
        F.count(repo).alias("n_repos"),
        most_frequent(repo, F.col("n_records")).alias("top_repo"),
        most_frequent(hour, F.col("n_records")).alias("busiest_hour"),
    )
    failure_rate = F.try_divide("n_failed", "n_api").alias("failure_rate")
    return scorecards.select(
        "download_id", *conditions, failure_rate, "n_repos", "top_repo", "busiest_hour"
    )


def rank_client_repos(records: DataFrame, k: int) -> DataFrame:
    """Return each client's top ``k`` repositories by API calls, with their ``share`` of calls."""
    counts = value_counts(api_repo_records(records), "download_id", "repo")
    client_totals = counts.groupBy("download_id").agg(F.sum("n").alias("n_all"))
    top_repos = top_k_per_group(counts, "download_id", [F.desc("n"), "repo"], k)
    return top_repos.join(client_totals, "download_id").select(
        "download_id",
        "position",
        "repo",
        "n",
        (F.col("n") / F.col("n_all")).alias("share"),
    )


def client_spans(records: DataFrame, gap_seconds: int) -> DataFrame:
    """Return each client's activity spans with their record and API failure counts."""
    return activity_spans(
        records,
        ["download_id"],
        gap_seconds,
        F.count("*").alias("n_records"),
        F.count_if(record.is_api_failure()).alias("n_failed"),
    )


def sessionize_clients(
    records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each client's records into sessions, split by inactivity over ``gap_seconds``."""
    session_keys = ["download_id", "session"]
    spans = materialize(
        label_sessions(client_spans(records, gap_seconds), ["download_id"], gap_seconds)
    )
    sessions = spans.groupBy(*session_keys).agg(
        F.max("ended_at").alias("ended_at"), *sum_columns("n_records", "n_failed")
    )
    visits = repo_records(records).select(
        "download_id", span_period(gap_seconds), "repo"
    )
    repo_counts = (
        visits.distinct()
        .join(spans, ["download_id", "period"])
        .groupBy(*session_keys)
        .agg(F.count_distinct("repo").alias("n_repos"))
    )
    session_stats = sessions.join(repo_counts, session_keys, "left").fillna(
        {"n_repos": 0}
    )
    return session_stats.withColumnRenamed("session", "started_at")


def find_peak_loads(records: DataFrame, window_seconds: int) -> DataFrame:
    """Return each client's peak API record count in a sliding window and when it first occurred.

    Each record emits +1 at its timestamp and -1 one window later, so the load is a running sum.
    It is computed within each minute and then across minutes, which avoids putting all of a
    client's records in one window partition.
    """
    event_time = F.col("logged_at")
    deltas = F.array(
        F.struct(event_time.alias("at"), F.lit(1).alias("change")),
        F.struct(
            (event_time + clock.seconds(window_seconds)).alias("at"),
            F.lit(-1).alias("change"),
        ),
    )
    net_deltas = (
        records.where(record.in_stage())
        .select("download_id", F.inline(deltas))
        .groupBy("download_id", "at")
        .agg(*sum_columns("change"), F.count_if(F.col("change") > 0).alias("n_records"))
        .withColumn("minute", clock.period_start("at", clock.MINUTE))
    )
    minute_window = Window.partitionBy("download_id", "minute").orderBy("at")
    minute_stats = (
        net_deltas.withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("download_id", "minute")
        .agg(
            *sum_columns("change", "n_records"),
            F.max("rise").alias("rise"),
            most_frequent(F.col("at"), F.col("rise")).alias("at"),
        )
    )
    client_window = Window.partitionBy("download_id").orderBy("minute")
    load = F.sum("change").over(client_window) - F.col("change") + F.col("rise")
    return (
        minute_stats.withColumn("load", load)
        .groupBy("download_id")
        .agg(
            *sum_columns("n_records"),
            F.max("load").alias("peak_load"),
            most_frequent(F.col("at"), F.col("load")).alias("peak_at"),
        )
    )


def client_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, warnings, failures, repositories and the busiest hour for each client."""
    return score_clients(tables.log_records(spark, data_dir))


def top_repos_per_client(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each client's top ``k`` repositories by API call count."""
    return rank_client_repos(tables.log_records(spark, data_dir), k)


def client_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each client's sessions with their record, failure and repository counts."""
    return sessionize_clients(tables.log_records(spark, data_dir), gap_seconds)


def peak_request_rate(
    spark: SparkSession, data_dir: str, window_seconds: int = clock.HOUR
) -> DataFrame:
    """Return each client's peak API load in a sliding window, for comparison with rate limits."""
    return find_peak_loads(tables.log_records(spark, data_dir), window_seconds)
