"""Queries for the standard log-only questions. Counts are exact; ties go to the smallest value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import record
from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.functions.messages import KEY_MARKER
from crawlsight.functions.record import API_STAGE, WARN_LEVEL
from crawlsight.operators.counting import (
    match_count,
    most_frequent,
    rank_by_frequency,
    row_count,
)
from crawlsight.operators.parsing import parse_records
from crawlsight.operators.projection import api_repo_records
from crawlsight.sources import tables

DEFAULT_CLIENT = 22


def count_repos(records: DataFrame) -> DataFrame:
    """Return one row counting records, distinct ``repo`` values and distinct non-empty ones.

    ``n_values`` is one more than ``n_repos`` if any record has no repository.
    """
    repo_counts = records.groupBy(record.repo()).count()
    return repo_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_records"),
        F.count("*").alias("n_values"),
        F.count_if(F.col("repo") != "").alias("n_repos"),
    )


def log_record_count(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Count the raw lines that parse as records."""
    return row_count(parse_records(tables.log_lines(spark, data_dir), client_tag))


def warn_count(
    spark: SparkSession, data_dir: str, level: str = WARN_LEVEL
) -> DataFrame:
    """How many records are warnings."""
    return match_count(tables.log_records(spark, data_dir), record.has_level(level))


def api_distinct_repos(
    spark: SparkSession, data_dir: str, stage: str = API_STAGE
) -> DataFrame:
    """Count the distinct repositories processed by the API stage."""
    records = tables.log_records(spark, data_dir)
    return count_repos(records.where(record.in_stage(stage))).drop("n_records")


def client_distinct_repos(
    spark: SparkSession, data_dir: str, client: int = DEFAULT_CLIENT
) -> DataFrame:
    """Count the distinct repositories accessed by one client, using a scan of the log."""
    records = tables.log_records(spark, data_dir)
    return count_repos(records.where(record.from_client(client))).drop("n_records")


def top_client_by_requests(
    spark: SparkSession, data_dir: str, stage: str = API_STAGE, k: int = 1
) -> DataFrame:
    """Return the ``k`` clients with the most API-stage records."""
    records = tables.log_records(spark, data_dir)
    return most_frequent(records.where(record.in_stage(stage)), "download_id", k)


def top_client_by_failures(
    spark: SparkSession, data_dir: str, stage: str = API_STAGE, k: int = 1
) -> DataFrame:
    """Return the ``k`` clients with the most failed API calls."""
    records = tables.log_records(spark, data_dir)
    return most_frequent(records.where(record.is_api_failure(stage)), "download_id", k)


def most_active_hour(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the ``k`` hours of the day with the most records across all dates."""
    return most_frequent(tables.log_records(spark, data_dir), record.hour(), k)


def most_active_repo(
    spark: SparkSession, data_dir: str, stage: str = API_STAGE, k: int = 1
) -> DataFrame:
    """Return the ``k`` repositories with the most API-stage records."""
    return most_frequent(
        api_repo_records(tables.log_records(spark, data_dir), stage), "repo", k
    )


def top_failing_access_key(
    spark: SparkSession, data_dir: str, marker: str = KEY_MARKER, k: int = 1
) -> DataFrame:
    """Return the ``k`` access keys with the most failures."""
    failures = tables.log_records(spark, data_dir).where(record.is_key_failure(marker))
    return most_frequent(failures, record.access_key(marker), k)


def sort_by_count(
    spark: SparkSession, data_dir: str, stage: str = API_STAGE
) -> DataFrame:
    """Rank all repositories by API-stage record count."""
    return rank_by_frequency(
        api_repo_records(tables.log_records(spark, data_dir), stage), "repo"
    )
