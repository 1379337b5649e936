"""Filters, derived attributes and counts for ad hoc queries on parsed log records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import record
from crawlsight.functions.messages import KEY_MARKER, short_name
from crawlsight.functions.record import API_STAGE, FAILURE_KEYWORD, WARN_LEVEL
from crawlsight.operators import counting
from crawlsight.operators.projection import compute_once, repo_records
from crawlsight.sources import tables


def with_attributes(
    records: DataFrame, level: str = WARN_LEVEL, marker: str = KEY_MARKER
) -> DataFrame:
    """Add ``hour``, ``is_warn``, ``repo``, its short ``name`` and ``access_key``."""
    return records.withColumns(
        {
            "hour": record.hour(),
            "is_warn": record.level_flag(level),
            "repo": record.repo(),
            "name": short_name(record.repo()),
            "access_key": record.access_key(marker),
        }
    )


def flag_failures(records: DataFrame) -> DataFrame:
    """Return failure records with ``repo`` and flags for API, key and repository failures."""
    flags = {
        "api_failure": record.is_api_failure(),
        "key_failure": record.is_key_failure(),
        "repo_failure": F.col("repo") != "",
    }
    candidates = compute_once(
        records.where(record.mentions_failure()), repo=record.repo()
    )
    return candidates.withColumns(flags).where(F.greatest(*flags))


def derive_record_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all derived attributes of each record."""
    return _load_enriched_records(spark, data_dir).select(
        "record_id", "hour", "is_warn", "repo", "name", "access_key"
    )


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour of day from each record."""
    return _load_enriched_records(spark, data_dir).select(
        "record_id", "logged_at", "hour"
    )


def level_indicator(
    spark: SparkSession, data_dir: str, level: str = WARN_LEVEL
) -> DataFrame:
    """Flag each record with 1 if its log level matches ``level``, otherwise 0."""
    enriched = with_attributes(tables.log_records(spark, data_dir), level=level)
    return enriched.select("record_id", "debug_level", "is_warn")


def extract_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the repository ``owner/name`` from each record."""
    return _load_enriched_records(spark, data_dir).select("record_id", "repo")


def repo_short_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's short repository name, the join key for the catalog."""
    return _load_enriched_records(spark, data_dir).select("record_id", "repo", "name")


def extract_access_key(
    spark: SparkSession, data_dir: str, marker: str = KEY_MARKER
) -> DataFrame:
    """Extract the access key from each record that contains one."""
    records_with_key = tables.log_records(spark, data_dir).where(
        record.message_contains(marker)
    )
    return records_with_key.select("record_id", record.access_key(marker))


def project_keyed(spark: SparkSession, data_dir: str, field: str = "repo") -> DataFrame:
    """Prepend a ``key`` column to each record, taken from a field or derived attribute."""
    records = tables.log_records(spark, data_dir)
    return with_attributes(records).select(F.col(field).alias("key"), *records.columns)


def filter_by_field(
    spark: SparkSession,
    data_dir: str,
    field: str = "retrieval_stage",
    value: str = API_STAGE,
) -> DataFrame:
    """Return the records where ``field`` equals ``value``."""
    return tables.log_records(spark, data_dir).where(F.col(field) == value)


def filter_message_prefix(
    spark: SparkSession, data_dir: str, text: str = FAILURE_KEYWORD
) -> DataFrame:
    """Return the records whose message starts with ``text``."""
    return tables.log_records(spark, data_dir).where(record.message_starts_with(text))


def filter_message_contains(
    spark: SparkSession, data_dir: str, text: str = KEY_MARKER
) -> DataFrame:
    """Return the records whose message contains ``text``."""
    return tables.log_records(spark, data_dir).where(record.message_contains(text))


def filter_has_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that reference a repository, with a ``repo`` column."""
    return repo_records(tables.log_records(spark, data_dir))


def filter_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure records, flagging whether each is attributed to its client, key and repo."""
    return flag_failures(tables.log_records(spark, data_dir)).select(
        "record_id", "download_id", "repo", "api_failure", "key_failure", "repo_failure"
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed log records."""
    return counting.row_count(tables.log_records(spark, data_dir))


def count_matching(
    spark: SparkSession,
    data_dir: str,
    condition: str = "debug_level IN ('ERROR', 'FATAL')",
) -> DataFrame:
    """Count the records matching a SQL predicate on their fields and derived attributes."""
    return counting.match_count(
        _load_enriched_records(spark, data_dir), F.expr(condition)
    )


def count_distinct_values(
    spark: SparkSession, data_dir: str, field: str = "download_id"
) -> DataFrame:
    """Count the distinct values of a field or derived attribute."""
    return counting.distinct_count(_load_enriched_records(spark, data_dir), field)


def count_by_key(
    spark: SparkSession, data_dir: str, field: str = "download_id"
) -> DataFrame:
    """Count records grouped by a field or derived attribute."""
    return counting.value_counts(_load_enriched_records(spark, data_dir), field)


def top_by_count(
    spark: SparkSession, data_dir: str, field: str = "download_id", k: int = 1
) -> DataFrame:
    """Return the ``k`` most frequent values of a field or derived attribute."""
    return counting.most_frequent(_load_enriched_records(spark, data_dir), field, k)


def _load_enriched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_attributes(tables.log_records(spark, data_dir))
