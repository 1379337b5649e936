"""Queries for the standard questions about the log and the catalog.

A record *matches* every catalog entry with the same repository short name (the join key). Owners
are ignored and neither side is deduplicated, so a name listed twice counts its records twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import record
from crawlsight.functions.aggregates import total
from crawlsight.operators.counting import value_counts, top_k_counts
from crawlsight.operators.joins import salted_join
from crawlsight.operators.projection import records_with_repo_name
from crawlsight.schema import CATALOG_FIELDS
from crawlsight.sources import tables
from crawlsight.sources.archive import non_blank_csv_lines


def list_matches(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per match with the record, its ``repo`` and the catalog entry."""
    matches = salted_join(records_with_repo_name(records), catalog, "name")
    return matches.select(*records.columns, "repo", *CATALOG_FIELDS)


def count_entries_per_name(catalog: DataFrame) -> DataFrame:
    """Count catalog entries (``n_entries``) per non-empty ``name``."""
    named_entries = catalog.where(F.col("name") != "")
    return named_entries.groupBy("name").agg(F.count("*").alias("n_entries"))


def count_matches(records: DataFrame, entry_counts: DataFrame) -> DataFrame:
    """Return the match count, failure count and last failure time per matched ``name``.

    ``entry_counts`` comes from ``count_entries_per_name``. Both sides are pre-aggregated and their
    counts multiplied, which avoids a many-to-many join.
    """
    failed = record.mentions_failure()
    record_stats = (
        records_with_repo_name(records)
        .groupBy("name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(failed).alias("n_failed"),
            F.max(F.when(failed, F.col("logged_at"))).alias("last_failed_at"),
        )
    )
    return record_stats.join(entry_counts, "name").select(
        "name",
        (F.col("n_records") * F.col("n_entries")).alias("n_pairs"),
        (F.col("n_failed") * F.col("n_entries")).alias("n_failed"),
        "last_failed_at",
    )


def join_logs_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each log record to its matching catalog entries."""
    return list_matches(
        tables.log_records(spark, data_dir), tables.repo_catalog(spark, data_dir)
    )


def catalog_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the CSV export, excluding blank lines and each file's header."""
    per_file = value_counts(
        non_blank_csv_lines(tables.catalog_lines(spark, data_dir)), "csv_file"
    )
    return per_file.agg(total(F.col("n") - 1).alias("n"))


def catalog_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches between the log and the catalog."""
    entry_counts = count_entries_per_name(tables.repo_catalog(spark, data_dir))
    matches = count_matches(tables.log_records(spark, data_dir), entry_counts)
    return matches.agg(total("n_pairs").alias("n"))


def top_failing_catalog_repo(
    spark: SparkSession, data_dir: str, k: int = 1
) -> DataFrame:
    """Return the ``k`` catalog names with the most matches that mention a failure."""
    failures = tables.log_records(spark, data_dir).where(record.mentions_failure())
    matches = count_matches(
        failures, count_entries_per_name(tables.repo_catalog(spark, data_dir))
    )
    return top_k_counts(matches.select("name", F.col("n_pairs").alias("n")), k)
