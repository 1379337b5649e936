"""Coverage reports that reconcile the repository catalog with the crawl log.

Where possible, the log is aggregated by name or repository before it is joined to the catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import record, request
from crawlsight.functions.aggregates import time_range_columns, total, sum_columns
from crawlsight.functions.clock import catalog_time
from crawlsight.functions.messages import repo_in, short_name
from crawlsight.operators.joins import lookup_join
from crawlsight.operators.ordered import previous_value
from crawlsight.operators.projection import api_repo_records, records_with_repo_name
from crawlsight.plans.questions.matches import count_entries_per_name
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize


def measure_coverage(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count entries, records, failures and clients per catalog name, with its last crawl time."""
    traffic = (
        records_with_repo_name(records)
        .groupBy("name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(record.mentions_failure()).alias("n_failed"),
            F.count_distinct("download_id").alias("n_clients"),
            F.max("logged_at").alias("last_at"),
        )
    )
    coverage = count_entries_per_name(catalog).join(traffic, "name", "left")
    return coverage.fillna(0, ["n_records", "n_failed", "n_clients"])


def find_uncatalogued(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the crawled repositories whose name is not in the catalog, with their traffic."""
    traffic = (
        records_with_repo_name(records)
        .groupBy("repo")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("download_id").alias("n_clients"),
            F.max("logged_at").alias("last_at"),
        )
        .withColumn("name", short_name(F.col("repo")))
    )
    return lookup_join(
        traffic, catalog.select("name").distinct(), "name", "left_anti"
    ).drop("name")


def compare_owners(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count matches and records per matched name, and how many agree with the catalog URLs."""
    url_repo = F.regexp_extract("url", r"/repos/([^/]*/[^/]*)\z", 1).alias("repo")
    entry_counts = catalog.groupBy("name", url_repo).agg(
        F.count("*").alias("n_confirming")
    )
    traffic = (
        records_with_repo_name(records)
        .groupBy("name", "repo")
        .agg(F.count("*").alias("n"))
    )
    n_records = F.col("n")
    n_confirming = F.col("n_confirming")
    counts_by_name = (
        traffic.join(entry_counts, ["name", "repo"], "left")
        .groupBy("name")
        .agg(
            total(n_records * n_confirming).alias("n_confirmed_pairs"),
            total(n_records).alias("n_records"),
            total(F.when(n_confirming.isNull(), n_records)).alias("n_foreign_records"),
        )
    )
    return counts_by_name.join(count_entries_per_name(catalog), "name").select(
        "name",
        (F.col("n_records") * F.col("n_entries")).alias("n_pairs"),
        "n_confirmed_pairs",
        "n_records",
        "n_foreign_records",
    )


def compare_languages(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate traffic and failures by language.

    A record counts once for each language that the catalog lists under its repository name.
    """
    traffic = (
        records_with_repo_name(records)
        .groupBy("name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(record.mentions_failure()).alias("n_failed"),
        )
    )
    return (
        traffic.join(catalog.select("name", "language").distinct(), "name")
        .groupBy("language")
        .agg(
            *sum_columns("n_records"),
            F.count("*").alias("n_names"),
            *sum_columns("n_failed")
        )
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_records"))
    )


def catalog_versions(catalog: DataFrame) -> DataFrame:
    """Return one row per ``repo`` (parsed from the URL) and valid ``updated_at``.

    ``is_deleted`` is true if any entry for that version is marked as deleted.
    """
    entries = catalog.select(
        repo_in(F.col("url")).alias("repo"),
        catalog_time(F.col("updated_at")).alias("updated_at"),
        "deleted",
    )
    return (
        entries.where((F.col("repo") != "") & F.col("updated_at").isNotNull())
        .groupBy("repo", "updated_at")
        .agg(F.bool_or(F.col("deleted").eqNullSafe("1")).alias("is_deleted"))
    )


def current_versions(catalog: DataFrame) -> DataFrame:
    """Return the latest ``catalog_versions`` row for each repository."""
    latest = F.max(F.struct("updated_at", "is_deleted")).alias("latest")
    return (
        catalog_versions(catalog).groupBy("repo").agg(latest).select("repo", "latest.*")
    )


def find_stale(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return active catalog repositories with no successful request since their last update."""
    last_fetches = (
        records.where(request.is_successful_request())
        .groupBy(repo_in(request.url()).alias("repo"))
        .agg(F.max("logged_at").alias("last_fetched_at"))
    )
    last_fetched_at = F.col("last_fetched_at")
    active_repos = current_versions(catalog).where("NOT is_deleted").drop("is_deleted")
    return active_repos.join(last_fetches, "repo", "left").where(
        last_fetched_at.isNull() | (last_fetched_at < F.col("updated_at"))
    )


def find_wasted_calls(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the API calls made to each repository while the catalog marked it as deleted.

    This as-of join unions versions and calls into one timeline, which avoids pairing each call
    with every version of its repository. Only repositories that were ever deleted are included.
    """
    versions = catalog_versions(catalog).withColumnRenamed("updated_at", "logged_at")
    ever_deleted = materialize(versions.where("is_deleted").select("repo").distinct())
    calls = api_repo_records(records).select(
        "repo", "logged_at", record.is_api_failure().alias("failed"), "record_id"
    )
    timeline = materialize(
        versions.withColumns({"is_call": F.lit(False), "record_id": F.lit(0)})
        .unionByName(calls.withColumn("is_call", F.lit(True)), allowMissingColumns=True)
        .join(ever_deleted, "repo", "left_semi")
    )
    order_by = ["logged_at", "is_call", "record_id"]
    with_status = previous_value(
        timeline, ["repo"], order_by, F.col("is_deleted"), "was_deleted"
    )
    return (
        with_status.where(F.col("is_call") & F.col("was_deleted"))
        .groupBy("repo")
        .agg(
            F.count("*").alias("n_wasted"),
            F.count_if("failed").alias("n_failed"),
            *time_range_columns()
        )
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl volume and recency for each catalog name, including those never crawled."""
    return measure_coverage(*_log_and_catalog(spark, data_dir))


def uncatalogued_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawled repositories that are missing from the catalog."""
    return find_uncatalogued(*_log_and_catalog(spark, data_dir))


def catalog_owner_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much joining on name without the owner overcounts each catalog name's traffic."""
    return compare_owners(*_log_and_catalog(spark, data_dir))


def language_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traffic and failure rate for each language in the catalog."""
    return compare_languages(*_log_and_catalog(spark, data_dir))


def deleted_repo_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls to repositories that the catalog had already marked as deleted."""
    return find_wasted_calls(*_log_and_catalog(spark, data_dir))


def stale_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog repositories due for a crawl: those not fetched since their last update."""
    return find_stale(*_log_and_catalog(spark, data_dir))


def _log_and_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.log_records(spark, data_dir), tables.repo_catalog(spark, data_dir)
