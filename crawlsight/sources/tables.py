"""Readers for the input tables, each a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from crawlsight import schema


def path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw log files, one row per line."""
    return spark.read.schema(schema.LOG_LINES).parquet(path(data_dir, "log_lines"))


def trial_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw log files of a trial release, one row per line."""
    return spark.read.schema(schema.LOG_LINES).parquet(path(data_dir, "trial_lines"))


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed log records."""
    return spark.read.schema(schema.LOG_RECORDS).parquet(path(data_dir, "log_records"))


def catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV catalog export, one row per line."""
    return spark.read.schema(schema.CATALOG_LINES).parquet(
        path(data_dir, "catalog_lines")
    )


def repo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog of repositories of interest."""
    return spark.read.schema(schema.REPO_CATALOG).parquet(
        path(data_dir, "repo_catalog")
    )


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log lookup requests submitted by users."""
    return spark.read.schema(schema.LOOKUP_REQUESTS).parquet(
        path(data_dir, "lookup_requests")
    )
