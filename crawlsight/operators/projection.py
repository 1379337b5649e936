"""Transformations that add derived columns to log records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsight.functions import record, request
from crawlsight.functions.messages import short_name


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines projected expressions into the filter, so a regular expression
    would run once per reference. Emitting the columns from a generator blocks the pushdown.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def filter_not_null(df: DataFrame, column_name: str) -> DataFrame:
    """Keep the rows where an expensive column is not null, evaluating it only once."""
    non_null = compute_once(df, _value=F.col(column_name)).where(
        F.col("_value").isNotNull()
    )
    return non_null.withColumn(column_name, F.col("_value")).drop("_value")


def repo_records(records: DataFrame) -> DataFrame:
    """Return the records that reference a repository, adding it as ``repo``."""
    return compute_once(records, repo=record.repo()).where(F.col("repo") != "")


def api_repo_records(records: DataFrame, stage: str = record.API_STAGE) -> DataFrame:
    """Return the API-stage records that reference a repository, adding it as ``repo``."""
    return repo_records(records.where(record.in_stage(stage)))


def records_with_repo_name(records: DataFrame) -> DataFrame:
    """Return the records that can join to the catalog, adding ``repo`` and its short ``name``."""
    with_name = repo_records(records).withColumn("name", short_name(F.col("repo")))
    return with_name.where(F.col("name") != "")


def api_requests(records: DataFrame) -> DataFrame:
    """Return the request records with their typed fields. Spark prunes any unused fields."""
    return records.where(
        request.is_successful_request() | request.failed()
    ).withColumns(
        {
            "failed": request.failed(),
            "url": request.url(),
            "endpoint": request.extract_endpoint(request.url()),
            "status_code": request.extract_numeric_field("Status code"),
            "api_key": request.extract_text_field("Access"),
            "address": request.extract_text_field("IP"),
            "remaining": request.extract_numeric_field("Remaining"),
            "latency_ms": request.extract_numeric_field("Total", unit=" ms"),
        }
    )
