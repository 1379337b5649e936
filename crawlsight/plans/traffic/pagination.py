"""Finds pages of paginated listings that the crawler has not fetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions.aggregates import total
from crawlsight.operators.ordered import previous_value
from crawlsight.operators.projection import api_requests, compute_once
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize

_PAGE_PARAMETER = r"\A[^?]*+\?(?:(?s:.*?)&)??(page=[^&]*)"


def find_missing_pages(records: DataFrame) -> DataFrame:
    """Return page ranges with no successful request, for listings requested beyond page 1.

    Gaps are derived from the fetched pages around them and never expanded, so even a billion
    missing pages take a single row.
    """
    page, fetched = F.col("page"), F.col("fetched")
    with_previous = previous_value(
        _requested_pages(records), ["listing"], ["page"], F.when(fetched, page), "after"
    )
    return (
        with_previous.groupBy(
            "listing", (F.coalesce("after", F.lit(0)) + 1).alias("first_page")
        )
        .agg(
            F.max(page - fetched.cast("int")).alias("last_page"),
            total(F.when(~fetched, F.col("n_requests"))).alias("n_failed"),
            F.max(page).alias("greatest"),
        )
        .where("first_page <= last_page AND greatest > 1")
        .drop("greatest")
    )


def pagination_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges to refetch because they were skipped or every request failed."""
    return find_missing_pages(tables.log_records(spark, data_dir))


def _requested_pages(records: DataFrame) -> DataFrame:
    """Count requests per ``listing`` and ``page``, setting ``fetched`` if any succeeded."""
    requests = compute_once(
        api_requests(records), parameter=F.regexp_extract("url", _PAGE_PARAMETER, 1)
    )
    page_param = F.col("parameter")
    page_number = F.regexp_extract(page_param, r"\Apage=(\d{1,9})\z", 1).try_cast("int")
    return materialize(
        requests.withColumn("page", F.when(page_param == "", 1).otherwise(page_number))
        .where("page > 0")
        .groupBy(F.substring_index("url", "?", 1).alias("listing"), "page")
        .agg(
            F.count("*").alias("n_requests"),
            F.bool_or(~F.col("failed")).alias("fetched"),
        )
    )
