"""API key reports based on failed requests. Successful requests do not log their key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import request
from crawlsight.functions.aggregates import most_frequent, time_range_columns, total
from crawlsight.operators.graphs import connected_components
from crawlsight.operators.joins import lookup_join
from crawlsight.operators.projection import api_requests, filter_not_null
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize


def summarize_key_failures(records: DataFrame) -> DataFrame:
    """Summarize failures per key: counts by type, distinct clients and addresses, and time range."""
    status = F.col("status_code")
    client_id = F.col("download_id")
    count_conditions = {
        "n_failed": F.lit(True),
        "n_unauthorized": status == 401,
        "n_out_of_quota": (status == 403) & (F.col("remaining") == 0),
    }
    dimensions = ["download_id", "address", "status_code"]
    counts_by_dimension = (
        _failures_with_api_key(records)
        .withColumns(count_conditions)
        .groupingSets(
            [["api_key", dimension] for dimension in dimensions], "api_key", *dimensions
        )
        .agg(
            *(F.count_if(name).alias(name) for name in count_conditions),
            *time_range_columns(),
        )
    )
    return counts_by_dimension.groupBy("api_key").agg(
        *(
            total(F.when(client_id.isNotNull(), F.col(name))).alias(name)
            for name in count_conditions
        ),
        F.count(client_id).alias("n_clients"),
        F.count("address").alias("n_addresses"),
        most_frequent(status, F.col("n_failed")).alias("top_status"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def group_by_shared_keys(records: DataFrame) -> DataFrame:
    """Assign each client to a group connected by shared keys, with its client and key counts.

    Each key adds edges only from its clients to the one with the smallest id. This gives the same
    connected components as an edge between every pair.
    """
    client_keys = materialize(
        _failures_with_api_key(records).select("download_id", "api_key").distinct()
    )
    hubs = materialize(
        client_keys.groupBy("api_key").agg(F.min("download_id").alias("target"))
    )
    edges = client_keys.withColumnRenamed("download_id", "source").join(hubs, "api_key")
    members = connected_components(edges).toDF("download_id", "group_id")
    keys_per_hub = hubs.groupBy(F.col("target").alias("download_id")).count()
    group_stats = (
        members.join(keys_per_hub, "download_id", "left")
        .groupBy("group_id")
        .agg(F.count("*").alias("n_clients"), total("count").alias("n_keys"))
    )
    with_stats = lookup_join(members, group_stats, "group_id", "inner")
    return with_stats.select("download_id", "group_id", "n_clients", "n_keys")


def access_key_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures per API key to distinguish revoked keys from exhausted ones."""
    return summarize_key_failures(tables.log_records(spark, data_dir))


def key_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of clients that compete for quota by sharing keys, directly or transitively."""
    return group_by_shared_keys(tables.log_records(spark, data_dir))


def _failures_with_api_key(records: DataFrame) -> DataFrame:
    return filter_not_null(api_requests(records.where(request.failed())), "api_key")
