"""Fork families: groups of repositories that descend from the same root repository."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import record
from crawlsight.functions.aggregates import sum_columns
from crawlsight.functions.messages import repo_in
from crawlsight.operators.graphs import find_roots
from crawlsight.operators.joins import lookup_join
from crawlsight.operators.projection import api_repo_records
from crawlsight.sources import tables


def resolve_fork_roots(catalog: DataFrame) -> DataFrame:
    """Resolve each ``id`` to its family's ``root_id``, with ``depth`` and a ``root_listed`` flag.

    If an id has conflicting parents, the smallest is used. All three columns are null for an id
    whose ancestry contains a cycle.
    """
    entries = catalog.where(F.col("id").isNotNull())
    listed_nodes = entries.select(
        F.col("id").alias("node"), F.col("forked_from").alias("parent"), "id"
    )
    parent_nodes = entries.select(F.col("forked_from").alias("node")).dropna()
    forest = (
        listed_nodes.unionByName(parent_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("parent").alias("parent"), (F.count("id") > 0).alias("root_listed"))
    )
    is_unlisted_parent = F.col("depth").eqNullSafe(0) & ~F.col("root_listed")
    resolved = find_roots(forest).where(~is_unlisted_parent)
    return resolved.select(
        F.col("node").alias("id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        "root_listed",
    )


def aggregate_family_traffic(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each fork family's catalog members and the API calls and failures for their URLs."""
    members = resolve_fork_roots(catalog).select("id", "root_id").dropna()
    catalog_repos = catalog.select("id", repo_in(F.col("url")).alias("repo"))
    family_repos = (
        catalog_repos.join(members, "id").select("root_id", "repo").distinct()
    )
    repo_traffic = (
        api_repo_records(records)
        .groupBy("repo")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(record.is_api_failure()).alias("n_failed"),
        )
    )
    family_traffic = (
        lookup_join(family_repos, repo_traffic, "repo", "inner")
        .groupBy("root_id")
        .agg(*sum_columns("n_records", "n_failed"))
    )
    family_sizes = members.groupBy("root_id").agg(F.count("*").alias("n_members"))
    return family_sizes.join(family_traffic, "root_id", "left").fillna(0)


def fork_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fork root of each catalog repository."""
    return resolve_fork_roots(tables.repo_catalog(spark, data_dir))


def fork_family_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up API traffic by fork family."""
    records = tables.log_records(spark, data_dir)
    return aggregate_family_traffic(records, tables.repo_catalog(spark, data_dir))
