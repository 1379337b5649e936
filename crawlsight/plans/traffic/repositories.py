"""Repository popularity across the crawler fleet and how it changes over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsight.functions import clock, record
from crawlsight.operators.counting import top_k_per_group, value_counts
from crawlsight.operators.graphs import page_rank
from crawlsight.operators.ordered import previous_value
from crawlsight.operators.projection import api_repo_records
from crawlsight.operators.sessions import SESSION_GAP_SECONDS
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize


def find_trending(records: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` repositories per date by day-over-day increase in API calls."""
    repo_window = Window.partitionBy("repo").orderBy("log_date")
    is_consecutive = F.datediff("log_date", F.lag("log_date").over(repo_window)) == 1
    gains = (
        value_counts(api_repo_records(records), record.log_date(), "repo")
        .withColumn(
            "n_before",
            F.when(is_consecutive, F.lag("n").over(repo_window)).otherwise(0),
        )
        .withColumn("gain", F.col("n") - F.col("n_before"))
        .where(F.col("gain") > 0)
    )
    top_repos = top_k_per_group(gains, "log_date", [F.desc("gain"), "repo"], k)
    return top_repos.select("log_date", "position", "repo", "n", "n_before", "gain")


def track_discovery(records: DataFrame) -> DataFrame:
    """Count active, new and cumulative distinct repositories per date."""
    daily_repos = api_repo_records(records).select(record.log_date(), "repo").distinct()
    is_first = F.col("log_date") == F.min("log_date").over(Window.partitionBy("repo"))
    daily_counts = (
        daily_repos.withColumn("is_first", is_first)
        .groupBy("log_date")
        .agg(F.count("*").alias("n_active"), F.count_if("is_first").alias("n_new"))
    )
    # The unpartitioned window is safe because there is only one row per date.
    return daily_counts.withColumn(
        "n_known", F.sum("n_new").over(Window.orderBy("log_date"))
    )


def rank_by_crawl_paths(
    records: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Compute PageRank per repository, using client transitions between repositories as edges."""
    calls = materialize(
        api_repo_records(records).select(
            "download_id", "logged_at", "record_id", "repo"
        )
    )
    transitions = previous_value(
        calls,
        ["download_id"],
        ["logged_at", "record_id"],
        F.struct("logged_at", "repo"),
        "before",
    )
    is_same_session = F.col("logged_at") - F.col("before.logged_at") <= clock.seconds(
        gap_seconds
    )
    source = F.when(is_same_session, F.nullif("before.repo", "repo")).alias("source")
    edges = transitions.groupBy(source, F.col("repo").alias("target")).agg(
        F.count("*").alias("weight")
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "repo")


def trending_repos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the fastest-growing repositories for each day."""
    return find_trending(tables.log_records(spark, data_dir), k)


def repo_discovery_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl progress as daily counts of active, new and known repositories."""
    return track_discovery(tables.log_records(spark, data_dir))


def crawl_path_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's centrality in the graph of crawl paths."""
    return rank_by_crawl_paths(tables.log_records(spark, data_dir))
