"""Streaming counts: leaderboards, hourly volume, key alerts and catalog repository failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlsight.functions import clock, record
from crawlsight.functions.aggregates import sum_columns
from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.operators.counting import top_k_per_group
from crawlsight.operators.parsing import parse_records
from crawlsight.operators.upserts import (
    N_BUCKETS,
    aggregate_combiner,
    overwrite_combiner,
    upsert_by_key,
)
from crawlsight.plans.questions.boards import compute_leaderboards, entry_label
from crawlsight.plans.questions.matches import count_matches, count_entries_per_name
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize, scratch_folder
from crawlsight.sources.stored_table import Batch, StoredTable, read_table
from crawlsight.streaming.feeds import replay_lines, replay_records
from crawlsight.streaming.runner import for_each_batch

ERROR_LEVELS = ("ERROR", "FATAL")


def start_leaderboards(
    records: DataFrame, output_dir: str, interval: str | None = None, k: int = 10
) -> StreamingQuery:
    """Publish the top clients, hours, repositories and failing clients and keys after each batch.

    Counts never decrease, so the new top k come from the previous top k and the updated entries.
    The rest of the state is never read.
    """
    table = StoredTable(records.sparkSession, output_dir)
    merge_max = aggregate_combiner(
        ["board", "number", "text", "entry"], F.max("n").alias("n")
    )

    def publish_top_k(updates: DataFrame, _: Batch) -> None:
        candidates = updates.withColumn("entry", entry_label()).dropna(subset="entry")
        if table.exists:
            candidates = merge_max(table.read().drop("position"), candidates)
        table.publish(
            top_k_per_group(candidates, "board", [F.desc("n"), "number", "text"], k)
        )

    return for_each_batch(
        compute_leaderboards(records), output_dir, publish_top_k, interval
    )


def start_hourly_levels(
    records: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of record, warning and error counts per hour and stage."""
    hour = clock.period_start("logged_at", clock.HOUR).alias("window_start")
    counts = records.groupBy(hour, "retrieval_stage").agg(
        F.count("*").alias("n_records"),
        F.count_if(record.has_level()).alias("n_warn"),
        F.count_if(F.col("debug_level").isin(*ERROR_LEVELS)).alias("n_error"),
    )
    return _upsert_windows(counts, "retrieval_stage", output_dir, interval)


def start_key_alerts(
    records: DataFrame,
    output_dir: str,
    interval: str | None = None,
    min_failures: int = 5,
) -> StreamingQuery:
    """Maintain a table of ten-minute sliding windows in which an access key failed repeatedly."""
    window = F.window("logged_at", "10 minutes", "5 minutes")["start"].alias(
        "window_start"
    )
    alerts = (
        records.where(record.is_key_failure())
        .select("logged_at", record.access_key())
        .groupBy(window, "access_key")
        .agg(F.count("*").alias("n_failed"), F.max("logged_at").alias("last_at"))
        .where(F.col("n_failed") >= min_failures)
    )
    return _upsert_windows(alerts, "access_key", output_dir, interval)


def start_catalog_watch(
    records: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    interval: str | None = None,
    n_buckets: int = N_BUCKETS,
) -> StreamingQuery:
    """Maintain a table of match and failure counts per name in a static catalog."""
    entries = materialize(count_entries_per_name(catalog))
    measures = [
        *sum_columns("n_pairs", "n_failed"),
        F.max("last_failed_at").alias("last_failed_at"),
    ]

    def upsert_matches(df: DataFrame, batch: Batch) -> None:
        upsert_by_key(
            count_matches(df, entries), output_dir, "name", measures, batch, n_buckets
        )

    return for_each_batch(records, output_dir, upsert_matches, interval)


def stream_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the parsed log as a stream and return the top-ten leaderboards."""
    output_dir = scratch_folder(spark, "leaderboards")
    records = replay_records(spark, tables.path(data_dir, "log_records"))
    start_leaderboards(records, output_dir).awaitTermination()
    return read_table(spark, output_dir).select("board", "position", "entry", "n")


def stream_hourly_levels(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Replay the raw log as a stream and return the counts per hour and stage."""
    output_dir = scratch_folder(spark, "hourly-levels")
    records = parse_records(replay_lines(tables.log_lines(spark, data_dir)), client_tag)
    start_hourly_levels(records, output_dir).awaitTermination()
    return read_table(spark, output_dir).drop("window_date")


def stream_failing_key_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the parsed log as a stream and return the alerts for failing access keys."""
    output_dir = scratch_folder(spark, "key-alerts")
    records = replay_records(spark, tables.path(data_dir, "log_records"))
    start_key_alerts(records, output_dir).awaitTermination()
    return read_table(spark, output_dir).drop("window_date")


def stream_catalog_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the parsed log as a stream and return match and failure counts per catalog name."""
    output_dir = scratch_folder(spark, "catalog-failures")
    records = replay_records(spark, tables.path(data_dir, "log_records"))
    catalog = tables.repo_catalog(spark, data_dir)
    start_catalog_watch(records, catalog, output_dir).awaitTermination()
    return read_table(spark, output_dir)


def _upsert_windows(
    counts: DataFrame, key: str, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Upsert the current totals of a windowed aggregation into a date-partitioned table."""
    table = StoredTable(counts.sparkSession, output_dir, ["window_date"])
    updates = counts.withColumn("window_date", F.col("window_start").cast("date"))
    overwrite = overwrite_combiner(["window_start", key])
    # Don't skip replays: the upsert is idempotent, and Spark commits state only if a batch is read.
    return for_each_batch(
        updates, output_dir, lambda df, _: table.merge(df, overwrite), interval
    )
