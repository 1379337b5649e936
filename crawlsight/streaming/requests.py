"""Streaming tables of request outcomes: per-repository status and a retry queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlsight.functions import clock
from crawlsight.functions.aggregates import sum_columns
from crawlsight.operators.projection import api_requests, repo_records
from crawlsight.operators.sessions import activity_spans, span_period
from crawlsight.operators.upserts import N_BUCKETS, upsert_by_key
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize, scratch_folder
from crawlsight.sources.stored_table import Batch, StoredTable, read_table
from crawlsight.streaming.feeds import replay_records
from crawlsight.streaming.hours import HOUR, BatchTimeRanges, partition_by_hour
from crawlsight.streaming.runner import for_each_batch

_FETCH_KEYS = ["download_id", "url"]
# Maps status table columns to their source fields in the latest request.
_LATEST_COLUMNS = {
    "last_at": "logged_at",
    "_last_record_id": "record_id",
    "last_client": "download_id",
    "last_failed": "failed",
    "last_status": "status_code",
}


def start_repo_status(
    records: DataFrame,
    output_dir: str,
    interval: str | None = None,
    n_buckets: int = N_BUCKETS,
) -> StreamingQuery:
    """Upsert each repository's latest request and request count into a table."""
    latest = F.max(F.struct(*_LATEST_COLUMNS))
    agg_exprs = [
        *(latest[name].alias(name) for name in _LATEST_COLUMNS),
        *sum_columns("n_requests"),
    ]

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        updates_df = batch_df.groupBy("repo").agg(*agg_exprs)
        upsert_by_key(updates_df, output_dir, "repo", agg_exprs, batch, n_buckets)

    outcomes_df = repo_records(api_requests(records)).select(
        "repo", *_LATEST_COLUMNS.values(), F.lit(1)
    )
    return for_each_batch(
        outcomes_df.toDF("repo", *_LATEST_COLUMNS, "n_requests"),
        output_dir,
        upsert_batch,
        interval,
    )


def start_retry_queue(
    records: DataFrame,
    output_dir: str,
    interval: str | None = None,
    grace_seconds: int = 600,
) -> StreamingQuery:
    """Maintain ``output_dir/queue``: failed requests with no successful retry by the same client.

    A failure is queued immediately and removed once a success within the grace period arrives.
    Records can arrive out of order, so successes are persisted in ``output_dir/successes``. Each
    batch joins its failures to the stored successes in its time ranges, and its successes to the
    queue. Only the hourly partitions with removed failures are rewritten.
    """
    queue = StoredTable(records.sparkSession, f"{output_dir}/queue", [HOUR])
    successes = StoredTable(records.sparkSession, f"{output_dir}/successes", [HOUR])

    def update_queue(batch_df: DataFrame, batch: Batch) -> None:
        requests_df = materialize(batch_df)
        time_ranges = BatchTimeRanges(requests_df, grace_seconds)
        spans_df = activity_spans(
            requests_df.where("NOT failed"), _FETCH_KEYS, grace_seconds
        )
        successes.append(partition_by_hour(spans_df, "period"), batch)
        failures_df = requests_df.where("failed").drop("failed")
        affected_partitions = set()
        recovered_df = _find_recovered_failures(
            failures_df, time_ranges.read(successes, "period").drop(HOUR), grace_seconds
        )
        pending_df = failures_df.join(recovered_df, "record_id", "left_anti")
        if queue.exists:
            dequeued_df = materialize(
                _find_recovered_failures(
                    time_ranges.read(queue, "logged_at"), spans_df, grace_seconds
                )
            )
            affected_partitions = queue.partitions_of(dequeued_df)
            retained_df = queue.read(affected_partitions).join(
                dequeued_df, "record_id", "left_anti"
            )
            pending_df = pending_df.unionByName(retained_df.drop(HOUR))
        queue.append(
            partition_by_hour(pending_df, "logged_at"),
            batch,
            replacing=affected_partitions,
        )

    outcomes_df = api_requests(records).select(
        "record_id", "download_id", "logged_at", "url", "failed"
    )
    return for_each_batch(outcomes_df, output_dir, update_queue, interval)


def stream_repo_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the typed log as a stream and return each repository's latest request outcome."""
    output_dir = scratch_folder(spark, "repo-status")
    records = replay_records(spark, tables.path(data_dir, "log_records"))
    start_repo_status(records, output_dir).awaitTermination()
    return read_table(spark, output_dir)


def stream_unrecovered_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the typed log as a stream and return the final retry queue."""
    output_dir = scratch_folder(spark, "retries")
    records = replay_records(spark, tables.path(data_dir, "log_records"))
    start_retry_queue(records, output_dir).awaitTermination()
    return read_table(spark, f"{output_dir}/queue")


def _find_recovered_failures(
    failures_df: DataFrame, success_spans_df: DataFrame, grace_seconds: int
) -> DataFrame:
    """Return failures followed by a success for the same client and URL within the grace period.

    Successes are pre-aggregated into one span per period of ``grace_seconds``, so each failure
    joins to at most two spans regardless of the number of successes.
    """
    failed_at = F.col("logged_at")
    period = F.col("period")
    grace = clock.seconds(grace_seconds)
    return (
        failures_df.select("*", span_period(grace_seconds))
        .withColumn("period", F.explode(F.array(period, period + grace)))
        .join(success_spans_df, [*_FETCH_KEYS, "period"])
        .where(
            (F.col("ended_at") >= failed_at)
            & (F.col("started_at") <= failed_at + grace)
        )
        .select(failures_df.columns)
    )
