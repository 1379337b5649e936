"""Incremental sessionization by client. Late records can extend or merge existing sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlsight.functions import clock
from crawlsight.functions.aggregates import sum_columns
from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.operators.parsing import parse_records
from crawlsight.operators.sessions import SESSION_GAP_SECONDS, merge_spans
from crawlsight.plans.traffic.clients import client_spans
from crawlsight.sources import tables
from crawlsight.sources.scratch import cached, scratch_folder
from crawlsight.sources.stored_table import Batch, StoredTable, read_table
from crawlsight.streaming.feeds import replay_lines
from crawlsight.streaming.runner import for_each_batch


def start_sessions(
    records: DataFrame,
    output_dir: str,
    interval: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain a table of sessions, including open ones, partitioned by end date.

    Each batch is aggregated into spans and merged with the stored sessions that end late enough to
    fall within the gap. Spark's session windows would keep a client's entire history in one task.
    """
    table = StoredTable(records.sparkSession, output_dir, ["end_date"])
    earliest_end = F.min("started_at") - clock.seconds(gap_seconds)

    def update_sessions(batch_df: DataFrame, batch: Batch) -> None:
        with cached(client_spans(batch_df, gap_seconds).drop("period")) as spans_df:
            affected_partitions = set()
            if table.exists:
                (min_date,) = spans_df.agg(
                    earliest_end.cast("date").cast("string")
                ).first()
                affected_partitions = {
                    date for date in table.partitions if min_date and date >= min_date
                }
                spans_df = spans_df.unionByName(
                    table.read(affected_partitions).drop("end_date")
                )
            sessions_df = merge_spans(
                spans_df,
                ["download_id"],
                gap_seconds,
                *sum_columns("n_records", "n_failed")
            )
            output_df = sessions_df.withColumn(
                "end_date", F.col("ended_at").cast("date")
            )
            table.append(
                output_df.hint("rebalance", "end_date"),
                batch,
                replacing=affected_partitions,
            )

    return for_each_batch(records, output_dir, update_sessions, interval)


def stream_client_sessions(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Replay the raw log as a stream and return each client's sessions."""
    output_dir = scratch_folder(spark, "sessions")
    records = parse_records(replay_lines(tables.log_lines(spark, data_dir)), client_tag)
    start_sessions(records, output_dir).awaitTermination()
    return read_table(spark, output_dir).drop("end_date")
