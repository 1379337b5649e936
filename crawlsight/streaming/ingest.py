"""Streaming ingestion of raw log lines into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.operators.parsing import parse_records, records_and_rejects
from crawlsight.schema import RECORD_FIELDS
from crawlsight.sources import tables
from crawlsight.sources.scratch import cached, materialize, scratch_folder
from crawlsight.sources.stored_table import Batch, StoredTable, read_table
from crawlsight.streaming.feeds import replay_lines
from crawlsight.streaming.hours import HOUR, BatchTimeRanges, partition_by_hour
from crawlsight.streaming.runner import for_each_batch


def start_loading(
    lines: DataFrame,
    output_dir: str,
    interval: str | None = None,
    client_tag: str = CLIENT_TAG,
) -> StreamingQuery:
    """Append valid records to ``output_dir/records`` and rejects to ``output_dir/quarantine``."""
    records = StoredTable(lines.sparkSession, f"{output_dir}/records")
    quarantine = StoredTable(lines.sparkSession, f"{output_dir}/quarantine")

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(records_and_rejects(batch_df, client_tag)) as parsed_df:
            is_valid = F.col("reason").isNull()
            records.append(parsed_df.where(is_valid).select(*RECORD_FIELDS), batch)
            quarantine.append(parsed_df.where(~is_valid).drop(*RECORD_FIELDS), batch)

    return for_each_batch(lines, output_dir, load_batch, interval)


def start_deduplicating(
    records: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated records to a table, with no limit on how late a duplicate can arrive.

    The output table serves as the deduplication state. Each batch reads only the SHA-256 digests
    of the existing rows within its time ranges.
    """
    table = StoredTable(records.sparkSession, output_dir, [HOUR])

    def append_new_records(batch_df: DataFrame, batch: Batch) -> None:
        new_df = materialize(batch_df.distinct())
        if table.exists:
            # This join order lets Spark broadcast a small batch and avoids shuffling existing rows.
            existing_df = BatchTimeRanges(new_df).read(table, "logged_at")
            duplicates_df = existing_df.join(new_df, "_digest", "left_semi")
            new_df = new_df.join(duplicates_df, "_digest", "left_anti")
        table.append(partition_by_hour(new_df, "logged_at"), batch)

    record_json = F.to_json(
        F.array(*(F.col(name).cast("string") for name in RECORD_FIELDS))
    )
    hashed_df = records.select(
        *RECORD_FIELDS, F.unhex(F.sha2(record_json, 256)).alias("_digest")
    )
    return for_each_batch(hashed_df, output_dir, append_new_records, interval)


def stream_load_logs(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Replay the raw log as a stream and return the typed records."""
    output_dir = scratch_folder(spark, "streamed-load")
    lines = replay_lines(tables.log_lines(spark, data_dir))
    start_loading(lines, output_dir, client_tag=client_tag).awaitTermination()
    return read_table(spark, f"{output_dir}/records")


def stream_drop_redelivered(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Replay the raw log as a stream and deduplicate records redelivered by relays."""
    output_dir = scratch_folder(spark, "first-deliveries")
    records = parse_records(replay_lines(tables.log_lines(spark, data_dir)), client_tag)
    start_deduplicating(records, output_dir).awaitTermination()
    return read_table(spark, output_dir)
