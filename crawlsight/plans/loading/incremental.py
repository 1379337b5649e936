"""Incrementally loads new log files into stored tables. Runs are restartable and idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import record
from crawlsight.functions.aggregates import sum_columns
from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.operators.parsing import parse_records
from crawlsight.operators.projection import api_repo_records
from crawlsight.operators.upserts import aggregate_combiner
from crawlsight.plans.loading.files import read_log_records
from crawlsight.schema import RECORD_FIELDS
from crawlsight.sources import tables
from crawlsight.sources.archive import restore_log_files
from crawlsight.sources.scratch import scratch_folder
from crawlsight.sources.stored_table import Batch, StoredTable, read_table
from crawlsight.streaming.feeds import log_line_feed
from crawlsight.streaming.runner import for_each_batch


def create_record_table(records: DataFrame, table_dir: str) -> None:
    """Create the date-partitioned record table from an initial load of existing records."""
    table = StoredTable(records.sparkSession, table_dir, ["log_date"])
    table.append(
        _to_table_schema(records.withColumn("log_file", F.lit(None))),
        Batch("first load"),
    )


def append_log_files(
    spark: SparkSession, log_dir: str, table_dir: str, client_tag: str = CLIENT_TAG
) -> None:
    """Append records from unprocessed files in ``log_dir`` to a date-partitioned table.

    Spark's file source tracks processed files in ``table_dir/_checkpoint``. If a run is
    interrupted, the next one replays the same files with the same batch ID, which the table
    commits only once. Appended records have ``log_file`` set and a null ``record_id``.
    """
    table = StoredTable(spark, table_dir, ["log_date"])
    records = parse_records(log_line_feed(spark, log_dir), client_tag)
    rows = _to_table_schema(records.withColumn("record_id", F.lit(None)))
    for_each_batch(rows, table_dir, table.append).awaitTermination()


def merge_repo_counts(records: DataFrame, table_dir: str, batch: Batch) -> DataFrame:
    """Idempotently merge a batch of records into the stored counts per date and repository.

    Only the date partitions present in the batch are rewritten.
    """
    counts = (
        api_repo_records(records)
        .groupBy(record.log_date(), "repo")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(record.is_api_failure()).alias("n_failed"),
            F.max("logged_at").alias("last_at"),
        )
    )
    combiner = aggregate_combiner(
        ["log_date", "repo"],
        *sum_columns("n_records", "n_failed"),
        F.max("last_at").alias("last_at"),
    )
    table = StoredTable(records.sparkSession, table_dir, ["log_date"])
    return table.merge(counts, combiner, batch).read()


def count_log_files(
    spark: SparkSession,
    log_dir: str,
    table_dir: str,
    batch: str,
    client_tag: str = CLIENT_TAG,
) -> DataFrame:
    """Idempotently merge a named batch of raw log files into the daily counts per repository."""
    return merge_repo_counts(
        read_log_records(spark, log_dir, client_tag), table_dir, Batch(batch)
    )


def append_new_log_files(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Append the raw log files to the typed log and count existing and new records per date.

    The first run loads the backlog. The last file is then added to the same directory and
    picked up by a second run.
    """
    log_dir = scratch_folder(spark, "inbox")
    table_dir = scratch_folder(spark, "records")
    create_record_table(tables.log_records(spark, data_dir), table_dir)
    lines = tables.log_lines(spark, data_dir)
    last_file = lines.select("log_file").distinct().agg(F.max("log_file")).scalar()
    is_last_file = F.col("log_file") == last_file
    for file_filter in (~is_last_file, is_last_file):
        restore_log_files(lines.where(file_filter), log_dir)
        append_log_files(spark, log_dir, table_dir, client_tag)
    return (
        read_table(spark, table_dir)
        .groupBy("log_date")
        .agg(
            F.count_if(F.col("log_file").isNull()).alias("n_stored"),
            F.count("log_file").alias("n_appended"),
            F.count_distinct("download_id").alias("n_clients"),
        )
    )


def merge_daily_repo_counts(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Compute daily counts per repository from the typed log, then merge in the raw log."""
    table_dir = scratch_folder(spark, "daily-repo-counts")
    merge_repo_counts(
        tables.log_records(spark, data_dir), table_dir, Batch("log_records")
    )
    new_records = parse_records(tables.log_lines(spark, data_dir), client_tag)
    return merge_repo_counts(new_records, table_dir, Batch("log_lines"))


def _to_table_schema(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("record_id").cast("bigint"),
        *RECORD_FIELDS,
        F.col("log_file").cast("string"),
        record.log_date(),
    )
