"""Applies log retention by rolling up expired low-severity records into hourly counts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import clock
from crawlsight.functions.aggregates import sum_columns
from crawlsight.operators.upserts import aggregate_combiner
from crawlsight.plans.loading.incremental import create_record_table
from crawlsight.sources import tables
from crawlsight.sources.scratch import scratch_folder
from crawlsight.sources.stored_table import Batch, StoredTable, read_table

RETAINED_LEVELS = ("WARN", "ERROR", "FATAL")
CUTOFFS = (datetime(2024, 2, 27, 12, 30), datetime(2024, 3, 1))

_GROUP_KEYS = ["hour_start", "download_id", "retrieval_stage", "debug_level"]
_SOURCE = "retention"


def expire_records(
    spark: SparkSession, table_dir: str, summary_dir: str, cutoff: datetime
) -> None:
    """Roll up low-severity records older than ``cutoff`` into the summary table and delete them.

    Warnings and errors are retained. Only date partitions with expired records are rewritten.
    Counts are staged before the delete and merged after it. The delete and merge share a batch
    ID, so the next run completes an interrupted one even if its cutoff differs.
    """
    record_table = StoredTable(spark, table_dir)
    summary_table = StoredTable(spark, summary_dir, ["log_date"])
    staging_table = StoredTable(spark, f"{summary_dir}/set-aside")

    def merge_staged_counts() -> None:
        last_batch = Batch(_SOURCE, record_table.last_batch(_SOURCE))
        if not summary_table.includes(last_batch):
            combiner = aggregate_combiner(
                ["log_date", *_GROUP_KEYS], *sum_columns("n_folded")
            )
            summary_table.merge(staging_table.read(), combiner, last_batch)

    merge_staged_counts()
    expired = (F.col("logged_at") < clock.timestamp_literal(cutoff)) & ~F.col(
        "debug_level"
    ).isin(*RETAINED_LEVELS)
    candidates = record_table.read(
        {d for d in record_table.partitions if d <= cutoff.date().isoformat()}
    )
    counts = (
        _with_hour_start(candidates.where(expired))
        .groupBy("log_date", *_GROUP_KEYS)
        .agg(F.count("*").alias("n_folded"))
    )
    partitions = record_table.partitions_of(staging_table.publish(counts).read())
    batch = Batch(_SOURCE, record_table.last_batch(_SOURCE) + 1)
    record_table.append(
        record_table.read(partitions).where(~expired), batch, replacing=partitions
    )
    merge_staged_counts()


def describe_retention(
    spark: SparkSession, table_dir: str, summary_dir: str
) -> DataFrame:
    """Summarize retention per hour, client, stage and level.

    Reports the retained record count, their total message length and the rolled-up record count.
    """
    retained = _with_hour_start(read_table(spark, table_dir)).select(
        *_GROUP_KEYS, F.lit(1).alias("n_kept"), F.length("rest").alias("kept_chars")
    )
    combined = retained.unionByName(
        read_table(spark, summary_dir), allowMissingColumns=True
    )
    return combined.groupBy(*_GROUP_KEYS).agg(
        *sum_columns("n_kept", "n_folded", "kept_chars")
    )


def apply_log_retention(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Apply each retention cutoff to a stored copy of the typed log and summarize the result."""
    table_dir = scratch_folder(spark, "records")
    summary_dir = scratch_folder(spark, "summary")
    create_record_table(tables.log_records(spark, data_dir), table_dir)
    for cutoff in cutoffs:
        expire_records(spark, table_dir, summary_dir, cutoff)
    return describe_retention(spark, table_dir, summary_dir)


def _with_hour_start(records: DataFrame) -> DataFrame:
    return records.withColumn("hour_start", clock.period_start("logged_at", clock.HOUR))
