"""Streaming file sources, and replays of stored tables for backfills."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from crawlsight import schema
from crawlsight.sources.archive import write_lines
from crawlsight.sources.scratch import scratch_folder

REPLAY_BATCHES = 3

_MIN_ROWS_PER_TASK = 20_000


def log_line_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``log_file`` and ``line_text`` from text files that land atomically in a folder."""
    lines = _file_reader(spark, files_per_batch).text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("value").alias("line_text"),
    )


def record_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream parsed records from Parquet files that land atomically in a folder."""
    return (
        _file_reader(spark, files_per_batch).schema(schema.LOG_RECORDS).parquet(folder)
    )


def replay_lines(lines: DataFrame) -> DataFrame:
    """Replay a table of raw lines as a stream of text files."""
    spark = lines.sparkSession
    folder = scratch_folder(lines.sparkSession, "replay")
    write_lines(lines, folder, _rows_per_file(lines))
    return log_line_feed(
        spark, folder, math.ceil(_count_files(spark, folder) / REPLAY_BATCHES)
    )


def replay_records(spark: SparkSession, path: str) -> DataFrame:
    """Replay a Parquet table of records as a stream, copying it only if it has too few files."""
    if _count_files(spark, path) < REPLAY_BATCHES:
        records = spark.read.schema(schema.LOG_RECORDS).parquet(
            path, recursiveFileLookup=True
        )
        path = scratch_folder(spark, "replay")
        records.write.option("maxRecordsPerFile", _rows_per_file(records)).parquet(path)
    return record_feed(
        spark, path, math.ceil(_count_files(spark, path) / REPLAY_BATCHES)
    )


def _file_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _count_files(spark: SparkSession, folder: str) -> int:
    """Count data files recursively, using Spark's file listing."""
    return len(spark.read.text(folder, recursiveFileLookup=True).inputFiles())


def _rows_per_file(df: DataFrame) -> int:
    """Choose a per-file row limit that yields several micro-batches with several tasks each."""
    rows_per_batch = math.ceil(df.count() / REPLAY_BATCHES)
    rows_per_core = math.ceil(
        rows_per_batch / df.sparkSession.sparkContext.defaultParallelism
    )
    return max(min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_TASK)), 1)
