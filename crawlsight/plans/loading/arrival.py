"""Arrival-order analysis: multiline records, late arrivals and duplicate deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsight.functions import clock
from crawlsight.functions.aggregates import sum_columns
from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.operators.counting import value_counts
from crawlsight.operators.joins import lookup_join
from crawlsight.operators.ordered import running_max
from crawlsight.operators.parsing import parse_records
from crawlsight.schema import RECORD_FIELDS
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize

_LINES_PER_CHUNK = 10_000


def select_trace_lines(lines: DataFrame) -> DataFrame:
    """Select stack frames (tab-indented lines) and the lines that may directly precede one.

    Each chunk of consecutive lines is sorted separately; this is the only shuffle of the full log.
    """
    chunk_window = Window.partitionBy("log_file", _chunk_id()).orderBy("line_id")
    is_candidate = _is_stack_frame() | F.lead(_is_stack_frame(), default=True).over(
        chunk_window
    )
    return lines.withColumn("needed", is_candidate).where("needed").drop("needed")


def assemble_stack_traces(lines: DataFrame, client_tag: str = CLIENT_TAG) -> DataFrame:
    """Return each record followed by stack frames, with the frames concatenated into ``trace``.

    Frames are first concatenated in bounded chunks. Orphan frames, which follow an unparseable
    line, are dropped before the final aggregation, so a long run of them cannot overload one task.
    """
    lines = materialize(select_trace_lines(lines))
    projected = lines.select(
        "log_file",
        "line_id",
        F.when(_is_stack_frame(), F.col("line_text")).alias("text"),
    )
    head_id = F.when(F.col("text").isNull(), F.col("line_id"))
    frames = running_max(
        projected, ["log_file"], ["line_id"], head_id, "head_id"
    ).dropna()
    chunks = frames.groupBy("head_id", _chunk_id().alias("chunk")).agg(
        F.count("*").alias("n_frames"), _concat_in_order("line_id").alias("text")
    )
    chunks = chunks.withColumnRenamed("head_id", "line_id")
    head_lines = lookup_join(
        lines.where(~_is_stack_frame()), chunks, "line_id", "inner"
    )
    return (
        parse_records(head_lines, client_tag)
        .groupBy("line_id", "download_id", "logged_at", "rest")
        .agg(
            F.sum("n_frames").alias("n_frames"),
            _concat_in_order("chunk").alias("trace"),
        )
    )


def measure_lateness(
    lines: DataFrame, late_seconds: int, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Report late counts and maximum lag behind the running max timestamp, per file and client."""
    keys = ["log_file", "download_id"]
    records = materialize(
        parse_records(lines, client_tag).select(*keys, "line_id", "logged_at")
    )
    with_max_time = running_max(
        records, keys, ["line_id"], F.col("logged_at"), "newest_at"
    )
    lag = F.col("newest_at") - F.col("logged_at")
    return with_max_time.groupBy(*keys).agg(
        F.count("*").alias("n_records"),
        F.count_if(lag > clock.seconds(late_seconds)).alias("n_late"),
        clock.interval_seconds(F.max(lag)).alias("max_lag_seconds"),
    )


def count_redeliveries(lines: DataFrame, client_tag: str = CLIENT_TAG) -> DataFrame:
    """Count each file's records, in-file duplicates and distinct records seen in an earlier file.

    Files are ordered by median timestamp, truncated to the minute, and then by name.
    The median is robust to late lines and outlier dates.
    """
    record_counts = materialize(
        value_counts(parse_records(lines, client_tag), "log_file", *RECORD_FIELDS)
    )
    minute = F.col("minute")
    file_window = Window.partitionBy("log_file")
    file_stats = materialize(
        record_counts.groupBy(
            "log_file", clock.period_start("logged_at", clock.MINUTE).alias("minute")
        )
        .agg(F.sum("n").alias("n_records"), F.count("*").alias("n_distinct"))
        .withColumn(
            "share",
            F.sum("n_records").over(file_window.orderBy(minute))
            / F.sum("n_records").over(file_window),
        )
        .groupBy("log_file")
        .agg(
            *sum_columns("n_records", "n_distinct"),
            F.min(F.when(F.col("share") >= 0.5, minute)).alias("median"),
        )
    )
    first_seen_counts = (
        record_counts.join(file_stats, "log_file")
        .groupBy(*RECORD_FIELDS)
        .agg(F.min(F.struct("median", "log_file"))["log_file"].alias("log_file"))
        .groupBy("log_file")
        .agg(F.count("*").alias("n_first"))
    )
    return file_stats.join(first_seen_counts, "log_file", "left").select(
        "log_file",
        "n_records",
        (F.col("n_records") - F.col("n_distinct")).alias("n_repeated_within"),
        (F.col("n_distinct") - F.coalesce("n_first", F.lit(0))).alias("n_seen_before"),
    )


def stitch_multiline_records(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Return each stack trace in the raw log with the record that precedes it."""
    return assemble_stack_traces(tables.log_lines(spark, data_dir), client_tag)


def late_line_report(
    spark: SparkSession,
    data_dir: str,
    late_seconds: int = 300,
    client_tag: str = CLIENT_TAG,
) -> DataFrame:
    """Report late-arriving lines and their maximum lag per file and client."""
    return measure_lateness(tables.log_lines(spark, data_dir), late_seconds, client_tag)


def redelivery_report(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Report duplicate records per file to identify the relays that inflate counts."""
    return count_redeliveries(tables.log_lines(spark, data_dir), client_tag)


def _is_stack_frame() -> Column:
    return F.col("line_text").startswith("\t")


def _chunk_id() -> Column:
    return F.expr(f"line_id div {_LINES_PER_CHUNK}")


def _concat_in_order(order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, "text")))["text"], "\n"
    )
