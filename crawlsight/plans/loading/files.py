"""Load raw logs into typed tables in permissive or strict mode, and quarantine rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import record
from crawlsight.functions.aggregates import sum_columns
from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.operators.parsing import (
    INVALID_REASONS,
    MALFORMED_REASONS,
    inspect_lines,
    parse_records,
    rejected_lines,
)
from crawlsight.operators.projection import api_requests
from crawlsight.sources import tables
from crawlsight.sources.archive import restore_log_files, restored_log_folder
from crawlsight.sources.raw_files import read_log_lines
from crawlsight.sources.scratch import scratch_folder
from crawlsight.sources.stored_table import publish


def read_log_records(
    spark: SparkSession,
    log_dir: str,
    client_tag: str = CLIENT_TAG,
    strict: bool = False,
) -> DataFrame:
    """Parse the raw log files under ``log_dir`` into records with five typed fields."""
    return parse_records(
        read_log_lines(spark, log_dir).select("line_text"), client_tag, strict
    )


def read_client_records(
    spark: SparkSession, log_dir: str, client: int, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Read one client's records, prefiltering lines on the client ID substring before parsing."""
    lines = read_log_lines(spark, log_dir).select("line_text")
    candidate_lines = lines.where(F.col("line_text").contains(f"{abs(client)} -- "))
    return parse_records(candidate_lines, client_tag).where(record.from_client(client))


def load_log_files(
    spark: SparkSession,
    log_dir: str,
    table_dir: str,
    client_tag: str = CLIENT_TAG,
    strict: bool = False,
) -> DataFrame:
    """Parse raw log files and write the records to a typed table.

    With ``strict``, an invalid timestamp or client ID in any well-formed line fails the whole load.
    """
    return publish(read_log_records(spark, log_dir, client_tag, strict), table_dir)


def audit_files(lines: DataFrame, client_tag: str = CLIENT_TAG) -> DataFrame:
    """Return line counts, an ``accepted`` flag and a sample ``offending_line`` per ``log_file``.

    Malformed lines, such as stack traces, are expected noise. A well-formed line with an invalid
    timestamp or client ID indicates a broken writer, so the whole file is rejected.
    """
    is_invalid = F.col("reason").isin(*INVALID_REASONS)
    # Pre-aggregate to shrink the input to the string min(), which needs a sort-based aggregation.
    counts = (
        inspect_lines(lines, client_tag)
        .groupBy(
            "log_file", F.when(is_invalid, F.col("line_text")).alias("offending_line")
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("reason").isin(*MALFORMED_REASONS)).alias("n_malformed"),
            F.count_if(is_invalid).alias("n_invalid"),
        )
    )
    return counts.groupBy("log_file").agg(
        *sum_columns("n_lines", "n_malformed", "n_invalid"),
        (F.sum("n_invalid") == 0).alias("accepted"),
        F.min("offending_line").alias("offending_line"),
    )


def load_sound_files(
    spark: SparkSession, log_dir: str, output_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Load raw log files, rejecting any file that contains an invalid timestamp or client ID.

    Records are written to ``output_dir/records``. The per-file audit, with an offending line for
    each rejected file, is written to ``output_dir/audit`` and returned along with ``n_loaded``.
    """
    lines = read_log_lines(spark, log_dir)
    audit = publish(audit_files(lines, client_tag), f"{output_dir}/audit")
    accepted_lines = lines.join(audit.where("accepted"), "log_file", "left_semi")
    records = publish(
        parse_records(accepted_lines, client_tag), f"{output_dir}/records"
    )
    loaded_counts = records.groupBy("log_file").agg(F.count("*").alias("n_loaded"))
    return audit.join(loaded_counts, "log_file", "left").fillna({"n_loaded": 0})


def quarantine_lines(
    lines: DataFrame, table_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Write each rejected line and its ``reason`` to a quarantine table."""
    return publish(rejected_lines(lines, client_tag), table_dir)


def store_requests(records: DataFrame, table_dir: str) -> DataFrame:
    """Write the typed fields of every request so downstream jobs need not parse messages."""
    requests = api_requests(records).select(
        "record_id",
        "download_id",
        "logged_at",
        "failed",
        "url",
        "endpoint",
        "status_code",
        "api_key",
        "address",
        "remaining",
        "latency_ms",
    )
    return publish(requests, table_dir)


def load_logs(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Load the raw log files into a typed table, dropping unparseable lines."""
    log_dir = restored_log_folder(spark, data_dir)
    return load_log_files(spark, log_dir, scratch_folder(spark, "records"), client_tag)


def load_logs_strict(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Run a strict load and report each file's acceptance status and loaded record count."""
    log_dir = scratch_folder(spark, "log-files")
    restore_log_files(tables.log_lines(spark, data_dir), log_dir)
    audit = load_sound_files(
        spark, log_dir, scratch_folder(spark, "strict-load"), client_tag
    )
    return audit.drop("offending_line")


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Quarantine unparseable raw lines and return them with their rejection reasons."""
    lines = tables.log_lines(spark, data_dir)
    return quarantine_lines(lines, scratch_folder(spark, "quarantine"), client_tag)


def extract_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each request's URL, endpoint, status, key, address, remaining quota and latency."""
    return store_requests(
        tables.log_records(spark, data_dir), scratch_folder(spark, "requests")
    )
