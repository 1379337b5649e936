"""Individual parsing steps from raw files to typed rows, for debugging dropped lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions.lines import CLIENT_TAG, is_well_formed
from crawlsight.operators.parsing import inspect_lines, parse_records
from crawlsight.sources import tables
from crawlsight.sources.archive import restored_catalog_folder, restored_log_folder
from crawlsight.sources.raw_files import read_catalog, read_log_lines


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the raw log files, as read by the text reader."""
    return read_log_lines(spark, restored_log_folder(spark, data_dir)).select(
        "line_text"
    )


def scan_csv_skip_header(
    spark: SparkSession, data_dir: str, quoted: bool = True
) -> DataFrame:
    """Return every row of the catalog export, as read by the CSV reader."""
    return read_catalog(spark, restored_catalog_folder(spark, data_dir), quoted)


def drop_malformed_lines(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Return the raw lines that match the record format, unchanged."""
    return tables.log_lines(spark, data_dir).where(
        is_well_formed(F.col("line_text"), client_tag)
    )


def extract_log_fields(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Return each well-formed line's five raw fields, timestamp and client ID (null if invalid)."""
    inspected = inspect_lines(tables.log_lines(spark, data_dir), client_tag)
    return inspected.where(F.col("rest").isNotNull()).select(
        "line_id",
        "debug_level",
        "time_text",
        "id_text",
        "retrieval_stage",
        "rest",
        "logged_at",
        "download_id",
    )


def parse_timestamp(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Return the raw and parsed timestamp of each well-formed line."""
    fields = extract_log_fields(spark, data_dir, client_tag)
    return fields.select("line_id", "time_text", "logged_at")


def parse_client_id(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Return the raw and parsed client ID of each well-formed line."""
    fields = extract_log_fields(spark, data_dir, client_tag)
    return fields.select("line_id", "id_text", "download_id")


def type_log_records(
    spark: SparkSession,
    data_dir: str,
    client_tag: str = CLIENT_TAG,
    strict: bool = False,
) -> DataFrame:
    """Parse the raw log into typed records, keeping the source file and line ID."""
    return parse_records(tables.log_lines(spark, data_dir), client_tag, strict)
