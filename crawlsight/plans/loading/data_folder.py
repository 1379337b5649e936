"""Import raw files into a data directory as the input tables for all queries."""

from pyspark.sql import SparkSession

from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.operators.parsing import parse_records
from crawlsight.schema import LOG_LINES
from crawlsight.sources import tables
from crawlsight.sources.archive import archive_lines
from crawlsight.sources.raw_files import read_catalog


def import_files(
    spark: SparkSession,
    log_dir: str,
    catalog_dir: str,
    data_dir: str,
    new_log_dir: str | None = None,
    new_catalog_dir: str | None = None,
    trial_dir: str | None = None,
    client_tag: str = CLIENT_TAG,
) -> None:
    """Write raw log and catalog files to a new data directory as typed tables and line archives.

    Historical logs go to ``log_records``, new logs to ``log_lines`` and trial release logs to
    ``trial_lines``; the last two are empty if their directory is omitted. ``new_catalog_dir``
    defaults to ``catalog_dir``, since merging the same export is a no-op.
    """
    historical_lines = archive_lines(spark, log_dir, "log_file").select(
        "line_id", "line_text"
    )
    output_tables = {
        "log_records": parse_records(historical_lines, client_tag).withColumnRenamed(
            "line_id", "record_id"
        ),
        "repo_catalog": read_catalog(spark, catalog_dir),
        "catalog_lines": archive_lines(
            spark, new_catalog_dir or catalog_dir, "csv_file"
        ),
    }
    empty_df = spark.createDataFrame([], LOG_LINES)
    for name, source_dir in (("log_lines", new_log_dir), ("trial_lines", trial_dir)):
        output_tables[name] = (
            archive_lines(spark, source_dir, "log_file") if source_dir else empty_df
        )
    for name, df in output_tables.items():
        df.write.parquet(tables.path(data_dir, name))
