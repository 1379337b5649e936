"""Readers for raw crawler logs and CSV catalog exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight import schema
from crawlsight.sources.filesystem import Folder

FILE_ID = "file_id"
FILE_NAMES = "_archive/names"

# Spark fails on a line with more fields than this, even though only nine are kept.
_MAX_CSV_FIELDS = 1_000_000


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files under a path or glob as one ``(log_file, line_text)`` row per line.

    ``log_file`` is the file path. Logs restored from an archive are stored as part files, with one
    subfolder per original file. Their names come from a sidecar lookup table.
    """
    line_text = F.col("value").alias("line_text")
    if Folder(spark, path).count(f"{FILE_ID}=*"):
        part_lines = spark.read.schema(f"value string, {FILE_ID} string").text(path)
        file_names = spark.read.parquet(f"{path}/{FILE_NAMES}").distinct()
        return part_lines.join(file_names, FILE_ID, "left").select(
            "log_file", line_text
        )
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(F.col("_metadata.file_path").alias("log_file"), line_text)


def read_catalog(spark: SparkSession, path: str, quoted: bool = True) -> DataFrame:
    """Read CSV catalog exports as nine string columns, mapped by position.

    Blank lines and each file's header (first non-blank line) are skipped. Empty and missing fields
    are null and extra fields are ignored. If ``quoted`` is false, every comma is a delimiter.
    """
    return spark.read.csv(
        path,
        schema=schema.REPO_CATALOG,
        header=True,
        quote='"' if quoted else "",
        escape='"',
        charToEscapeQuoteEscaping='"',
        maxColumns=_MAX_CSV_FIELDS,
        mode="PERMISSIVE",
        recursiveFileLookup=True,
    )
