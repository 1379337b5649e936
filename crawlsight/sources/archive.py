"""Archives raw files as tables of numbered lines, and restores them for jobs that read files.

Archived files can be arbitrarily large, so they are restored as part files for parallel I/O.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.operators.ordered import running_total
from crawlsight.sources import tables
from crawlsight.sources.raw_files import FILE_ID, FILE_NAMES
from crawlsight.sources.scratch import materialize, scratch_folder

CSV_LINES_PER_PART = 500_000

_BOM = "\N{BYTE ORDER MARK}"
_MARKED_LINES_PER_PART = 10_000
# monotonically_increasing_id() starts at a multiple of this value in each partition.
_ROWS_PER_TASK = 1 << 33


def archive_lines(spark: SparkSession, path: str, file_column: str) -> DataFrame:
    """Read the text files under a path and assign line IDs ordered by file, then by position.

    Each task numbers the lines of the file block it reads, so only the blocks need to be sorted.
    """
    block_keys = [file_column, "block_start"]
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias(file_column),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("counter"),
            F.col("value").alias("line_text"),
        )
    )
    blocks = lines.groupBy(*block_keys).agg(
        F.max("counter").alias("last"), F.count("*").alias("size")
    )
    offsets = materialize(
        running_total(blocks, block_keys, F.col("size"), "last_line_id")
    )
    line_id = F.col("last_line_id") - (F.col("last") - F.col("counter"))
    return lines.join(offsets, block_keys).select(
        line_id.alias("line_id"), file_column, "line_text"
    )


def write_lines(
    lines: DataFrame, folder: str, lines_per_file: int = _ROWS_PER_TASK
) -> None:
    """Write ``line_text`` to text files in a new folder, losslessly and without a shuffle."""
    text = F.col("line_text")
    is_first_line = (
        F.monotonically_increasing_id() % _ROWS_PER_TASK % lines_per_file == 0
    )
    escaped_lines = lines.select(
        F.when(
            is_first_line & text.startswith(_BOM), _escape_leading_bom(text)
        ).otherwise(text)
    )
    escaped_lines.write.option("maxRecordsPerFile", lines_per_file).text(folder)


def restore_log_files(lines: DataFrame, folder: str) -> None:
    """Append archived log files to a folder, preserving their names for ``read_log_lines``."""
    file_id = _folder_name("log_file").alias(FILE_ID)
    has_bom = F.col("line_text").startswith(_BOM)
    file_names = lines.select("log_file").distinct().select(file_id, "log_file")
    file_names.write.mode("append").parquet(f"{folder}/{FILE_NAMES}")
    # Any line could end up first in a file, so lines with a leading BOM go in separate parts.
    bom_parts = (
        lines.where(has_bom)
        .groupBy(
            file_id,
            F.expr(f"string(line_id div {_MARKED_LINES_PER_PART})").alias("part"),
        )
        .agg(_escape_leading_bom(F.array_join(F.collect_list("line_text"), "\n")))
    )
    plain_lines = lines.where(~has_bom).select(
        file_id, F.lit("plain").alias("part"), "line_text"
    )
    plain_lines.union(bom_parts).write.mode("append").partitionBy(FILE_ID, "part").text(
        folder
    )


def non_blank_csv_lines(lines: DataFrame) -> DataFrame:
    """Filter out archived CSV lines that are empty or contain only spaces."""
    return lines.where(F.trim("line_text") != "")


def restore_catalog_files(
    lines: DataFrame, folder: str, lines_per_part: int = CSV_LINES_PER_PART
) -> None:
    """Write the archived CSV files to a new folder, repeating each file's header in every part."""
    non_blank_lines = non_blank_csv_lines(lines)
    file_stats = non_blank_lines.groupBy("csv_file").agg(
        F.min("line_id").alias("header_id"),
        F.ceil(F.count("*") / lines_per_part).alias("n_parts"),
    )
    all_parts = F.sequence(F.lit(0), F.col("n_parts") - 1)
    hashed_part = F.array(F.pmod(F.xxhash64("line_id"), F.col("n_parts")))
    parts = F.when(F.col("line_id") == F.col("header_id"), all_parts).otherwise(
        hashed_part
    )
    # Spark's CSV reader treats a line of tabs or other control characters as blank unless quoted.
    text = F.regexp_replace("line_text", r"\A[\x00-\x20]+\z", '"$0"')
    part_lines = non_blank_lines.join(materialize(file_stats), "csv_file").select(
        _folder_name("csv_file").alias("csv_file"),
        F.explode(parts).alias("part"),
        "line_id",
        text.alias("line_text"),
    )
    (
        part_lines.repartition("csv_file", "part")
        .sortWithinPartitions("csv_file", "part", "line_id")
        .drop("line_id")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("csv_file", "part")
        .text(folder)
    )


def restored_log_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the raw log to a scratch folder and return its path. File names are not preserved."""
    folder = scratch_folder(spark, "log-files")
    write_lines(tables.log_lines(spark, data_dir), folder)
    return folder


def restored_catalog_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived catalog export to a scratch folder and return its path."""
    folder = scratch_folder(spark, "catalog-files")
    restore_catalog_files(tables.catalog_lines(spark, data_dir), folder)
    return folder


def _folder_name(file_column: str) -> Column:
    """Hash the file name, which may be too long for a folder name or contain unsafe characters."""
    return F.md5(file_column)


def _escape_leading_bom(text: Column) -> Column:
    """Prepend an extra byte order mark (BOM), since readers strip one from the start of a file."""
    return F.concat(F.lit(_BOM), text)
