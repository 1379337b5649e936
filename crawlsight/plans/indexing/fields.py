"""Jobs that build, query and refresh inverted indexes on record fields."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import record
from crawlsight.functions.aggregates import time_range_columns
from crawlsight.functions.lines import CLIENT_TAG, client_number
from crawlsight.operators.inverted_index import InvertedIndex
from crawlsight.operators.joins import lookup_join
from crawlsight.operators.parsing import parse_records
from crawlsight.plans.loading.files import read_log_records
from crawlsight.plans.questions.log import DEFAULT_CLIENT, count_repos
from crawlsight.sources import tables
from crawlsight.sources.scratch import scratch_folder
from crawlsight.sources.stored_table import Batch

LOOKUP_FIELDS = ("download_id", "debug_level", "retrieval_stage", "repo")


def describe_index(index: InvertedIndex) -> DataFrame:
    """Return the record count, time range and total message length for each indexed value."""
    return (
        index.records()
        .groupBy(index.field)
        .agg(
            F.count("*").alias("n_records"),
            *time_range_columns(),
            F.sum(F.length("rest")).alias("rest_chars"),
        )
    )


def index_log_files(
    spark: SparkSession,
    log_dir: str,
    index_dir: str,
    field: str = "download_id",
    dated: bool = False,
    client_tag: str = CLIENT_TAG,
) -> DataFrame:
    """Index raw log files on any record field or ``repo``, and return the index statistics."""
    records = _with_index_field(read_log_records(spark, log_dir, client_tag), field)
    return describe_index(InvertedIndex.build(records, field, index_dir, dated=dated))


def add_to_index(
    spark: SparkSession,
    log_dir: str,
    index_dir: str,
    batch: str,
    keep_from: datetime | None = None,
    client_tag: str = CLIENT_TAG,
) -> None:
    """Idempotently append a named batch of raw log files to an index and expire old records."""
    index = InvertedIndex(spark, index_dir)
    records = _with_index_field(
        read_log_records(spark, log_dir, client_tag), index.field
    )
    index.refresh(records, Batch(batch), keep_from)


def look_up(spark: SparkSession, index_dir: str, value: str) -> DataFrame:
    """Fetch the records matching ``value`` from a stored index."""
    return InvertedIndex(spark, index_dir).lookup(value)


def count_indexed_repos(spark: SparkSession, index_dir: str, value: str) -> DataFrame:
    """Count the records and distinct repositories for ``value`` in a stored index."""
    return count_repos(look_up(spark, index_dir, value))


def build_lookup_indexes(
    records: DataFrame,
    index_dir: str,
    columns: Sequence[str] = ("record_id", "logged_at"),
) -> list[InvertedIndex]:
    """Build an index covering ``columns`` for each of ``LOOKUP_FIELDS``, one per subdirectory."""
    return [
        InvertedIndex.build(
            _with_index_field(records, field).select(*dict.fromkeys([field, *columns])),
            field,
            f"{index_dir}/{field}",
        )
        for field in LOOKUP_FIELDS
    ]


def normalized_lookup_value() -> Column:
    """Normalize ``wanted`` to the indexed value's string form, e.g. client ``022`` to ``22``."""
    raw_value = F.col("wanted")
    client_id = client_number(raw_value).cast("string")
    return F.when(F.col("field_name") == "download_id", client_id).otherwise(raw_value)


def run_lookups(lookups: DataFrame, indexes: Iterable[InvertedIndex]) -> DataFrame:
    """Return the match count and time range for each lookup on an indexed field.

    Each value is aggregated once, regardless of how many lookups or records share it.
    """
    indexes_by_field = {index.field: index for index in indexes}
    field = F.col("field_name")
    queries = lookups.where(field.isin(*indexes_by_field)).withColumn(
        "wanted", normalized_lookup_value()
    )
    n_records = F.count("*").alias("n_records")
    summaries = (
        index.summarize(
            queries.where(field == name).select("wanted"),
            n_records,
            *time_range_columns(),
        )
        .withColumns({"field_name": F.lit(name), "wanted": F.col(name).cast("string")})
        .drop(name)
        for name, index in indexes_by_field.items()
    )
    results = lookup_join(
        queries, reduce(DataFrame.unionByName, summaries), ["field_name", "wanted"]
    )
    return results.fillna({"n_records": 0}).select(
        "lookup_id", "n_records", "first_at", "last_at"
    )


def build_inverted_index(
    spark: SparkSession, data_dir: str, field: str = "download_id"
) -> DataFrame:
    """Index the full log on ``field`` and return statistics for each value."""
    return describe_index(_build_log_index(spark, data_dir, field))


def index_lookup(
    spark: SparkSession,
    data_dir: str,
    value: str = str(DEFAULT_CLIENT),
    field: str = "download_id",
    index_dir: str | None = None,
) -> DataFrame:
    """Look up records by field value, building a new index unless ``index_dir`` is given."""
    index = (
        InvertedIndex(spark, index_dir)
        if index_dir
        else _build_log_index(spark, data_dir, field)
    )
    if index.field != field:
        raise ValueError(
            f"the index in {index_dir} is by {index.field}, not by {field}"
        )
    return index.lookup(value)


def client_distinct_repos_indexed(
    spark: SparkSession,
    data_dir: str,
    client: int = DEFAULT_CLIENT,
    index_dir: str | None = None,
) -> DataFrame:
    """Count the distinct repositories a client accessed, using a stored index."""
    records = index_lookup(spark, data_dir, str(client), index_dir=index_dir)
    return count_repos(records).drop("n_records")


def index_batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build indexes and run all client, level, stage and repository lookups against them."""
    records = tables.log_records(spark, data_dir)
    indexes = build_lookup_indexes(records, scratch_folder(spark, "indexes"))
    return run_lookups(tables.lookup_requests(spark, data_dir), indexes)


def refresh_inverted_index(
    spark: SparkSession,
    data_dir: str,
    keep_from: datetime = datetime(2024, 2, 26),
    client_tag: str = CLIENT_TAG,
) -> DataFrame:
    """Return client index statistics after appending the raw log and expiring old records."""
    index = _build_log_index(spark, data_dir, "download_id", dated=True)
    new_records = parse_records(tables.log_lines(spark, data_dir), client_tag)
    index.refresh(new_records, Batch("log_lines"), keep_from)
    return describe_index(index)


def _with_index_field(records: DataFrame, field: str) -> DataFrame:
    return records.select("*", record.repo()) if field == "repo" else records


def _build_log_index(
    spark: SparkSession, data_dir: str, field: str, dated: bool = False
) -> InvertedIndex:
    records = _with_index_field(tables.log_records(spark, data_dir), field)
    return InvertedIndex.build(
        records, field, scratch_folder(spark, "index"), dated=dated
    )
