"""Standard metrics for any client, stage, level or repository, using only stored indexes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions.aggregates import most_frequent, total
from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.functions.record import API_STAGE, WARN_LEVEL
from crawlsight.operators.inverted_index import InvertedIndex
from crawlsight.plans.indexing.fields import (
    LOOKUP_FIELDS,
    build_lookup_indexes,
    normalized_lookup_value,
)
from crawlsight.plans.loading.files import read_log_records
from crawlsight.plans.questions.boards import compute_leaderboards
from crawlsight.schema import RECORD_FIELDS
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize, scratch_folder
from crawlsight.sources.stored_table import publish

# Maps each top-value output column to its leaderboard and the SQL expression for its entries.
_TOP_METRICS = {
    "top_client": ("client_requests", "number"),
    "top_failing_client": ("client_failures", "number"),
    "busiest_hour": ("hours", "number"),
    "top_repo": ("repos", "nullif(text, '')"),
    "top_failing_key": ("failing_keys", "text"),
}


def index_for_profiles(
    spark: SparkSession, log_dir: str, index_dir: str, client_tag: str = CLIENT_TAG
) -> None:
    """Index raw log files by client, level, stage and repository for later profile queries."""
    records = materialize(read_log_records(spark, log_dir, client_tag))
    build_lookup_indexes(records, index_dir, RECORD_FIELDS)


def compute_lookup_profiles(
    lookups: DataFrame, index_dir: str, stage: str = API_STAGE, level: str = WARN_LEVEL
) -> DataFrame:
    """Compute counts and top values for each distinct lookup that has matching records.

    Only the buckets for the requested values are read. Records are aggregated map-side, so the
    rows of a hot key are never shuffled.
    """
    queries = materialize(
        lookups.select(
            "field_name", "wanted", normalized_lookup_value().alias("value")
        ).distinct()
    )

    def read_candidates(field: str) -> DataFrame:
        index = InvertedIndex(lookups.sparkSession, f"{index_dir}/{field}")
        records = index.candidates(
            queries.where(F.col("field_name") == field).select("value")
        )
        value = F.col(field).cast("string").alias("value")
        return records.select(F.lit(field).alias("field_name"), value, *RECORD_FIELDS)

    keys = ["field_name", "value"]
    leaderboard = F.col("board")
    n = F.col("n")
    records = reduce(DataFrame.unionByName, map(read_candidates, LOOKUP_FIELDS))
    leaderboards = compute_leaderboards(
        records, stage, level, keys, with_all_repos=True
    )
    profiles = leaderboards.groupBy(*keys).agg(
        total(F.when(leaderboard == "hours", n)).alias("n_records"),
        total(F.when(leaderboard == "warnings", n)).alias("n_warn"),
        F.count_if(leaderboard == "all_repos").alias("n_values"),
        F.count_if((leaderboard == "all_repos") & (F.col("text") != "")).alias(
            "n_repos"
        ),
        *(
            most_frequent(F.when(leaderboard == name, F.expr(entry_expr)), n).alias(
                column
            )
            for column, (name, entry_expr) in _TOP_METRICS.items()
        ),
    )
    return queries.join(profiles, keys).drop("value")


def write_profiles(
    spark: SparkSession,
    index_dir: str,
    lookups_path: str,
    output_dir: str,
    stage: str = API_STAGE,
    level: str = WARN_LEVEL,
) -> DataFrame:
    """Profile a Parquet table of lookups from existing indexes; write to ``output_dir/report``."""
    profiles = compute_lookup_profiles(
        spark.read.parquet(lookups_path), index_dir, stage, level
    )
    return publish(profiles, f"{output_dir}/report")


def profile_from_index(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    stage: str = API_STAGE,
    level: str = WARN_LEVEL,
) -> DataFrame:
    """Compute standard metrics per lookup, building the indexes first if ``index_dir`` is None."""
    if index_dir is None:
        index_dir = scratch_folder(spark, "indexes")
        build_lookup_indexes(
            tables.log_records(spark, data_dir), index_dir, RECORD_FIELDS
        )
    lookups_path = tables.path(data_dir, "lookup_requests")
    return write_profiles(
        spark, index_dir, lookups_path, scratch_folder(spark, "profiles"), stage, level
    )
