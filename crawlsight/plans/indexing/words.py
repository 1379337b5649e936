"""Full-text search of log messages, using AND queries against a stored inverted index."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions.messages import words_in
from crawlsight.operators.inverted_index import InvertedIndex
from crawlsight.operators.joins import lookup_join
from crawlsight.operators.postings import (
    ALL_RECORDS_TERM,
    list_postings,
    search_segment,
)
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize, scratch_folder

SEGMENT_RECORDS = 100_000

# Records with adjacent IDs tend to share words, so assign them to segments in contiguous runs.
_RUN_BITS = 10


def build_word_index(
    records: DataFrame, index_dir: str, segment_records: int = SEGMENT_RECORDS
) -> InvertedIndex:
    """Build an index mapping each word to posting lists of the records whose message contains it.

    Records are hash-partitioned into roughly equal segments, each with its own posting lists.
    """
    n_segments = math.ceil(max(records.count(), 1) / segment_records)
    run_id = F.coalesce(F.shiftright("record_id", _RUN_BITS), F.xxhash64("logged_at"))
    segment = F.pmod(F.xxhash64(run_id), F.lit(n_segments)).cast("int").alias("segment")
    schema = (
        "word string, n_records long, gaps binary, "
        "logged_at array<{logged_at}>, record_id array<{record_id}>, segment int"
    )
    postings = (
        records.select("record_id", "logged_at", "rest", segment)
        .repartitionById(n_segments, "segment")
        .groupBy("segment")
        .applyInArrow(list_postings, schema.format_map(dict(records.dtypes)))
    )
    return InvertedIndex.build(postings, "word", index_dir)


def search_word_index(searches: DataFrame, index: InvertedIndex) -> DataFrame:
    """Count the records matching all words in ``wanted`` per ``lookup_id``, and find the latest.

    Joining queries to the index on word would duplicate a common word's postings for every query
    that contains it. Instead, queries are deduplicated, each segment's posting lists are processed
    in one task, and a query is routed only to the segments that contain its rarest word.
    """
    queries = searches.select(
        "lookup_id", F.sort_array(words_in(F.col("wanted"))).alias("terms")
    )
    terms = materialize(queries.select("terms").distinct()).withColumn(
        "word", F.explode("terms")
    )
    postings = index.lookup_all(
        terms.select(F.explode(F.array("word", F.lit(ALL_RECORDS_TERM))))
    )
    word_counts = materialize(postings.select("word", "segment", "n_records").dropna())
    rarest_words = (
        lookup_join(
            terms,
            word_counts.groupBy("word").agg(F.sum("n_records").alias("count")),
            "word",
        )
        .groupBy("terms")
        .agg(F.min(F.struct("count", "word"))["word"].alias("word"))
    )
    segment_queries = lookup_join(word_counts, rarest_words, "word", "inner").select(
        "segment", "terms"
    )
    time_type, id_type = (
        postings.schema[name].dataType.elementType.simpleString()
        for name in ("logged_at", "record_id")
    )
    schema = f"logged_at {time_type}, record_id {id_type}, terms array<string>, n_records long"
    latest_match = F.max(F.struct("logged_at", "record_id")).alias("newest")
    results = (
        postings.groupBy("segment")
        .cogroup(segment_queries.groupBy("segment"))
        .applyInArrow(search_segment, schema)
        .groupBy("terms")
        .agg(F.sum("n_records").alias("n_records"), latest_match)
    )
    return lookup_join(queries, results, "terms").select(
        "lookup_id",
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        F.col("newest.record_id").alias("newest_record_id"),
    )


def search_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full-text index of the log and run all word searches against it."""
    index = build_word_index(
        tables.log_records(spark, data_dir), scratch_folder(spark, "words")
    )
    searches = tables.lookup_requests(spark, data_dir).where(
        F.col("field_name") == "words"
    )
    return search_word_index(searches, index)
