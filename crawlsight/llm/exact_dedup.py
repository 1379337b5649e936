"""Exact deduplication using a three-stage, skew-resistant aggregation.

Each task first aggregates its own duplicates. The partial results are aggregated by digest and
salt, then by digest. Every stage also groups by the full text, so the digest only affects
partitioning: different texts are never merged, even on a hash collision.

Texts are duplicates if they are identical after lower-casing A-Z, with null treated as empty. The
row with the largest ``doc_id`` in each group is kept; null ids rank lowest.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsight.llm.frames import filter_by_row_keys, row_key, salted_lookup, stored

N_SALTS = 1024


def sha256(content: Column) -> Column:
    """Return the default digest: SHA-256 of the UTF-8 bytes, in lower-case hexadecimal."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256, n_salts: int = N_SALTS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    Repeated rows each count towards ``group_size`` and get the same result. Other columns are
    ignored, and empty input yields an empty DataFrame.
    """
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = stored(
        _aggregate_duplicates(docs, digest, n_salts).withColumn(
            "content", F.when(has_collision, F.col("content"))
        )
    )
    hashed_docs = _with_content_digest(docs, digest)
    # Groups were built on the full text, so a digest with no collisions is a safe join key.
    if groups.where(F.col("content").isNotNull()).isEmpty():
        members = stored(hashed_docs.drop("content"))
        joined = salted_lookup(members, groups.drop("content"), ["digest"], "doc_id")
    else:
        members = hashed_docs.withColumnRenamed("content", "own")
        joined = salted_lookup(members, groups, ["digest"], "doc_id")
        joined = joined.where(
            F.col("content").isNull() | (F.col("content") == F.col("own"))
        )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one full row per distinct text, even if that row is repeated with the same id."""
    canonical = stored(
        _aggregate_duplicates(docs, sha256, N_SALTS).select("keep_id", "digest")
    )
    keys = docs.select(
        row_key().alias("key"), sha256(_ascii_lowercase_text()).alias("own_digest")
    )
    join_condition = F.col("key.doc_id").eqNullSafe(F.col("keep_id")) & (
        F.col("own_digest") == F.col("digest")
    )
    return filter_by_row_keys(
        docs, keys.join(canonical, join_condition, "left_semi").select("key")
    )


def _aggregate_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column], n_salts: int
) -> DataFrame:
    """Return ``digest``, ``content``, ``keep_id`` and ``group_size`` for each distinct text."""
    # Salting by partition lets the map-side partial aggregate emit one row per text per task.
    salt = (F.spark_partition_id() % n_salts).alias("salt")
    salted_groups = (
        _with_content_digest(docs, digest)
        .select("*", salt)
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return (
        salted_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )


def _with_content_digest(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    normalized = docs.select("doc_id", _ascii_lowercase_text().alias("content"))
    return normalized.withColumn("digest", digest(F.col("content")))


def _ascii_lowercase_text() -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # lower() is much faster, but on non-ASCII text it would change more than A-Z.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
