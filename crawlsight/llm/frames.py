"""DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsight.sources.scratch import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame by writing it to shared scratch storage and reading it back.

    This truncates the lineage, so nothing upstream is recomputed when an executor is lost. Upstream
    shuffle files can be as large as the corpus, so Spark is set to clean them up after the write.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, salting the join to handle skew.

    The salt comes from the hash of ``salt_by``, and lookup rows are replicated only for the salts
    that occur with their key. ``rows`` is read twice, so it should be checkpointed or cheap.
    """
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(rows)))
    )
    replicated_lookup = (
        salted.select(*join_keys, "salt").distinct().join(lookup, join_keys)
    )
    return salted.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")


def row_key() -> Column:
    """Build a composite key that distinguishes texts even if ``doc_id`` is null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each :func:`row_key` in the single-column ``keys``."""
    keyed = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed.join(keys.toDF("key"), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
