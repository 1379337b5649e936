"""Upsert strategies for merging updates into existing rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsight.sources.stored_table import Batch, StoredTable

Combiner = Callable[[DataFrame, DataFrame], DataFrame]

N_BUCKETS = 16

_BUCKET = "_bucket"


def overwrite_combiner(keys: Sequence[str]) -> Combiner:
    """Return a ``StoredTable.merge`` combiner that replaces existing rows with updates by key."""

    def combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return updates.unionByName(existing.join(updates, list(keys), "left_anti"))

    return combine


def aggregate_combiner(keys: Sequence[str], *aggregations: Column) -> Combiner:
    """Return a ``StoredTable.merge`` combiner that aggregates existing rows and updates by key."""

    def combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.unionByName(updates).groupBy(*keys).agg(*aggregations)

    return combine


def upsert_by_key(
    updates: DataFrame,
    table_dir: str,
    key: str,
    aggregations: Sequence[Column],
    batch: Batch,
    n_buckets: int = N_BUCKETS,
) -> None:
    """Idempotently upsert a batch into a table, using ``aggregations`` to keep one row per key.

    The table is hash-partitioned by key, and only the buckets affected by the batch are
    rewritten. An existing table keeps the ``n_buckets`` it was created with.
    """
    table = StoredTable(
        updates.sparkSession, table_dir, [_BUCKET], {"n_buckets": n_buckets}
    )
    bucket = F.pmod(F.xxhash64(key), F.lit(table.properties["n_buckets"]))
    table.merge(
        updates.withColumn(_BUCKET, bucket),
        aggregate_combiner([_BUCKET, key], *aggregations),
        batch,
    )
