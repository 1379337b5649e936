"""Computes exact set intersection sizes using block matrix multiplication.

A self-join of the memberships would produce one row per item for every pair of sets that share
it. Instead, items are hashed into *shards* and sets into *tiles* of bounded size. Each task
multiplies the binary matrices of two tiles over one shard, so only summed counts are shuffled.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsight.sources.scratch import materialize

_ITEMS_PER_PRODUCT = 4096


def set_overlaps(
    memberships: DataFrame, sets_per_tile: int = 512, rows_per_task: int = 500_000
) -> DataFrame:
    """Return ``n_shared`` and ``jaccard`` for each pair of overlapping sets, ``set_a`` < ``set_b``.

    The input has an integer ``set_id`` and an ``item`` per row. Duplicate rows are ignored.
    """
    deduplicated = materialize(memberships.select("set_id", "item").distinct())
    set_sizes = materialize(deduplicated.groupBy("set_id").count())
    n_sets, n_rows = set_sizes.agg(F.count("*"), F.sum("count")).first()
    n_tiles = max(1, math.ceil(n_sets / sets_per_tile))
    n_cores = memberships.sparkSession.sparkContext.defaultParallelism
    n_shards = max(n_cores, math.ceil((n_rows or 0) / rows_per_task))

    tiled = deduplicated.select(
        "*",
        F.pmod(F.xxhash64("item"), F.lit(n_shards)).alias("shard"),
        F.pmod(F.hash("set_id"), F.lit(n_tiles)).alias("tile"),
        F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))).alias("partner"),
    ).withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )
    set_id_type = deduplicated.schema["set_id"].dataType.simpleString()
    partial_counts = tiled.groupBy("shard", "low", "high").applyInPandas(
        _make_block_multiplier(),
        f"set_a {set_id_type}, set_b {set_id_type}, n_shared bigint",
    )
    overlaps = partial_counts.groupBy("set_a", "set_b").agg(
        F.sum("n_shared").alias("n_shared")
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("n_shared")
    return (
        overlaps.join(set_sizes.toDF("set_a", "size_a"), "set_a")
        .join(set_sizes.toDF("set_b", "size_b"), "set_b")
        .select(
            "set_a",
            "set_b",
            "n_shared",
            (F.col("n_shared") / union_size).alias("jaccard"),
        )
    )


def _make_block_multiplier():
    """Build the UDF. Nested functions are pickled by value, so executors don't need crawlsight."""

    def multiply_block(block: pd.DataFrame) -> pd.DataFrame:
        set_ids, first_rows, set_indices = np.unique(
            block["set_id"], return_index=True, return_inverse=True
        )
        chunk_ids, item_indices = np.divmod(
            pd.factorize(block["item"])[0], _ITEMS_PER_PRODUCT
        )
        counts = np.zeros((len(set_ids), len(set_ids)), np.int64)
        for chunk_id in range(chunk_ids.max() + 1):
            in_chunk = chunk_ids == chunk_id
            matrix = np.zeros((len(set_ids), _ITEMS_PER_PRODUCT), np.float32)
            matrix[set_indices[in_chunk], item_indices[in_chunk]] = 1
            counts += (matrix @ matrix.T).astype(np.int64)
        # To avoid double counting, count same-tile pairs only when the tile is paired with itself.
        tiles, partner_tiles = block[["tile", "partner"]].to_numpy()[first_rows].T
        a, b = np.nonzero(np.triu(counts, 1) * (partner_tiles[:, None] == tiles))
        return pd.DataFrame(
            {"set_a": set_ids[a], "set_b": set_ids[b], "n_shared": counts[a, b]}
        )

    return multiply_block
