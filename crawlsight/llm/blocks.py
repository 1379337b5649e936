"""Partition a corpus into blocks of a few megabytes and count derived keys across all blocks.

Texts produce too many keys, such as shingles, to shuffle as individual rows. Each block therefore
pre-aggregates and sends each shard one *packed row* with arrays of its distinct keys and counts.
Even a hot key reaches its shard only once per block. Packed rows shrink as the corpus grows, down
to one key per row, so the row count never exceeds the key count.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlsight.llm import arrays
from crawlsight.llm.frames import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
_ROW_BYTES = 64

CountLookup = Callable[[np.ndarray], np.ndarray]


class BlockedCorpus:
    """Rows with ``doc_id`` and ``text``, hash-partitioned into blocks of roughly equal size.

    Block assignment is deterministic, so tasks are safe to retry. All passes within one query
    reuse the same shuffle.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        row_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
        )
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        self.count = max(
            get_shuffle_partitions(docs), math.ceil(total_bytes / block_bytes)
        )
        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).cast("int")
        self._rows = docs.withColumn("block", block).repartition(
            get_shuffle_partitions(docs), "block"
        )

    def map(self, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply a function to each block."""
        return self._rows.groupBy("block").applyInArrow(function, schema)

    def map_with(
        self,
        other: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the corpus with ``other`` on ``block`` and apply a function to each group."""
        return (
            self._rows.groupBy("block")
            .cogroup(other.groupBy("block"))
            .applyInArrow(function, schema)
        )

    def map_with_counts(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        function: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count 64-bit keys globally, then map each block with a count lookup for its own keys.

        A key is identified by its shard and a 32-bit tag, so hash collisions inflate about one
        count in ten thousand. Counts are never underestimated and are consistent across blocks.
        """
        n_shards = self.count

        def hash_to_slots(keys: np.ndarray) -> np.ndarray:
            return (arrays.mix64(keys) % np.uint64(n_shards << 32)).view(np.int64)

        def count_block_keys(block: pa.Table) -> pa.Table:
            slots, counts = np.unique(
                hash_to_slots(extract_keys(block)), return_counts=True
            )
            packed_counts = pack_by_destination(
                "shard",
                slots >> 32,
                tag=slots.astype(np.int32),
                n=counts.astype(np.int32),
            )
            return with_group_key(packed_counts, block, "block")

        def process_block(block: pa.Table, totals: pa.Table) -> pa.Table:
            totals = totals.sort_by("shard")
            tags, counts = flatten_column(totals, "tag").view(
                np.uint32
            ), flatten_column(totals, "n")
            slots = (
                repeat_per_item(totals, "shard", "tag").astype(np.int64) << 32 | tags
            )
            slots, counts = np.append(slots, n_shards << 32), np.append(counts, 1)

            def lookup_counts(keys: np.ndarray) -> np.ndarray:
                query_slots, inverse = np.unique(
                    hash_to_slots(keys), return_inverse=True
                )
                positions = np.searchsorted(slots, query_slots)
                return np.where(slots[positions] == query_slots, counts[positions], 1)[
                    inverse
                ]

            return function(block, lookup_counts)

        array_fields = "tag array<int>, n array<int>"
        partial_counts = self.map(
            count_block_keys, f"shard int, {array_fields}, block int"
        )
        return self.map_with(
            map_shards(
                partial_counts,
                _sum_duplicate_counts,
                f"block int, {array_fields}, shard int",
            ),
            process_block,
            schema,
        )


def map_shards(
    rows: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a function to each ``shard`` group. Shards are assigned to partitions round-robin."""
    partitioned = rows.repartitionById(get_shuffle_partitions(rows), "shard")
    return partitioned.groupBy("shard").applyInArrow(function, schema)


def pack_by_destination(
    name: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect values into list columns with one row per destination, preserving input order."""
    sort_keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    offsets = arrays.run_offsets(sort_keys[order])
    list_cols = {
        key: arrays.list_array(values[order], offsets)
        for key, values in columns.items()
    }
    return pa.table(
        {name: destinations[order[offsets[:-1]]].astype(np.int32), **list_cols}
    )


def flatten_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a single array."""
    return arrays.flatten_lists(table[name])[0]


def repeat_per_item(table: pa.Table, name: str, list_col: str) -> np.ndarray:
    """Repeat each value of a scalar column once per element in that row's ``list_col``."""
    return np.repeat(
        table[name].to_numpy(), np.diff(arrays.flatten_lists(table[list_col])[1])
    )


def with_group_key(table: pa.Table, group: pa.Table, name: str) -> pa.Table:
    """Append the grouping key ``name`` from ``group`` to ``table`` as a constant column."""
    return table.append_column(name, pa.repeat(group[name][0], len(table)))


def _sum_duplicate_counts(shard: pa.Table) -> pa.Table:
    """Return, for each block, the global counts of its keys that occur more than once overall."""
    tags = flatten_column(shard, "tag")
    _, key_ids = np.unique(tags, return_inverse=True)
    totals = np.minimum(
        np.bincount(key_ids, flatten_column(shard, "n")), 2**31 - 1
    ).astype(np.int32)[key_ids]
    duplicates = np.flatnonzero(totals > 1)
    block_ids = repeat_per_item(shard, "block", "tag")[duplicates]
    return with_group_key(
        pack_by_destination(
            "block", block_ids, tag=tags[duplicates], n=totals[duplicates]
        ),
        shard,
        "shard",
    )
