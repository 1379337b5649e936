"""Approximate nearest neighbour search by inner product, with one :mod:`hnsw` graph per shard.

Input rows have ``vec_id`` and ``embedding`` columns. A row is dropped if its id is null, or if its
embedding is null, empty, all zeros or has a null or non-finite component. Only vectors of the same
dimension are compared. Other columns are ignored, and empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from crawlsight.llm import arrays, hnsw
from crawlsight.llm.frames import get_shuffle_partitions, stored
from crawlsight.operators.joins import lookup_join

SEARCH_BEAM = 256

_GRAPH_SCHEMA = (
    "dimension int, shard long, degree int, vectors array<double>, neighbours array<array<int>>,"
    " ids array<array<long>>"
)
_MIN_SHARDS = 8
_QUERY_BATCH_SIZE = 256


def build_index(
    vectors: DataFrame, degree: int = 16, beam: int = 64, shard_numbers: int = 1 << 21
) -> DataFrame:
    """Build an HNSW index with one row per shard, storing each graph as flat arrays.

    Rows are hash-partitioned by id, so a shard holds at most about ``shard_numbers`` vector
    components regardless of how the vectors cluster. Identical vectors share a node that lists
    their ``ids``. The index can be written to Parquet and reused.
    """
    sharded = _partition_vectors(
        _filter_valid_vectors(vectors), "shard", shard_numbers, _MIN_SHARDS
    )
    return _group_by_dimension(sharded, "shard").applyInArrow(
        lambda shard: _build_shard(shard, degree, beam), _GRAPH_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int | None = SEARCH_BEAM,
    block_numbers: int = 1 << 20,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` results.

    Each query block is searched against every shard, and the per-shard results are merged. Scores
    use double precision, ties are broken by the smaller id, and a query's own id is excluded.
    Duplicate query or result ids are deduplicated, keeping the highest score.

    The default ``beam`` gives about 95% recall on a full shard of unstructured 64-dimensional
    vectors, which is a hard case. A narrower beam is proportionally faster. With ``beam=None``,
    every vector is scored and the result is exact.
    """
    queries = stored(
        _partition_vectors(_filter_valid_vectors(queries), "block", block_numbers, 1)
    )
    query_replicas = _replicate_rows(queries, index, "shard")
    index_replicas = _replicate_rows(index, queries, "block")
    candidates = (
        _group_by_dimension(query_replicas, "shard", "block")
        .cogroup(_group_by_dimension(index_replicas, "shard", "block"))
        .applyInArrow(
            lambda block, graph: _search_shard(block, graph, k, beam),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 20, beam: int = SEARCH_BEAM
) -> DataFrame:
    """Return the ``recall`` at ``k`` for each ``query_id``, measured against an exact search.

    Use this to check whether ``beam`` is wide enough for a dataset. Queries with no candidates
    are omitted.
    """
    join_keys = ["query_id", "vec_id"]
    ground_truth = search_index(index, queries, k, beam=None).select(join_keys)
    joined = ground_truth.join(search_index(index, queries, k, beam), join_keys, "left")
    return joined.groupBy("query_id").agg(
        (F.count("rank") / F.count("*")).alias("recall")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    valid = typed.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid.withColumn("dimension", F.size("embedding"))


def _partition_vectors(
    vectors: DataFrame, group_col: str, target_components: int, min_groups: int
) -> DataFrame:
    """Hash-partition each dimension's vectors into groups of about ``target_components`` values."""
    size = F.sum(F.greatest("dimension", F.lit(32)).cast("long"))
    n_groups = F.greatest(F.ceil(size / target_components), F.lit(min_groups)).alias(
        "n_groups"
    )
    with_counts = lookup_join(
        vectors, vectors.groupBy("dimension").agg(n_groups), "dimension"
    )
    return with_counts.withColumn(
        group_col, F.pmod(F.hash("vec_id"), F.col("n_groups"))
    ).drop("n_groups")


def _replicate_rows(df: DataFrame, groups: DataFrame, group_col: str) -> DataFrame:
    """Replicate each row for every ``group_col`` value from 0 to the maximum for its dimension."""
    max_group_ids = groups.groupBy("dimension").agg(F.max(group_col).alias(group_col))
    group_ids = F.explode(F.sequence(F.lit(0), F.col(group_col)))
    return lookup_join(df, max_group_ids, "dimension", "inner").withColumn(
        group_col, group_ids
    )


def _group_by_dimension(df: DataFrame, *keys: str) -> GroupedData:
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    return df.repartition(get_shuffle_partitions(df), "dimension", *keys).groupBy(
        "dimension", *keys
    )


def _build_shard(shard: pa.Table, degree: int, beam: int) -> pa.Table:
    vectors, nodes = np.unique(
        _to_matrix(shard, "embedding"), axis=0, return_inverse=True
    )
    order = np.random.default_rng(len(vectors)).permutation(len(vectors))
    node_id_pairs = np.column_stack(
        [np.argsort(order)[nodes], shard["vec_id"].to_numpy()]
    )
    nodes, ids = np.unique(node_id_pairs, axis=0).T
    layers = hnsw.build(_scale_to_float32(vectors[order]), degree, beam)
    ids = arrays.list_array(ids, arrays.run_offsets(nodes))
    return pa.table(
        {
            "dimension": shard["dimension"][:1],
            "shard": shard["shard"][:1],
            "degree": pa.array([degree], pa.int32()),
            "vectors": [vectors[order].ravel()],
            "neighbours": [[layer.ravel() for layer in layers]],
            "ids": arrays.list_array(ids, np.array([0, len(ids)])),
        }
    )


def _search_shard(
    block: pa.Table, graph: pa.Table, k: int, beam: int | None
) -> pa.Table:
    results = [
        pa.table(
            {
                "query_id": np.empty(0, int),
                "vec_id": np.empty(0, int),
                "score": np.empty(0),
            }
        )
    ]
    if not len(graph):
        return results[0]
    vectors = _to_matrix(graph, "vectors")
    degree = graph["degree"][0].as_py()
    layers = [
        layer.values.to_numpy().reshape(-1, degree if level else 2 * degree)
        for level, layer in enumerate(graph["neighbours"][0])
    ]
    scaled, (ids, offsets) = _scale_to_float32(vectors), arrays.flatten_lists(
        graph["ids"][0].values
    )
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        batch = block[start : start + _QUERY_BATCH_SIZE]
        queries, query_ids = _to_matrix(batch, "embedding"), batch["vec_id"].to_numpy()
        if beam is None:
            n_duplicate_ids = len(ids) - len(np.unique(ids))
            query_idx, node_idx = _exact_search(
                vectors, queries, k + 1 + n_duplicate_ids
            )
        else:
            hits = hnsw.search(
                scaled, layers, _scale_to_float32(queries, axis=1), max(beam, k + 1)
            )
            query_idx, node_idx = np.nonzero(hits >= 0)[0], hits[hits >= 0]
        # Sum in a fixed order so that identical vectors get identical scores in every shard.
        scores = sum(q[query_idx] * v[node_idx] for q, v in zip(queries.T, vectors.T))
        n_ids = np.minimum(np.diff(offsets)[node_idx], k + 1)
        hit_idx = arrays.parent_indices(n_ids)
        vec_ids = ids[arrays.concat_ranges(offsets[node_idx], n_ids)]
        query_idx, scores = query_idx[hit_idx], scores[hit_idx]
        order = np.lexsort((vec_ids, -scores, query_idx))
        order = order[(vec_ids != query_ids[query_idx])[order]]
        top_k = order[arrays.concat_ranges(0, np.bincount(query_idx[order])) < k]
        results.append(
            pa.table(
                [query_ids[query_idx[top_k]], vec_ids[top_k], scores[top_k]],
                schema=results[0].schema,
            )
        )
    return pa.concat_tables(results)


def _exact_search(
    vectors: np.ndarray, queries: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    """Return (query, node) indices of each query's ``n`` nearest nodes, including ties."""
    scores = queries @ vectors.T
    kth = -min(n, len(vectors))
    return np.nonzero(scores >= np.partition(scores, kth, axis=1)[:, [kth]])


def _to_matrix(table: pa.Table, column: str) -> np.ndarray:
    return arrays.flatten_lists(table[column])[0].reshape(
        -1, table["dimension"][0].as_py()
    )


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert to float32 for graph traversal, scaling first so that products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
