"""Test nearest-neighbour search against a brute-force matrix product."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlsight.llm import hnsw
from crawlsight.llm.frames import stored
from crawlsight.llm.neighbours import build_index, measure_recall, search_index
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents

VECTORS = "vec_id long, embedding array<double>"


def random_vectors(distribution: str, n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(n, 64))
    if distribution == "clustered":
        vectors[::2] = vectors[1:12:2][rng.integers(0, 6, n // 2)] + 0.05 * vectors[::2]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors * rng.lognormal(size=(n, 1)) if distribution == "uneven" else vectors


@pytest.mark.parametrize("shape", ["uniform", "clustered", "uneven"])
def test_single_hnsw_graph_recall(shape):
    vectors = random_vectors(shape, 4000).astype(np.float32)
    queries = vectors[::19]
    layers = hnsw.build(vectors, degree=16, beam=64)
    assert [layer.shape for layer in layers] == [(4000, 32), (250, 16), (15, 16)]
    actual = hnsw.search(vectors, layers, queries, beam=96)[:, :20]
    expected = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean([np.isin(exact, approx) for exact, approx in zip(expected, actual)])
        >= 0.95
    )


def test_shards_are_merged_with_exact_scores_and_ties(cluster, tmp_path):
    vectors = random_vectors("uneven", 900)
    vectors[::3] = 5 * vectors[0] / np.linalg.norm(vectors[0])
    vectors_df = documents(cluster, list(enumerate(vectors.tolist())), VECTORS)
    build_index(vectors_df).write.parquet(str(tmp_path / "index"))
    index_df = cluster.read.parquet(str(tmp_path / "index"))
    actual_df = search_index(
        index_df, vectors_df.where(F.col("vec_id") % 20 == 0), block_numbers=1000
    )
    expected = []
    for query_id in range(0, 900, 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:20]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    assert_same_rows(actual_df, expected)


def test_measured_recall_matches_brute_force(cluster):
    vectors = random_vectors("uniform", 2000)
    vectors_df = documents(cluster, list(enumerate(vectors.tolist())), VECTORS)
    low_recall_index_df = stored(build_index(vectors_df, degree=2, beam=2))
    queries_df = vectors_df.where("vec_id < 30")
    retrieved = set(
        search_index(low_recall_index_df, queries_df, 5, 6)
        .select("query_id", "vec_id")
        .collect()
    )
    scores = vectors[:30] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        query_id: sum((query_id, vec_id) in retrieved for vec_id in nearest) / 5
        for query_id, nearest in enumerate(np.argsort(-scores, axis=1)[:, :5])
    }
    assert 0 < np.mean(list(expected.values())) < 0.9
    assert_same_rows(
        measure_recall(low_recall_index_df, queries_df, 5, 6), list(expected.items())
    )


def test_handles_invalid_and_edge_case_vectors(cluster):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [1e100, 0.0]),
        (4, [1.0] * 3),
    ]
    vectors_df = documents(
        cluster,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        VECTORS,
    )
    assert_same_rows(
        search_index(build_index(vectors_df), vectors_df),
        [
            *[(1, 1, 3, 1e100), (1, 2, 2, -2.0)],
            *[(2, 1, 1, -2.0), (2, 2, 3, -2e100)],
            *[(3, 1, 1, 1e100), (3, 2, 2, -2e100)],
        ],
    )


def test_empty_input(cluster):
    empty_df = cluster.createDataFrame([], VECTORS)
    assert search_index(build_index(empty_df), empty_df).collect() == []
