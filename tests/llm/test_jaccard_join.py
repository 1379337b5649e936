"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from crawlsight.llm import voronoi
from crawlsight.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from crawlsight.llm.jaccard_tasks import JoinTasks
from crawlsight.llm.shingles import shingle_sets
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)


def related_texts(seed: int) -> list[str]:
    """Generate texts with varying degrees of similarity.

    Includes a tight cluster, a loose cluster, a long chain of overlapping windows, texts that
    share only a passage, and unrelated texts.
    """
    rng = random.Random(seed)
    tight_base = random_text(rng, 150)
    loose_base = random_text(rng, 100)
    passage = random_text(rng, 90)
    chain_base = random_text(rng, 700)
    return [
        *(replace_random_words(rng, tight_base, rng.randint(0, 2)) for _ in range(50)),
        *(replace_random_words(rng, loose_base, rng.randint(1, 4)) for _ in range(40)),
        *(
            " ".join(chain_base.split()[i : i + 70])
            for i in range(0, 630, 5)
            if i % 200
        ),
        *(f"{passage} {random_text(rng, rng.randint(5, 20))}" for _ in range(30)),
        *(random_text(rng, rng.randint(1, 60)) for _ in range(20)),
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(19, 20)]
)
@pytest.mark.parametrize("seed", range(3))
def test_join_region_counts_each_link_once(monkeypatch, seed, threshold):
    monkeypatch.setattr(voronoi, "_TILE_SETS", 40)
    monkeypatch.setattr(voronoi, "_TILE_ELEMENTS", 100)
    texts = related_texts(seed)
    sets = voronoi.reindex_elements(shingle_sets(pa.array(texts), 5))
    ones = np.ones(len(texts), int)
    roots, n_links = voronoi.join_region(sets, 0 * ones, -ones, ones, 1 - threshold)
    actual = zip(range(len(texts)), sets.sizes, roots, n_links)
    assert list(actual) == brute_force.near_duplicates(
        list(enumerate(texts)), threshold
    )


def test_split_does_not_replicate_unrelated_sets():
    distances = np.array([[0.1, 1], [1, 0.1], [1, 1], [0.5, 0.2], [0.75, 1]])
    assignments = voronoi.split(distances, Fraction(1, 5))
    primaries = [(0, 0), (1, 1), (2, 2), (3, 1), (4, 2)]
    replicas = [(3, 0), (4, 0)]
    for mask, expected in (
        (~assignments.is_guest, primaries),
        (assignments.is_guest, replicas),
    ):
        assert list(zip(assignments.rows[mask], assignments.regions[mask])) == expected


@pytest.mark.parametrize("count_links", [True, False])
def test_splits_and_tiles_oversized_regions(spark, count_links):
    rows = list(enumerate(related_texts(7)))
    actual_df = find_near_duplicates(
        documents(spark, rows), count_links=count_links, region_shingles=3000
    )
    assert_same_rows(
        actual_df, [row[: 3 + count_links] for row in brute_force.near_duplicates(rows)]
    )


def test_profile_identifies_sets_that_can_only_match_smaller_sets():
    words = random_text(random.Random(8), 94).split()
    block = pa.table({"doc_id": [1], "hash": [1], "text": [" ".join(words)]})
    # Of the 90 shingles, a same-size match can be missing up to 10 and a smaller match up to 18.
    for n_unique, expected in {10: (9, 1), 11: (8, 0), 18: (1, 0), 19: (0, 0)}.items():
        counts = np.where(np.arange(90) < n_unique, 1, 2)
        profile = (
            JoinTasks(0.8, 5, True, 1)
            .profile_block(block, lambda _: counts)
            .to_pylist()[0]
        )
        assert (len(profile["rare"]), profile["n_rarest"]) == expected


def test_handles_edge_case_rows_and_threshold_boundary(cluster):
    words = random_text(random.Random(1), 104).split()
    boundary_rows = [
        (1, " ".join(words)),
        (2, "\t".join(words[:84])),
        (3, " ".join(words[21:])),
    ]
    rows = [
        *boundary_rows,
        (4, "a b"),
        (5, "A\n b"),
        (6, "É"),
        (7, "é"),
        *edge_case_rows(100),
    ]
    expected = brute_force.near_duplicates(rows)
    assert [row[2] for row in expected[:7]] == [1, 1, 3, 4, 4, 6, 7]
    assert_same_rows(find_near_duplicates(documents(cluster, rows)), expected)


def test_keeps_one_complete_row_per_component(spark):
    rng = random.Random(2)
    text = random_text(rng, 200)
    unrelated_text = random_text(rng, 50)
    rows = [
        (5, replace_random_words(rng, text, 1)),
        (3, text),
        (3, text),
        (None, text),
        (8, unrelated_text),
        (9, None),
        (10, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, text), (8, unrelated_text), (9, None), (10, "")],
    )


def test_handles_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
