"""Test graph algorithms and set overlaps against pure-Python reference results."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import pytest

from crawlsight.operators.graphs import connected_components, page_rank, find_roots
from crawlsight.operators.overlap import set_overlaps
from crawlsight.plans.traffic.repositories import crawl_path_rank
from tests.comparing import assert_same_rows, select_from
from tests.samples import frame


def reference_page_rank(nodes: set, weights: Counter, iterations: int) -> list[tuple]:
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * value
            for node, value in contributions.items()
        }
    return list(scores.items())


def test_find_roots_handles_long_chain_and_cycles(spark):
    chain = [(0, None, "origin")] + [(node, node - 1, "copy") for node in range(1, 300)]
    cyclic_rows = [(-1, -1, ""), (-2, -3, ""), (-3, -4, ""), (-4, -2, ""), (-5, -4, "")]
    roots_df = find_roots(
        frame(spark, chain + cyclic_rows, "node int, parent int, note string")
    )
    assert_same_rows(
        roots_df,
        [(node, 0, node, "origin") for node, _, _ in chain]
        + [(node, None, None, None) for node, _, _ in cyclic_rows],
    )


def test_connected_components_of_shuffled_paths_star_and_isolated_node(spark):
    nodes = random.Random(3).sample(range(1, 500), 90)
    paths = [nodes[:60], nodes[60:]]
    star = list(range(500, 540))
    edges = [edge for path in paths for edge in pairwise(path)]
    edges += [(star[-1], leaf) for leaf in star] + [(0, 0)] * 2
    assert_same_rows(
        connected_components(frame(spark, edges, "source int, target int")),
        [
            (node, min(component))
            for component in (*paths, star, [0])
            for node in component
        ],
    )


def test_page_rank_with_salted_hub_matches_reference(cluster):
    weights = Counter(
        {(0, leaf): leaf for leaf in range(1, 20)} | {(1, 0): 2, (2, 1): 1}
    )
    edges = [(*edge, weight) for edge, weight in weights.items()] + [(None, 99, 1)]
    edges_df = frame(cluster, edges, "source int, target int, weight int")
    assert_same_rows(
        page_rank(edges_df, iterations=3, damping=0.85, edges_per_salt=4),
        reference_page_rank({*range(20), 99}, weights, iterations=3),
    )


def test_crawl_path_rank_matches_reference(spark, awkward_dir):
    columns = "download_id, logged_at, record_id, repo"
    calls = sorted(
        select_from("stored_records", columns, awkward_dir, "is_api AND repo <> ''")
    )
    transitions = Counter(
        (repo, next_repo)
        for (client, time, _, repo), (next_client, next_time, _, next_repo) in pairwise(
            calls
        )
        if client == next_client
        and repo != next_repo
        and next_time - time <= timedelta(minutes=5)
    )
    expected = reference_page_rank(
        {call[3] for call in calls}, transitions, iterations=20
    )
    assert_same_rows(crawl_path_rank(spark, awkward_dir), expected)


@pytest.mark.parametrize("sets_per_tile", [4, 512])
def test_set_overlaps_do_not_depend_on_tiling(spark, sets_per_tile):
    rng = random.Random(4)
    sets = {
        set_id: set(rng.sample(range(60), rng.randint(1, 9)))
        for set_id in range(-3, 12)
    }
    sets |= {20: set(range(40_000)), 21: set(range(30, 40_000, 2)), 22: {-1}}
    members = [(set_id, item) for set_id, items in sets.items() for item in items] + [
        (22, -1)
    ]
    assert_same_rows(
        set_overlaps(frame(spark, members, "set_id int, item int"), sets_per_tile),
        [
            (
                a,
                b,
                len(sets[a] & sets[b]),
                len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
            )
            for a, b in combinations(sorted(sets), 2)
            if sets[a] & sets[b]
        ],
    )
