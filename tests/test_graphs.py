"""Test graph algorithms against exact solutions."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from edgelog.operators import graphs
from edgelog.plans import analytics
from tests.support import (
    query,
    rows,
    saves_measured_by,
    settings,
    shuffled_rows,
    collect_sorted,
)


def read_clicks(folder: str) -> list[tuple]:
    return [tuple(row.values()) for row in query(folder, "FROM {{ clicks }}")]


def exact_pagerank(edges: list[tuple]) -> dict:
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        adjacency[nodes.index(dst), nodes.index(src)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), 0.15)) / max(len(nodes), 1),
        )
    )


def test_pagerank_matches_exact_solution(run, folder):
    edges = read_clicks(folder)
    actual = collect_sorted(run(analytics.page_importance))
    scores = {page: score for page, _, score in actual}
    assert scores == pytest.approx(exact_pagerank(edges), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1 if edges else 0)
    for page, clicks_in, _ in actual:
        assert clicks_in == sum(weight for _, dst, weight in edges if dst == page)


def test_pagerank_handles_hub_dangling_nodes_and_rank_sink(spark, as_if_huge):
    edges = [(0, leaf, leaf) for leaf in range(1, 40)] + [
        (1, 50, 1),
        (50, 51, 1),
        (51, 50, 1),
    ]
    actual = graphs.pagerank(
        spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")
    )
    assert dict(collect_sorted(actual)) == pytest.approx(
        exact_pagerank(edges), rel=0.001
    )


def test_click_depth(run, folder):
    edges = sorted(read_clicks(folder))
    expected = {page: (None, None) for src, dst, _ in edges for page in (src, dst)}
    frontier, depth = {"/": None} if "/" in expected else {}, 0
    while frontier:
        expected |= {page: (depth, parent) for page, parent in frontier.items()}
        discovered = [
            (dst, src)
            for src, dst, _ in edges
            if src in frontier and expected[dst][0] is None
        ]
        frontier, depth = dict(reversed(discovered)), depth + 1
    actual = collect_sorted(run(analytics.click_depth))
    assert actual == sorted((page, *path_info) for page, path_info in expected.items())


@pytest.mark.parametrize("length", [graphs.STEPS_PER_JOB, 2 * graphs.STEPS_PER_JOB + 1])
def test_hop_distances_on_chain_with_back_edges(spark, length):
    edges = [
        *pairwise(range(length + 1)),
        *((node, 0) for node in range(1, length)),
        (99, 3),
    ]
    edges = spark.createDataFrame(edges, "src bigint, dst bigint")
    expected = {node: node for node in range(length + 1)} | {99: None}
    assert dict(collect_sorted(graphs.compute_hop_distances(edges, 0))) == expected
    assert dict(
        collect_sorted(graphs.compute_hop_distances(edges, -1))
    ) == dict.fromkeys(expected)


def test_connected_components_of_long_chain_star_and_isolated_node(spark, as_if_huge):
    chain = random.Random(0).sample(range(-500, 500), 1000)
    edges = [*pairwise(chain), *((2050, leaf) for leaf in range(2000, 2051))]
    expected = [(node, -500, 1000) for node in range(-500, 500)]
    expected += [(node, 2000, 51) for node in range(2000, 2051)] + [(9000, 9000, 1)]
    actual = graphs.connected_components(
        spark.createDataFrame([row[:1] for row in expected], "node bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint"),
    )
    assert collect_sorted(actual) == expected


def test_label_propagation_separates_loosely_linked_cliques(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20)]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(0, 10, 1), (11, 20, 1), (30, 31, 1)]
    edges = spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")
    labels = collect_sorted(graphs.label_propagation(edges))
    assert len({(node // 10, label) for node, label in labels}) == 4
    assert len({label for _, label in labels}) == 4


@pytest.fixture(scope="module")
def topics(spark):
    """Return a synthetic graph of twelve linked cliques and its labels from evaluating all nodes."""
    rng = random.Random(0)
    cliques = [[f"/{topic}/{page}/" for page in range(12)] for topic in range(12)]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    pairs += pairwise(clique[0] for clique in cliques)
    edges = [(*pair, rng.randint(2, 3)) for pair in pairs]
    edges = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    return edges, collect_sorted(graphs.label_propagation(edges))


def test_label_propagation_stops_shuffling_edges_of_converged_nodes(spark, topics):
    edges, expected = topics
    broadcast_nodes_only = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    with settings(spark, broadcast_nodes_only), saves_measured_by(
        shuffled_rows
    ) as shuffle_counts:
        assert collect_sorted(graphs.label_propagation(edges)) == expected
    assert sum(shuffle_counts[-2:]) < len(expected)


def test_label_propagation_finds_the_same_labels_without_broadcasts(topics, as_if_huge):
    edges, expected = topics
    assert collect_sorted(graphs.label_propagation(edges)) == expected


def test_article_communities_have_high_modularity(spark, sample):
    articles = {
        row["url_path"]: row
        for row in rows(analytics.article_communities(spark, sample))
    }
    community = {path: row["community"] for path, row in articles.items()}
    edges = [
        edge
        for edge in read_clicks(sample)
        if edge[0] in articles and edge[1] in articles
    ]
    total = sum(weight for *_, weight in edges)
    volumes = Counter()
    for row in articles.values():
        volumes[row["community"]] += row["clicks"]
    intra_weight = sum(
        weight for src, dst, weight in edges if community[src] == community[dst]
    )
    assert volumes.total() == 2 * total
    assert (
        intra_weight / total
        - sum((volume / 2 / total) ** 2 for volume in volumes.values())
        > 0.6
    )
    sizes = Counter(community.values())
    for row in articles.values():
        assert community[row["community"]] == row["community"]
        assert row["community_size"] == sizes[row["community"]]


def test_articles_are_assigned_to_max_weight_community(spark, large_sample):
    actual = analytics.article_communities(spark, large_sample)
    community = dict(collect_sorted(actual, "url_path", "community"))
    weights = defaultdict(Counter)
    for src, dst, weight in read_clicks(large_sample):
        if src in community and dst in community:
            weights[src][community[dst]] += weight
            weights[dst][community[src]] += weight
    assert all(
        max(totals.values()) == totals[community[path]]
        for path, totals in weights.items()
    )


def test_article_communities_are_empty_without_clicks(spark, empty):
    assert analytics.article_communities(spark, empty).isEmpty()
