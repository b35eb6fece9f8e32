"""Tests for graph algorithms on topologies missing from the test archives: long chains and high-degree hubs."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from pagefold.operators import graph
from tests.support import rows


def test_page_rank_with_hub_splitting_and_edge_caching(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_PART", 8)
    monkeypatch.setattr(graph, "MIN_CACHED_EDGES", 0)
    rng = Random(0)
    edges = {(0, node) for node in range(1, 100)} | {
        tuple(rng.sample(range(70), 2)) for _ in range(150)
    }
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(range(100), 0.01)
    for _ in range(14):
        base_score = (
            0.15
            + 0.85
            * sum(score for node, score in scores.items() if not out_degree[node])
        ) / 100
        scores = {
            node: base_score
            + 0.85 * sum(scores[s] / out_degree[s] for s, t in edges if t == node)
            for node in scores
        }

    ranked = graph.compute_page_rank(
        spark.createDataFrame(list(edges), ["source", "target"]), iterations=14
    )
    assert dict(rows(ranked, "node", "score")) == pytest.approx(scores, rel=1e-12)


def test_shortest_paths_have_no_depth_limit(spark):
    edges = [
        *pairwise(range(26)),
        (25, 0),
        (13, 2),
        (12, 11),
        (3, 30),
        (30, 5),
        (40, 41),
    ]
    depths = graph.compute_shortest_paths(
        spark.createDataFrame(edges, ["source", "target"]),
        spark.sql("SELECT 0L AS node"),
    )
    assert rows(depths) == [
        (0, 0, None),
        *((node, node, node - 1) for node in range(1, 26)),
        (30, 4, 3),
    ]


def test_connected_components_on_long_chains(spark):
    shuffled_nodes = Random(0).sample(range(100), 100)
    edges = [*pairwise(shuffled_nodes), *pairwise(range(100, 200)), (300, 300)]
    components = graph.connected_components(
        spark.createDataFrame(edges, ["source", "target"])
    )
    assert rows(components) == [
        (node, node // 100 * 100) for node in range(200) if node % 100
    ]
