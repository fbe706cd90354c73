import random
from itertools import pairwise

import numpy as np
import pytest

from playcounts.operators.graph import connected_components, page_rank
from tests.support import create_df, collect_rows


def test_page_rank_matches_numpy_power_iteration(spark, at_either_size):
    num_nodes, iterations, damping = 30, 7, 0.85
    weights = np.random.default_rng(8).poisson(0.1, (num_nodes, num_nodes))
    weights[:, 0] += 3
    weights[20:, :] = weights[:, 25:] = 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        expected = (1 - damping) / num_nodes + damping * expected @ transition_matrix

    nodes_df = create_df(spark, [(node,) for node in range(num_nodes)], "node BIGINT")
    edges = [
        (*endpoints, weight) for endpoints, weight in np.ndenumerate(weights) if weight
    ]
    edges_df = create_df(spark, edges, "source BIGINT, target BIGINT, weight BIGINT")
    scores = dict(collect_rows(page_rank(nodes_df, edges_df, iterations, damping)))
    assert scores == pytest.approx(dict(enumerate(expected)), rel=1e-12)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain_nodes = random.Random(9).sample(range(200), 200)
    star_edges = [(200, leaf) for leaf in range(201, 260)]
    edges_df = create_df(
        spark,
        [*pairwise(chain_nodes), *star_edges, (260, 261)],
        "source BIGINT, target BIGINT",
    )
    components = {}
    for node, component in sorted(collect_rows(connected_components(edges_df))):
        components.setdefault(component, []).append(node)
    assert list(components.values()) == [
        list(range(200)),
        list(range(200, 260)),
        [260, 261],
    ]
