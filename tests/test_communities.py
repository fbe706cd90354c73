"""Tests for block-based label propagation against a node-by-node reference implementation."""

import random
from collections import Counter, defaultdict
from itertools import count

import pytest
from pyspark.sql import functions as F

from playcounts.operators import communities
from tests.support import (
    create_df,
    noting_stages,
    count_shuffled_or_written_rows,
    collect_rows,
)


def choose_labels_reference(edges, labels, tie_breakers, min_members):
    volume = Counter(labels[neighbour] for _, neighbour in edges)
    sizes = Counter(labels.values())
    votes = defaultdict(Counter)
    new_labels = {}
    total_gain = 0
    for node, neighbour in edges:
        votes[node][labels[neighbour]] += 1
    for node, counts in votes.items():
        gains = {
            label: n / counts.total() - volume[label] / len(edges)
            for label, n in counts.items()
        }
        scores = {
            label: gains[label] - 2 * (sizes[label] < min_members) + tie_breakers[label]
            for label in gains
        }
        new_labels[node] = max(scores, key=scores.get)
        total_gain += gains[new_labels[node]] * counts.total()
    return new_labels, total_gain / len(edges)


def propagate_labels_reference(edges, track_labels, tie_breakers):
    reversed_edges = [(track, user) for user, track in edges]
    user_labels, modularity = choose_labels_reference(
        edges, track_labels, tie_breakers, 1
    )
    for iteration in count(1):
        next_track_labels, _ = choose_labels_reference(
            reversed_edges, user_labels, tie_breakers, min(iteration, 4)
        )
        next_user_labels, next_modularity = choose_labels_reference(
            edges, next_track_labels, tie_breakers, min(iteration, 4)
        )
        if iteration > 4 and next_modularity < modularity + 1e-8:
            return user_labels | track_labels
        user_labels = next_user_labels
        track_labels = next_track_labels
        modularity = next_modularity


@pytest.mark.parametrize(("edges_per_block", "updates"), [(10**6, 32), (900, 3)])
def test_iterations_do_not_reshuffle_edges(
    spark, monkeypatch, edges_per_block, updates
):
    monkeypatch.setattr(communities, "EDGES_PER_BLOCK", edges_per_block)
    monkeypatch.setattr(communities, "_MAX_UPDATES", updates)
    rng, users = random.Random(15), range(400)
    edges = {(user, user % 10 * 35 + rng.randrange(35)) for user in [*users] * 8}
    edges |= {(user, "hit") for user in users} | {
        ("shared", track) for track in range(360)
    }
    edges = [(f"u{user}", f"t{track}") for user, track in edges]
    edges_df = create_df(spark, edges, "user STRING, track STRING")
    with noting_stages(spark) as stages:
        sides = communities.propagate_labels(edges_df, "user", "track")
    assert count_shuffled_or_written_rows(stages) < 6 * len(edges)

    hashes = collect_rows(
        edges_df, "track", F.xxhash64("track"), F.xxhash64(F.xxhash64("track"))
    )
    tie_breakers = {
        label: label_hash / 2.0**63 * 1e-9 for _, label, label_hash in hashes
    }
    labels = propagate_labels_reference(
        edges, {track: label for track, label, _ in hashes}, tie_breakers
    )
    degrees = Counter(node for edge in edges for node in edge)
    internal_degrees = Counter(
        node for edge in edges for node in edge if labels[edge[0]] == labels[edge[1]]
    )
    assert sorted(row for side in sides for row in collect_rows(side.table)) == sorted(
        (node, labels[node], degrees[node], internal_degrees[node]) for node in degrees
    )
