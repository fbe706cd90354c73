"""Tests for set similarity search, checked against a brute-force pairwise comparison."""

import random
from itertools import permutations

import pytest

from playcounts.operators import similarity
from playcounts.reports.affinity import find_similar_tracks
from tests.support import (
    collect_multiset,
    create_df,
    noting_stages,
    record,
    create_records_df,
    count_shuffled_or_written_rows,
    collect_rows,
)


@pytest.fixture(scope="module")
def sets():
    """Return sets of widely varying sizes, with skewed item frequencies and some duplicate sets."""
    rng = random.Random(7)
    items = ["", *map(str, range(1, 150))]
    weights = [1 / rank for rank in range(1, 151)]
    random_sets = [
        set(rng.choices(items, weights, k=rng.choice([1, 4, 8, 16, 60])))
        for _ in range(90)
    ]
    near_duplicates = [{*members, rng.choice(items)} for members in random_sets[:15]]
    frequent_only_sets = [set(items[:size]) for size in (3, 4, 12) for _ in range(6)]
    return {
        f"s{i}": members
        for i, members in enumerate(random_sets + near_duplicates + frequent_only_sets)
    }


@pytest.fixture
def members(spark, sets, monkeypatch):
    monkeypatch.setattr(similarity, "_TILE_SIDE", 16)
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return create_df(spark, rows, "set_id STRING, item STRING")


def compute_pairwise_jaccard(sets):
    for set_id, other_id in permutations(sets, 2):
        shared_count = len(sets[set_id] & sets[other_id])
        yield set_id, other_id, shared_count, shared_count / len(
            sets[set_id] | sets[other_id]
        )


def find_nearest_by_brute_force(sets):
    expected = []
    neighbour_counts = dict.fromkeys(sets, 0)
    for set_id, other_id, shared_count, jaccard in sorted(
        compute_pairwise_jaccard(sets), key=lambda row: (-row[3], row[1])
    ):
        if shared_count >= 3 and neighbour_counts[set_id] < 4:
            neighbour_counts[set_id] += 1
            expected.append(
                (set_id, neighbour_counts[set_id], other_id, shared_count, jaccard)
            )
    return sorted(expected)


@pytest.mark.parametrize(
    ("frequent", "signature_size"), [(0, 1_000), (20, 5), (1_000, 1_000)]
)
def test_top_k_is_exact_for_any_frequent_item_threshold(
    sets, members, monkeypatch, frequent, signature_size
):
    monkeypatch.setattr(similarity, "SIGNATURE_SIZE", signature_size)
    neighbours_df = similarity.find_top_k_similar_sets(
        members, count=4, min_shared=3, frequent=frequent
    )
    assert sorted(collect_rows(neighbours_df)) == find_nearest_by_brute_force(sets)


@pytest.mark.parametrize(
    ("heavy_items", "size"), [(8, 20_000), (20, 20_000), (20, 200)]
)
def test_items_shared_by_all_sets_do_not_cause_join_explosion(
    spark, monkeypatch, heavy_items, size
):
    match_counts = []
    original_join = similarity.tiled_join

    def join_and_count(*args):
        joined_df = original_join(*args)
        match_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(similarity, "tiled_join", join_and_count)
    sets = {
        n: {*range(heavy_items), *range(100 + n, 100 + n + n % 4)} for n in range(size)
    }
    members_df = create_df(
        spark, [(n, item) for n in sets for item in sets[n]], "set_id INT, item INT"
    )
    neighbours = collect_rows(
        similarity.find_top_k_similar_sets(
            members_df, count=4, min_shared=3, frequent=100
        )
    )
    assert sum(match_counts) < 5 * size
    assert len(neighbours) == 4 * size
    if size <= 200:
        assert sorted(neighbours) == find_nearest_by_brute_force(sets)


def test_top_k_is_exact_with_large_sets(sets, members, monkeypatch):
    monkeypatch.setattr(similarity, "LARGE_SET", 11)
    monkeypatch.setattr(similarity, "_MATCHES_PER_BLOCK", 500)
    monkeypatch.setattr(similarity.overlaps, "_MATCHES_AT_ONCE", 50)
    neighbours_df = similarity.find_top_k_similar_sets(
        members, count=4, min_shared=3, frequent=30
    )
    assert sorted(collect_rows(neighbours_df)) == find_nearest_by_brute_force(sets)


def test_matches_are_counted_without_being_shuffled(spark):
    rng = random.Random(8)
    sets = {set_id: set(rng.sample(range(40), 8)) for set_id in range(600)}
    rows = [(set_id, item) for set_id in sets for item in sets[set_id]]
    members_df = create_df(spark, rows, "set_id INT, item INT")
    with noting_stages(spark) as stages:
        neighbours = collect_rows(
            similarity.find_top_k_similar_sets(members_df, count=4, min_shared=3)
        )
    assert sorted(neighbours) == find_nearest_by_brute_force(sets)
    assert count_shuffled_or_written_rows(stages) < 15 * len(rows)


def test_large_sets_require_no_extra_full_scan(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LARGE_SET", 60)
    rng = random.Random(9)
    sets = {n: set(rng.sample(range(100), 70 if n < 3 else 50)) for n in range(100)}
    rows = [(set_id, item) for set_id in sets for item in sets[set_id]]
    rng.shuffle(rows)
    members_df = create_df(spark, rows, "set_id INT, item INT")
    with noting_stages(spark) as stages:
        neighbours = collect_rows(
            similarity.find_top_k_similar_sets(members_df, count=4, min_shared=3)
        )
    assert sorted(neighbours) == find_nearest_by_brute_force(sets)
    assert sum(stage.inputRecords() >= len(rows) for stage in stages) <= 3


@pytest.mark.parametrize("large_set", [0, 3, 100])
def test_similar_tracks_ignore_null_ids_and_duplicate_plays(
    spark, monkeypatch, large_set
):
    monkeypatch.setattr(similarity, "LARGE_SET", large_set)
    shared_users = ["", "u1", "u2", None]
    users_by_track = {
        "": shared_users,
        "a": [*shared_users, "u3"],
        "b": [*shared_users, "u3", "u4"],
        None: shared_users,
    }
    plays = [
        record(user=user, track=track)
        for track in users_by_track
        for user in users_by_track[track]
    ]
    records_df = create_records_df(
        spark, [*plays, *plays, record(user="u4", track="lonely")]
    )
    assert sorted(collect_rows(find_similar_tracks(records_df))) == [
        ("", 1, "a", 3, 3 / 4),
        ("", 2, "b", 3, 3 / 5),
        ("a", 1, "b", 4, 4 / 5),
        ("a", 2, "", 3, 3 / 4),
        ("b", 1, "a", 4, 4 / 5),
        ("b", 2, "", 3, 3 / 5),
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_similar_pairs_match_brute_force(sets, members, at_either_size, threshold):
    eligible_sets = {set_id: items for set_id, items in sets.items() if len(items) >= 5}
    expected = [
        row
        for row in compute_pairwise_jaccard(eligible_sets)
        if row[0] < row[1] and row[3] >= threshold
    ]
    assert sorted(
        collect_rows(similarity.find_similar_pairs(members, threshold, 5))
    ) == sorted(expected)


def test_tiled_join_matches_standard_join(members):
    other_df = members.withColumnRenamed("set_id", "other_id")
    assert collect_multiset(
        similarity.tiled_join(members, other_df, "item")
    ) == collect_multiset(members.join(other_df, "item"))
