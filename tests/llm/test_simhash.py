import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from playcounts.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    hamming_components,
)
from playcounts.llm.tasks.fingerprints import link_buckets
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    make_document_rows,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_multiset, create_df, collect_rows

ALL_BITS = 2**64 - 1


def signed(value):
    return value - (value >> 63 << 64)


def compute_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in set_bits))


def brute_force_groups(fingerprints, radius):
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) & ALL_BITS).bit_count() <= radius and right not in groups[
            left
        ]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return groups


def make_corpus():
    originals = [generate_prose(size, size) for size in (300, 900, 2_000, 20_000)]
    edited = [
        f"{text} {generate_prose(n_added, n_added)}"
        for text in originals
        for n_added in (1, 3, 12, 40)
    ]
    uppercased = [text.upper() for text in originals[:2]]
    return with_edge_case_rows(
        make_document_rows(
            [*edited, *originals, *uppercased, "a b c d e", "a a a a a a"]
        )
    )


def test_fingerprints_and_groups_match_brute_force(spark):
    rows = make_corpus()
    fingerprints = [compute_fingerprint(text) for _, text, _ in rows]
    groups = brute_force_groups(fingerprints, 4)
    rows_by_group = defaultdict(list)
    for row, fingerprint in zip(rows, fingerprints):
        rows_by_group[groups[fingerprint]].append(row)
    canonical_rows = {
        group: min(group_rows, key=lambda row: (row[0] is None, row[0]))
        for group, group_rows in rows_by_group.items()
    }
    assert max(map(len, rows_by_group)) > 2

    documents = with_conflicting_columns(make_documents_df(spark, rows))
    components_df = find_near_duplicates(documents)
    assert collect_multiset(
        components_df, "doc_id", "fingerprint", "component_id", "component_size"
    ) == Counter(
        (
            row[0],
            value,
            canonical_rows[groups[value]][0],
            len(rows_by_group[groups[value]]),
        )
        for row, value in zip(rows, fingerprints)
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "text", "source") == Counter(
        canonical_rows.values()
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_covering_masks_guarantee_collision_within_radius(radius):
    for fixed_mask in (0, covering_masks(4)[0] & ALL_BITS):
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        differences = np.array(
            [sum(bits) for bits in combinations(free_bits, radius)], np.uint64
        )
        masks = np.array(covering_masks(radius, signed(fixed_mask)), np.int64).astype(
            np.uint64
        )
        assert len(masks) <= 2 ** (radius + 1) - 1
        assert ((differences[:, None] & masks) == 0).any(axis=1).all()
        assert (masks & np.uint64(fixed_mask) == fixed_mask).all()
        assert np.bitwise_count(~masks).max() <= len(free_bits) // 2


@pytest.mark.parametrize("bucket_size", [16, 10_000])
def test_components_match_brute_force_for_dense_cluster_and_long_chain(
    spark, bucket_size
):
    rng = random.Random(5)

    def flip_bits(value, bits):
        return value ^ sum(1 << bit for bit in bits)

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        flip_bits(centre, rng.sample(range(0, 64, 3), rng.randrange(9)))
        for _ in range(500)
    ]
    for step in range(1, 90):
        chain.append(flip_bits(chain[-1], rng.sample(range(64), 4 if step % 30 else 5)))
    values = set(map(signed, cluster + chain))

    fingerprints = create_df(
        spark, [(value,) for value in values], "fingerprint BIGINT"
    )
    actual = defaultdict(set)
    for value, component in collect_rows(
        hamming_components(fingerprints, 4, bucket_size)
    ):
        actual[component].add(value)
    expected = {
        group for group in brute_force_groups(values, 4).values() if len(group) > 1
    }
    assert set(map(frozenset, actual.values())) == expected


def test_fully_connected_bucket_yields_spanning_tree_across_batches():
    batch = pa.record_batch(
        {"mask": [1] * 16, "bucket": [0] * 16, "fingerprint": range(16)}
    )
    edges = pa.Table.from_batches(
        link_buckets([batch[:5], batch[5:6], batch[6:]], radius=4)
    )
    assert edges.to_pydict() == {"source": list(range(1, 16)), "target": [0] * 15}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
