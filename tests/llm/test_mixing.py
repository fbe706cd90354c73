import math
import random
from collections import Counter, defaultdict

import pytest

from playcounts.llm.mixing import TOLERANCE, cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import (
    make_documents_df,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_multiset, create_df, collect_rows

WEIGHTS = {
    "web": 3.0,
    "books": 2.0,
    "code": 1.0,
    "tiny": 4.0,
    None: 1.0,
    "unwanted": 0.0,
}


def make_corpus():
    rng = random.Random(4)
    sources = (
        ["web"] * 600
        + ["books"] * 150
        + ["code"] * 200
        + ["tiny"] * 5
        + ["unwanted"] * 9
    )
    sizes = (int(rng.lognormvariate(3, 1.2)) for _ in sources)
    rows = [
        (doc_id, "w " * size, name)
        for doc_id, (name, size) in enumerate(zip(sources, sizes))
    ]
    return with_edge_case_rows([*rows, (5_000, "w " * 3_000, "web")])


def make_weights_df(spark, weights):
    return create_df(spark, list(weights.items()), "source STRING, weight DOUBLE")


def compute_redistributed_targets(rows, weights, budget, max_copies):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    remaining, targets = budget * sizes.total(), {
        name: 0.0 for name in sizes if not weights.get(name)
    }
    while pending := sizes.keys() - targets.keys():
        shares = {
            name: remaining * weights[name] / sum(map(weights.get, pending))
            for name in pending
        }
        caps = {name: max_copies * sizes[name] for name in pending}
        caps = {name: cap for name, cap in caps.items() if shares[name] > cap}
        targets |= caps or shares
        remaining -= sum(caps.values())
    return targets


def group_by_source(plan_df):
    groups = defaultdict(list)
    for row in plan_df.toArrow().to_pylist():
        groups[row["source"]].append(row)
    return groups


@pytest.mark.parametrize(("budget", "max_copies"), [(0.9, 2), (0.05, 1), (9, 3)])
def test_exponentially_tilted_rates_and_copy_counts_meet_targets(
    spark, budget, max_copies
):
    rows = make_corpus()
    plan_df = plan_mix(
        make_documents_df(spark, rows),
        make_weights_df(spark, WEIGHTS),
        budget,
        max_copies,
    )
    targets = compute_redistributed_targets(rows, WEIGHTS, budget, max_copies)
    groups = group_by_source(plan_df)
    assert sum(map(len, groups.values())) == len(rows)
    for source, group in groups.items():
        target, tolerance = targets[source], max(targets[source] * TOLERANCE, 0.5)
        assert all(row["target"] == pytest.approx(target) for row in group)
        assert {row["source_size"] for row in group} == {
            sum(row["size"] for row in group)
        }
        assert (
            abs(sum(row["rate"] * row["size"] for row in group) - target) <= tolerance
        )
        max_size = max(row["size"] for row in group)
        assert (
            abs(sum(row["taken"] for row in group) - target) <= max_size / 2 + tolerance
        )
        assert all(abs(row["copies"] - row["rate"]) < 1 for row in group)
        assert all(row["taken"] <= max_copies * row["size"] for row in group)

        # Meeting the target with one Lagrange multiplier for all uncapped rates proves optimality.
        uncapped_rows = [row for row in group if 1e-200 < row["rate"] < max_copies]
        multipliers = [math.log(row["rate"]) / row["size"] for row in uncapped_rows]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))


@pytest.mark.usefixtures("as_if_large")
def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    rows = make_corpus()
    weights_df = make_weights_df(spark, WEIGHTS | {"": 5.0})
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows, partitions=1)
    )
    planned_copies = Counter()
    for doc_id, size, copies in collect_rows(
        plan_mix(documents_df, weights_df), "doc_id", "size", "copies"
    ):
        planned_copies[doc_id, size] += copies

    mixed_df = mix_sources(
        with_conflicting_columns(make_documents_df(spark, rows[::-1], 5)), weights_df
    )
    assert mixed_df.dtypes == documents_df.dtypes
    mixed_rows = collect_rows(mixed_df, "doc_id", "text")
    actual_copies = Counter(
        (doc_id, len(split_words(text))) for doc_id, text in mixed_rows
    )
    assert actual_copies == +planned_copies
    assert actual_copies[2_000_000, 60] == 4


@pytest.mark.parametrize("budget", [0.6, 1.4])
def test_short_documents_offset_rounding_error_of_long_documents(spark, budget):
    rng = random.Random(7)
    names = [f"source {number}" for number in range(12)]
    sizes = [(name, rng.randint(1_500, 2_500)) for name in names for _ in range(4)]
    sizes += [(name, rng.randint(20, 40)) for name in names for _ in range(100)]
    rows = [(doc_id, "w " * size, name) for doc_id, (name, size) in enumerate(sizes)]
    plan_df = plan_mix(
        make_documents_df(spark, rows),
        make_weights_df(spark, dict.fromkeys(names, 1.0)),
        budget,
    )
    for group in group_by_source(plan_df).values():
        assert abs(sum(row["taken"] for row in group) - group[0]["target"]) <= 20
        assert all(abs(row["copies"] - row["rate"]) < 1 for row in group)


def test_per_word_entropy_gives_uniform_rate_across_lengths(spark):
    rows = [(size, "w " * size, "web") for size in range(1, 200)]
    plan_df = plan_mix(
        make_documents_df(spark, rows),
        make_weights_df(spark, {"web": 1.0}),
        0.4,
        per_word=True,
    )
    assert list(collect_multiset(plan_df, "rate")) == [
        pytest.approx((0.4,), rel=TOLERANCE)
    ]


def test_identical_documents_round_to_exact_word_target(spark):
    documents_df = make_documents_df(spark, [(1, "word", "web")] * 200)
    plan_df = plan_mix(documents_df, make_weights_df(spark, {"web": 1.0}), budget=1.25)
    assert collect_multiset(plan_df, "copies") == {(1,): 150, (2,): 50}


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "\uffff", "🎵", None]
    documents_df = make_documents_df(
        spark, [(1, "text", name) for name in reversed(names * 2)]
    )
    assert dict(collect_rows(cyclic_weights(documents_df, (3, 1, 2)))) == dict(
        zip(names, [3, 1, 2] * 3)
    )


def test_handles_empty_input_and_blank_documents(spark):
    empty_df = make_documents_df(spark, [])
    assert mix_sources(empty_df, cyclic_weights(empty_df, [1])).count() == 0
    blank_df = make_documents_df(spark, [(1, None, "web"), (2, " ", None)])
    assert collect_multiset(
        plan_mix(blank_df, make_weights_df(spark, WEIGHTS)), "target", "taken"
    ) == {(0.0, 0): 2}
