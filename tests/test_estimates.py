"""Compare approximate aggregations against exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from playcounts.plans import intake, listeners, tracks
from tests.support import (
    at,
    create_messages_df,
    make_payload,
    record,
    create_records_df,
    collect_rows,
)


@pytest.mark.parametrize("is_sorted", [False, True])
def test_heavy_hitters_stay_within_error_bounds_for_any_input_order(
    spark, tmp_path, is_sorted
):
    exact_counts = Counter({f"t{i}": 1 for i in range(120_000)})
    exact_counts.update(
        {
            "hit": 60_000,
            "": 300,
            **{f"near{count}": count for count in range(50, 250, 5)},
        }
    )
    total = exact_counts.total()
    track_ids = [*exact_counts.elements(), *[None] * 1_000]
    if not is_sorted:
        random.Random(10).shuffle(track_ids)
    records_df = create_records_df(
        spark, [(None, track, None, None) for track in track_ids]
    ).coalesce(2)
    records_df.write.parquet(f"{tmp_path}/plays.parquet")
    actual = collect_rows(tracks.approx_heavy_tracks(spark, str(tmp_path)))
    assert {track for track, _, _ in actual} >= {
        t for t in exact_counts if exact_counts[t] >= total / 1_000
    }
    for track, estimate, reported_total in actual:
        assert (
            exact_counts[track] >= total / 2_000 >= abs(estimate - exact_counts[track])
        )
        assert reported_total == total


def test_sketches_estimate_distinct_listeners_per_period(spark, tmp_path):
    rng = random.Random(11)
    users_by_genre = {
        "pop": [f"u{i}" for i in range(30_000)],
        None: ["", "u1"],
        "": [""],
    }
    plays = [
        (at(days=rng.randint(-2, 2)), rng.choice(users_by_genre[genre]), genre)
        for genre in rng.choices(list(users_by_genre), [200, 1, 1], k=50_000)
    ]
    users_by_group = defaultdict(list)
    for played_at, user, genre in plays:
        day = played_at.date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ):
            users_by_group[*period, genre].append(user)

    rows = [record(played_at, user, genre=genre) for played_at, user, genre in plays]
    create_records_df(spark, [*rows, record(user=None)]).write.parquet(
        f"{tmp_path}/plays.parquet"
    )
    actual = collect_rows(listeners.approx_listener_rollup(spark, str(tmp_path)))
    assert len(actual) == len(users_by_group)
    for *key, count, estimate in actual:
        assert count == len(users_by_group[*key])
        assert estimate == pytest.approx(len(set(users_by_group[*key])), rel=0.05)


def test_delay_percentiles_stay_within_rank_error(spark, tmp_path):
    rng = random.Random(12)
    delays = sorted(
        [*(round(rng.paretovariate(0.8), 3) for _ in range(30_000)), -3_600.0]
    )
    values = [
        make_payload(at(seconds=-delay)) for delay in rng.sample(delays, len(delays))
    ]
    create_messages_df(spark, [*values, None]).write.parquet(
        f"{tmp_path}/play_messages.parquet"
    )
    report_df = intake.approx_delay_percentiles(spark, str(tmp_path))
    ((hour, play_count, *estimates, max_delay),) = collect_rows(report_df)
    assert (hour, play_count, max_delay) == (at(), len(delays), delays[-1])
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
        min_rank = math.floor((quantile - 0.002) * play_count)
        max_rank = math.ceil((quantile + 0.002) * play_count)
        assert delays[min_rank - 1] <= estimate <= delays[max_rank]
