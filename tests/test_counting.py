from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from playcounts.operators import counting
from playcounts.operators.decoding import records_to_plays
from tests.support import (
    at,
    collect_multiset,
    create_counts_df,
    create_df,
    record,
    create_records_df,
    collect_rows,
)

PLAYS_IN_BATCHES = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.sampled_from([None, "", "pop", "Pop"]),
        st.integers(-90, 90).map(lambda second: at(seconds=second)),
    )
)


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    timestamps = [at(0), at(1, microseconds=-1), at(1)]
    counts = counting.count_plays(
        records_to_plays(create_records_df(spark, map(record, timestamps)))
    )
    assert sorted(collect_rows(counting.format_windows(counts))) == [
        ("2025-11-03 12:00:00", "2025-11-03 12:01:00", "pop", 2),
        ("2025-11-03 12:01:00", "2025-11-03 12:02:00", "pop", 1),
    ]


def test_play_is_counted_in_every_overlapping_sliding_window(spark):
    plays = records_to_plays(create_records_df(spark, [record(at(seconds=30))]))
    counts = counting.count_plays(plays, window=180, slide=60, keys=["track_id"])
    assert sorted(collect_rows(counts)) == [
        (at(start), at(start + 3), "t1", 1) for start in (-2, -1, 0)
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=PLAYS_IN_BATCHES)
def test_merged_partial_counts_are_independent_of_batch_boundaries(spark, rows):
    plays = create_df(spark, rows, "batch_id INT, genre STRING, played_at TIMESTAMP")
    merged_df = counting.merge_partials(
        counting.count_plays(plays, keys=["batch_id", "genre"])
    )
    totals = Counter(
        (played_at.replace(second=0), genre) for _, genre, played_at in rows
    )
    expected = Counter((*key, count) for key, count in totals.items())
    assert collect_multiset(merged_df, "window_start", "genre", "count") == expected


def test_ranking_breaks_ties_by_genre_with_nulls_first(spark):
    rows = [("rock", 2), ("pop", 1), ("pop", 1), (None, 2), ("jazz", 3), ("blues", 1)]
    totals = counting.total_plays(
        create_counts_df(spark, [(at(), *row) for row in rows])
    )
    ranking = counting.top_genres(totals, size=3)
    assert collect_rows(ranking) == [(1, "jazz", 3), (2, None, 2), (3, "pop", 2)]
