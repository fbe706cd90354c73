"""Tests for runs and sessions at the day and time bucket boundaries used for partitioning."""

from datetime import timedelta

from playcounts.operators.decoding import records_to_plays
from playcounts.operators.timeline import merge_sessions, build_partial_sessions
from playcounts.reports.genre_counts import find_leading_genre_runs
from tests.support import at, create_counts_df, record, create_records_df, collect_rows

MIDNIGHT = 12 * 60
DAY = 24 * 60


def test_leading_genre_runs_merge_across_day_boundaries(spark):
    runs = [
        (0, 10, "pop"),
        (11, MIDNIGHT + 2 * DAY + 5, "pop"),
        (MIDNIGHT + 2 * DAY + 5, MIDNIGHT + 3 * DAY, "rock"),
        (MIDNIGHT + 3 * DAY, MIDNIGHT + 3 * DAY + 1, "pop"),
        (MIDNIGHT + 4 * DAY - 1, MIDNIGHT + 4 * DAY + 1, None),
        (MIDNIGHT + 5 * DAY, MIDNIGHT + 6 * DAY, "rock"),
    ]
    counts = [
        (at(minute), genre, 2)
        for start, end, genre in runs
        for minute in range(start, end)
    ]
    assert sorted(
        collect_rows(find_leading_genre_runs(create_counts_df(spark, counts)))
    ) == [
        (at(start), at(end), genre, end - start, 2 * (end - start))
        for start, end, genre in runs
    ]


def test_continuous_listening_merges_few_partial_sessions_into_one(spark):
    last_play_time = at(2 * DAY - 1)
    at_timeout = last_play_time + timedelta(minutes=30)
    after_timeout = at_timeout + timedelta(minutes=30, microseconds=1)
    timestamps = [*map(at, range(2 * DAY)), at_timeout, after_timeout]
    partial_sessions_df = build_partial_sessions(
        records_to_plays(create_records_df(spark, map(record, timestamps)))
    )
    assert partial_sessions_df.count() == 2 * 48 + 2
    assert sorted(collect_rows(merge_sessions(partial_sessions_df))) == [
        ("u1", at(0), at_timeout, 2 * DAY + 1),
        ("u1", after_timeout, after_timeout, 1),
    ]
