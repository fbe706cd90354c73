import pytest

from playcounts.operators import time_ranges
from playcounts.operators.time_ranges import TimeRanges
from tests.support import at, create_df, collect_rows


def create_timestamps_df(spark, minutes):
    return create_df(
        spark, [(minute, at(minute)) for minute in minutes], "minute INT, at TIMESTAMP"
    )


def collect_minutes_in_ranges(spark, ranges, minutes):
    in_range_df = create_timestamps_df(spark, minutes).filter(
        ranges.overlap("at", "at")
    )
    return [minute for (minute,) in collect_rows(in_range_df, "minute")]


def test_ranges_exclude_only_largest_gaps(spark, monkeypatch):
    monkeypatch.setattr(time_ranges, "MAX_RANGES", 2)
    ranges = TimeRanges.of(
        create_timestamps_df(spark, [0, 4, 20]), "at", "at", margin=60
    )
    assert collect_minutes_in_ranges(spark, ranges, range(-5, 25)) == [
        -1,
        0,
        1,
        2,
        3,
        4,
        5,
        19,
        20,
        21,
    ]


@pytest.mark.parametrize("minutes", [[], range(-2_000_000, 2_000_000, 9_973)])
def test_sparse_timestamps_are_covered_within_max_ranges(spark, monkeypatch, minutes):
    monkeypatch.setattr(time_ranges, "_MAX_PERIODS", 50)
    ranges = TimeRanges.of(create_timestamps_df(spark, minutes), "at", "at")
    assert len(ranges.ranges) <= time_ranges.MAX_RANGES
    assert collect_minutes_in_ranges(spark, ranges, [*minutes, 3_000_000]) == list(
        minutes
    )
