"""The time ranges covered by a batch, as a predicate that Parquet scans can use to skip data."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
)

# Maximum number of ranges in a filter, and of periods collected to the driver to compute them.
MAX_RANGES = 32
_MAX_PERIODS = 20_000

# Period lengths, finest first. The last is coarse enough for the full timestamp range.
_PERIODS = (MINUTE, HOUR, DAY, 366 * DAY)


@dataclass(frozen=True)
class TimeRanges:
    """Inclusive ranges, in epoch microseconds, covering a superset of some rows' timestamps."""

    ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, rows: DataFrame, start: str, end: str, margin: int = 0) -> "TimeRanges":
        """Build ranges covering each row from ``start`` to ``end``, padded by ``margin`` seconds.

        Both ends are padded. Only the largest gaps are excluded, to keep the filter short.
        """
        bounds = F.unix_micros(F.min(start)), F.unix_micros(F.max(end))
        for seconds in _PERIODS:
            periods = (
                rows.groupBy(period_number(start, seconds))
                .agg(*bounds)
                .take(_MAX_PERIODS)
            )
            if len(periods) < _MAX_PERIODS:
                break
        margin_us = margin * MICROS_PER_SECOND
        return cls.covering(
            (lower - margin_us, upper + margin_us) for _, lower, upper in periods
        )

    @classmethod
    def covering(cls, intervals: Iterable[tuple[int, int]]) -> "TimeRanges":
        """Merge inclusive microsecond intervals into at most ``MAX_RANGES`` covering ranges."""
        intervals = sorted(intervals)
        if not intervals:
            return cls([])
        gaps, max_end = [], intervals[0][1]
        for lower, upper in intervals:
            if lower > max_end:
                gaps.append((max_end, lower))
            max_end = max(max_end, upper)
        top_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        bounds = sorted(
            [intervals[0][0], *(bound for gap in top_gaps for bound in gap), max_end]
        )
        return cls(list(zip(bounds[::2], bounds[1::2])))

    def overlap(self, start: str, end: str) -> Column:
        """Return a predicate for rows whose ``start`` to ``end`` interval overlaps any range."""
        predicates = [
            f"({end} >= timestamp_micros({lower}) AND {start} <= timestamp_micros({upper}))"
            for lower, upper in self.ranges
        ]
        return F.expr(" OR ".join(predicates) or "false")
