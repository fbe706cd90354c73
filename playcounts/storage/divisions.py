"""Time-based partitioning functions for tables."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from playcounts.functions.times import instant_literal, utc_date, utc_hour

# Maps a timestamp column name to a partition expression: ``by_day`` or ``partition_by_hour``.
Partitioner = Callable[[str], Column]

# Timestamps are clamped to this range, so bad clocks can only create a bounded set of partitions.
PARTITION_TIME_RANGE = (datetime(2000, 1, 1), datetime(2050, 1, 1))


def by_day(instant: str) -> Column:
    """Partition by the UTC date of a timestamp column."""
    return utc_date(_clamp_to_partition_range(instant)).cast("string")


def partition_by_hour(instant: str) -> Column:
    """Partition by the UTC hour of a timestamp column, for when daily partitions are too large."""
    return F.format_string(
        "%sT%02d", by_day(instant), utc_hour(_clamp_to_partition_range(instant))
    )


def get_day_partition(epoch_micros: int) -> str:
    """Return the ``by_day`` partition value for a timestamp in epoch microseconds."""
    epoch = datetime(1970, 1, 1)
    earliest, latest = (bound - epoch for bound in PARTITION_TIME_RANGE)
    return (
        f"{epoch + min(max(timedelta(microseconds=epoch_micros), earliest), latest):%F}"
    )


def _clamp_to_partition_range(instant: str) -> Column:
    earliest, latest = map(instant_literal, PARTITION_TIME_RANGE)
    return F.greatest(earliest, F.least(latest, instant))
