"""Play counts over event-time windows, and rollups of those counts.

Counts are additive: however the plays are split into batches, the per-batch counts sum to the
overall counts. Spark uses the same property for partial aggregation before the shuffle, so even a
heavily skewed genre needs no salting.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcounts.functions.times import MINUTE, period_start, plus_seconds, format_utc
from playcounts.operators.decoding import reject_struct, decode_messages
from playcounts.operators.ranking import top_rows
from playcounts.schemas import COUNT_KEY
from playcounts.storage.scratch import cached

CHART_SIZE = 20


def count_plays(
    plays: DataFrame,
    window: int = MINUTE,
    slide: int | None = None,
    keys: Sequence[str] = ("genre",),
) -> DataFrame:
    """Count plays per window and key, as ``window_start``, ``window_end``, the keys and ``count``.

    Windows last ``window`` seconds and start every ``slide`` seconds (tumbling by default). The
    start is inclusive and the end exclusive. Null keys form their own group. Supports streaming
    DataFrames, where a watermark on ``played_at`` closes the windows.
    """
    windows = F.window("played_at", f"{window} seconds", f"{slide or window} seconds")
    return (
        plays.groupBy(windows, *keys)
        .count()
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            "count",
        )
    )


@contextmanager
def counts_and_rejects(
    messages: DataFrame, strict: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield per-minute genre counts and the rejected messages, computed in a single pass.

    Both come from one aggregation, which groups plays by minute and genre and puts each reject in
    its own group. Only that small result is cached while the two outputs are written.
    """
    minute = period_start("played_at", MINUTE).alias("window_start")
    decoded = decode_messages(messages, strict)
    with cached(decoded.groupBy(minute, "genre", reject_struct()).count()) as groups:
        counts = groups.filter(F.col("reject").isNull()).select(
            "window_start",
            plus_seconds("window_start", MINUTE).alias("window_end"),
            "genre",
            "count",
        )
        yield counts, groups.filter(F.col("reject").isNotNull()).select("reject.*")


def format_windows(counts: DataFrame) -> DataFrame:
    """Format the window bounds as the UTC strings used in result files."""
    return counts.withColumns(
        {bound: format_utc(bound) for bound in ("window_start", "window_end")}
    )


def merge_partials(counts: DataFrame, keys: Sequence[str] = COUNT_KEY) -> DataFrame:
    """Sum the partial counts from different batches by key."""
    return counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def counts_per_period(counts: DataFrame, period_seconds: int) -> DataFrame:
    """Roll up counts by genre and UTC period; ``window_start`` becomes the period's start."""
    truncated = counts.withColumn(
        "window_start", period_start("window_start", period_seconds)
    )
    return merge_partials(truncated, ("window_start", "genre"))


def total_plays(counts: DataFrame, keys: Sequence[str] = ("genre",)) -> DataFrame:
    """Sum the counts per key as ``total_plays``."""
    return counts.groupBy(*keys).agg(F.sum("count").alias("total_plays"))


def sum_of_counts(counts: DataFrame) -> int:
    """Return the total number of plays across all counts."""
    return counts.agg(F.sum("count")).first()[0] or 0


def top_genres(totals: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return the top genres by ``total_plays`` with their ``position``, breaking ties by name."""
    ranked = top_rows(totals, [F.desc("total_plays"), F.asc("genre")], size)
    return ranked.select("position", "genre", "total_plays")
