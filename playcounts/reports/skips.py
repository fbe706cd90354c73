"""Track skip rates, with play duration inferred from the start of the listener's next play."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcounts.functions.times import MICROS_PER_SECOND, floor_div
from playcounts.operators.frequent import count_keys, split_hot_keys, estimate_num_tasks
from playcounts.operators.timeline import SESSION_GAP, with_next_start
from playcounts.storage.scratch import materialize

# A play shorter than this many seconds counts as a skip.
SKIP_SECONDS = 30

_COUNT_COLUMNS = ("plays", "timed_plays", "skips")

# Sentinel bucket in the per-second histogram for skipped plays and plays of unknown duration.
_NO_DURATION = -1


def compute_skip_rates(
    records: DataFrame, skip_seconds: int = SKIP_SECONDS, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Compute distinct plays, timed plays, skips, skip rate and median duration per track.

    A play is timed if the listener's next play starts within ``gap_seconds``. ``usual_seconds`` is
    the exact median duration of non-skipped timed plays (the lower median for an even count).
    """
    plays = with_next_start(records.filter(F.col("track_id").isNotNull()), ["track_id"])
    elapsed_micros = F.unix_micros("next_at") - F.unix_micros("played_at")
    duration = F.when(
        elapsed_micros <= gap_seconds * MICROS_PER_SECOND, elapsed_micros
    ).alias("micros")
    durations = materialize(plays.select("track_id", duration))
    key_counts = count_keys(durations, "track_id")
    regular_rows, hot_rows = split_hot_keys(durations, "track_id", key_counts)

    is_skip = F.col("micros") < skip_seconds * MICROS_PER_SECOND
    count_exprs = [
        F.count("*").alias("plays"),
        F.count("micros").alias("timed_plays"),
        F.count_if(is_skip).alias("skips"),
    ]
    unskipped_micros = F.when(~is_skip, F.col("micros"))
    unskipped_list = F.collect_list(unskipped_micros)
    median = F.get(
        F.sort_array(unskipped_list),
        floor_div(F.array_size(unskipped_list) - 1, 2).cast("int"),
    )
    track_stats = (
        regular_rows.repartition(estimate_num_tasks(durations, key_counts), "track_id")
        .groupBy("track_id")
        .agg(*count_exprs, _as_usual_seconds(median))
    )
    if hot_rows is not None:
        track_stats = track_stats.unionByName(
            _compute_median_seconds(
                hot_rows.withColumn("heard", unskipped_micros), count_exprs
            )
        )
    skip_rate = F.try_divide("skips", "timed_plays").alias("skip_rate")
    return track_stats.select("track_id", *_COUNT_COLUMNS, skip_rate, "usual_seconds")


def _as_usual_seconds(micros: Column) -> Column:
    return (micros / MICROS_PER_SECOND).alias("usual_seconds")


def _compute_median_seconds(
    durations: DataFrame, count_exprs: list[Column]
) -> DataFrame:
    """Compute the exact median of ``heard`` for hot tracks using a per-second histogram.

    Only the bucket containing the median is sorted. Regardless of play count, a window partition
    therefore holds at most one row per second, or one per microsecond of a single second. The same
    histogram provides the per-track totals of ``count_exprs``.
    """
    bucket = F.coalesce(
        floor_div(F.col("heard"), MICROS_PER_SECOND), F.lit(_NO_DURATION)
    )
    durations = durations.withColumn("second", bucket)
    track_window = Window.partitionBy("track_id")
    median_rank = floor_div(F.sum("count").over(track_window) + 1, 2)
    preceding_count = F.sum("count").over(track_window.orderBy("second")) - F.col(
        "count"
    )
    all_skipped = F.col("skips") == F.col("timed_plays")
    median_buckets = (
        durations.groupBy("track_id", "second")
        .agg(*count_exprs, F.count("heard").alias("count"))
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(track_window))
                for name in _COUNT_COLUMNS
            }
        )
        .withColumn("rank", median_rank - preceding_count)
        .filter(F.col("rank").between(1, F.col("count")) | all_skipped)
        .drop("count")
    )
    return (
        durations.join(F.broadcast(median_buckets), ["track_id", "second"])
        .groupBy("track_id", *_COUNT_COLUMNS, "rank", "heard")
        .count()
        .withColumn("reached", F.sum("count").over(track_window.orderBy("heard")))
        .filter(F.col("reached") >= F.col("rank"))
        .groupBy("track_id", *_COUNT_COLUMNS)
        .agg(_as_usual_seconds(F.min("heard")))
    )
