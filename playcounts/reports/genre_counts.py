"""Genre reports built from stored counts. The counts may be partial or merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcounts.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_start,
    plus_seconds,
    utc_date,
)
from playcounts.operators.counting import counts_per_period
from playcounts.operators.ranking import with_rank_and_share
from playcounts.operators.timeline import assign_overlapping_slots, assign_run_numbers
from playcounts.schemas import GENRES
from playcounts.storage.scratch import materialize


def rank_genres(counts: DataFrame) -> DataFrame:
    """Return each genre's total plays, share, rank, and first and last window."""
    totals = counts.groupBy("genre").agg(
        F.sum("count").alias("total_plays"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )
    return with_rank_and_share(materialize(totals), "total_plays").select(
        "genre", "total_plays", "share", "rank", "first_window", "last_window"
    )


def roll_up_counts(counts: DataFrame) -> DataFrame:
    """Roll up plays by hour, by day and overall, both per genre and across all genres.

    ``all_genres`` distinguishes total rows from rows whose genre is null.
    """
    hourly_counts = counts_per_period(counts, HOUR).select(
        F.col("window_start").alias("hour"),
        period_start("window_start", DAY).alias("day"),
        "genre",
        "count",
    )
    grouping_sets = [
        ["hour", "genre"],
        ["hour"],
        ["day", "genre"],
        ["day"],
        ["genre"],
        [],
    ]
    grain = F.when(F.grouping("hour") == 0, "hour").when(F.grouping("day") == 0, "day")
    return (
        hourly_counts.groupingSets(grouping_sets, "hour", "day", "genre")
        .agg(
            grain.otherwise("all").alias("grain"),
            (F.grouping("genre") == 1).alias("all_genres"),
            F.sum("count").alias("plays"),
        )
        .select(
            "grain",
            F.coalesce("hour", "day").alias("period_start"),
            "all_genres",
            "genre",
            "plays",
        )
    )


def rank_genres_by_day(counts: DataFrame) -> DataFrame:
    """Return each genre's daily share and rank, with changes since the previous calendar day."""
    daily_counts = counts.groupBy(utc_date("window_start").alias("day"), "genre").agg(
        F.sum("count").alias("plays")
    )
    genre_window = Window.partitionBy("genre").orderBy("day")

    def previous_day_value(column: str) -> Column:
        is_adjacent = F.lag("day").over(genre_window) == F.date_sub("day", 1)
        return F.when(is_adjacent, F.lag(column).over(genre_window))

    return with_rank_and_share(daily_counts, "plays", per=["day"]).select(
        "day",
        "genre",
        "plays",
        "share",
        "rank",
        previous_day_value("rank").alias("previous_rank"),
        (F.col("plays") - F.coalesce(previous_day_value("plays"), F.lit(0))).alias(
            "plays_change"
        ),
    )


def find_leading_genre_runs(counts: DataFrame) -> DataFrame:
    """Find runs of consecutive minutes with the same top genre. Ties break by name, nulls first.

    Runs are first computed per day to avoid skew when one genre always leads. Only runs that
    touch midnight, at most two per day, are then merged across days for each genre.
    """
    sort_key = F.struct((-F.col("count")).alias("deficit"), "genre")
    top_genres = (
        counts_per_period(counts, MINUTE)
        .groupBy("window_start")
        .agg(F.min(sort_key).alias("leader"))
        .select(
            F.col("window_start").alias("run_start"),
            plus_seconds("window_start", MINUTE).alias("run_end"),
            "leader.genre",
            F.lit(1).alias("minutes"),
            (-F.col("leader.deficit")).alias("plays"),
        )
    )
    day = period_start("run_start", DAY)
    is_within_day = (day < F.col("run_start")) & (period_start("run_end", DAY) == day)
    return _merge_adjacent_runs(
        _merge_adjacent_runs(top_genres, day), F.when(is_within_day, day)
    )


def _merge_adjacent_runs(runs: DataFrame, scope: Column) -> DataFrame:
    """Merge contiguous runs with the same genre and ``scope``."""
    partition_cols = ["genre", "scope"]
    return (
        assign_run_numbers(
            runs.withColumn("scope", scope),
            partition_cols,
            "run_start",
            "run_end",
            gap=0,
        )
        .groupBy(*partition_cols, "run_no")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("minutes").alias("minutes"),
            F.sum("plays").alias("plays"),
        )
        .select("run_start", "run_end", "genre", "minutes", "plays")
    )


def compute_peak_load(counts: DataFrame) -> DataFrame:
    """Compute each genre's peak minute and its mean, median and p99 plays per active minute.

    The percentiles are exact; they are computed from a histogram of the per-minute counts.
    """
    histogram = (
        counts_per_period(counts, MINUTE)
        .groupBy("genre", F.col("count").alias("load"))
        .agg(F.count("*").alias("minutes"), F.min("window_start").alias("first_minute"))
    )
    genre_window = Window.partitionBy("genre")
    cumulative = histogram.select(
        "*",
        F.sum("minutes").over(genre_window.orderBy("load")).alias("up_to_here"),
        F.sum("minutes").over(genre_window).alias("all_minutes"),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("up_to_here") * 100 >= F.col("all_minutes") * percent
        return F.min(F.when(reaches_percentile, F.col("load")))

    return cumulative.groupBy("genre").agg(
        F.sum("minutes").alias("active_minutes"),
        F.max_by("first_minute", "load").alias("peak_minute"),
        F.max("load").alias("peak_plays"),
        (F.sum(F.col("load") * F.col("minutes")) / F.sum("minutes")).alias(
            "mean_plays"
        ),
        percentile(50).alias("median_plays"),
        percentile(99).alias("p99_plays"),
    )


def build_minute_series(
    counts: DataFrame, genres: Sequence[str] = GENRES, moving_avg_minutes: int = 15
) -> DataFrame:
    """Build a zero-filled minute series for each listed genre, covering every day with counts.

    ``moving_average`` covers the trailing ``moving_avg_minutes``, even across midnight;
    ``day_total`` is a running total that resets at midnight.
    """
    minute_counts = counts_per_period(counts, MINUTE)
    midnight = F.unix_seconds(period_start("window_start", DAY)).alias("midnight")
    minute_starts = F.sequence(
        "midnight", F.col("midnight") + DAY - MINUTE, F.lit(MINUTE)
    )
    time_spine = (
        counts.select(midnight)
        .distinct()
        .withColumn("genre", F.explode(F.lit(list(genres)).cast("array<string>")))
        .withColumn("second", F.explode(minute_starts))
        .select(F.timestamp_seconds("second").alias("window_start"), "genre")
    )
    series = time_spine.join(minute_counts, ["window_start", "genre"], "left").fillna(
        0, "count"
    )

    day_window = Window.partitionBy("genre", "slot").orderBy("window_start")
    moving_sum = F.sum("count").over(day_window.rowsBetween(1 - moving_avg_minutes, 0))
    running_total = F.sum(F.when(~F.col("is_copy"), F.col("count"))).over(day_window)
    return (
        assign_overlapping_slots(
            series, "window_start", DAY, look_back=(moving_avg_minutes - 1) * MINUTE
        )
        .withColumns(
            {
                "moving_average": moving_sum / moving_avg_minutes,
                "day_total": running_total,
            }
        )
        .filter(~F.col("is_copy"))
        .withColumnRenamed("count", "plays")
        .select("window_start", "genre", "plays", "moving_average", "day_total")
    )


def pivot_hourly_counts(counts: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Pivot hourly plays into one column per listed genre, plus ``other`` and ``total``."""

    def sum_plays_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    genre = F.col("genre")
    return counts.groupBy(period_start("window_start", HOUR).alias("hour_start")).agg(
        *(
            sum_plays_where(genre == name).alias(name.replace("-", "_"))
            for name in genres
        ),
        sum_plays_where(genre.isNull() | ~genre.isin(*genres)).alias("other"),
        F.sum("count").alias("total"),
    )


def detect_spikes(
    minute_counts: DataFrame, min_plays: int = 5, factor: int = 5
) -> DataFrame:
    """Find minutes where a genre's plays are at least ``factor`` times its trailing-hour mean.

    Requires merged counts, with one row per minute and genre.
    """
    minutes_per_hour = HOUR // MINUTE
    previous_hour_window = (
        Window.partitionBy("genre", "slot")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(-HOUR, -1)
    )
    hourly_rate = F.col("count") * minutes_per_hour
    return (
        assign_overlapping_slots(minute_counts, "window_start", DAY, look_back=HOUR)
        .withColumn(
            "previous_hour",
            F.coalesce(F.sum("count").over(previous_hour_window), F.lit(0)),
        )
        .filter(~F.col("is_copy") & (F.col("count") >= min_plays))
        .filter(hourly_rate >= F.col("previous_hour") * factor)
        .select(
            "window_start",
            "genre",
            F.col("count").alias("plays"),
            "previous_hour",
            F.try_divide(hourly_rate, "previous_hour").alias("ratio"),
        )
    )
