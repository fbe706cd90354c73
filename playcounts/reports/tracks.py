"""Track charts. A track is any non-null ``track_id``, compared exactly. Ties are broken by id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcounts.functions.times import week_start, utc_date
from playcounts.operators.counting import CHART_SIZE
from playcounts.operators.frequent import heavy_hitters
from playcounts.operators.ranking import top_rows


def _rank_top_tracks(
    df: DataFrame, metric_col: str, partition_col: str, top_n: int
) -> DataFrame:
    return top_rows(
        df, [F.desc(metric_col), F.asc("track_id")], top_n, per=[partition_col]
    )


def get_top_tracks_per_genre(records: DataFrame, top_n: int = CHART_SIZE) -> DataFrame:
    """Return the most played tracks per genre label, with distinct listener counts."""
    track_counts = (
        records.filter(F.col("track_id").isNotNull())
        .groupBy("genre", "track_id")
        .agg(
            F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
        )
    )
    chart = _rank_top_tracks(track_counts, "plays", "genre", top_n)
    return chart.select("genre", "position", "track_id", "plays", "listeners")


def rank_tracks_by_daily_audience(
    plays: DataFrame, top_n: int = CHART_SIZE
) -> DataFrame:
    """Return each day's top tracks by distinct listeners, so repeat plays cannot inflate a rank."""
    daily_listeners = (
        plays.dropna(subset=["user_id", "track_id"])
        .groupBy(utc_date("played_at").alias("day"), "track_id")
        .agg(F.count_distinct("user_id").alias("listeners"))
    )
    track_window = Window.partitionBy("track_id").orderBy("day")
    charted_prev_day = F.lag("day").over(track_window) == F.date_sub("day", 1)
    return _rank_top_tracks(daily_listeners, "listeners", "day", top_n).select(
        "day",
        "position",
        "track_id",
        "listeners",
        F.when(charted_prev_day, F.lag("position").over(track_window)).alias(
            "previous_position"
        ),
        F.row_number().over(track_window).alias("days_on_chart"),
    )


def find_weekly_trending_tracks(plays: DataFrame, top_n: int = CHART_SIZE) -> DataFrame:
    """Return each calendar week's tracks with the largest week-over-week increase in plays."""
    track_window = Window.partitionBy("track_id").orderBy("week_start")
    played_prev_week = F.lag("week_start").over(track_window) == F.date_sub(
        "week_start", 7
    )
    previous_plays = F.when(
        played_prev_week, F.lag("plays").over(track_window)
    ).otherwise(0)
    trending = (
        plays.filter(F.col("track_id").isNotNull())
        .groupBy(week_start(utc_date("played_at")).alias("week_start"), "track_id")
        .agg(F.count("*").alias("plays"))
        .withColumn("previous_plays", previous_plays)
        .withColumn("gain", F.col("plays") - F.col("previous_plays"))
        .filter(F.col("gain") > 0)
    )
    chart = _rank_top_tracks(trending, "gain", "week_start", top_n)
    return chart.select(
        "week_start", "position", "track_id", "plays", "previous_plays", "gain"
    )


def find_heavy_hitter_tracks(
    records: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Estimate which tracks have at least ``min_share`` of plays, without counting every track."""
    return heavy_hitters(records, "track_id", min_share, max_error).withColumnsRenamed(
        {"estimate": "estimated_plays", "total": "total_plays"}
    )
