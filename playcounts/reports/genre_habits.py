"""Genre listening patterns: hourly distribution, audience overlap and transitions."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcounts.functions.times import (
    HOUR,
    format_offset,
    utc_date,
    utc_hour,
    format_utc,
    zone_offset,
)
from playcounts.operators.timeline import SESSION_GAP, with_previous_play
from playcounts.schemas import GENRES


def count_plays_by_local_hour(plays: DataFrame, time_zone: str) -> DataFrame:
    """Count plays per genre and local hour in the given time zone.

    The UTC offset is part of the grouping key, so the hour repeated when DST ends gives two rows.
    """
    hour = F.floor((F.unix_seconds("played_at") + F.col("offset")) / HOUR).alias("hour")
    local_time = format_utc(F.timestamp_seconds(F.col("hour") * HOUR))
    return (
        plays.withColumn("offset", zone_offset("played_at", time_zone))
        .groupBy(hour, "offset", "genre")
        .agg(F.count("*").alias("plays"))
        .select(
            F.substring_index(local_time, ":", 2).alias("local_hour"),
            format_offset(F.col("offset")).alias("utc_offset"),
            "genre",
            "plays",
        )
    )


def compute_weekday_hour_profile(plays: DataFrame) -> DataFrame:
    """Compute each genre's distribution of plays by weekday and hour; weekday 1 is Monday.

    ``lift`` is above 1 when the hour has a larger share of the genre's plays than of all plays.
    """
    weekday = (F.weekday(utc_date("played_at")) + 1).alias("weekday")
    hourly_counts = plays.groupBy(
        "genre", weekday, utc_hour("played_at").alias("hour")
    ).agg(F.count("*").alias("plays"))
    # At most 168 rows, one for each hour of the week.
    overall_shares = (
        hourly_counts.groupBy("weekday", "hour")
        .agg(F.sum("plays").alias("in_hour"))
        .withColumn(
            "usual_share",
            F.col("in_hour") / F.sum("in_hour").over(Window.partitionBy()),
        )
    )
    return (
        hourly_counts.withColumn(
            "share", F.col("plays") / F.sum("plays").over(Window.partitionBy("genre"))
        )
        .join(F.broadcast(overall_shares), ["weekday", "hour"])
        .withColumn("lift", F.col("share") / F.col("usual_share"))
        .select("genre", "weekday", "hour", "plays", "share", "lift")
    )


def compute_audience_overlap(
    records: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Compute listener counts and Jaccard similarity for each pair of listed genres.

    Listeners are pre-aggregated by the set of genres they play, so each pair is evaluated once
    per distinct set instead of once per listener.
    """
    genre_set_counts = (
        records.filter(F.col("user_id").isNotNull() & F.col("genre").isin(*genres))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("genre")).alias("played"))
        .groupBy("played")
        .count()
    )
    # A zero-count placeholder ensures every pair gets a row even if there are no listeners.
    placeholder = records.sparkSession.range(1).select(
        F.array().alias("played"), F.lit(0).alias("count")
    )
    pairs = F.lit([list(pair) for pair in combinations(sorted(genres), 2)])
    played_a, played_b = (F.array_contains("played", F.col("pair")[i]) for i in (0, 1))
    audience_conditions = {
        "listeners_a": played_a,
        "listeners_b": played_b,
        "listeners_both": played_a & played_b,
    }
    union_size = F.col("listeners_a") + F.col("listeners_b") - F.col("listeners_both")
    return (
        genre_set_counts.unionByName(placeholder)
        .withColumn("pair", F.explode(pairs.cast("array<array<string>>")))
        .groupBy(F.col("pair")[0].alias("genre_a"), F.col("pair")[1].alias("genre_b"))
        .agg(
            *(
                F.sum(F.when(is_member, F.col("count")).otherwise(0)).alias(name)
                for name, is_member in audience_conditions.items()
            )
        )
        .withColumn("jaccard", F.try_divide("listeners_both", union_size))
    )


def count_genre_transitions(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count genre transitions between consecutive plays, including self-transitions."""
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_genre"))
    return (
        with_previous_play(records, ["track_id", "genre"], gap)
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.genre").alias("from_genre"),
            F.col("genre").alias("to_genre"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", F.col("transitions") / outgoing_total)
    )
