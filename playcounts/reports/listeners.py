"""Reports on listeners. A listener is any non-null ``user_id``, compared exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcounts.functions.times import MICROS_PER_SECOND, MINUTE, week_start, utc_date
from playcounts.operators.lookup import Lookup
from playcounts.operators.timeline import (
    SESSION_GAP,
    assign_overlapping_slots,
    assign_run_numbers,
    transform_per_listener,
    session_aggregates,
    build_partial_sessions,
    session_slot,
)

# Slot length, in burst windows, for hot-key listeners. Slots overlap by one window, so the plays
# in that window are processed twice.
_SPANS_PER_SLOT = 5


def _drop_null_listeners(plays: DataFrame) -> DataFrame:
    return plays.filter(F.col("user_id").isNotNull())


def build_listener_profiles(plays: DataFrame) -> DataFrame:
    """Compute each listener's activity metrics and top genre.

    A single pass counts each listener's plays by track, by genre and by day. The profile is a
    simple aggregate of those rows, so no task has to hold a listener's track set in memory.
    """
    dimensions = ("track_id", "genre", "day")
    dimension_counts = (
        _drop_null_listeners(plays)
        .withColumn("day", utc_date("played_at"))
        .groupingSets([["user_id", dim] for dim in dimensions], "user_id", *dimensions)
        .agg(
            F.count("*").alias("count"),
            F.min("played_at").alias("first_play"),
            F.max("played_at").alias("last_play"),
        )
    )
    sort_key = F.struct((-F.col("count")).alias("deficit"), "genre")
    return (
        dimension_counts.groupBy("user_id")
        .agg(
            F.sum(F.when(F.col("day").isNotNull(), F.col("count"))).alias("plays"),
            F.count("track_id").alias("tracks"),
            F.count("genre").alias("genres"),
            F.count("day").alias("active_days"),
            F.min("first_play").alias("first_play"),
            F.max("last_play").alias("last_play"),
            F.min(F.when(F.col("genre").isNotNull(), sort_key)).alias("favourite"),
        )
        .withColumn("top_genre", F.col("favourite.genre"))
        .withColumn("top_genre_share", -F.col("favourite.deficit") / F.col("plays"))
        .drop("favourite")
    )


def count_active_listeners(plays: DataFrame, window_days: int = 7) -> DataFrame:
    """Count active, new and trailing ``window_days`` active listeners for each day.

    Each active day is expanded to cover ``window_days``, stopping before the listener's next
    active day. A listener thus appears at most once per day, so the rolling distinct count is a
    simple row count.
    """
    user_window = Window.partitionBy("user_id").orderBy("active_on")
    active_until = F.least(
        F.date_add("active_on", window_days - 1),
        F.date_sub(F.lead("active_on").over(user_window), 1),
    )
    is_active = F.col("day") == F.col("active_on")
    return (
        _drop_null_listeners(plays)
        .select("user_id", utc_date("played_at").alias("active_on"))
        .distinct()
        .withColumns(
            {"until": active_until, "visit_no": F.row_number().over(user_window)}
        )
        .withColumn(
            "day_no",
            F.explode(F.sequence(F.unix_date("active_on"), F.unix_date("until"))),
        )
        .withColumn("day", F.date_from_unix_date("day_no"))
        .groupBy("day")
        .agg(
            F.count_if(is_active).alias("daily_listeners"),
            F.count("*").alias("weekly_listeners"),
            F.count_if(is_active & (F.col("visit_no") == 1)).alias("new_listeners"),
        )
        .filter(F.col("daily_listeners") > 0)
        .withColumn("stickiness", F.col("daily_listeners") / F.col("weekly_listeners"))
    )


def compute_cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of listeners grouped by their first active week."""
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    cohort_size = F.first("listeners").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    return (
        _drop_null_listeners(plays)
        .select("user_id", week_start(utc_date("played_at")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_no)
        .agg(F.count("*").alias("listeners"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("listeners") / F.col("cohort_size"))
    )


def sessions(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return each listener's sessions, numbered from 1.

    A session ends after more than ``gap`` seconds of inactivity.
    """
    session_keys = ["user_id", F.col("run_no").cast("int").alias("session_no")]
    distinct_count_cols = {"tracks": "track_id", "genres": "genre"}

    def sessionize_by_listener(plays: DataFrame) -> DataFrame:
        distinct_counts = (
            F.array_size(F.collect_set(column)).cast("bigint").alias(name)
            for name, column in distinct_count_cols.items()
        )
        sessionized = assign_run_numbers(
            plays, ["user_id"], "played_at", "played_at", gap
        )
        return sessionized.groupBy(session_keys).agg(
            *session_aggregates(), *distinct_counts
        )

    def sessionize_by_slot(plays: DataFrame, _num_partitions: int) -> DataFrame:
        distinct_counts = (
            F.count_distinct(column).alias(name)
            for name, column in distinct_count_cols.items()
        )
        partial_sessions = build_partial_sessions(plays, gap)
        runs = assign_run_numbers(
            partial_sessions, ["user_id"], "session_start", "session_end", gap
        )
        slot_sessions = runs.select(
            F.concat_ws(" ", "slot", "user_id").alias("piece"), "run_no", "plays"
        )
        keyed_plays = plays.withColumn(
            "piece", F.concat_ws(" ", session_slot(gap), "user_id")
        )
        sessionized = Lookup(slot_sessions, "piece", weight="plays").join(keyed_plays)
        return sessionized.groupBy(session_keys).agg(
            *session_aggregates(), *distinct_counts
        )

    return transform_per_listener(records, sessionize_by_listener, sessionize_by_slot)


def detect_play_bursts(
    records: DataFrame, window_seconds: int = MINUTE, min_plays: int = 10
) -> DataFrame:
    """Find listeners with at least ``min_plays`` distinct plays within any ``window_seconds``."""
    dedup_cols = ["user_id", "track_id", "played_at"]

    def add_window_counts(plays: DataFrame, *partition_cols: str) -> DataFrame:
        time_window = Window.partitionBy(*partition_cols).orderBy("micros")
        # Two running counts take linear time; Spark would recompute a sliding frame for each row.
        count_before_end, count_before_start = (
            F.count("*").over(
                time_window.rangeBetween(Window.unboundedPreceding, offset - 1)
            )
            for offset in (window_seconds * MICROS_PER_SECOND, 0)
        )
        plays_with_micros = plays.withColumn("micros", F.unix_micros("played_at"))
        return plays_with_micros.withColumn(
            "in_span", count_before_end - count_before_start
        )

    def find_peaks(window_counts: DataFrame) -> DataFrame:
        sort_key = F.struct((-F.col("in_span")).alias("deficit"), "played_at")
        peak = F.min(F.when(F.col("in_span") >= min_plays, sort_key))
        return window_counts.groupBy("user_id").agg(
            (-peak["deficit"]).alias("peak_plays"),
            peak["played_at"].alias("peak_start"),
            F.count("*").alias("plays"),
        )

    def detect_by_listener(plays: DataFrame) -> DataFrame:
        return find_peaks(
            add_window_counts(plays.select(dedup_cols).distinct(), "user_id")
        )

    def detect_by_slot(plays: DataFrame, num_partitions: int) -> DataFrame:
        slotted_plays = assign_overlapping_slots(
            plays.select(dedup_cols),
            "played_at",
            _SPANS_PER_SLOT * window_seconds,
            0,
            window_seconds,
        )
        distinct_plays = slotted_plays.repartition(
            num_partitions, "user_id", "slot"
        ).distinct()
        return find_peaks(
            add_window_counts(distinct_plays, "user_id", "slot").filter(
                ~F.col("is_copy")
            )
        )

    return transform_per_listener(records, detect_by_listener, detect_by_slot).filter(
        F.col("peak_plays").isNotNull()
    )


def build_daily_audience_sketches(plays: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the play count and a HyperLogLog sketch of listeners per day and genre.

    At the default precision a sketch takes at most 16 KB and has a relative error of about 0.8%.
    """
    # Hash the ID because the sketch ignores empty strings, which are valid listener IDs.
    user_hash = F.xxhash64("user_id")
    return (
        _drop_null_listeners(plays)
        .groupBy(utc_date("played_at").alias("day"), "genre")
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg(user_hash, precision).alias("sketch"),
        )
    )


def roll_up_audience_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to plays and estimated listeners per genre by day, week and overall."""
    period_starts = {
        "day": F.col("day"),
        "week": week_start(F.col("day")),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "genre", "plays", "sketch")
        .groupBy("grain", "period_start", "genre")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"),
        )
    )
