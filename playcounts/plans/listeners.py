"""Reports on listeners."""

from pyspark.sql import DataFrame, SparkSession

from playcounts.operators.decoding import records_to_plays
from playcounts.plans.sql_terms import TIMED_PLAYS_CTE, sessionize_sql
from playcounts.reports import affinity, listeners
from playcounts.sources.datasets import read_records
from playcounts.storage.folders import write_once
from playcounts.storage.scratch import create_scratch_folder

_LISTENER_PLAYS_CTE = (
    f"{TIMED_PLAYS_CTE}, heard AS (SELECT * FROM timed WHERE user_id IS NOT NULL)"
)


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's activity metrics and top genre."""
    return listeners.build_listener_profiles(
        records_to_plays(read_records(spark, data_dir))
    )


LISTENER_PROFILES_SQL = f"""
    WITH {_LISTENER_PLAYS_CTE},
    favourites AS (
        SELECT user_id, genre AS top_genre, count(*) AS top_plays
        FROM heard WHERE genre IS NOT NULL GROUP BY user_id, genre
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1)
    SELECT user_id, count(*) AS plays, count(DISTINCT track_id) AS tracks,
           count(DISTINCT genre) AS genres, count(DISTINCT played_at::DATE) AS active_days,
           min(played_at) AS first_play, max(played_at) AS last_play,
           top_genre, top_plays / count(*) AS top_genre_share
    FROM heard LEFT JOIN favourites USING (user_id) GROUP BY user_id, top_genre, top_plays"""


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, rolling seven-day active and new listeners."""
    return listeners.count_active_listeners(
        records_to_plays(read_records(spark, data_dir))
    )


ACTIVE_LISTENERS_SQL = f"""
    WITH {_LISTENER_PLAYS_CTE},
    visits AS (
        SELECT *, min(visited) OVER (PARTITION BY user_id) AS joined
        FROM (SELECT DISTINCT user_id, played_at::DATE AS visited FROM heard))
    SELECT day, count(*) FILTER (visited = day) AS daily_listeners,
           count(DISTINCT user_id) AS weekly_listeners,
           count(*) FILTER (joined = day) AS new_listeners,
           daily_listeners / weekly_listeners AS stickiness
    FROM (SELECT DISTINCT visited AS day FROM visits)
    JOIN visits ON visited BETWEEN day - 6 AND day GROUP BY day"""


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new listeners."""
    return listeners.compute_cohort_retention(
        records_to_plays(read_records(spark, data_dir))
    )


LISTENER_RETENTION_SQL = f"""
    WITH {_LISTENER_PLAYS_CTE},
    weeks AS (SELECT DISTINCT user_id, date_trunc('week', played_at)::DATE AS week FROM heard),
    cohorts AS (
        SELECT user_id, min(week) AS cohort_week,
               count(*) OVER (PARTITION BY min(week)) AS cohort_size
        FROM weeks GROUP BY user_id)
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, count(*) AS listeners,
           cohort_size, count(*) / cohort_size AS retention
    FROM weeks JOIN cohorts USING (user_id) GROUP BY cohort_week, week, cohort_size"""


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, splitting on inactivity gaps of more than 30 minutes."""
    return listeners.sessions(read_records(spark, data_dir))


LISTENING_SESSIONS_SQL = f"""
    WITH {_LISTENER_PLAYS_CTE}, {sessionize_sql("heard")}
    SELECT user_id, session_no, min(played_at) AS session_start, max(played_at) AS session_end,
           count(*) AS plays, count(DISTINCT track_id) AS tracks, count(DISTINCT genre) AS genres
    FROM in_sessions GROUP BY user_id, session_no"""


def excessive_play_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listeners with ten or more plays in any 60-second window."""
    return listeners.detect_play_bursts(read_records(spark, data_dir))


PLAY_BURSTS_SQL = f"""
    WITH {_LISTENER_PLAYS_CTE},
    spans AS (
        SELECT user_id, played_at, count(*) OVER (
            PARTITION BY user_id ORDER BY epoch_us(played_at)
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_span
        FROM (SELECT DISTINCT user_id, track_id, played_at FROM heard))
    SELECT user_id, max(in_span) AS peak_plays,
           first(played_at ORDER BY in_span DESC, played_at) AS peak_start, count(*) AS plays
    FROM spans GROUP BY user_id HAVING peak_plays >= 10"""


def approx_listener_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique listeners per genre by day, week and overall, from stored daily sketches."""
    sketches = listeners.build_daily_audience_sketches(
        records_to_plays(read_records(spark, data_dir))
    )
    path = f"{create_scratch_folder(spark, 'audiences')}/sketches"
    return listeners.roll_up_audience_sketches(write_once(sketches, path))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listener pairs with ten or more tracks each and a Jaccard similarity of at least 0.5.

    A few false negatives would be acceptable here, but the implementation is exact.
    """
    return affinity.find_similar_listeners(read_records(spark, data_dir))


SIMILAR_LISTENERS_SQL = """
    WITH ties AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS tracks
        FROM (SELECT DISTINCT user_id, track_id FROM plays
              WHERE user_id IS NOT NULL AND track_id IS NOT NULL)
        QUALIFY tracks >= 10)
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_tracks,
           count(*) / (a.tracks + b.tracks - count(*)) AS jaccard
    FROM ties AS a JOIN ties AS b ON a.track_id = b.track_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.tracks, b.tracks HAVING jaccard >= 0.5"""
