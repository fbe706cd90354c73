"""Reports on genres."""

from pyspark.sql import DataFrame, SparkSession

from playcounts.operators.counting import count_plays
from playcounts.operators.decoding import records_to_plays
from playcounts.plans.sql_terms import LEDGER_CTE, TIMED_PLAYS_CTE, format_timestamp_sql
from playcounts.reports import genre_counts, genre_habits
from playcounts.schemas import GENRES
from playcounts.sources.datasets import read_genre_list, read_ledger, read_records

LOCAL_ZONE = "Europe/Warsaw"


def genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genres in the ledger, with their share of plays and first and last windows."""
    return genre_counts.rank_genres(read_ledger(spark, data_dir))


GENRE_TOTALS_SQL = f"""
    WITH {LEDGER_CTE}
    SELECT genre, sum(count)::BIGINT AS total_plays,
           sum(count) / nullif(sum(sum(count)) OVER (), 0) AS share,
           rank() OVER (ORDER BY sum(count) DESC)::INT AS rank,
           min(window_start) AS first_window, max(window_start) AS last_window
    FROM ledger GROUP BY genre"""


def genre_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the ledger to hourly, daily and grand totals, per genre and across all genres."""
    return genre_counts.roll_up_counts(read_ledger(spark, data_dir))


GENRE_TIME_ROLLUP_SQL = f"""
    WITH {LEDGER_CTE},
    periods AS (
        SELECT 'hour' AS grain, date_trunc('hour', minute) AS period_start, genre, plays FROM loads
        UNION ALL SELECT 'day', minute::DATE::TIMESTAMP, genre, plays FROM loads
        UNION ALL SELECT 'all', NULL, genre, plays FROM loads)
    SELECT grain, period_start, grouping(genre) = 1 AS all_genres, genre,
           sum(plays)::BIGINT AS plays
    FROM periods GROUP BY grain, period_start, ROLLUP (genre)"""


def daily_genre_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ledger's genres for each day, with day-over-day changes."""
    return genre_counts.rank_genres_by_day(read_ledger(spark, data_dir))


DAILY_GENRE_CHART_SQL = f"""
    WITH {LEDGER_CTE},
    days AS (
        SELECT minute::DATE AS day, genre, sum(plays)::BIGINT AS plays FROM loads GROUP BY ALL),
    ranked AS (
        SELECT *, plays / nullif(sum(plays) OVER (PARTITION BY day), 0) AS share,
               rank() OVER (PARTITION BY day ORDER BY plays DESC)::INT AS rank
        FROM days)
    SELECT today.*, earlier.rank AS previous_rank,
           today.plays - coalesce(earlier.plays, 0) AS plays_change
    FROM ranked AS today LEFT JOIN ranked AS earlier
        ON earlier.day = today.day - 1 AND earlier.genre IS NOT DISTINCT FROM today.genre"""


def leading_genre_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive minutes in the ledger that have the same top genre."""
    return genre_counts.find_leading_genre_runs(read_ledger(spark, data_dir))


LEADING_GENRE_RUNS_SQL = f"""
    WITH {LEDGER_CTE},
    leaders AS (
        SELECT * FROM loads
        QUALIFY row_number() OVER (PARTITION BY minute ORDER BY plays DESC, genre NULLS FIRST) = 1),
    islands AS (
        SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY genre ORDER BY minute)) AS run
        FROM leaders)
    SELECT min(minute) AS run_start, max(minute) + INTERVAL 1 MINUTE AS run_end, genre,
           count(*) AS minutes, sum(plays)::BIGINT AS plays
    FROM islands GROUP BY genre, run"""


def genre_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's peak minute and mean, median and p99 plays per minute in the ledger."""
    return genre_counts.compute_peak_load(read_ledger(spark, data_dir))


GENRE_PEAK_LOAD_SQL = f"""
    WITH {LEDGER_CTE}
    SELECT genre, count(*) AS active_minutes,
           first(minute ORDER BY plays DESC, minute) AS peak_minute, max(plays) AS peak_plays,
           avg(plays) AS mean_plays,
           list(plays ORDER BY plays)[(count(*) + 1) // 2] AS median_plays,
           list(plays ORDER BY plays)[(99 * count(*) + 99) // 100] AS p99_plays
    FROM loads GROUP BY genre"""


def genre_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled, per-minute time series for each listed genre.

    Includes a moving average and a daily running total.
    """
    genres = read_genre_list(spark, data_dir)
    return genre_counts.build_minute_series(read_ledger(spark, data_dir), genres)


GENRE_MINUTE_SERIES_SQL = f"""
    WITH {LEDGER_CTE},
    minutes AS (
        SELECT day + to_minutes(unnest(range(1440))) AS minute
        FROM (SELECT DISTINCT minute::DATE AS day FROM loads)),
    grid AS (SELECT minute, unnest((SELECT list(genre) FROM genres)) AS genre FROM minutes),
    series AS (
        SELECT minute, genre, coalesce(plays, 0) AS plays
        FROM grid LEFT JOIN loads USING (minute, genre))
    SELECT minute AS window_start, genre, plays,
           sum(plays) OVER (PARTITION BY genre ORDER BY minute
                            RANGE INTERVAL 14 MINUTE PRECEDING) / 15 AS moving_average,
           sum(plays) OVER (PARTITION BY genre, minute::DATE ORDER BY minute)::BIGINT AS day_total
    FROM series"""


def hourly_genre_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the ledger's hourly play counts into one column for each of the service's genres."""
    return genre_counts.pivot_hourly_counts(read_ledger(spark, data_dir))


_GENRE_COLUMNS = ", ".join(
    f"sum(if(genre = '{genre}', plays, 0))::BIGINT AS {genre.replace('-', '_')}"
    for genre in GENRES
)

HOURLY_GENRE_PIVOT_SQL = f"""
    WITH {LEDGER_CTE}
    SELECT date_trunc('hour', minute) AS hour_start, {_GENRE_COLUMNS},
           sum(if(genre IN {GENRES}, 0, plays))::BIGINT AS other, sum(plays)::BIGINT AS total
    FROM loads GROUP BY hour_start"""


def genre_spike_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in the archive where a genre's plays spiked relative to the preceding hour."""
    return genre_counts.detect_spikes(
        count_plays(records_to_plays(read_records(spark, data_dir)))
    )


GENRE_SPIKES_SQL = f"""
    WITH {TIMED_PLAYS_CTE},
    counts AS (SELECT minute, genre, count(*) AS plays FROM timed GROUP BY ALL),
    compared AS (
        SELECT minute AS window_start, genre, plays,
               (sum(plays) OVER (PARTITION BY genre ORDER BY minute
                                 RANGE INTERVAL 60 MINUTE PRECEDING) - plays)::BIGINT
                   AS previous_hour
        FROM counts)
    SELECT *, 60 * plays / nullif(previous_hour, 0) AS ratio
    FROM compared WHERE plays >= 5 AND 12 * plays >= previous_hour"""


def local_hour_genre_counts(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count archived plays per genre and local hour in the given time zone."""
    return genre_habits.count_plays_by_local_hour(
        records_to_plays(read_records(spark, data_dir)), zone
    )


LOCAL_HOUR_COUNTS_SQL = f"""
    WITH {TIMED_PLAYS_CTE},
    clocks AS (
        SELECT genre, timezone('{LOCAL_ZONE}', timezone('UTC', played_at)) AS clock,
               date_diff('minute', played_at, clock) AS ahead
        FROM timed)
    SELECT {format_timestamp_sql("clock", "%Y-%m-%d %H:00")} AS local_hour,
           printf('%s%02d:%02d', if(ahead < 0, '-', '+'), abs(ahead) // 60, abs(ahead) % 60)
               AS utc_offset,
           genre, count(*) AS plays
    FROM clocks GROUP BY ALL"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of plays by weekday and hour, and its lift over all genres."""
    return genre_habits.compute_weekday_hour_profile(
        records_to_plays(read_records(spark, data_dir))
    )


WEEKDAY_HOUR_PROFILE_SQL = f"""
    WITH {TIMED_PLAYS_CTE},
    cells AS (
        SELECT genre, isodow(played_at)::INT AS weekday, hour(played_at)::INT AS hour,
               count(*) AS plays
        FROM timed GROUP BY ALL)
    SELECT *, plays / sum(plays) OVER (PARTITION BY genre) AS share,
           share / (sum(plays) OVER (PARTITION BY weekday, hour) / sum(plays) OVER ()) AS lift
    FROM cells"""


def genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience overlap (Jaccard similarity) for each pair of listed genres."""
    genres = read_genre_list(spark, data_dir)
    return genre_habits.compute_audience_overlap(read_records(spark, data_dir), genres)


AUDIENCE_OVERLAP_SQL = """
    WITH audiences AS (
        SELECT genre, list_distinct(list(user_id)) AS listeners
        FROM genres LEFT JOIN plays USING (genre) GROUP BY genre)
    SELECT a.genre AS genre_a, b.genre AS genre_b, len(a.listeners) AS listeners_a,
           len(b.listeners) AS listeners_b,
           len(list_intersect(a.listeners, b.listeners)) AS listeners_both,
           listeners_both / nullif(listeners_a + listeners_b - listeners_both, 0) AS jaccard
    FROM audiences AS a JOIN audiences AS b ON a.genre < b.genre"""


def genre_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genre transitions between each listener's consecutive plays, including repeats."""
    return genre_habits.count_genre_transitions(read_records(spark, data_dir))


GENRE_TRANSITIONS_SQL = f"""
    WITH {TIMED_PLAYS_CTE},
    steps AS (
        SELECT lag(genre) OVER in_order AS from_genre, genre AS to_genre,
               played_at - lag(played_at) OVER in_order AS pause
        FROM (SELECT DISTINCT * FROM timed WHERE user_id IS NOT NULL)
        WINDOW in_order AS (
            PARTITION BY user_id ORDER BY played_at, track_id NULLS FIRST, genre NULLS FIRST))
    SELECT from_genre, to_genre, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY from_genre) AS probability
    FROM steps WHERE pause <= INTERVAL 30 MINUTE GROUP BY from_genre, to_genre"""
