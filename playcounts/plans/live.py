"""Streaming views. Each replays the stored topic as a stream and returns the published output."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from playcounts.operators.counting import format_windows
from playcounts.plans.sql_terms import (
    STREAMED_PLAYS_CTE,
    sessionize_sql,
    window_labels_sql,
)
from playcounts.sources.datasets import read_ledger, read_records, replay_messages
from playcounts.sources.topics import Topic
from playcounts.storage.scratch import create_scratch_folder
from playcounts.streaming.base import StreamJob
from playcounts.streaming.final_counts import FinalCountStream
from playcounts.streaming.live_charts import (
    GenreRankingStream,
    HourlyTrackChartStream,
    SurgeAlertStream,
)
from playcounts.streaming.live_counts import (
    DedupeStream,
    MinuteUpsertStream,
    SlidingCountStream,
)
from playcounts.streaming.live_sessions import SessionStream

Job = TypeVar("Job", bound=StreamJob)


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    make: Callable[[Topic, str, str], Job],
    in_order: bool = False,
) -> Job:
    scratch_dir = create_scratch_folder(spark, "live")
    topic, batching = replay_messages(spark, data_dir, scratch_dir, in_order=in_order)
    job = make(topic, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint")
    job.drain(batching)
    return job


def stream_final_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for the one-minute windows finalized by a ten-minute watermark."""
    stream = _run_stream_to_completion(spark, data_dir, FinalCountStream, in_order=True)
    return format_windows(stream.closed_minutes())


CLOSED_MINUTES_SQL = f"""
    WITH {STREAMED_PLAYS_CTE},
    on_time AS (
        SELECT * FROM streamed
        WHERE played_at <= received_at AND received_at < minute + INTERVAL 11 MINUTE)
    SELECT {window_labels_sql("minute")}, genre, count(*) AS count FROM on_time
    WHERE minute + INTERVAL 11 MINUTE <= (SELECT max(played_at) FROM on_time)
    GROUP BY minute, genre"""


def stream_upsert_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert counts into one row per minute and genre, including late-arriving plays."""
    return _run_stream_to_completion(spark, data_dir, MinuteUpsertStream).table.read()


CURRENT_MINUTES_SQL = f"""
    WITH {STREAMED_PLAYS_CTE}
    SELECT minute AS window_start, genre, count(*) AS count,
           count(*) FILTER (received_at >= minute + INTERVAL 11 MINUTE) AS late_count,
           max(received_at) AS last_received_at
    FROM streamed GROUP BY minute, genre"""


def stream_sliding_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per genre in five-minute sliding windows with a one-minute slide."""
    return format_windows(
        _run_stream_to_completion(spark, data_dir, SlidingCountStream).table.read()
    )


SLIDING_COUNTS_SQL = f"""
    WITH {STREAMED_PLAYS_CTE},
    windows AS (SELECT minute - to_minutes(unnest(range(5))) AS opening, genre FROM streamed)
    SELECT {window_labels_sql("opening", 5)}, genre, count(*) AS count
    FROM windows GROUP BY opening, genre"""


def stream_dedupe_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per minute and genre after deduplicating retried messages."""
    return (
        _run_stream_to_completion(spark, data_dir, DedupeStream)
        .counts()
        .drop("window_end")
    )


DEDUPED_COUNTS_SQL = f"""
    WITH {STREAMED_PLAYS_CTE}
    SELECT minute AS window_start, genre, count(DISTINCT value) AS count
    FROM streamed GROUP BY minute, genre"""


def stream_live_genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by all-time plays, combining the ledger's totals with the streamed plays."""
    job_factory = partial(GenreRankingStream, ledger=read_ledger(spark, data_dir))
    return _run_stream_to_completion(spark, data_dir, job_factory).ranking.read()


LIVE_RANKING_SQL = f"""
    WITH {STREAMED_PLAYS_CTE},
    both_sides AS (
        SELECT genre, count AS stored, 0 AS arrived FROM count_ledger
        UNION ALL SELECT genre, 0, 1 FROM streamed)
    SELECT genre, sum(stored + arrived)::BIGINT AS total_plays, sum(arrived)::BIGINT AS new_plays,
           rank() OVER (ORDER BY sum(stored + arrived) DESC)::INT AS rank
    FROM both_sides GROUP BY genre"""


def stream_hourly_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most played tracks for each hour."""
    return _run_stream_to_completion(
        spark, data_dir, HourlyTrackChartStream
    ).charts.read()


HOURLY_TOP_TRACKS_SQL = f"""
    WITH {STREAMED_PLAYS_CTE},
    hours AS (
        SELECT date_trunc('hour', minute) AS hour_start, track_id, count(*) AS plays
        FROM streamed WHERE track_id IS NOT NULL GROUP BY ALL)
    SELECT hour_start,
           row_number() OVER (PARTITION BY hour_start ORDER BY plays DESC, track_id)::INT
               AS position,
           track_id, plays
    FROM hours QUALIFY position <= 20"""


def stream_genre_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-minute windows where a genre's share is at least twice its archive baseline."""
    job_factory = partial(SurgeAlertStream, archive=read_records(spark, data_dir))
    return _run_stream_to_completion(spark, data_dir, job_factory).alerts.read()


SURGE_ALERTS_SQL = f"""
    WITH {STREAMED_PLAYS_CTE},
    usual AS (SELECT genre AS label, count(*) AS archived FROM plays GROUP BY genre),
    windows AS (
        SELECT time_bucket(INTERVAL 10 MINUTE, minute) AS window_start, genre, count(*) AS count
        FROM streamed GROUP BY ALL),
    compared AS (
        SELECT window_start, genre, count, coalesce(archived, 0) AS archived,
               sum(count) OVER (PARTITION BY window_start) AS in_window,
               greatest((SELECT count(*) FROM plays), 1) AS in_archive
        FROM windows LEFT JOIN usual ON genre IS NOT DISTINCT FROM label)
    SELECT window_start, genre, count, count / in_window AS share,
           archived / in_archive AS usual_share
    FROM compared WHERE count >= 10 AND count * in_archive >= 2 * archived * in_window"""


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's sessions, with late-arriving plays merged in."""
    return _run_stream_to_completion(spark, data_dir, SessionStream).sessions()


LIVE_SESSIONS_SQL = f"""
    WITH {STREAMED_PLAYS_CTE}, {sessionize_sql("streamed")}
    SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end,
           count(*) AS plays
    FROM in_sessions WHERE user_id IS NOT NULL GROUP BY user_id, session_no"""
