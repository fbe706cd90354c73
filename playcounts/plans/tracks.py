"""Reports on tracks."""

from pyspark.sql import DataFrame, SparkSession

from playcounts.operators.decoding import records_to_plays
from playcounts.plans.sql_terms import TIMED_PLAYS_CTE
from playcounts.reports import affinity, skips, track_flow, tracks
from playcounts.sources.datasets import read_records


def top_tracks_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most played tracks in each genre."""
    return tracks.get_top_tracks_per_genre(read_records(spark, data_dir))


TOP_TRACKS_PER_GENRE_SQL = """
    SELECT genre,
           row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, track_id)::INT AS position,
           track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM plays WHERE track_id IS NOT NULL GROUP BY genre, track_id QUALIFY position <= 20"""


def daily_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 tracks by distinct listeners, with their chart history."""
    return tracks.rank_tracks_by_daily_audience(
        records_to_plays(read_records(spark, data_dir))
    )


DAILY_TRACK_CHART_SQL = f"""
    WITH {TIMED_PLAYS_CTE},
    audiences AS (
        SELECT played_at::DATE AS day, track_id, count(DISTINCT user_id) AS listeners
        FROM timed WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL),
    charts AS (
        SELECT day, row_number() OVER (PARTITION BY day ORDER BY listeners DESC, track_id)::INT
                   AS position,
               track_id, listeners
        FROM audiences QUALIFY position <= 20)
    SELECT today.*, earlier.position AS previous_position,
           count(*) OVER (PARTITION BY today.track_id ORDER BY today.day)::INT AS days_on_chart
    FROM charts AS today LEFT JOIN charts AS earlier
        ON earlier.day = today.day - 1 AND earlier.track_id = today.track_id"""


def weekly_trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 tracks by week-over-week gain in plays."""
    return tracks.find_weekly_trending_tracks(
        records_to_plays(read_records(spark, data_dir))
    )


TRENDING_TRACKS_SQL = f"""
    WITH {TIMED_PLAYS_CTE},
    weeks AS (
        SELECT date_trunc('week', played_at)::DATE AS week_start, track_id, count(*) AS plays
        FROM timed WHERE track_id IS NOT NULL GROUP BY ALL),
    gains AS (
        SELECT later.*, coalesce(earlier.plays, 0) AS previous_plays,
               later.plays - previous_plays AS gain
        FROM weeks AS later LEFT JOIN weeks AS earlier
            ON earlier.week_start = later.week_start - 7 AND earlier.track_id = later.track_id)
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, track_id)::INT
               AS position,
           track_id, plays, previous_plays, gain
    FROM gains WHERE gain > 0 QUALIFY position <= 20"""


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks with at least 0.1% of all plays, with approximate play counts."""
    return tracks.find_heavy_hitter_tracks(read_records(spark, data_dir))


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's ten most similar tracks by Jaccard similarity of their listeners."""
    return affinity.find_similar_tracks(read_records(spark, data_dir))


SIMILAR_TRACKS_SQL = """
    WITH ties AS (
        SELECT *, count(*) OVER (PARTITION BY track_id) AS audience
        FROM (SELECT DISTINCT user_id, track_id FROM plays
              WHERE user_id IS NOT NULL AND track_id IS NOT NULL)),
    neighbours AS (
        SELECT a.track_id, b.track_id AS similar_track_id, count(*) AS shared_listeners,
               count(*) / (a.audience + b.audience - count(*)) AS jaccard
        FROM ties AS a JOIN ties AS b ON a.user_id = b.user_id AND a.track_id <> b.track_id
        GROUP BY a.track_id, b.track_id, a.audience, b.audience HAVING count(*) >= 3)
    SELECT track_id,
           row_number() OVER (PARTITION BY track_id ORDER BY jaccard DESC, similar_track_id)::INT
               AS position,
           similar_track_id, shared_listeners, jaccard
    FROM neighbours QUALIFY position <= 10"""


def track_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's PageRank in the track transition graph."""
    return track_flow.compute_track_pagerank(read_records(spark, data_dir))


def track_sequence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to a connected component of tracks frequently played in sequence."""
    return track_flow.find_sequence_groups(read_records(spark, data_dir))


_TRANSITIONS_CTE = f"""{TIMED_PLAYS_CTE},
    steps AS (
        SELECT lag(track_id) OVER in_order AS source, track_id AS target,
               played_at - lag(played_at) OVER in_order AS pause
        FROM (SELECT DISTINCT user_id, track_id, played_at FROM timed
              WHERE user_id IS NOT NULL AND track_id IS NOT NULL)
        WINDOW in_order AS (PARTITION BY user_id ORDER BY played_at, track_id)),
    tracks AS MATERIALIZED (SELECT target AS track_id, count(*) AS plays FROM steps GROUP BY ALL),
    moves AS MATERIALIZED (
        SELECT source, target, count(*) AS moves FROM steps
        WHERE source <> target AND pause <= INTERVAL 30 MINUTE GROUP BY ALL)"""

TRACK_FLOW_RANK_SQL = f"""
    WITH RECURSIVE {_TRANSITIONS_CTE},
    shares AS MATERIALIZED (
        SELECT source, target, moves / sum(moves) OVER (PARTITION BY source) AS share FROM moves),
    scores AS (
        SELECT 0 AS step, track_id, 1 / count(*) OVER () AS score FROM tracks
        UNION ALL
        SELECT step + 1, track_id,
               0.15 / count(*) OVER () + 0.85 * (
                   coalesce(received, 0)
                   + sum(if(track_id IN (SELECT source FROM shares), 0, score)) OVER ()
                     / count(*) OVER ())
        FROM scores LEFT JOIN (
            SELECT target AS track_id, sum(score * share) AS received
            FROM scores JOIN shares ON source = track_id GROUP BY target) USING (track_id)
        WHERE step < 20)
    SELECT track_id, score,
           (SELECT coalesce(sum(moves), 0) FROM moves WHERE target = track_id)::BIGINT AS moves_in
    FROM scores WHERE step = 20"""

SEQUENCE_GROUPS_SQL = f"""
    WITH RECURSIVE {_TRANSITIONS_CTE},
    links AS MATERIALIZED (
        SELECT source, target
        FROM (SELECT * FROM moves UNION ALL SELECT target, source, moves FROM moves)
        JOIN tracks AS a ON a.track_id = source JOIN tracks AS b ON b.track_id = target
        GROUP BY source, target, a.plays, b.plays
        HAVING sum(moves) >= 2 AND 10 * sum(moves) >= greatest(a.plays, b.plays)),
    reach AS (
        SELECT track_id, track_id AS reached FROM tracks
        UNION
        SELECT track_id, target FROM reach JOIN links ON source = reached)
    SELECT track_id, min(reached) AS group_id, count(*) AS group_size
    FROM reach GROUP BY track_id"""


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's rate of skips within 30 seconds and its median unskipped duration."""
    return skips.compute_skip_rates(read_records(spark, data_dir))


SKIP_RATES_SQL = f"""
    WITH {TIMED_PLAYS_CTE},
    heard AS (
        SELECT DISTINCT user_id, track_id, played_at FROM timed
        WHERE user_id IS NOT NULL AND track_id IS NOT NULL),
    starts AS (
        SELECT user_id, played_at,
               (epoch_us(lead(played_at) OVER (PARTITION BY user_id ORDER BY played_at))
                - epoch_us(played_at)) / 1e6 AS seconds
        FROM heard GROUP BY user_id, played_at)
    SELECT track_id, count(*) AS plays, count(*) FILTER (seconds <= 1800) AS timed_plays,
           count(*) FILTER (seconds < 30) AS skips, skips / nullif(timed_plays, 0) AS skip_rate,
           quantile_disc(seconds, 0.5) FILTER (seconds BETWEEN 30 AND 1800) AS usual_seconds
    FROM heard JOIN starts USING (user_id, played_at) GROUP BY track_id"""
