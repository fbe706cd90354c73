"""Decoding, quarantine and data quality checks for incoming data."""

from pyspark.sql import DataFrame, SparkSession

from playcounts.jobs.history import PlayHistory
from playcounts.jobs.intake import (
    audit_timestamps,
    recount_with_corrected_clocks,
    ingest_messages,
)
from playcounts.operators.decoding import split_rejects
from playcounts.operators.recovery import recover_plays
from playcounts.plans.sql_terms import STREAMED_PLAYS_CTE, TIMED_PLAYS_CTE
from playcounts.reports import record_quality, topic_health
from playcounts.sources.datasets import read_genre_list, read_messages, read_records
from playcounts.storage.scratch import create_scratch_folder


def decode_play_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid message into a typed play record."""
    plays, _ = split_rejects(read_messages(spark, data_dir))
    return plays


DECODED_PLAYS_SQL = f"""
    WITH {STREAMED_PLAYS_CTE}
    SELECT partition_id, msg_offset, received_at, user_id, track_id, genre, played_at
    FROM streamed"""


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to a plays table or a quarantine table, and return the quarantined rows."""
    output_dir = f"{create_scratch_folder(spark, 'intake')}/messages"
    _, quarantine = ingest_messages(read_messages(spark, data_dir), output_dir)
    return quarantine


REJECTED_MESSAGES_SQL = f"""
    WITH {STREAMED_PLAYS_CTE}
    SELECT partition_id, msg_offset, received_at, reason, value
    FROM messages WHERE reason IS NOT NULL"""


def recover_quarantined_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover plays from rejected messages by lenient parsing; some are flagged ``doubtful``."""
    _, rejects = split_rejects(read_messages(spark, data_dir))
    return recover_plays(rejects)


def strict_timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived records with timezone-aware, naive, missing or invalid timestamps."""
    rejects_path = f"{create_scratch_folder(spark, 'time-audit')}/refused"
    return audit_timestamps(read_records(spark, data_dir), rejects_path)


TIMESTAMP_VERDICTS_SQL = rf"""
    WITH {TIMED_PLAYS_CTE},
    shapes AS (SELECT played_at, regexp_replace("timestamp", '\d', '0', 'g') AS shape FROM records),
    judged AS (
        SELECT played_at,
               CASE WHEN shape IS NULL THEN 'missing'
                    WHEN played_at IS NOT NULL AND shape = '0000-00-00' THEN 'date_only'
                    WHEN played_at IS NOT NULL AND regexp_matches(shape[11:], '[Z+-]') THEN 'zoned'
                    WHEN played_at IS NOT NULL THEN 'naive'
                    WHEN regexp_full_match(
                        shape, '0000-00-00[T ]00:00(:00(\.0{{1,6}})?)?(Z|[+-]00:00)?')
                    THEN 'impossible'
                    ELSE 'malformed' END AS verdict
        FROM shapes)
    SELECT verdict, count(*) AS row_count,
           min(played_at) FILTER (verdict <> 'date_only') AS earliest,
           max(played_at) FILTER (verdict <> 'date_only') AS latest
    FROM judged GROUP BY verdict"""


def correct_play_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the topic's plays for time zone offsets and clock errors, and recount them."""
    output_dir = create_scratch_folder(spark, "corrected")
    return recount_with_corrected_clocks(read_messages(spark, data_dir), output_dir)


CORRECTED_PLAYS_SQL = f"""
    WITH {STREAMED_PLAYS_CTE},
    leads AS (
        SELECT *, epoch_us(played_at) - epoch_us(received_at) AS ahead,
               round(ahead / 3600e6)::BIGINT AS zone_hours
        FROM streamed)
    SELECT partition_id, msg_offset, received_at, user_id, track_id, genre, played_at,
           CASE WHEN regexp_full_match(time_text[11:], '[T ][0-9:.]+')
                 AND zone_hours BETWEEN -12 AND 14 AND zone_hours <> 0
                 AND abs(ahead - zone_hours * 3600000000) <= 20e6 THEN 'zone'
                WHEN played_at < TIMESTAMP '1971-01-01' THEN 'unset'
                WHEN ahead > 20e6 THEN 'ahead'
                ELSE 'none' END AS correction,
           CASE correction WHEN 'zone' THEN played_at - to_hours(zone_hours)
                           WHEN 'none' THEN played_at ELSE received_at END AS corrected_at
    FROM leads"""


def merge_new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play history after loading the archive and merging the topic into it twice."""
    history = PlayHistory(spark, create_scratch_folder(spark, "history"))
    history.load_archive(read_records(spark, data_dir))
    for _ in range(2):
        history.merge_messages(read_messages(spark, data_dir))
    return history.plays.read()


PLAY_HISTORY_SQL = f"""
    WITH {TIMED_PLAYS_CTE}, {STREAMED_PLAYS_CTE},
    both_sides AS (
        SELECT user_id, track_id, genre, played_at, 'archive' AS origin FROM timed
        UNION ALL
        SELECT user_id, track_id, genre, played_at, 'topic' FROM streamed)
    SELECT user_id, track_id, genre, played_at, played_at::DATE AS day, min(origin) AS origin
    FROM both_sides GROUP BY user_id, track_id, genre, played_at"""


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays, retries, rejects and missing offsets in each topic partition."""
    return topic_health.reconcile_messages(read_messages(spark, data_dir))


MESSAGE_ACCOUNTS_SQL = f"""
    WITH {STREAMED_PLAYS_CTE},
    copies AS (
        SELECT *, row_number() OVER (
            PARTITION BY value ORDER BY received_at, partition_id, msg_offset) AS copy_no
        FROM messages)
    SELECT partition_id, count(*) AS messages, min(msg_offset) AS first_offset,
           max(msg_offset) AS last_offset,
           max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
           count(*) FILTER (reason IS NULL) AS plays,
           count(*) FILTER (reason IS NULL AND copy_no > 1) AS retries,
           count(*) FILTER (reason = 'bad_json') AS bad_json,
           count(*) FILTER (reason = 'missing_timestamp') AS missing_timestamp,
           count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp
    FROM copies GROUP BY partition_id"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the stored topic, for refetching from the broker."""
    return topic_health.find_offset_gaps(read_messages(spark, data_dir))


OFFSET_GAPS_SQL = """
    SELECT partition_id,
           lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) + 1
               AS first_missing,
           msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_offsets
    FROM play_messages QUALIFY missing_offsets > 0"""


def topic_archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays per hour that are only in the topic, only in the archive, or in both."""
    messages = read_messages(spark, data_dir)
    records = read_records(spark, data_dir)
    return topic_health.compute_archive_coverage(messages, records)


ARCHIVE_COVERAGE_SQL = f"""
    WITH {TIMED_PLAYS_CTE}, {STREAMED_PLAYS_CTE},
    archived AS (SELECT user_id, track_id, genre, played_at FROM timed),
    received AS (SELECT user_id, track_id, genre, played_at FROM streamed),
    placed AS (
        SELECT played_at, 'both' AS place FROM (FROM archived INTERSECT FROM received)
        UNION ALL SELECT played_at, 'topic' FROM (FROM received EXCEPT FROM archived)
        UNION ALL SELECT played_at, 'archive' FROM (FROM archived EXCEPT FROM received))
    SELECT date_trunc('hour', played_at) AS hour_start, count(*) FILTER (place = 'both') AS in_both,
           count(*) FILTER (place = 'topic') AS only_in_topic,
           count(*) FILTER (place = 'archive') AS only_in_archive
    FROM placed GROUP BY hour_start"""


def lateness_allowance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays dropped and result rows affected at each allowed-lateness threshold."""
    return topic_health.compute_lateness_losses(read_messages(spark, data_dir))


LATENESS_LOSSES_SQL = f"""
    WITH {STREAMED_PLAYS_CTE}
    SELECT allowance_minutes, count(minute) AS lost_plays,
           count(minute) / nullif((SELECT count(*) FROM streamed), 0) AS lost_share,
           count(DISTINCT (minute, genre)) FILTER (minute IS NOT NULL) AS affected_windows
    FROM unnest([0, 1, 5, 10, 60, 1440]) AS allowances(allowance_minutes)
    LEFT JOIN streamed ON received_at >= minute + to_minutes(1 + allowance_minutes)
    GROUP BY allowance_minutes"""


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the latency from event time to arrival in the topic."""
    return topic_health.estimate_delay_percentiles(read_messages(spark, data_dir))


def play_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four fields of the archived records against the format expected from the apps."""
    genres = read_genre_list(spark, data_dir)
    return record_quality.profile_fields(read_records(spark, data_dir), genres)


FIELD_PROFILE_SQL = rf"""
    WITH {TIMED_PLAYS_CTE},
    cells AS (
        SELECT 'user_id' AS name, user_id AS value, regexp_full_match(user_id, 'u\d+') AS is_valid
        FROM records
        UNION ALL SELECT 'track_id', track_id, regexp_full_match(track_id, 't\d+') FROM records
        UNION ALL SELECT 'genre', genre, genre IN (SELECT genre FROM genres) FROM records
        UNION ALL SELECT 'timestamp', "timestamp", played_at IS NOT NULL FROM records)
    SELECT field, count(name) AS row_count, count(name) - count(value) AS null_count,
           count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
           max(length(value))::INT AS max_length,
           count(value) FILTER (NOT is_valid) AS invalid_count
    FROM unnest(['user_id', 'track_id', 'genre', 'timestamp']) AS fields(field)
    LEFT JOIN cells ON name = field GROUP BY field"""


def genre_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each genre label in the archive to its canonical genre, if there is one."""
    genres = read_genre_list(spark, data_dir)
    return record_quality.audit_labels(read_records(spark, data_dir), genres)


_NORMALIZED_GENRE_SQL = r"""
    translate(regexp_replace(genre, '[ \t\n-]', '', 'g'),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

GENRE_LABELS_SQL = f"""
    WITH labels AS (
        SELECT genre AS label, {_NORMALIZED_GENRE_SQL} AS folded, count(*) AS plays FROM plays GROUP BY genre),
    spellings AS (SELECT {_NORMALIZED_GENRE_SQL} AS folded, min(genre) AS alike FROM genres GROUP BY folded)
    SELECT label, coalesce(genre, alike) AS listed_genre,
           CASE WHEN genre IS NOT NULL THEN 'listed'
                WHEN label IS NULL OR folded = '' THEN 'missing'
                WHEN alike IS NOT NULL THEN 'variant'
                ELSE 'unlisted' END AS status,
           plays
    FROM labels LEFT JOIN spellings USING (folded) LEFT JOIN genres ON genre = label"""


def fill_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing genres in the archive with each track's most frequent listed genre."""
    genres = read_genre_list(spark, data_dir)
    return record_quality.impute_missing_genres(read_records(spark, data_dir), genres)


FILLED_GENRES_SQL = """
    WITH usual AS (
        SELECT track_id, genre AS usual_genre FROM plays JOIN genres USING (genre)
        GROUP BY track_id, genre
        QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, genre) = 1),
    marked AS (
        SELECT *, coalesce(genre, '') = '' AND usual_genre IS NOT NULL AS filled
        FROM plays LEFT JOIN usual USING (track_id))
    SELECT user_id, track_id, if(filled, usual_genre, genre) AS genre, "timestamp", filled
    FROM marked"""
