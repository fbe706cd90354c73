"""Common table expressions shared by the ``_SQL`` statements. Timestamps are naive UTC."""

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string expression to a UTC timestamp, or null if it is invalid."""
    return rf"""
        CASE WHEN starts_with({expr}, '0000') THEN NULL
             WHEN regexp_full_match({expr}, '{_DATE_PATTERN}({_TIME_PATTERN}Z?)?')
             THEN try_cast(rtrim({expr}, 'Z') AS TIMESTAMP)
             WHEN regexp_full_match({expr}, '{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}')
             THEN try_cast({expr}[:-7] AS TIMESTAMP) - to_minutes(
                 if({expr}[-6] = '-', -1, 1)
                 * (60 * try_cast({expr}[-5:-4] AS INT) + try_cast({expr}[-2:] AS INT)))
        END"""


def format_timestamp_sql(expr: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return SQL that formats a timestamp. Five-digit years get a sign, as in ISO 8601."""
    return rf"regexp_replace(strftime({expr}, '{fmt}'), '^\d{{5}}', '+\0')"


def window_labels_sql(start: str, minutes: int = 1) -> str:
    """Return SQL that selects ``window_start`` and ``window_end`` as formatted strings."""
    end = f"{start} + INTERVAL {minutes} MINUTE"
    return f"{format_timestamp_sql(start)} AS window_start, {format_timestamp_sql(end)} AS window_end"


def sessionize_sql(plays_table: str) -> str:
    """Return CTEs defining ``in_sessions``: the table's plays with a per-listener ``session_no``."""
    return f"""
        pauses AS (
            SELECT *, played_at - lag(played_at) OVER in_time AS pause FROM {plays_table}
            WINDOW in_time AS (PARTITION BY user_id ORDER BY played_at)),
        in_sessions AS (
            SELECT *, sum(if(pause <= INTERVAL 30 MINUTE, 0, 1)) OVER so_far::INT AS session_no
            FROM pauses WINDOW so_far AS (PARTITION BY user_id ORDER BY played_at))"""


# ``records`` adds a parsed ``played_at`` to ``plays``; ``timed`` drops rows where it is null.
TIMED_PLAYS_CTE = f"""
    records AS (SELECT *, {parse_timestamp_sql('"timestamp"')} AS played_at FROM plays),
    timed AS (
        SELECT user_id, track_id, genre, played_at, date_trunc('minute', played_at) AS minute
        FROM records WHERE played_at IS NOT NULL)"""

# ``messages`` has every message with its parsed fields and rejection ``reason``; ``streamed`` has
# the valid plays.
# DuckDB accepts trailing commas and NaN, so the JSON outside string literals is checked for those.
STREAMED_PLAYS_CTE = rf"""
    texts AS (
        SELECT partition_id, msg_offset, make_timestamp(epoch_us(received_at)) AS received_at,
               value, try(decode(value)) AS text
        FROM play_messages),
    objects AS (
        SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{')
                        AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'),
                                               '(?i),\s*[\]}}]|nan|inf')
                       THEN text END AS object
        FROM texts),
    members AS (
        SELECT *, list_reverse(json_keys(object)) AS names,
               list_reverse(json_extract_string(object, '$.*')) AS contents
        FROM objects),
    fields AS (
        SELECT *, contents[list_position(names, 'user_id')] AS user_id,
               contents[list_position(names, 'track_id')] AS track_id,
               contents[list_position(names, 'genre')] AS genre,
               contents[list_position(names, 'timestamp')] AS time_text
        FROM members),
    messages AS MATERIALIZED (
        SELECT partition_id, msg_offset, received_at, value, user_id, track_id, genre, time_text,
               {parse_timestamp_sql("time_text")} AS played_at,
               CASE WHEN object IS NULL THEN 'bad_json'
                    WHEN time_text IS NULL THEN 'missing_timestamp'
                    WHEN played_at IS NULL THEN 'bad_timestamp' END AS reason
        FROM fields),
    streamed AS (
        SELECT *, date_trunc('minute', played_at) AS minute FROM messages WHERE reason IS NULL)"""

# ``ledger`` has the rows of ``count_ledger``; ``loads`` sums their counts per minute and genre.
LEDGER_CTE = """
    ledger AS (
        SELECT batch_id, make_timestamp(epoch_us(window_start)) AS window_start,
               make_timestamp(epoch_us(window_end)) AS window_end, genre, count
        FROM count_ledger),
    loads AS (
        SELECT date_trunc('minute', window_start) AS minute, genre, sum(count)::BIGINT AS plays
        FROM ledger GROUP BY ALL)"""
