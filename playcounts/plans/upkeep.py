"""Stored results: CSV analysis, import and export, and ledger maintenance."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from playcounts.jobs import ledger, results
from playcounts.operators.counting import format_windows
from playcounts.plans.sql_terms import (
    LEDGER_CTE,
    STREAMED_PLAYS_CTE,
    parse_timestamp_sql,
)
from playcounts.sources.datasets import read_ledger, read_messages, read_result_lines
from playcounts.sources.results import parse_result_lines
from playcounts.storage.scratch import create_scratch_folder

# Counts before this timestamp are downsampled to hourly granularity.
DOWNSAMPLE_CUTOFF = datetime(2025, 11, 1, tzinfo=UTC)

_TIME_FIELD_PATTERN = (
    r'("\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)'
)
_RECORD_PATTERN = rf'^{_TIME_FIELD_PATTERN},{_TIME_FIELD_PATTERN},("(?:[^"]|"")*"|[^",][^,]*|),("\d{{1,12}}"|\d{{1,12}})$'
_VALID_RECORDS_CTE = f"""
    split AS (
        SELECT file_id, line_no, regexp_extract(line, '{_RECORD_PATTERN}', ['a', 'b', 'c', 'd']) AS field
        FROM result_lines),
    unquoted AS (
        SELECT file_id, line_no, trim(field.a, '"') AS start_text, trim(field.b, '"') AS end_text,
               if(field.c ^@ '"', replace(field.c[2:-2], '""', '"'), field.c) AS label,
               try_cast(trim(field.d, '"') AS BIGINT) AS count
        FROM split),
    good AS (
        SELECT file_id, line_no, {parse_timestamp_sql("start_text")} AS window_start,
               {parse_timestamp_sql("end_text")} AS window_end, nullif(label, '') AS genre, count
        FROM unquoted WHERE window_start IS NOT NULL AND window_end IS NOT NULL)"""


def analyze_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most played genres in the CSV results and log the malformed record count."""
    return results.analyze_records(
        parse_result_lines(read_result_lines(spark, data_dir))
    ).ranking


RESULTS_TOP_GENRES_SQL = f"""
    WITH {_VALID_RECORDS_CTE}
    SELECT row_number() OVER (ORDER BY sum(count) DESC, genre NULLS FIRST)::INT AS position,
           genre, sum(count)::BIGINT AS total_plays
    FROM good GROUP BY genre QUALIFY position <= 20"""


def import_result_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV results into a typed table, and return each line with its import status."""
    records = parse_result_lines(read_result_lines(spark, data_dir))
    return results.import_results(
        records, f"{create_scratch_folder(spark, 'import')}/records"
    )


IMPORTED_RESULTS_SQL = f"""
    WITH {_VALID_RECORDS_CTE}
    SELECT file_id, line_no,
           CASE WHEN count IS NOT NULL THEN 'ok'
                WHEN line = 'window_start,window_end,genre,count' THEN 'header'
                ELSE 'damaged' END AS status,
           window_start, window_end, genre, count
    FROM result_lines LEFT JOIN good USING (file_id, line_no)"""


def result_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV result file's time range and its malformed and duplicate record counts."""
    return results.audit_files(
        parse_result_lines(read_result_lines(spark, data_dir)), "file_id"
    )


RESULT_FILE_AUDIT_SQL = f"""
    WITH marked AS (
        SELECT *, status = 'ok' AND row_number() OVER (
            PARTITION BY file_id, window_start, window_end, genre, count) > 1 AS is_repeat
        FROM ({IMPORTED_RESULTS_SQL}))
    SELECT file_id, count(*) FILTER (status = 'ok') AS ok_records,
           count(*) FILTER (status = 'header') AS header_records,
           count(*) FILTER (status = 'damaged') AS damaged_records,
           count(*) FILTER (is_repeat) AS repeated_records,
           coalesce(sum(count), 0)::BIGINT AS plays,
           sum(if(is_repeat, count, 0))::BIGINT AS repeated_plays,
           min(window_start) AS first_window, max(window_start) AS last_window
    FROM marked GROUP BY file_id"""


def export_counts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the merged ledger as CSV, then read back and return the exported rows."""
    path = f"{create_scratch_folder(spark, 'export')}/counts"
    results.export_counts(read_ledger(spark, data_dir), path)
    return format_windows(results.read_export(spark, path))


EXPORTED_COUNTS_SQL = f"""
    WITH {LEDGER_CTE}
    SELECT strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
           strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end,
           genre, sum(count)::BIGINT AS count
    FROM ledger GROUP BY ALL"""


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ledger into a table with one row per window and genre, and return the table."""
    path = create_scratch_folder(spark, "compacted")
    return ledger.compact_ledger(read_ledger(spark, data_dir), path).read()


COMPACTED_LEDGER_SQL = f"""
    WITH {LEDGER_CTE}
    SELECT window_start, window_end, genre, sum(count)::BIGINT AS count, count(*) AS partials
    FROM ledger GROUP BY ALL"""


def repair_replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ledger rows from replayed batches, then write and return the result."""
    path = f"{create_scratch_folder(spark, 'repaired')}/ledger"
    return ledger.drop_replayed_rows(read_ledger(spark, data_dir), path)


REPAIRED_LEDGER_SQL = (
    f"WITH {LEDGER_CTE} SELECT *, count(*) AS copies FROM ledger GROUP BY ALL"
)


def downsample_old_counts(
    spark: SparkSession, data_dir: str, cutoff: datetime = DOWNSAMPLE_CUTOFF
) -> DataFrame:
    """Write and return the ledger at hour grain before the cutoff and minute grain from then on."""
    path = create_scratch_folder(spark, "downsampled")
    return ledger.downsample(read_ledger(spark, data_dir), cutoff, path).read()


DOWNSAMPLED_COUNTS_SQL = f"""
    WITH {LEDGER_CTE},
    graded AS (
        SELECT *, if(minute < TIMESTAMP '{DOWNSAMPLE_CUTOFF:%F %T}', 'hour', 'minute') AS grain
        FROM loads)
    SELECT grain, date_trunc(grain, minute) AS window_start,
           date_trunc(grain, minute) + ('1 ' || grain)::INTERVAL AS window_end,
           genre, sum(plays)::BIGINT AS count
    FROM graded GROUP BY ALL"""


def upsert_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's plays into the ledger's minute counts.

    The upsert is idempotent: the load is submitted twice but counted once.
    """
    counts = ledger.MinuteCounts(spark, create_scratch_folder(spark, "minute-counts"))
    counts.start_from(read_ledger(spark, data_dir))
    for _ in range(2):
        counts.add_messages(read_messages(spark, data_dir), load="play_messages")
    return counts.effect_of("play_messages")


UPSERTED_MINUTES_SQL = f"""
    WITH {LEDGER_CTE}, {STREAMED_PLAYS_CTE},
    arrived AS (SELECT minute, genre, count(*) AS added FROM streamed GROUP BY ALL)
    SELECT coalesce(loads.minute, arrived.minute) AS window_start,
           coalesce(loads.genre, arrived.genre) AS genre,
           coalesce(plays, 0) + coalesce(added, 0) AS count, coalesce(added, 0) AS added,
           CASE WHEN added IS NULL THEN 'kept' WHEN plays IS NULL THEN 'inserted'
                ELSE 'updated' END AS action
    FROM loads FULL JOIN arrived
        ON loads.minute = arrived.minute AND loads.genre IS NOT DISTINCT FROM arrived.genre"""
