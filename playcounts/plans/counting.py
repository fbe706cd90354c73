"""The main pipeline: publish plays, count them per minute and genre, and rank the genres."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcounts.jobs.intake import backfill_counts
from playcounts.jobs.publish import publish_records
from playcounts.jobs.results import analyze_results
from playcounts.operators.counting import count_plays, format_windows
from playcounts.operators.decoding import records_to_plays, with_record
from playcounts.plans.sql_terms import (
    STREAMED_PLAYS_CTE,
    TIMED_PLAYS_CTE,
    window_labels_sql,
)
from playcounts.reports.topic_health import count_plays_by_batch
from playcounts.schemas import RECORD_FIELDS
from playcounts.sources.datasets import read_messages, read_records, replay_messages
from playcounts.sources.topics import (
    Batching,
    FolderTopic,
    compute_batch_sizes,
    write_sorted_topic,
)
from playcounts.storage.scratch import create_scratch_folder
from playcounts.streaming.batch_log import MESSAGES_PER_BATCH, BatchLogStream
from playcounts.streaming.counting import (
    CountingStream,
    count_and_rank,
    publish_and_count,
)
from playcounts.streaming.drill import inject_failure_after_write


def publish_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every archived record as a JSON message and return the topic's contents."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "publish"))
    publish_records(read_records(spark, data_dir), topic)
    return with_record(topic.read()).select(
        "topic",
        F.col("msg_key").cast("string"),
        F.col("value").cast("string"),
        *RECORD_FIELDS,
    )


def minute_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived plays per minute and genre, using the result file schema."""
    return format_windows(count_plays(records_to_plays(read_records(spark, data_dir))))


def timed_publish_and_count(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Publish the archive while a stream writes its counts per minute and genre to CSV.

    No timeout is set, so the stream runs until every message has been consumed.
    """
    scratch_dir = create_scratch_folder(spark, "timed-run")
    records = read_records(spark, data_dir)
    segment_size, num_segments = compute_batch_sizes(spark, records.count(), batch_size)
    topic = FolderTopic(spark, scratch_dir, segment_size=segment_size)
    stream = CountingStream(topic, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint")
    publish_and_count(
        lambda stop: publish_records(records, topic, stop=stop),
        stream,
        duration=None,
        batching=Batching(size=batch_size or segment_size * num_segments),
    )
    return format_windows(stream.counts())


ARCHIVE_MINUTE_COUNTS_SQL = f"""
    WITH {TIMED_PLAYS_CTE}
    SELECT {window_labels_sql("minute")}, genre, count(*) AS count FROM timed GROUP BY minute, genre"""


def stream_genre_counts(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Stream the topic into CSV results, and return them summed per minute and genre."""
    scratch_dir = create_scratch_folder(spark, "counting")
    topic, batching = replay_messages(spark, data_dir, scratch_dir, batch_size)
    stream = CountingStream(topic, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint")
    stream.drain(batching)
    return format_windows(stream.counts())


TOPIC_MINUTE_COUNTS_SQL = f"""
    WITH {STREAMED_PLAYS_CTE}
    SELECT {window_labels_sql("minute")}, genre, count(*) AS count
    FROM streamed GROUP BY minute, genre"""


def stream_batch_log(
    spark: SparkSession, data_dir: str, batch_size: int = MESSAGES_PER_BATCH
) -> DataFrame:
    """Count plays in batches (ten messages by default) and return the per-batch metrics log."""
    scratch_dir = create_scratch_folder(spark, "batch-log")
    messages = read_messages(spark, data_dir)
    segment_size, num_segments = compute_batch_sizes(
        spark, num_messages := messages.count()
    )
    topic = write_sorted_topic(messages, scratch_dir, num_messages, segment_size)
    stream = BatchLogStream(
        topic, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint", batch_size
    )
    batches_per_load = math.ceil(segment_size * num_segments / batch_size)
    stream.drain(Batching(size=batches_per_load * batch_size, segments=num_segments))
    stream.warn_if_idle()
    return stream.log()


BATCH_LOG_SQL = f"""
    WITH {STREAMED_PLAYS_CTE},
    batched AS (
        SELECT *, date_trunc('minute', played_at) AS minute,
               (row_number() OVER (ORDER BY received_at, partition_id, msg_offset) + 9) // 10
                   AS batch_no
        FROM messages)
    SELECT batch_no, count(*) AS messages, count(minute) AS plays, count(reason) AS rejected,
           count(DISTINCT (minute, genre)) FILTER (reason IS NULL) AS result_rows,
           min(minute) AS first_window, max(minute) AS last_window,
           max(received_at) AS last_received_at,
           sum(count(minute)) OVER (ORDER BY batch_no)::BIGINT AS total_plays
    FROM batched GROUP BY batch_no"""


def stream_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test checkpoint recovery by failing the counting stream and restarting it twice.

    The failure is injected at the worst-case point: after the second batch is written but before
    it is committed to the checkpoint. Returns the aggregated ledger, which matches that of an
    uninterrupted run.
    """
    scratch_dir = create_scratch_folder(spark, "restart")
    topic, batching = replay_messages(spark, data_dir, scratch_dir)

    def create_stream() -> CountingStream:
        return CountingStream(
            topic, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint", "parquet"
        )

    inject_failure_after_write(create_stream(), batching, batch_id=1)
    for _ in range(2):
        create_stream().drain(batching)
    return create_stream().counts()


SUMMED_LEDGER_SQL = f"""
    WITH {STREAMED_PLAYS_CTE}
    SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, genre,
           count(*) AS count
    FROM streamed GROUP BY minute, genre"""


def topic_to_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a ledger, and return the 20 most played genres in that ledger."""
    scratch_dir = create_scratch_folder(spark, "top-genres")
    topic, batching = replay_messages(spark, data_dir, scratch_dir)
    return count_and_rank(
        topic, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint", batching
    )


TOPIC_TOP_GENRES_SQL = f"""
    WITH {STREAMED_PLAYS_CTE}
    SELECT row_number() OVER (ORDER BY count(*) DESC, genre NULLS FIRST)::INT AS position,
           genre, count(*) AS total_plays
    FROM streamed GROUP BY genre QUALIFY position <= 20"""


def analyze_streamed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into CSV results, and run the analysis on those files.

    As with all CSV results, an empty genre is read as null, and a window that extends outside
    the years 1 to 9999 is treated as malformed.
    """
    scratch_dir = create_scratch_folder(spark, "analysis")
    topic, batching = replay_messages(spark, data_dir, scratch_dir)
    stream = CountingStream(topic, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint")
    stream.drain(batching)
    return analyze_results(spark, stream.ledger.path).ranking


STREAMED_RESULTS_TOP_GENRES_SQL = f"""
    WITH {STREAMED_PLAYS_CTE},
    totals AS (
        SELECT nullif(genre, '') AS label, count(*) AS plays FROM streamed
        WHERE year(minute) >= 1 AND year(minute + INTERVAL 1 MINUTE) <= 9999 GROUP BY ALL)
    SELECT row_number() OVER (ORDER BY plays DESC, label NULLS FIRST)::INT AS position,
           label AS genre, plays AS total_plays
    FROM totals QUALIFY position <= 20"""


def backfill_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the counts from the whole topic twice, to show that the backfill is idempotent."""
    messages = read_messages(spark, data_dir)
    output_dir = create_scratch_folder(spark, "backfill")
    backfill_counts(messages, output_dir)
    return backfill_counts(messages, output_dir)


COUNTS_BY_DAY_SQL = f"SELECT window_start::DATE AS day, * FROM ({SUMMED_LEDGER_SQL})"


def partial_counts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partial counts for each batch of ten consecutive messages in a topic partition."""
    return format_windows(count_plays_by_batch(read_messages(spark, data_dir)))


COUNTS_BY_BATCH_SQL = f"""
    WITH {STREAMED_PLAYS_CTE},
    batched AS (
        SELECT *, date_trunc('minute', played_at) AS minute,
               (row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1) // 10
                   AS batch_no
        FROM messages)
    SELECT partition_id, batch_no, {window_labels_sql("minute")}, genre, count(*) AS count
    FROM batched WHERE reason IS NULL GROUP BY partition_id, batch_no, minute, genre"""
