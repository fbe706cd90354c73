"""Readers for the service's five Parquet datasets, stored in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from playcounts.schemas import LEDGER_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA
from playcounts.sources.topics import Batching, Topic, create_replay_topic

RESULT_LINE_SCHEMA = "file_id BIGINT, line_no BIGINT, line STRING"


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``plays``, the archive of raw play records (four device-reported string fields)."""
    return _read(spark, data_dir, "plays", RECORD_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``play_messages``, a copy of the topic with raw payloads."""
    return _read(spark, data_dir, "play_messages", MESSAGE_SCHEMA)


def replay_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    batch_size: int | None = None,
    in_order: bool = False,
) -> tuple[Topic, Batching]:
    """Replay ``play_messages`` as a topic read in micro-batches; see ``create_replay_topic``."""
    return create_replay_topic(
        spark, f"{data_dir}/play_messages.parquet", work_dir, batch_size, in_order
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``count_ledger``, the partial counts per batch, minute and genre."""
    return _read(spark, data_dir, "count_ledger", LEDGER_SCHEMA)


def read_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``result_lines``, the records of legacy CSV result files, one per row."""
    return _read(spark, data_dir, "result_lines", RESULT_LINE_SCHEMA)


def read_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``genres``, the service's list of genre labels."""
    return _read(spark, data_dir, "genres", "genre STRING")


def read_genre_list(spark: SparkSession, data_dir: str) -> list[str]:
    """Collect the genres in code point order. The list is config and does not grow with usage."""
    return sorted(row.genre for row in read_genres(spark, data_dir).collect())
