"""Decode raw messages and records into typed plays. Supports batch and streaming DataFrames."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.functions.payloads import parse_unless_plain, parsed_record, plain_field
from playcounts.functions.times import parse_instant
from playcounts.schemas import MESSAGE_ENVELOPE, PLAY_FIELDS, RECORD_FIELDS

BAD_JSON = "bad_json"
MISSING_TIMESTAMP = "missing_timestamp"
BAD_TIMESTAMP = "bad_timestamp"
REJECT_REASONS = (BAD_JSON, MISSING_TIMESTAMP, BAD_TIMESTAMP)

REJECT_FIELDS = (*MESSAGE_ENVELOPE, "reason", "value")
REJECT_SCHEMA = "partition_id BIGINT, msg_offset BIGINT, received_at TIMESTAMP, reason STRING, value BINARY"


# These two functions are cached because building their expressions takes hundreds of JVM calls,
# which a streaming query would repeat for every micro-batch.
@cache
def _payload_expressions() -> tuple[Column, Column, dict[str, Column]]:
    value = F.col("value")
    parsed = F.col("parsed")
    record = F.col("record")
    fields = {
        name: F.when(parsed.isNull(), plain_field(value, name)).otherwise(record[name])
        for name in RECORD_FIELDS
    }
    fields["is_object"] = parsed.isNull() | record.isNotNull()
    return parse_unless_plain(value), parsed_record(value, parsed), fields


@cache
def _played_at(strict: bool) -> Column:
    return parse_instant(F.col("timestamp"), strict)


def with_parsed(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that it pushes down. It cannot push
    down a filter on a generator's output, so the column is wrapped in a single-element explode.
    """
    return df.withColumn(col_name, expr).withColumn(
        col_name, F.explode(F.array(col_name))
    )


def with_record(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the four payload fields as strings (null if ``is_object`` is false).

    Each field is a separate column, so those that a job does not use are pruned.
    """
    parsed, record, fields = _payload_expressions()
    parsed_df = with_parsed(messages, "parsed", parsed).withColumn("record", record)
    return parsed_df.withColumns(fields).drop("parsed", "record")


def with_play_time(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``played_at``, and a reject ``reason`` where the timestamp is missing or invalid."""
    parsed_df = with_parsed(records, "played_at", _played_at(strict))
    reason = F.when(F.col("timestamp").isNull(), MISSING_TIMESTAMP).when(
        F.col("played_at").isNull(), BAD_TIMESTAMP
    )
    return parsed_df.withColumn("reason", reason)


def records_to_plays(records: DataFrame, strict: bool = False) -> DataFrame:
    """Convert records to plays, dropping those without a valid timestamp."""
    parsed_df = with_play_time(records, strict)
    return parsed_df.filter(F.col("played_at").isNotNull()).select(*PLAY_FIELDS)


def decode_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Add the play fields to every message, and a reject ``reason`` to invalid ones.

    Never fails on a malformed message. ``strict`` also rejects date-only timestamps.
    """
    parsed_df = with_play_time(with_record(messages), strict)
    reason = F.when(F.col("is_object"), F.col("reason")).otherwise(BAD_JSON)
    return parsed_df.select(*messages.columns, *PLAY_FIELDS, reason.alias("reason"))


def reject_struct() -> Column:
    """Build the ``reject`` struct for a decoded message, which is null for a valid play."""
    return F.when(F.col("reason").isNotNull(), F.struct(*REJECT_FIELDS)).alias("reject")


def messages_to_plays(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid messages with the play fields added."""
    return (
        decode_messages(messages, strict)
        .filter(F.col("played_at").isNotNull())
        .drop("reason")
    )


def split_rejects(
    messages: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split messages into typed plays and raw rejects. Each message is in exactly one output."""
    rejects = decode_messages(messages, strict).filter(F.col("played_at").isNull())
    return (
        messages_to_plays(messages, strict).select(*MESSAGE_ENVELOPE, *PLAY_FIELDS),
        rejects.select(*REJECT_FIELDS),
    )
