"""Topic health reports: message reconciliation, completeness and latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcounts.functions.payloads import payload_digest
from playcounts.functions.times import (
    HOUR,
    MINUTE,
    arrived_late,
    floor_div,
    period_start,
    seconds_between,
)
from playcounts.operators.counting import count_plays
from playcounts.operators.decoding import (
    REJECT_REASONS,
    decode_messages,
    messages_to_plays,
    records_to_plays,
)
from playcounts.operators.ranking import ROWS_PER_BLOCK, with_row_number
from playcounts.schemas import MESSAGE_KEY, PLAY_FIELDS

ALLOWED_LATENESS_MINUTES = (0, 1, 5, 10, 60, 1440)


def count_plays_by_batch(messages: DataFrame, batch_size: int = 10) -> DataFrame:
    """Count plays per minute and genre for each batch of ``batch_size`` messages in a partition.

    Batches are numbered from 0. A rejected message counts toward the batch size but adds no play.
    """
    decoded = decode_messages(messages).select(*MESSAGE_KEY, "genre", "played_at")
    batched = with_row_number(
        decoded, "msg_offset", ["partition_id"], offsets=messages
    ).withColumn("batch_no", F.floor(F.col("row_no") / batch_size))
    return count_plays(batched, keys=("partition_id", "batch_no", "genre")).select(
        "partition_id", "batch_no", "window_start", "window_end", "genre", "count"
    )


def reconcile_messages(messages: DataFrame) -> DataFrame:
    """Count messages, missing offsets, plays, retries and rejects per partition.

    A retry is a play whose exact payload was already received in any partition. Only the earliest
    message in each group of duplicates is identified, which allows partial aggregation before the
    shuffle. All remaining plays are retries.
    """
    partition_stats = messages.groupBy("partition_id").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    is_play = F.col("reason").isNull()
    reject_counts = (
        F.sum(F.when(F.col("reason") == reason, F.col("copies"))).alias(reason)
        for reason in REJECT_REASONS
    )
    first_arrival = F.min(F.struct("received_at", "partition_id"))
    outcome_counts = (
        decode_messages(messages)
        .groupBy(
            "reason",
            F.when(is_play, payload_digest("value")),
            F.when(~is_play, F.col("partition_id")),
        )
        .agg(first_arrival.alias("first"), F.count("*").alias("copies"))
        .groupBy("first.partition_id")
        .agg(F.count_if(is_play).alias("originals"), *reject_counts)
    )
    play_count = F.col("messages") - sum(F.col(reason) for reason in REJECT_REASONS)
    missing_offsets = (
        F.col("last_offset") - F.col("first_offset") - (F.col("messages") - 1)
    )
    return (
        partition_stats.join(outcome_counts, "partition_id", "left")
        .fillna(0)
        .select(
            *partition_stats.columns,
            missing_offsets.alias("missing_offsets"),
            play_count.alias("plays"),
            (play_count - F.col("originals")).alias("retries"),
            *REJECT_REASONS,
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each partition.

    Gaps are detected within blocks of offsets and then across block boundaries, so no task has to
    sort an entire topic partition.
    """
    offset = F.col("msg_offset")
    bucketed = messages.select(
        *MESSAGE_KEY, floor_div(offset, ROWS_PER_BLOCK).alias("block")
    )
    prev_offset = F.lag(offset).over(
        Window.partitionBy("partition_id", "block").orderBy(offset)
    )
    prev_block_end = F.lag("last").over(
        Window.partitionBy("partition_id").orderBy("block")
    )
    block_bounds = bucketed.groupBy("partition_id", "block").agg(
        F.min(offset).alias("first"), F.max(offset).alias("last")
    )
    return (
        bucketed.select("partition_id", prev_offset.alias("before"), offset)
        .union(block_bounds.select("partition_id", prev_block_end, "first"))
        .filter(F.col("before") + 1 < offset)
        .select(
            "partition_id",
            (F.col("before") + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - F.col("before") - 1).alias("missing_offsets"),
        )
    )


def compute_archive_coverage(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Count distinct plays per event-time hour found in the topic only, archive only, or both."""
    in_topic = F.col("in_topic")
    in_archive = F.col("in_archive")
    topic_plays = messages_to_plays(messages).select(
        *PLAY_FIELDS, F.lit(True).alias("is_message")
    )
    return (
        topic_plays.unionByName(
            records_to_plays(records).withColumn("is_message", F.lit(False))
        )
        .groupBy(*PLAY_FIELDS)
        .agg(
            F.max("is_message").alias("in_topic"),
            (~F.min("is_message")).alias("in_archive"),
        )
        .groupBy(period_start("played_at", HOUR).alias("hour_start"))
        .agg(
            F.count_if(in_topic & in_archive).alias("in_both"),
            F.count_if(~in_archive).alias("only_in_topic"),
            F.count_if(~in_topic).alias("only_in_archive"),
        )
    )


def compute_lateness_losses(
    messages: DataFrame, lateness_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Report the plays that one-minute windows would drop at each allowed lateness."""
    loss_columns = {lateness: f"lost_after_{lateness}" for lateness in lateness_minutes}
    window_counts = (
        messages_to_plays(messages)
        .groupBy(period_start("played_at", MINUTE), "genre")
        .agg(
            F.count("*").alias("plays"),
            *(
                F.count_if(
                    arrived_late("played_at", "received_at", lateness * MINUTE)
                ).alias(name)
                for lateness, name in loss_columns.items()
            ),
        )
    )
    report_structs = [
        F.struct(
            F.lit(lateness).alias("allowance_minutes"),
            F.coalesce(F.sum(name), F.lit(0)).alias("lost_plays"),
            (F.sum(name) / F.sum("plays")).alias("lost_share"),
            F.count_if(F.col(name) > 0).alias("affected_windows"),
        )
        for lateness, name in loss_columns.items()
    ]
    return window_counts.agg(F.array(*report_structs).alias("report")).select(
        F.inline("report")
    )


def estimate_delay_percentiles(
    messages: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate ingestion delay percentiles, in seconds, per arrival hour.

    The percentiles come from mergeable sketches with a relative rank error of ``1 / accuracy``.
    """
    delay = seconds_between("played_at", "received_at")
    percentiles = (50, 95, 99)
    return (
        messages_to_plays(messages)
        .groupBy(period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("plays"),
            F.percentile_approx(delay, [p / 100 for p in percentiles], accuracy).alias(
                "estimates"
            ),
            F.max(delay).alias("max_delay"),
        )
        .select(
            "hour_start",
            "plays",
            *(F.col("estimates")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
            "max_delay",
        )
    )
