"""Batch jobs that ingest raw messages and records, and quarantine invalid input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcounts.functions.times import classify_timestamp, utc_date
from playcounts.operators.clocks import correct_clocks
from playcounts.operators.counting import count_plays, counts_and_rejects
from playcounts.operators.decoding import (
    REJECT_FIELDS,
    decode_messages,
    with_parsed,
    with_play_time,
)
from playcounts.schemas import (
    COUNT_FIELDS,
    MESSAGE_ENVELOPE,
    PLAY_FIELDS,
    RECORD_FIELDS,
)
from playcounts.storage.folders import replace_partitions, write_once
from playcounts.storage.scratch import materialize


def ingest_messages(
    messages: DataFrame, output: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write the plays to ``output/outcome=accepted`` and the rest to ``outcome=quarantined``.

    One pass writes both tables into the new folder, and both are returned as read back. Rejects
    keep their place in the topic and their bytes, so that they can be sent through again.
    """
    is_valid = F.col("reason").isNull()
    decoded = decode_messages(messages, strict).select(
        F.when(is_valid, "accepted").otherwise("quarantined").alias("outcome"),
        *MESSAGE_ENVELOPE,
        *(F.when(is_valid, F.col(name)).alias(name) for name in PLAY_FIELDS),
        "reason",
        F.when(~is_valid, F.col("value")).alias("value"),
    )
    written = write_once(decoded, output, "outcome")
    is_accepted = F.col("outcome") == "accepted"
    return (
        written.filter(is_accepted).select(*MESSAGE_ENVELOPE, *PLAY_FIELDS),
        written.filter(~is_accepted).select(*REJECT_FIELDS),
    )


def backfill_counts(
    messages: DataFrame, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Backfill ``output/counts/day=*`` from all messages and return the full counts dataset.

    Only day partitions with plays in the input are overwritten. Rejects are written to
    ``output/quarantine`` in the same way, partitioned by arrival date.
    """
    with counts_and_rejects(messages) as (counts, rejects):
        rejects_with_day = rejects.withColumn("day", utc_date("received_at"))
        replace_partitions(rejects_with_day, f"{output}/quarantine", "day", "parquet")
        counts_with_day = counts.select(
            utc_date("window_start").alias("day"), *COUNT_FIELDS
        )
        return replace_partitions(
            counts_with_day, f"{output}/counts", "day", file_format
        )


def recount_with_corrected_clocks(messages: DataFrame, output: str) -> DataFrame:
    """Correct plays for clock skew, write them to ``output/plays``, and return them.

    Counts per corrected minute and genre go to ``output/counts``. Both directories must be new.
    """
    plays = write_once(correct_clocks(messages), f"{output}/plays")
    counts = count_plays(plays.withColumn("played_at", F.col("corrected_at")))
    write_once(counts, f"{output}/counts")
    return plays


def audit_timestamps(records: DataFrame, rejects_path: str) -> DataFrame:
    """Count records by how their timestamps conform to strict ISO 8601.

    Records that fail strict parsing are written to the new directory ``rejects_path`` with their
    ``verdict``, deduplicated and counted in ``copies``. Both outputs come from a single pass.
    """
    classification = classify_timestamp(F.col("timestamp"), F.col("played_at"))
    is_accepted = F.col("verdict").isin("zoned", "naive")
    valid_ts = F.when(is_accepted, F.col("played_at"))
    reject_cols = [
        F.when(~is_accepted, F.col(name)).alias(name) for name in RECORD_FIELDS
    ]
    stats = materialize(
        with_parsed(with_play_time(records), "verdict", classification)
        .groupBy(*reject_cols, "verdict")
        .agg(
            F.count("*").alias("copies"),
            F.min(valid_ts).alias("from"),
            F.max(valid_ts).alias("to"),
        )
    )
    write_once(stats.filter(~is_accepted).drop("from", "to"), rejects_path)
    return stats.groupBy("verdict").agg(
        F.sum("copies").alias("row_count"),
        F.min("from").alias("earliest"),
        F.max("to").alias("latest"),
    )
