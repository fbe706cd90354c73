"""Typed, deduplicated play history."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playcounts.functions.times import instant_literal, utc_date, utc_hour
from playcounts.operators.decoding import reject_struct, decode_messages, with_play_time
from playcounts.operators.time_ranges import TimeRanges
from playcounts.schemas import MESSAGE_KEY, PLAY_FIELDS, RECORD_FIELDS
from playcounts.storage.divisions import PARTITION_TIME_RANGE, by_day
from playcounts.storage.scratch import cached
from playcounts.storage.tables import Table

# The history also serves full scans, so it uses larger pages than streaming state tables.
_PAGE_ROWS = 2_000


class PlayHistory:
    """Plays partitioned by event date, with separate tables for rejected input.

    Plays are deduplicated on user, track, genre and timestamp. Loads are append-only and check for
    duplicates only in the affected day partitions. Files are sorted by event time, so a late
    message does not require a full partition scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.plays = Table(
            spark,
            f"{path}/plays",
            by_day("played_at"),
            order="played_at",
            page_rows=_PAGE_ROWS,
        )
        self.unreadable_records = Table(spark, f"{path}/unreadable_records")
        self.rejected_messages = Table(
            spark, f"{path}/rejected_messages", by_day("received_at")
        )

    def load_archive(self, records: DataFrame) -> None:
        """Insert archived plays that are not already in the history."""
        is_valid = F.col("played_at").isNotNull()
        invalid_ts = F.when(~is_valid, F.col("timestamp")).alias("timestamp")
        record_counts = (
            with_play_time(records).groupBy(*PLAY_FIELDS, invalid_ts, "reason").count()
        )
        with cached(record_counts):
            invalid_records = record_counts.filter(~is_valid).select(
                *RECORD_FIELDS, "reason", "count"
            )
            self.unreadable_records.replace(invalid_records)
            self._insert(record_counts.filter(is_valid).select(*PLAY_FIELDS), "archive")

    def merge_messages(self, messages: DataFrame) -> None:
        """Insert plays from the topic that are not already in the history."""
        decoded = (
            decode_messages(messages).select(*PLAY_FIELDS, reject_struct()).distinct()
        )
        with cached(decoded):
            play_stats, reject_stats = _collect_hourly_stats(decoded)
            rejects = decoded.filter(F.col("reject").isNotNull()).select("reject.*")
            self.rejected_messages.insert_missing(
                rejects, MESSAGE_KEY, sizes=_count_rows_per_day(reject_stats)
            )
            plays = decoded.filter(F.col("reject").isNull()).drop("reject")
            self._insert(
                plays,
                "topic",
                _time_range_filter(play_stats),
                _count_rows_per_day(play_stats),
            )

    def _insert(
        self,
        plays: DataFrame,
        origin: str,
        scan_filter: Column | None = None,
        partition_sizes: Mapping[str, int] | None = None,
    ) -> None:
        df = plays.withColumns({"day": utc_date("played_at"), "origin": F.lit(origin)})
        self.plays.insert_missing(
            df, PLAY_FIELDS, among=scan_filter, sizes=partition_sizes
        )


def _collect_hourly_stats(decoded: DataFrame) -> tuple[list[Row], list[Row]]:
    """Collect hourly statistics for plays and for rejects in a single pass.

    Each row has its ``day``, row count (``rows``), and ``first`` and ``last`` epoch microseconds.
    """
    is_valid = F.col("reject").isNull()
    partition_ts = F.when(is_valid, F.col("played_at")).otherwise(
        F.col("reject.received_at")
    )
    micros = F.unix_micros("filed_at")
    hourly_stats = (
        decoded.withColumn("filed_at", partition_ts)
        .groupBy(
            is_valid.alias("is_play"),
            by_day("filed_at").alias("day"),
            utc_hour("filed_at"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.min(micros).alias("first"),
            F.max(micros).alias("last"),
        )
        .collect()
    )
    return [row for row in hourly_stats if row.is_play], [
        row for row in hourly_stats if not row.is_play
    ]


def _count_rows_per_day(hourly_stats: list[Row]) -> Counter[str]:
    row_counts = Counter()
    for stats in hourly_stats:
        row_counts[stats.day] += stats.rows
    return row_counts


def _time_range_filter(hourly_stats: list[Row]) -> Column:
    """Build a filter matching a superset of the stored plays that incoming plays could duplicate."""
    time_ranges = TimeRanges.covering(
        (stats.first, stats.last) for stats in hourly_stats
    )
    # Spark rebases Parquet pushdown bounds to the Julian calendar, which shifts some very old ones.
    is_before_range = F.col("played_at") < instant_literal(PARTITION_TIME_RANGE[0])
    return time_ranges.overlap("played_at", "played_at") | is_before_range
