"""Count tables that are updated after each batch and accept arbitrarily late plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcounts.functions.payloads import payload_digest
from playcounts.functions.times import MINUTE, arrived_late, period_start
from playcounts.operators.counting import count_plays, merge_partials
from playcounts.operators.decoding import messages_to_plays
from playcounts.operators.time_ranges import TimeRanges
from playcounts.schemas import COUNT_SCHEMA, PLAY_FIELDS
from playcounts.sources.topics import Topic
from playcounts.storage.divisions import Partitioner, by_day
from playcounts.storage.scratch import cached
from playcounts.storage.tables import Table
from playcounts.streaming.base import StreamJob
from playcounts.streaming.final_counts import ALLOWED_LATENESS


class MinuteUpsertStream(StreamJob):
    """Upserts the play count, late play count and latest arrival time per minute and genre."""

    _SCHEMA = (
        "window_start TIMESTAMP, genre STRING, count BIGINT, late_count BIGINT, "
        "last_received_at TIMESTAMP"
    )

    def __init__(
        self,
        topic: Topic,
        output: str,
        checkpoint: str,
        allowed_lateness: int = ALLOWED_LATENESS,
    ):
        self.table = Table(topic.spark, output, by_day("window_start"), self._SCHEMA)
        self._allowance = allowed_lateness
        super().__init__(topic, checkpoint, [self.table])

    def store(self, messages: DataFrame, batch_id: int) -> None:
        is_late = arrived_late("played_at", "received_at", self._allowance)
        plays = messages_to_plays(messages).select(
            period_start("played_at", MINUTE).alias("window_start"),
            "genre",
            F.lit(1).alias("count"),
            is_late.cast("int").alias("late_count"),
            F.col("received_at").alias("last_received_at"),
        )
        self.table.merge(self._combine(plays), self._combine, batch_id)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "genre").agg(
            F.sum("count").alias("count"),
            F.sum("late_count").alias("late_count"),
            F.max("last_received_at").alias("last_received_at"),
        )


class SlidingCountStream(StreamJob):
    """Maintains play counts per genre in sliding windows; ``window`` and ``slide`` are seconds."""

    def __init__(
        self,
        topic: Topic,
        output: str,
        checkpoint: str,
        window: int = 5 * MINUTE,
        slide: int = MINUTE,
    ):
        self.table = Table(topic.spark, output, by_day("window_start"), COUNT_SCHEMA)
        self._window = window
        self._slide = slide
        super().__init__(topic, checkpoint, [self.table])

    def store(self, messages: DataFrame, batch_id: int) -> None:
        counts = count_plays(messages_to_plays(messages), self._window, self._slide)
        self.table.merge(counts, merge_partials, batch_id)


class DedupeStream(StreamJob):
    """Deduplicates plays by payload digest, regardless of how often or how late they are resent.

    Identical payloads have the same event time, and files are sorted by event time. Each batch's
    time ranges are pushed down to the scan, which skips most stored digests that cannot match.
    ``partitioner`` sets the table's partitioning: ``by_day``, or ``partition_by_hour`` for
    high-volume topics.
    """

    _SCHEMA = "digest BINARY, user_id STRING, track_id STRING, genre STRING, played_at TIMESTAMP"

    def __init__(
        self,
        topic: Topic,
        output: str,
        checkpoint: str,
        partitioner: Partitioner = by_day,
    ):
        self.plays = Table(
            topic.spark, output, partitioner("played_at"), self._SCHEMA, "played_at"
        )
        super().__init__(topic, checkpoint, [self.plays])

    def store(self, messages: DataFrame, batch_id: int) -> None:
        digest = payload_digest("value").alias("digest")
        with cached(
            messages_to_plays(messages).select(digest, *PLAY_FIELDS).distinct()
        ) as plays:
            time_ranges = TimeRanges.of(plays, "played_at", "played_at")
            time_filter = time_ranges.overlap("played_at", "played_at")
            self.plays.insert_missing(plays, ["digest"], batch_id, among=time_filter)

    def counts(self) -> DataFrame:
        """Return deduplicated play counts per minute and genre."""
        return count_plays(self.plays.read())
