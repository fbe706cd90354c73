"""Finalized per-minute counts that are emitted once and never updated."""

import logging
import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.functions.times import MINUTE, arrived_late, period_start, plus_seconds
from playcounts.operators.decoding import REJECT_SCHEMA, reject_struct, decode_messages
from playcounts.schemas import COUNT_FIELDS, COUNT_KEY, COUNT_SCHEMA
from playcounts.sources.topics import Batching, Topic
from playcounts.storage.batches import BatchFolder
from playcounts.storage.scratch import cached
from playcounts.storage.tables import Table
from playcounts.streaming.base import StreamJob

log = logging.getLogger(__name__)

ALLOWED_LATENESS = 10 * MINUTE

MINUTE_CLOSED = "minute_closed"


class FinalCountStream(StreamJob):
    """Appends each minute's counts to ``output/minutes`` after ``allowed_lateness`` seconds.

    Lateness is based on each play's own arrival time, and only on-time plays advance the watermark
    that closes windows. Results are therefore independent of batch boundaries, and future-dated
    events cannot close windows early. Counts for open windows are stored in ``output/open``.

    Spark's built-in watermark follows the fastest partition and drops plays from lagging ones. This
    job's watermark is also bounded by the slowest partition in each batch, and the Kafka source
    includes every partition with a backlog in every batch.

    No message is dropped. Invalid, ``late`` and ``future_dated`` messages are written to
    ``output/set_aside``. An on-time play that is still processed after its window was emitted is
    also written there, with the reason ``minute_closed``.
    """

    _OPEN_SCHEMA = f"{COUNT_SCHEMA}, latest TIMESTAMP"

    def __init__(
        self,
        topic: Topic,
        output: str,
        checkpoint: str,
        allowed_lateness: int = ALLOWED_LATENESS,
    ):
        spark = topic.spark
        # Each directory is named after its watermark in epoch seconds, so it also persists it.
        self.minutes = BatchFolder(
            spark, f"{output}/minutes", COUNT_SCHEMA, key="closed_until"
        )
        self.set_aside = BatchFolder(spark, f"{output}/set_aside", REJECT_SCHEMA)
        self._open = Table(spark, f"{output}/open", schema=self._OPEN_SCHEMA)
        self._closed_until = self.minutes.last_batch()
        self._allowance = allowed_lateness
        super().__init__(topic, checkpoint, [self.set_aside, self._open])

    def closed_minutes(self) -> DataFrame:
        """Return all finalized counts."""
        return self.minutes.read().select(*COUNT_FIELDS)

    def open_minutes(self) -> DataFrame:
        """Return the current counts for open windows, each with its ``latest`` event time."""
        return self._open.read().filter(~self._is_closed("window_start"))

    def store(self, messages: DataFrame, batch_id: int) -> None:
        if self._open.has_applied(batch_id):
            return
        is_valid = F.col("reject").isNull()
        with cached(self._grouped(messages)) as aggregated:
            self.set_aside.add(
                batch_id, aggregated.filter(~is_valid).select("reject.*")
            )
            open_counts = self.open_minutes()
            merged = (
                open_counts.unionByName(
                    aggregated.filter(is_valid).select(open_counts.columns)
                )
                .groupBy(*COUNT_KEY)
                .agg(F.sum("count").alias("count"), F.max("latest").alias("latest"))
            )
            self._open.replace(merged, load=batch_id)
            slowest_partition_time, closed_window_plays = (
                aggregated.groupBy("partition_id")
                .agg(
                    F.max("reached").alias("reached"),
                    F.count_if(F.col("reject.reason") == MINUTE_CLOSED).alias("missed"),
                )
                .agg(F.unix_seconds(F.min("reached")), F.sum("missed"))
                .first()
            )
        if closed_window_plays:
            log.warning(
                "Batch %d set aside %d plays whose minute had closed",
                batch_id,
                closed_window_plays,
            )
        if slowest_partition_time is not None:
            self._close(read_up_to=slowest_partition_time)

    def drain(
        self, batching: Batching = Batching(), stop: threading.Event | None = None
    ) -> None:
        """Drain the topic, then close windows by event time alone, as no partition is lagging."""
        super().drain(batching, stop)
        if self._open.exists() and not (stop and stop.is_set()):
            self._close(read_up_to=None)
            self._open.replace(self.open_minutes())

    def _is_closed(self, timestamp_col: str) -> Column:
        return F.coalesce(
            F.unix_seconds(timestamp_col) < F.lit(self._closed_until), F.lit(False)
        )

    def _grouped(self, messages: DataFrame) -> DataFrame:
        """Aggregate on-time plays by partition, minute and genre, keeping one row per reject."""
        timing_reject_reason = (
            F.when(F.col("played_at") > F.col("received_at"), "future_dated")
            .when(arrived_late("played_at", "received_at", self._allowance), "late")
            .when(self._is_closed("played_at"), MINUTE_CLOSED)
        )
        window_start = period_start("played_at", MINUTE).alias("window_start")
        return (
            decode_messages(messages)
            .withColumn("reason", F.coalesce("reason", timing_reject_reason))
            .groupBy("partition_id", window_start, "genre", reject_struct())
            .agg(
                F.count("*").alias("count"),
                F.max("played_at").alias("latest"),
                F.max("received_at").alias("reached"),
            )
            .withColumn("window_end", plus_seconds("window_start", MINUTE))
        )

    def _close(self, read_up_to: int | None) -> None:
        """Emit the windows that end at or before the watermark.

        ``read_up_to`` is the arrival time, in epoch seconds, up to which all messages were read.
        """
        open_counts = self.open_minutes()
        min_window_end, max_event_time = open_counts.agg(
            F.unix_seconds(F.min("window_end")), F.unix_seconds(F.max("latest"))
        ).first()
        if max_event_time is None:
            return
        stream_time = (
            max_event_time if read_up_to is None else min(max_event_time, read_up_to)
        )
        watermark = (stream_time - self._allowance) // MINUTE * MINUTE
        if watermark >= min_window_end:
            final_counts = open_counts.filter(F.unix_seconds("window_end") <= watermark)
            self.minutes.add(watermark, final_counts.select(*COUNT_FIELDS))
            self._closed_until = watermark
