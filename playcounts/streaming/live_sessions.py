"""Streaming sessionization in which late plays can extend or merge listening sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcounts.operators.decoding import messages_to_plays
from playcounts.operators.time_ranges import TimeRanges
from playcounts.operators.timeline import (
    SESSION_GAP,
    merge_sessions,
    build_partial_sessions,
)
from playcounts.sources.topics import Topic
from playcounts.storage.divisions import by_day, get_day_partition
from playcounts.storage.scratch import cached
from playcounts.storage.tables import Table
from playcounts.streaming.base import StreamJob

_SESSION_COLUMNS = ("user_id", "session_start", "session_end", "plays")


class SessionStream(StreamJob):
    """Maintains each user's sessions, including open ones, as a changelog table.

    Each batch appends a ``change`` of 1 for every new session and -1 for every session it replaces,
    so only affected sessions are written. Insertions and retractions cancel out during file
    compaction and when read through ``sessions``.

    A session can span any number of days, so the table is partitioned by both start and end date.
    A batch reads only the partitions and pages within ``gap`` of its event times, and still finds
    sessions that started much earlier.
    """

    _SCHEMA = (
        "user_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, plays BIGINT"
    )

    def __init__(
        self, topic: Topic, output: str, checkpoint: str, gap: int = SESSION_GAP
    ):
        schema = f"{self._SCHEMA}, change BIGINT"
        partition_key = F.concat_ws("_", by_day("session_start"), by_day("session_end"))
        self.changes = Table(
            topic.spark, output, partition_key, schema, order="session_end"
        )
        self._gap = gap
        super().__init__(topic, checkpoint, [self.changes])

    def sessions(self) -> DataFrame:
        """Return the current sessions."""
        return _compute_net_changes(self.changes.read()).drop("change")

    def store(self, messages: DataFrame, batch_id: int) -> None:
        if self.changes.has_applied(batch_id):
            return
        with cached(
            build_partial_sessions(messages_to_plays(messages), self._gap).drop("slot")
        ) as partial_sessions:
            time_ranges = TimeRanges.of(
                partial_sessions, "session_start", "session_end", margin=self._gap
            )
            partitions = [
                partition
                for partition in self.changes.parts()
                if _partition_overlaps(partition, time_ranges)
            ]
            candidates = self.changes.read(partitions).filter(
                time_ranges.overlap("session_start", "session_end")
            )
            user_ids = partial_sessions.select("user_id").distinct()
            existing = _compute_net_changes(
                candidates.join(user_ids, "user_id", "left_semi")
            ).drop("change")
            merged = merge_sessions(existing.unionByName(partial_sessions), self._gap)
            insertions = merged.withColumn("change", F.lit(1))
            retractions = existing.withColumn("change", F.lit(-1))
            self.changes.append(
                _compute_net_changes(insertions.unionByName(retractions)),
                batch_id,
                fold=_compute_net_changes,
            )


def _partition_overlaps(partition: str, time_ranges: TimeRanges) -> bool:
    start_day, end_day = partition.split("_")
    return any(
        start_day <= get_day_partition(range_end)
        and get_day_partition(range_start) <= end_day
        for range_start, range_end in time_ranges.ranges
    )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    net_changes = changes.groupBy(*_SESSION_COLUMNS).agg(
        F.sum("change").alias("change")
    )
    return net_changes.filter(F.col("change") != 0)
