"""The play count streaming job and the pipelines built on it."""

import logging
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcounts.errors import ReconciliationError
from playcounts.operators.counting import (
    CHART_SIZE,
    counts_and_rejects,
    merge_partials,
    sum_of_counts,
    top_genres,
    total_plays,
)
from playcounts.operators.decoding import REJECT_SCHEMA
from playcounts.schemas import COUNT_SCHEMA
from playcounts.sources.topics import Batching, Topic
from playcounts.storage.batches import BatchFolder
from playcounts.storage.scratch import observe_sums
from playcounts.streaming.base import StreamJob

log = logging.getLogger(__name__)

TIMED_RUN_SECONDS = 60


class BatchMetrics(NamedTuple):
    """Number of messages received, plays counted and messages rejected in a batch."""

    messages: int
    plays: int
    rejected: int


class CountingStream(StreamJob):
    """Appends each batch's counts per minute and genre to the ledger at ``output/results``.

    A minute that spans several batches has a partial count in each. Invalid messages are written to
    ``output/quarantine`` with a rejection reason and do not fail the stream. In ``strict`` mode,
    plays with date-only timestamps are also quarantined.

    Each batch is read once. Metrics are collected in the same pass, logged, and passed to
    ``on_tally``.
    """

    def __init__(
        self,
        topic: Topic,
        output: str,
        checkpoint: str,
        file_format: str = "csv",
        strict: bool = False,
    ):
        self._strict = strict
        self.on_tally: Callable[[int, BatchMetrics], None] | None = None
        self.ledger = BatchFolder(
            topic.spark, f"{output}/results", COUNT_SCHEMA, file_format
        )
        self.quarantine = BatchFolder(
            topic.spark, f"{output}/quarantine", REJECT_SCHEMA
        )
        super().__init__(topic, checkpoint, [self.ledger, self.quarantine])

    def store(self, messages: DataFrame, batch_id: int) -> None:
        observed, get_message_count = observe_sums(messages, F.lit(1))
        with counts_and_rejects(observed, self._strict) as (counts, rejects):
            counts, get_play_count = observe_sums(counts, F.col("count"))
            rejects, get_reject_count = observe_sums(rejects, F.lit(1))
            writes_applied = self.ledger.add(batch_id, counts), self.quarantine.add(
                batch_id, rejects
            )
        if all(writes_applied):
            metrics = BatchMetrics(
                *get_message_count(), *get_play_count(), *get_reject_count()
            )
            if metrics.messages != metrics.plays + metrics.rejected:
                # Tasks retried after an executor loss double-count their input, so recount it.
                metrics = metrics._replace(messages=messages.count())
            level = (
                logging.WARNING if metrics.rejected > metrics.plays else logging.INFO
            )
            log.log(
                level,
                "Batch %d: %d messages, %d plays, %d rejected",
                batch_id,
                *metrics,
            )
            if self.on_tally:
                self.on_tally(batch_id, metrics)

    def counts(self) -> DataFrame:
        """Merge the ledger's partial counts into one total per minute and genre."""
        return merge_partials(self.ledger.read())


def count_and_rank(
    topic: Topic,
    output: str,
    checkpoint: str,
    batching: Batching = Batching(),
    top_n: int = CHART_SIZE,
) -> DataFrame:
    """Update the ledger with all available messages and return the top genres.

    Raises ``ReconciliationError`` unless every message read is either counted or quarantined.
    """
    batch_sizes: dict[int, int] = {}

    def record_batch_size(batch_id: int, metrics: BatchMetrics) -> None:
        batch_sizes[batch_id] = metrics.messages

    stream = CountingStream(topic, output, checkpoint, file_format="parquet")
    stream.on_tally = record_batch_size
    stream.drain(batching)
    if batch_sizes:
        is_current_run = F.col("batch_id") >= min(batch_sizes)
        play_count = sum_of_counts(stream.ledger.read().filter(is_current_run))
        reject_count = stream.quarantine.read().filter(is_current_run).count()
        if play_count + reject_count != (message_count := sum(batch_sizes.values())):
            raise ReconciliationError(
                f"read {message_count}, but counted {play_count} and rejected {reject_count}"
            )
        log.info("Counted %d plays and rejected %d messages", play_count, reject_count)
    return top_genres(total_plays(stream.ledger.read()), top_n)


def publish_and_count(
    publish: Callable[[threading.Event], None],
    stream: CountingStream,
    duration: float | None = TIMED_RUN_SECONDS,
    batching: Batching = Batching(),
    stop: threading.Event | None = None,
) -> None:
    """Run a publisher and the counting stream concurrently, then drain any pending messages.

    The run ends when ``duration`` seconds have passed, ``publish`` returns or ``stop`` is set.
    ``publish`` receives the stop event as its shutdown signal.
    """
    stream.topic.wait_until_available()
    stop = stop or threading.Event()
    with ThreadPoolExecutor(max_workers=1) as pool:
        publish_future = pool.submit(publish, stop)
        publish_future.add_done_callback(lambda _: stop.set())
        try:
            stream.follow(batching, duration, stop)
        finally:
            stop.set()
    publish_future.result()
    stream.drain(batching)
    stream.warn_if_idle()
