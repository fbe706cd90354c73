"""Base class for starting, stopping and restarting streaming jobs."""

import logging
import math
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playcounts.errors import CheckpointMismatchError, PlayCountsError
from playcounts.session import temporary_settings
from playcounts.sources.topics import Batching, Topic
from playcounts.storage.batches import BatchFolder
from playcounts.storage.files import Location
from playcounts.storage.tables import Table
from playcounts.streaming.cutting import BatchSplitter, BatchHandler

log = logging.getLogger(__name__)

Output = BatchFolder | Table

POLL_SECONDS = 0.05

# Stopping while the first batch is being checkpointed leaves a temporary file that would make Spark
# reject the checkpoint permanently, so the job validates the checkpoint itself. Spark reads this
# setting from the caller's session after the query starts, so it must stay set for the whole run.
_ALLOW_NONEMPTY_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false"
}


class StreamJob(ABC):
    """A job that reads a topic from the earliest offset and applies each batch to its outputs.

    The job resumes from its checkpoint. Delivery is at-least-once, and writes to each output are
    idempotent by batch ID. The optional ``after_batch`` callback runs after a batch is written and
    before it is committed to the checkpoint.
    """

    def __init__(self, topic: Topic, checkpoint: str, outputs: Sequence[Output]):
        self.spark = topic.spark
        self.topic = topic
        self.checkpoint = checkpoint
        self.after_batch: BatchHandler | None = None
        self._outputs = outputs
        self._has_stored = False
        if Location(self.spark, checkpoint).is_tied_to_this_machine():
            raise PlayCountsError(
                f"on a cluster, the checkpoint {checkpoint} must be shared"
            )

    @abstractmethod
    def store(self, messages: DataFrame, batch_id: int) -> None:
        """Apply one batch of messages to every output."""

    def drain(
        self, batching: Batching = Batching(), stop: threading.Event | None = None
    ) -> None:
        """Process all available messages, including a final partial batch, then return.

        Setting ``stop`` ends the run after the current batch.
        """
        self._run(replace(batching, max_wait=0), None, stop, availableNow=True)

    def follow(
        self,
        batching: Batching = Batching(),
        duration: float | None = None,
        stop: threading.Event | None = None,
    ) -> None:
        """Process incoming messages until ``duration`` seconds have passed or ``stop`` is set.

        The current batch completes first. Pending messages are left for the next run.
        """
        interval = (
            POLL_SECONDS if batching.size or batching.segments else batching.max_wait
        )
        self._run(batching, duration, stop, processingTime=f"{interval} seconds")

    def warn_if_idle(self) -> None:
        """Log a warning if none of this job's runs has received a message."""
        if not self._has_stored:
            log.warning("No messages came from %s", self.topic)

    def _run(
        self,
        batching: Batching,
        duration: float | None,
        stop: threading.Event | None,
        **trigger: bool | str,
    ) -> None:
        deadline = time.monotonic() + (math.inf if duration is None else duration)
        is_draining = "availableNow" in trigger

        def should_stop() -> bool:
            return time.monotonic() >= deadline or (stop is not None and stop.is_set())

        splitter = BatchSplitter(
            self.topic, self.checkpoint, batching, self._handle, should_stop
        )
        self._check_batch_ids(splitter)
        writer = splitter.stream().writeStream.foreachBatch(splitter.deliver)
        with temporary_settings(self.spark, _ALLOW_NONEMPTY_CHECKPOINT_SETTINGS):
            query = writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)
            try:
                while not should_stop() and not query.awaitTermination(POLL_SECONDS):
                    if not is_draining:
                        splitter.flush()
                _await_end_of_batch(query)
            finally:
                query.stop()
        if is_draining and not should_stop():
            splitter.flush()
        log.info("Stream on %s ended", self.topic)

    def _handle(self, messages: DataFrame, batch_id: int) -> None:
        self.store(messages, batch_id)
        self._has_stored = True
        log.info("Stored batch %d of %s", batch_id, self.topic)
        if self.after_batch:
            self.after_batch(messages, batch_id)

    def _check_batch_ids(self, splitter: BatchSplitter) -> None:
        """Raise ``CheckpointMismatchError`` if an output is out of sync with the checkpoint.

        Outputs detect replayed batches by ID, and IDs restart at 0 with each new checkpoint. An
        output ahead of the checkpoint would skip new batches, and one behind it is permanently
        missing batches.
        """
        checkpoint_dir = Location(self.spark, self.checkpoint)
        micro_batch_ids = (
            max(
                (
                    int(name)
                    for name in (checkpoint_dir / subdir).names()
                    if name.isdigit()
                ),
                default=-1,
            )
            for subdir in ("offsets", "commits")
        )
        last_started_id, last_committed_id = splitter.progress(*micro_batch_ids)
        for output in self._outputs:
            last_written_id = output.last_batch()
            if last_written_id is not None and last_written_id > last_started_id:
                raise CheckpointMismatchError(
                    f"{output.path} holds batches that the checkpoint {self.checkpoint} does not "
                    "know; restore the checkpoint, or use a new output"
                )
            if (-1 if last_written_id is None else last_written_id) < last_committed_id:
                raise CheckpointMismatchError(
                    f"{output.path} lacks batches that the checkpoint {self.checkpoint} has "
                    "finished; restore the output, or use a new checkpoint and output"
                )


def _await_end_of_batch(query: StreamingQuery) -> None:
    """Wait for the current batch to finish, and raise the query's exception if it failed.

    Stopping the query afterwards may interrupt a newly started batch, which the next run processes.
    """

    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress.timestamp if progress else None

    def is_batch_running() -> bool:
        status = query.status
        return (
            query.isActive and status["isTriggerActive"] and status["isDataAvailable"]
        )

    if is_batch_running():
        initial_timestamp = get_progress_timestamp()
        while is_batch_running() and get_progress_timestamp() == initial_timestamp:
            time.sleep(POLL_SECONDS / 10)
    if error := query.exception():
        raise error
