"""Fixed-size batching for topics that Spark can only read in whole files."""

import json
import math
import threading
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame

from playcounts.sources.topics import Batching, FolderTopic, Span, Topic
from playcounts.storage.files import Location

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class _SplitState:
    """Checkpointed splitter state as of the Spark micro-batch with ID ``delivery``.

    ``batches`` holds the uncommitted batches, with IDs starting at ``first_id``. ``waiting``
    buffers the messages that do not yet fill a batch.
    """

    number: int = 0
    delivery: int = -1
    first_id: int = 0
    batches: list[list[Span]] = field(default_factory=list)
    waiting: list[Span] = field(default_factory=list)


def split_spans_into_batches(
    spans: list[Span], batch_size: float
) -> tuple[list[list[Span]], list[Span]]:
    """Return batches of exactly ``batch_size`` messages, along with the remaining spans."""
    batches = []
    current_batch = []
    capacity = batch_size
    for segment, start, end in spans:
        while start < end:
            chunk_size = min(capacity, end - start)
            current_batch.append((segment, start, start + chunk_size))
            start = start + chunk_size
            capacity = capacity - chunk_size
            if not capacity:
                batches.append(current_batch)
                current_batch, capacity = [], batch_size
    return batches, current_batch


class BatchSplitter:
    """Splits Spark micro-batches into the batches that a job writes during a single run.

    Micro-batches pass through unchanged if no batch size is set or the source is Kafka, which
    limits batch size itself. Otherwise, batch boundaries are checkpointed before any batch is
    written, so a restart reproduces the same batches.
    """

    def __init__(
        self,
        topic: Topic,
        checkpoint: str,
        batching: Batching,
        batch_handler: BatchHandler,
        should_stop: Callable[[], bool],
    ):
        self._topic = topic
        self._batching = batching
        self._store = batch_handler
        self._is_over = should_stop
        self._notes = Location(topic.spark, checkpoint) / "cuts"
        self._turn = threading.Lock()
        self._last_cut = time.monotonic()
        latest_version = max(self._notes.names(), key=int, default=None)
        self._cuts = (
            _SplitState(**json.loads((self._notes / latest_version).read_text()))
            if latest_version
            else _SplitState()
        )
        has_pending = self._cuts.batches or self._cuts.waiting
        self._is_cutting = isinstance(topic, FolderTopic) and bool(
            batching.size or has_pending
        )

    def stream(self) -> DataFrame:
        """Return the source stream: segment names when splitting, otherwise messages."""
        read = (
            self._topic.stream_segments if self._is_cutting else self._topic.read_stream
        )
        return read(self._batching)

    def progress(self, last_started: int, last_committed: int) -> tuple[int, int]:
        """Map the last started and committed micro-batch IDs to the job's batch IDs."""
        state = self._cuts
        started_id, committed_id = (
            self._id_of(max(micro_batch_id, state.delivery))
            for micro_batch_id in (last_started, last_committed)
        )
        return started_id, committed_id - len(state.batches)

    def deliver(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        """Process a new or replayed micro-batch and write any complete batches."""
        with self._turn:
            if micro_batch_id <= self._cuts.delivery:
                self._store_batches()
            elif self._is_cutting:
                # Earlier runs without a batch size consumed IDs without saving splitter state.
                first_id = self._id_of(micro_batch_id) - len(self._cuts.batches)
                spans = self._cuts.waiting + self._topic.spans_of(micro_batch)
                batches, remainder = split_spans_into_batches(
                    spans, self._batching.size or math.inf
                )
                self._add(
                    batches,
                    waiting=remainder,
                    delivery=micro_batch_id,
                    first_id=first_id,
                )
            else:
                self._store(micro_batch, self._id_of(micro_batch_id))

    def flush(self) -> None:
        """Write buffered messages as a batch if ``max_wait`` has elapsed since the last batch."""
        if not self._turn.acquire(blocking=False):
            return
        try:
            is_due = time.monotonic() - self._last_cut >= self._batching.max_wait
            if self._cuts.waiting and is_due:
                self._add([self._cuts.waiting], waiting=[])
            self._store_batches()
        finally:
            self._turn.release()

    def _id_of(self, micro_batch_id: int) -> int:
        state = self._cuts
        return state.first_id + len(state.batches) + micro_batch_id - state.delivery - 1

    def _add(self, batches: list[list[Span]], **changes: object) -> None:
        if batches:
            self._last_cut = time.monotonic()
        self._note(batches=self._cuts.batches + batches, **changes)
        self._store_batches()

    def _store_batches(self) -> None:
        state, num_written = self._cuts, 0
        while num_written < len(state.batches) and not self._is_over():
            self._store(
                self._topic.read_spans(state.batches[num_written]),
                state.first_id + num_written,
            )
            num_written += 1
        if num_written:
            self._note(
                first_id=state.first_id + num_written,
                batches=state.batches[num_written:],
            )

    def _note(self, **changes: object) -> None:
        state = replace(self._cuts, number=self._cuts.number + 1, **changes)
        with self._notes.publishing(str(state.number)) as staging_file:
            staging_file.write_text(json.dumps(asdict(state)))
        self._cuts = state
