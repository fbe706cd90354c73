"""Publish play records to a topic as JSON messages, with optional rate limiting."""

import logging
import math
import threading
import time
import uuid
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcounts.functions.payloads import encode_payload
from playcounts.sources.synthetic import generate_records
from playcounts.sources.topics import MESSAGES_PER_SEGMENT, Topic
from playcounts.storage.scratch import materialize, release

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.05

# Under fair scheduling, jobs in different pools share the cores.
_POOL = "spark.scheduler.pool"

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_RECORD_NUMBER_BITS = 33


@dataclass(frozen=True)
class Limits:
    """Rate, count and time limits for publishing. ``duration`` (seconds) overrides ``total``."""

    per_second: float | None = None
    total: int | None = None
    duration: float | None = None

    def __post_init__(self) -> None:
        if self.per_second is not None and self.per_second <= 0:
            raise ValueError("the rate must be above zero")
        if min(self.total or 0, self.duration or 0) < 0:
            raise ValueError("total and duration cannot be negative")

    @property
    def quota(self) -> float:
        """The maximum number of messages a run may send."""
        if self.duration is not None:
            return (
                math.ceil(self.duration * self.per_second)
                if self.per_second
                else math.inf
            )
        return math.inf if self.total is None else self.total


UNLIMITED = Limits()


def publish_records(
    records: DataFrame,
    topic: Topic,
    limits: Limits = UNLIMITED,
    stop: threading.Event | None = None,
) -> None:
    """Publish one message per record, including invalid ones, and block until all are delivered.

    The run ends early when ``stop`` is set. Only records within the limits are processed. They are
    materialized only for rate-limited runs, to avoid rescanning the input for each batch.
    """
    stop = stop or threading.Event()
    records = _limit_records(records, limits.quota)
    if not limits.per_second:
        _send_until(records, topic, limits.duration, stop)
        return
    staged = materialize(records.withColumn("mark", F.monotonically_increasing_id()))
    row_count, get_row_id = _build_row_index(staged)

    def get_batch(indices: range) -> DataFrame:
        return staged.filter(
            F.col("mark").between(get_row_id(indices[0]), get_row_id(indices[-1]))
        )

    _send_rate_limited(get_batch, row_count, topic, limits, stop)
    release(staged)


def publish_generated(
    topic: Topic,
    limits: Limits,
    seed: int | None = None,
    stop: threading.Event | None = None,
) -> None:
    """Publish synthetic plays with event times starting now. ``seed`` makes them reproducible."""
    start = datetime.now(UTC)
    seed = time.time_ns() if seed is None else seed

    def get_batch(indices: range) -> DataFrame:
        if limits.per_second:
            return generate_records(
                topic.spark, indices, start, limits.per_second, seed
            )
        return generate_records(topic.spark, indices, datetime.now(UTC), math.inf, seed)

    _send_rate_limited(get_batch, math.inf, topic, limits, stop or threading.Event())


def _build_row_index(df: DataFrame) -> tuple[int, Callable[[int], int]]:
    """Return the row count and a function mapping a zero-based row index to its ID in ``mark``."""
    sizes = sorted(
        df.groupBy(F.shiftright("mark", _RECORD_NUMBER_BITS)).count().collect()
    )
    offsets = list(accumulate((size for _, size in sizes), initial=0))

    def get_row_id(index: int) -> int:
        position = bisect_right(offsets, index) - 1
        return (sizes[position][0] << _RECORD_NUMBER_BITS) + index - offsets[position]

    return offsets[-1], get_row_id


def _limit_records(records: DataFrame, quota: float) -> DataFrame:
    """Return at most ``quota`` rows. Large quotas avoid ``limit``, which runs in a single task."""
    if quota <= MESSAGES_PER_SEGMENT:
        return records.limit(quota)
    if quota == math.inf:
        return records
    indexed = records.withColumn("mark", F.monotonically_increasing_id())
    row_count, get_row_id = _build_row_index(indexed)
    return (
        records
        if row_count <= quota
        else indexed.filter(F.col("mark") < get_row_id(quota))
    )


def _send_until(
    records: DataFrame, topic: Topic, duration: float | None, stop: threading.Event
) -> None:
    """Send records in one unthrottled job, cancelling it on timeout or when ``stop`` is set."""
    sc = topic.spark.sparkContext
    tag = f"publish-{uuid.uuid4().hex}"
    deadline = time.monotonic() + (math.inf if duration is None else duration)
    finished = threading.Event()

    def should_stop() -> bool:
        return stop.is_set() or time.monotonic() >= deadline

    def poll_for_cancellation() -> None:
        while not finished.wait(_POLL_SECONDS):
            if should_stop():
                sc.cancelJobsWithTag(tag)

    if should_stop():
        return
    threading.Thread(target=poll_for_cancellation, daemon=True).start()
    previous_pool = sc.getLocalProperty(_POOL)
    sc.setLocalProperty(_POOL, "publishing")
    sc.addJobTag(tag)
    try:
        _send(records, topic)
    except Exception as error:
        if not (should_stop() and tag in str(error)):
            raise
        log.info("Publishing to %s was ended before the last record", topic)
    finally:
        finished.set()
        sc.removeJobTag(tag)
        sc.setLocalProperty(_POOL, previous_pool)


def _send(records: DataFrame, topic: Topic) -> None:
    topic.send(records.select(encode_payload().alias("value")))


def _send_rate_limited(
    get_batch: Callable[[range], DataFrame],
    row_count: float,
    topic: Topic,
    limits: Limits,
    stop: threading.Event,
) -> None:
    """Send batches of records from the executors as they become due under ``limits``."""
    max_messages = min(row_count, limits.quota)
    timeout = math.inf if limits.duration is None else limits.duration
    unthrottled_batch_size = (
        topic.spark.sparkContext.defaultParallelism * MESSAGES_PER_SEGMENT
    )
    start_time = time.monotonic()
    sent = 0
    elapsed = 0.0
    while sent < max_messages and elapsed < timeout and not stop.is_set():
        elapsed = time.monotonic() - start_time
        if limits.per_second:
            due = min(max_messages, math.floor(elapsed * limits.per_second) + 1)
        else:
            due = (
                min(max_messages, sent + unthrottled_batch_size)
                if elapsed < timeout
                else sent
            )
        if due > sent:
            _send(get_batch(range(sent, due)), topic)
            sent = due
        elif limits.per_second:
            stop.wait(sent / limits.per_second - elapsed)
    log.info("Published %d messages to %s", sent, topic)
