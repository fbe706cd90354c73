"""Topics of play messages, backed by Kafka or by a directory that emulates a broker."""

import logging
import math
import socket
import time
from abc import ABC, abstractmethod
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import count
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from playcounts.errors import SourceUnavailableError
from playcounts.schemas import (
    DEFAULT_TOPIC,
    MESSAGE_ENVELOPE,
    MESSAGE_KEY,
    MESSAGE_SCHEMA,
)
from playcounts.storage.files import NO_SUCCESS_MARKER_OPTIONS, Location

log = logging.getLogger(__name__)

DEFAULT_BOOTSTRAP_SERVERS = "localhost:9092"

# Producer retry and timeout settings for an unresponsive broker.
PRODUCER_RETRIES = 3
REQUEST_TIMEOUT_MS = 5_000

# How long a job waits for its topic at startup.
AVAILABILITY_ATTEMPTS = 30
AVAILABILITY_PAUSE_SECONDS = 2.0

# Maximum messages per task, and the minimum that justifies the overhead of a task.
MESSAGES_PER_SEGMENT = 1_000_000
_MIN_SEGMENT_SIZE = 12_000

ARRIVAL_ORDER = ("received_at", *MESSAGE_KEY)

# Split even small inputs into this many batches, so results appear before the run ends.
_MIN_BATCHES = 3

_FILE_PATH_COLUMN = "_metadata.file_path"
_MAX_CONCURRENT_FILE_OPS = 16

# A row range within a segment: (path, inclusive start index, exclusive end index).
Span = tuple[str, int, int]


@dataclass(frozen=True)
class Batching:
    """Micro-batch trigger settings.

    With ``size``, a batch triggers once that many messages are pending, or after at most
    ``max_wait`` seconds. Without it, all pending messages are processed every ``max_wait`` seconds.
    ``segments`` limits the number of files read per trigger from a file-backed topic.
    """

    size: int | None = None
    max_wait: float = 60
    segments: int | None = None

    def __post_init__(self) -> None:
        if self.size is not None and self.size < 1:
            raise ValueError("a batch holds at least one message")


class Topic(ABC):
    """A named log of messages.

    Reads return the columns ``topic``, ``msg_key``, ``partition_id``, ``msg_offset``,
    ``received_at`` and ``value``.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def read_stream(self, batching: Batching) -> DataFrame:
        """Stream messages from the earliest offset."""

    @abstractmethod
    def send(self, payloads_df: DataFrame) -> None:
        """Append each ``value`` as a message without a key, blocking until all are delivered."""

    @abstractmethod
    def is_available(self) -> bool:
        """Return whether the topic is currently reachable."""

    def wait_until_available(
        self,
        attempts: int = AVAILABILITY_ATTEMPTS,
        pause: float = AVAILABILITY_PAUSE_SECONDS,
    ) -> None:
        """Poll until the topic is reachable, or raise ``SourceUnavailableError``."""
        for attempt in range(1, attempts + 1):
            if self.is_available():
                return
            log.info("Waiting for %s (attempt %d of %d)", self, attempt, attempts)
            if attempt < attempts:
                time.sleep(pause)
        raise SourceUnavailableError(f"{self} is unavailable after {attempts} attempts")


class KafkaTopic(Topic):
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` connector on Spark's classpath."""

    connector = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str = DEFAULT_BOOTSTRAP_SERVERS,
        name: str = DEFAULT_TOPIC,
        options: dict[str, str] | None = None,
    ):
        """``options`` are passed through to the connector, for example for authentication."""
        super().__init__(spark, name)
        self.bootstrap_servers = bootstrap_servers
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def __str__(self) -> str:
        return f"topic {self.name} at {self.bootstrap_servers}"

    def consumer_options(self, batching: Batching | None = None) -> dict[str, str]:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split a skewed Kafka partition across multiple tasks.
            "maxRecordsPerPartition": str(MESSAGES_PER_SEGMENT),
        }
        if batching and batching.size:
            options["maxOffsetsPerTrigger"] = str(batching.size)
            if batching.max_wait:
                options["minOffsetsPerTrigger"] = str(batching.size)
                options["maxTriggerDelay"] = f"{math.ceil(batching.max_wait * 1000)}ms"
        return options | self._options

    def producer_options(self) -> dict[str, str]:
        return {
            "topic": self.name,
            "kafka.retries": str(PRODUCER_RETRIES),
            "kafka.request.timeout.ms": str(REQUEST_TIMEOUT_MS),
        } | self._options

    @staticmethod
    def as_messages(kafka_df: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to the ``Topic`` schema."""
        return kafka_df.select(
            "topic",
            F.col("key").alias("msg_key"),
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("received_at"),
            "value",
        )

    def read(self) -> DataFrame:
        options = self.consumer_options()
        return self.as_messages(self.spark.read.load(format=self.connector, **options))

    def read_stream(self, batching: Batching) -> DataFrame:
        options = self.consumer_options(batching)
        return self.as_messages(
            self.spark.readStream.load(format=self.connector, **options)
        )

    def send(self, payloads_df: DataFrame) -> None:
        writer = payloads_df.select("value").write.mode("append")
        writer.save(format=self.connector, **self.producer_options())

    def is_available(self) -> bool:
        for server in self.bootstrap_servers.split(","):
            address = urlsplit("//" + server.strip().rpartition("://")[2])
            try:
                socket.create_connection(
                    (address.hostname, address.port), timeout=1
                ).close()
            except OSError as error:
                log.debug("No connection to %s: %s", server, error)
            else:
                return True
        return False


class FolderTopic(Topic):
    """A single-producer topic stored under ``root/name`` as Parquet files, called segments.

    Spark streams whole segments. Jobs split them into fixed-size batches using row ranges (spans).
    """

    _SCHEMA = f"topic STRING, msg_key BINARY, {MESSAGE_SCHEMA}"
    _DELIVERY = "delivery-{:09d}"

    # ``monotonically_increasing_id`` stores the per-partition row number in its lower 33 bits.
    _OFFSETS_PER_DELIVERY = 2**33

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = DEFAULT_TOPIC,
        segment_size: int = MESSAGES_PER_SEGMENT,
    ):
        super().__init__(spark, name)
        self.segment_size = segment_size
        self._root = Location(spark, root)
        self._folder = self._root / name
        self._deliveries = 0

    def __str__(self) -> str:
        return f"topic {self.name} in {self._root.path}"

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self._SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._open())

    def read_stream(self, batching: Batching) -> DataFrame:
        reader = self.spark.readStream.schema(self._SCHEMA).option(
            "recursiveFileLookup", True
        )
        if batching.segments:
            reader = reader.option("maxFilesPerTrigger", batching.segments)
        return reader.parquet(self._open())

    def stream_segments(self, batching: Batching) -> DataFrame:
        """Stream only each message's ``segment`` path, without reading payloads."""
        return self.read_stream(batching).select(
            F.col(_FILE_PATH_COLUMN).alias("segment")
        )

    def spans_of(self, segments_df: DataFrame) -> list[Span]:
        """Return one full span per segment of a ``stream_segments`` micro-batch, in send order."""
        row_counts = dict(segments_df.groupBy("segment").count().collect())
        return [
            (path, 0, row_counts[path])
            for path in sorted(row_counts, key=_part_file_sort_key)
        ]

    def read_spans(self, spans: list[Span]) -> DataFrame:
        """Read the messages in consecutive spans. Only the first and last span may be partial."""
        (first_path, start, _), (last_path, _, end) = spans[0], spans[-1]
        segment = F.col(_FILE_PATH_COLUMN)
        row = F.col("_metadata.row_index")
        out_of_range = (segment == first_path) & (row < start) | (
            segment == last_path
        ) & (row >= end)
        paths = [unquote(path) for path, _, _ in spans]
        return (
            self.spark.read.schema(self._SCHEMA).parquet(*paths).filter(~out_of_range)
        )

    def send(self, payloads_df: DataFrame) -> None:
        """Append messages. As on a broker, each task's output is visible as soon as it commits."""
        delivery_id = self._count_deliveries()
        row_index = F.monotonically_increasing_id() % self._OFFSETS_PER_DELIVERY
        messages_df = payloads_df.select(
            F.spark_partition_id().cast("bigint").alias("partition_id"),
            (row_index + delivery_id * self._OFFSETS_PER_DELIVERY).alias("msg_offset"),
            F.current_timestamp().alias("received_at"),
            "value",
        )
        writer = self._writer(messages_df).option(
            "mapreduce.fileoutputcommitter.algorithm.version", 2
        )
        writer.parquet((self._folder / self._DELIVERY.format(delivery_id)).path)

    def restore(self, messages_df: DataFrame, in_order: bool = False) -> None:
        """Atomically append stored messages unchanged. ``in_order`` preserves their sort order."""
        with self._folder.publishing(
            self._DELIVERY.format(self._count_deliveries())
        ) as staging_dir:
            self._writer(messages_df).parquet(staging_dir.path)
            if in_order:
                _set_mtimes_in_name_order(staging_dir)

    def _writer(self, messages_df: DataFrame) -> DataFrameWriter:
        df = messages_df.select(
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("binary").alias("msg_key"),
            *MESSAGE_ENVELOPE,
            "value",
        )
        writer = df.write.options(
            **NO_SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=self.segment_size
        )
        # Nearly all payloads are unique, so dictionary encoding would only add overhead.
        return writer.option("parquet.enable.dictionary#value", False)

    def is_available(self) -> bool:
        return self._root.exists()

    def _open(self) -> str:
        """Check that the root exists, auto-create the topic like a broker, and return its path."""
        self.wait_until_available(attempts=1)
        self._folder.make_folder()
        return self._folder.path

    def _count_deliveries(self) -> int:
        while (self._folder / self._DELIVERY.format(self._deliveries)).exists():
            self._deliveries += 1
        return self._deliveries


def _part_file_sort_key(path: str) -> tuple[str, int, str]:
    """Return a key that sorts part files by task number, even when the numbers differ in width."""
    directory, _, name = path.rpartition("/")
    return directory, len(name), name


def _set_mtimes_in_name_order(directory: Location) -> None:
    """Set mtimes in part file order: streams order files by mtime, but tasks finish in any order."""
    names = sorted(directory.names(), key=_part_file_sort_key)
    mtimes = count(int(time.time() * 1000) - len(names))
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILE_OPS) as pool:
        list(
            pool.map(
                lambda name, mtime: (directory / name).set_modified(mtime),
                names,
                mtimes,
            )
        )


def compute_batch_sizes(
    spark: SparkSession, num_messages: int, size: int | None = None
) -> tuple[int, int]:
    """Return the segment size and segments per batch for ``num_messages`` stored messages.

    A batch holds about ``size`` messages. The default is one full segment per core, regardless of
    the input size, unless the input is too small to fill several such batches.
    """
    cores = spark.sparkContext.defaultParallelism
    size = size or min(
        cores * MESSAGES_PER_SEGMENT, max(1, math.ceil(num_messages / _MIN_BATCHES))
    )
    num_segments = max(
        min(cores, size // _MIN_SEGMENT_SIZE), math.ceil(size / MESSAGES_PER_SEGMENT)
    )
    return math.ceil(size / num_segments), num_segments


def create_replay_topic(
    spark: SparkSession,
    path: str,
    work_dir: str,
    size: int | None = None,
    in_order: bool = False,
) -> tuple[FolderTopic, Batching]:
    """Return a topic and settings to replay a Parquet message table in batches of up to ``size``.

    See ``compute_batch_sizes`` for the default. A flat directory whose files each fit in a batch is
    streamed in place, unless ``in_order`` is set and the files are not in arrival order. Otherwise
    the messages are first rewritten as segments under ``work_dir``.
    """
    messages_df = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    root, _, name = path.rstrip("/").rpartition("/")
    num_messages, max_file_rows, is_streamable = _measure_files(
        messages_df, name, in_order
    )
    segment_size, num_segments = compute_batch_sizes(spark, num_messages, size)
    if is_streamable and max_file_rows <= segment_size * num_segments:
        batching = Batching(segments=segment_size * num_segments // max_file_rows)
        return FolderTopic(spark, root or ".", name, max_file_rows), batching

    if in_order:
        return write_sorted_topic(
            messages_df, work_dir, num_messages, segment_size
        ), Batching(segments=num_segments)
    topic = FolderTopic(spark, work_dir, segment_size=segment_size)
    topic.restore(messages_df)
    return topic, Batching(segments=num_segments)


def write_sorted_topic(
    messages_df: DataFrame, work_dir: str, num_messages: int, segment_size: int
) -> FolderTopic:
    """Write the messages to a topic under ``work_dir`` in strict arrival order."""
    # Range partitions are slightly uneven, so leave headroom to keep each one in a single file.
    topic = FolderTopic(
        messages_df.sparkSession, work_dir, segment_size=2 * segment_size
    )
    partitioned_df = messages_df.repartitionByRange(
        max(1, math.ceil(num_messages / segment_size)), *ARRIVAL_ORDER
    )
    topic.restore(partitioned_df.sortWithinPartitions(*ARRIVAL_ORDER), in_order=True)
    return topic


def _measure_files(
    messages_df: DataFrame, dir_name: str, in_order: bool
) -> tuple[int, int, bool]:
    """Return the total rows, the maximum rows per file, and whether the files can stream in place.

    To stream in place, files must be directly under ``dir_name``. With ``in_order``, their
    modification times must also follow the arrival order of their messages.
    """
    is_streamable = F.split_part(F.col("file"), F.lit("/"), F.lit(-2)) == dir_name
    file_stats_df = messages_df.groupBy(F.col(_FILE_PATH_COLUMN).alias("file")).agg(
        F.count("*").alias("size"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
        F.max("_metadata.file_modification_time").alias("changed"),
    )
    if in_order:
        prev = F.lag(F.struct("last", "changed")).over(Window.orderBy("first"))
        is_ordered = (prev["last"] < F.col("first")) & (
            prev["changed"] < F.col("changed")
        )
        is_streamable &= F.coalesce(is_ordered, F.lit(True))
    flagged_df = file_stats_df.select("size", is_streamable.alias("is_usable"))
    num_messages, max_file_rows, all_streamable = flagged_df.agg(
        F.sum("size"), F.max("size"), F.every("is_usable")
    ).first()
    return num_messages or 0, max_file_rows or 0, bool(all_streamable)
