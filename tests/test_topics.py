import socket
import threading
from unittest.mock import Mock

import pytest

from playcounts.errors import SourceUnavailableError
from playcounts.sources.topics import (
    Batching,
    FolderTopic,
    KafkaTopic,
    compute_batch_sizes,
    create_replay_topic,
)
from playcounts.streaming.base import StreamJob
from playcounts.streaming.drill import inject_failure_after_write
from tests.support import (
    NOON,
    at,
    create_df,
    create_messages_df,
    collect_rows,
    create_topic,
)


class OffsetRecorder(StreamJob):
    def __init__(self, topic, checkpoint):
        super().__init__(topic, str(checkpoint), outputs=[])
        self.batches = []

    def store(self, messages_df, batch_id):
        self.batches.append(
            sorted(offset for (offset,) in collect_rows(messages_df, "msg_offset"))
        )


def test_kafka_consumer_starts_at_earliest_offset_and_batches_by_size_or_time(spark):
    topic = KafkaTopic(spark, "broker:9092", options={"kafka.security.protocol": "SSL"})
    assert topic.consumer_options(Batching(size=10)).items() >= {
        ("kafka.bootstrap.servers", "broker:9092"),
        ("kafka.security.protocol", "SSL"),
        ("subscribe", "music-plays"),
        ("startingOffsets", "earliest"),
        ("minOffsetsPerTrigger", "10"),
        ("maxOffsetsPerTrigger", "10"),
        ("maxTriggerDelay", "60000ms"),
    }
    assert "minOffsetsPerTrigger" not in topic.consumer_options(
        Batching(size=10, max_wait=0)
    )


def test_kafka_producer_defaults_to_three_retries_and_five_second_timeout(spark):
    assert KafkaTopic(spark).producer_options() == {
        "kafka.bootstrap.servers": "localhost:9092",
        "topic": "music-plays",
        "kafka.retries": "3",
        "kafka.request.timeout.ms": "5000",
    }


def test_kafka_and_folder_topics_have_same_schema(spark, tmp_path):
    kafka_df = create_df(
        spark,
        [(None, b"{}", "music-plays", 3, 7, NOON, 0)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT",
    )
    messages_df = KafkaTopic.as_messages(kafka_df)
    assert messages_df.dtypes == FolderTopic(spark, str(tmp_path)).read().dtypes
    assert collect_rows(messages_df) == [("music-plays", None, 3, 7, NOON, b"{}")]


def test_wait_until_available_returns_when_any_broker_is_reachable(spark, monkeypatch):
    mock_connect = Mock(side_effect=[OSError(), OSError(), OSError(), Mock()])
    monkeypatch.setattr(socket, "create_connection", mock_connect)
    KafkaTopic(spark, "one:9092, SSL://two:9093").wait_until_available(pause=0)
    assert [call.args[0] for call in mock_connect.call_args_list] == [
        ("one", 9092),
        ("two", 9093),
    ] * 2


def test_unavailable_topic_raises_after_max_attempts(spark, tmp_path):
    with pytest.raises(SourceUnavailableError, match="music-plays .* after 2 attempts"):
        FolderTopic(spark, str(tmp_path / "nowhere")).wait_until_available(
            attempts=2, pause=0
        )


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for _ in range(2):
        topic.send(create_messages_df(spark, [b"{}"] * 20).select("value"))
    assert len(set(collect_rows(topic.read(), "partition_id", "msg_offset"))) == 40


def test_ordered_replay_follows_arrival_time(spark, tmp_path):
    messages_df = create_messages_df(
        spark, [(b"{}", at(-offset)) for offset in range(9)]
    )
    messages_df.write.parquet(str(tmp_path / "table"))
    topic, batching = create_replay_topic(
        spark, str(tmp_path / "table"), str(tmp_path), in_order=True
    )
    job = OffsetRecorder(topic, tmp_path / "checkpoint")
    job.drain(batching)
    assert job.batches == [[6, 7, 8], [3, 4, 5], [0, 1, 2]]


@pytest.mark.parametrize(("files", "is_copied"), [(1, True), (6, False)])
def test_replay_copies_table_only_if_file_exceeds_batch_size(
    spark, tmp_path, files, is_copied
):
    create_messages_df(spark, [b"{}"] * 30).coalesce(files).write.parquet(
        str(tmp_path / "table")
    )
    topic, batching = create_replay_topic(
        spark, str(tmp_path / "table"), str(tmp_path / "work"), size=10
    )
    job = OffsetRecorder(topic, tmp_path / "checkpoint")
    job.drain(batching)
    assert max(map(len, job.batches)) <= 10
    assert sorted(offset for batch in job.batches for offset in batch) == list(
        range(30)
    )
    assert (tmp_path / "work").exists() == is_copied


def test_replay_preserves_partition_columns(spark, tmp_path):
    create_messages_df(spark, [b"{}"] * 30).write.parquet(
        f"{tmp_path}/table", partitionBy="partition_id"
    )
    topic, _ = create_replay_topic(spark, f"{tmp_path}/table", f"{tmp_path}/work")
    assert collect_rows(topic.read(), "partition_id") == [(0,)] * 30


def test_files_in_arrival_order_are_replayed_in_place(spark, tmp_path):
    for minute in range(3):
        messages_df = create_messages_df(
            spark, [(b"{}", at(minute))] * 2, first_offset=2 * minute
        )
        messages_df.coalesce(1).write.parquet(f"{tmp_path}/table", mode="append")
    topic, batching = create_replay_topic(
        spark, f"{tmp_path}/table", f"{tmp_path}/work", in_order=True
    )
    job = OffsetRecorder(topic, tmp_path / "checkpoint")
    job.drain(batching)
    assert job.batches == [[0, 1], [2, 3], [4, 5]]
    assert not (tmp_path / "work").exists()


def test_replay_respects_batch_size(spark, tmp_path):
    create_messages_df(spark, [b"{}"] * 30).coalesce(1).write.parquet(
        f"{tmp_path}/table"
    )
    topic, batching = create_replay_topic(
        spark, f"{tmp_path}/table", f"{tmp_path}/work", size=7
    )
    job = OffsetRecorder(topic, tmp_path / "checkpoint")
    job.drain(batching)
    assert sorted(map(len, job.batches)) == [2, 7, 7, 7, 7]
    assert compute_batch_sizes(spark, 10**10) == compute_batch_sizes(spark, 10**12)


def test_large_segment_is_split_by_batch_size(spark, tmp_path):
    job = OffsetRecorder(
        create_topic(spark, tmp_path / "a b", [b"{}"] * 1_000), tmp_path / "checkpoint"
    )
    job.drain(Batching(size=10))
    assert job.batches == [
        list(range(start, start + 10)) for start in range(0, 1_000, 10)
    ]


def test_small_segments_are_combined_up_to_batch_size(spark, tmp_path):
    job = OffsetRecorder(
        create_topic(spark, tmp_path, *[[b"{}"]] * 5), tmp_path / "checkpoint"
    )
    job.drain(Batching(size=3, segments=1))
    assert job.batches == [[0, 1_000, 2_000], [3_000, 4_000]]


def test_partial_batch_stays_pending_across_restart_until_max_wait(spark, tmp_path):
    topic = create_topic(spark, tmp_path, [b"{}"] * 5)

    def consume_one_batch(max_wait):
        job = OffsetRecorder(topic, tmp_path / "checkpoint")
        stop_event = threading.Event()
        job.after_batch = lambda *_: threading.Timer(0.5, stop_event.set).start()
        job.follow(Batching(size=3, max_wait=max_wait), duration=60, stop=stop_event)
        return job.batches

    assert consume_one_batch(max_wait=3_600) == [[0, 1, 2]]
    assert consume_one_batch(max_wait=0.2) == [[3, 4]]


def test_batch_offsets_are_stable_when_restart_changes_batch_size(spark, tmp_path):
    topic = create_topic(spark, tmp_path, [b"{}"])
    offsets_by_batch = {}

    class OffsetCheckingJob(StreamJob):
        def store(self, messages_df, batch_id):
            offsets = sorted(
                offset for (offset,) in collect_rows(messages_df, "msg_offset")
            )
            assert offsets_by_batch.setdefault(batch_id, offsets) == offsets

    def publish_and_create_job(message_count, first_offset):
        topic.restore(
            create_messages_df(spark, [b"{}"] * message_count, first_offset).coalesce(1)
        )
        return OffsetCheckingJob(topic, f"{tmp_path}/checkpoint", outputs=[])

    publish_and_create_job(1, first_offset=1).drain()
    assert inject_failure_after_write(
        publish_and_create_job(5, first_offset=10), Batching(size=2), batch_id=1
    )
    publish_and_create_job(2, first_offset=20).drain()
    publish_and_create_job(1, first_offset=30).drain()
    assert offsets_by_batch == {
        0: [0, 1],
        1: [10, 11],
        2: [12, 13],
        3: [14, 20, 21],
        4: [30],
    }
