import threading
import time
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playcounts.errors import CheckpointMismatchError, ReconciliationError
from playcounts.jobs.publish import publish_records
from playcounts.schemas import RECORD_FIELDS
from playcounts.sources.topics import Batching
from playcounts.storage.batches import BatchFolder
from playcounts.streaming.counting import (
    CountingStream,
    count_and_rank,
    publish_and_count,
)
from playcounts.streaming.drill import inject_failure_after_write
from tests.support import (
    ONE_SEGMENT_PER_BATCH,
    at,
    measuring,
    create_messages_df,
    make_payload,
    record,
    create_records_df,
    collect_rows,
    create_topic,
)

EXPECTED_COUNTS = [(at(days=-3), "pop", 1), (at(), "pop", 2), (at(), "rock", 1)]


@pytest.fixture
def topic(spark, tmp_path):
    return create_topic(
        spark,
        tmp_path,
        [make_payload(), make_payload(genre="rock")],
        [b"{cut off for the test"],
        [make_payload(), make_payload(at(days=-3))],
    )


@pytest.fixture
def start(tmp_path):
    def create_stream(topic, output="output", checkpoint="checkpoint"):
        return CountingStream(topic, str(tmp_path / output), str(tmp_path / checkpoint))

    return create_stream


def collect_counts(stream):
    return sorted(collect_rows(stream.counts(), "window_start", "genre", "count"))


def test_each_batch_appends_partial_counts_and_rejects(topic, start, tmp_path):
    stream = start(topic)
    stream.drain(ONE_SEGMENT_PER_BATCH)
    partial_counts = sorted(
        collect_rows(stream.ledger.read(), "batch_id", "genre", "count")
    )
    assert partial_counts == [
        (0, "pop", 1),
        (0, "rock", 1),
        (2, "pop", 1),
        (2, "pop", 1),
    ]
    assert collect_rows(stream.quarantine.read(), "batch_id", "reason") == [
        (1, "bad_json")
    ]
    assert collect_counts(stream) == EXPECTED_COUNTS
    headers = [
        file.read_text().splitlines()[0]
        for file in tmp_path.glob("output/results/*/*.csv")
    ]
    assert headers == ["window_start,window_end,genre,count"] * 3


def test_strict_mode_quarantines_date_only_timestamps(spark, tmp_path):
    topic = create_topic(
        spark, tmp_path, [make_payload(), b'{"timestamp": "2025-11-03"}']
    )
    stream = CountingStream(
        topic, f"{tmp_path}/output", f"{tmp_path}/checkpoint", strict=True
    )
    stream.drain()
    assert collect_counts(stream) == [(at(), "pop", 1)]
    assert collect_rows(stream.quarantine.read(), "reason") == [("bad_timestamp",)]


def test_recovers_from_crash_between_ledger_and_quarantine_writes(topic, start):
    stream = start(topic)
    stream.quarantine.add = Mock(side_effect=OSError("staged by the test"))
    with pytest.raises(StreamingQueryException, match="staged by the test"):
        stream.drain()
    stream = start(topic)
    stream.drain()
    assert collect_counts(stream) == EXPECTED_COUNTS
    assert collect_rows(stream.quarantine.read(), "reason") == [("bad_json",)]


@pytest.mark.parametrize("batch_id", [0, 2])
def test_counts_plays_exactly_once_after_crash(topic, start, batch_id):
    assert inject_failure_after_write(start(topic), ONE_SEGMENT_PER_BATCH, batch_id)
    for _ in range(2):
        stream = start(topic)
        stream.drain(ONE_SEGMENT_PER_BATCH)
        assert collect_counts(stream) == EXPECTED_COUNTS


def test_restarts_after_interrupted_first_offset_log_write(topic, start, tmp_path):
    offsets_dir = tmp_path / "checkpoint" / "offsets"
    offsets_dir.mkdir(parents=True)
    (offsets_dir / ".0.half-written.tmp").touch()
    stream = start(topic)
    stream.drain()
    assert collect_counts(stream) == EXPECTED_COUNTS


def test_rejects_mismatched_ledger_and_checkpoint(topic, start):
    start(topic).drain()
    with pytest.raises(CheckpointMismatchError, match="does not know"):
        start(topic, checkpoint="another").drain()
    with pytest.raises(CheckpointMismatchError, match="lacks batches"):
        start(topic, output="another").drain()


def test_stopped_stream_commits_current_batch_and_resumes(topic, start, tmp_path):
    stream = start(topic)
    stop_event = threading.Event()

    def request_stop(*_):
        stop_event.set()
        time.sleep(0.3)

    stream.after_batch = request_stop
    stream.follow(ONE_SEGMENT_PER_BATCH, stop=stop_event)
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()
    assert stream.ledger.last_batch() < 2
    start(topic).drain(ONE_SEGMENT_PER_BATCH)
    assert collect_counts(stream) == EXPECTED_COUNTS


def test_ranking_includes_batches_from_previous_runs(spark, topic, tmp_path):
    paths = (str(tmp_path / "output"), str(tmp_path / "checkpoint"))
    assert collect_rows(count_and_rank(topic, *paths)) == [
        (1, "pop", 3),
        (2, "rock", 1),
    ]
    topic.send(
        create_messages_df(spark, [make_payload(genre="rock")] * 3).select("value")
    )
    assert collect_rows(count_and_rank(topic, *paths)) == [
        (1, "rock", 4),
        (2, "pop", 3),
    ]


def test_ranking_fails_reconciliation_when_messages_are_missing(
    topic, tmp_path, monkeypatch
):
    original_add = BatchFolder.add
    monkeypatch.setattr(
        BatchFolder,
        "add",
        lambda self, batch_id, df: original_add(self, batch_id, df.limit(1)),
    )
    with pytest.raises(ReconciliationError, match="read 5"):
        count_and_rank(topic, str(tmp_path / "output"), str(tmp_path / "checkpoint"))


def test_timed_run_stops_and_drains_pending_messages(spark, start, tmp_path):
    stream = start(create_topic(spark, tmp_path))

    def publish_after_stop(stop_event):
        stop_event.wait()
        publish_records(create_records_df(spark, [record()] * 3), stream.topic)

    start_time = time.monotonic()
    publish_and_count(publish_after_stop, stream, 1, Batching(max_wait=3_600))
    assert time.monotonic() - start_time < 60
    assert collect_counts(stream) == [(at(), "pop", 3)]


def test_timed_run_counts_while_publishing_and_stops_after_duration(
    spark, start, tmp_path
):
    columns = (F.lit(value).alias(name) for name, value in zip(RECORD_FIELDS, record()))
    sleep_expr = F.reflect(
        F.lit("java.lang.Thread"), F.lit("sleep"), F.lit(200).cast("long")
    )
    throttled_df = (
        spark.range(24_000, numPartitions=24_000)
        .filter(sleep_expr != "")
        .select(*columns)
    )
    stream = start(create_topic(spark, tmp_path))
    is_publishing = threading.Event()
    overlaps = []

    def publish(stop_event):
        is_publishing.set()
        publish_records(throttled_df, stream.topic, stop=stop_event)
        is_publishing.clear()

    stream.after_batch = lambda *_: overlaps.append(is_publishing.is_set())
    start_time = time.monotonic()
    publish_and_count(publish, stream, 8, Batching(max_wait=1))
    assert time.monotonic() - start_time < 60
    assert overlaps[0]
    assert collect_counts(stream) == [(at(), "pop", stream.topic.read().count())]


def test_each_batch_is_read_once_and_logs_metrics(spark, tmp_path, caplog):
    topic = create_topic(
        spark, tmp_path, [make_payload()] * 998 + [b"{cut off"] * 2, [b"{cut off"]
    )
    with measuring(spark) as row_counts, caplog.at_level("INFO", "playcounts"):
        count_and_rank(
            topic, f"{tmp_path}/output", f"{tmp_path}/checkpoint", ONE_SEGMENT_PER_BATCH
        )
    assert 1_001 <= row_counts["read"] < 1_100
    log_entries = [(entry.levelname, entry.message) for entry in caplog.records]
    assert ("INFO", "Batch 0: 1000 messages, 998 plays, 2 rejected") in log_entries
    assert ("WARNING", "Batch 1: 1 messages, 0 plays, 1 rejected") in log_entries


def test_timed_run_without_messages_has_no_results(spark, start, tmp_path):
    stream = start(create_topic(spark, tmp_path))
    publish_and_count(lambda stop_event: stop_event.wait(), stream, duration=0.5)
    assert collect_counts(stream) == []


def test_timed_run_propagates_publisher_error(spark, start, tmp_path):
    def raise_publish_error(_):
        raise OSError("staged by the test")

    with pytest.raises(OSError, match="staged"):
        publish_and_count(raise_publish_error, start(create_topic(spark, tmp_path)))
