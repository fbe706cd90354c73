"""Test the contents of live views between micro-batches and their consistency after a crash."""

import pytest
from pyspark.sql import functions as F

from playcounts.sources.topics import Batching
from playcounts.storage import tables
from playcounts.streaming.batch_log import BatchLogStream
from playcounts.streaming.drill import inject_failure_after_write
from playcounts.streaming.final_counts import FinalCountStream
from playcounts.streaming.live_charts import (
    GenreRankingStream,
    HourlyTrackChartStream,
    SurgeAlertStream,
)
from playcounts.streaming.live_counts import (
    DedupeStream,
    MinuteUpsertStream,
    SlidingCountStream,
)
from playcounts.streaming.live_sessions import SessionStream
from tests.support import (
    ONE_SEGMENT_PER_BATCH,
    at,
    create_counts_df,
    measuring,
    create_messages_df,
    make_payload,
    record,
    create_records_df,
    collect_rows,
    create_topic,
)


@pytest.fixture
def places(tmp_path):
    return str(tmp_path / "output"), str(tmp_path / "checkpoint")


@pytest.fixture
def watch(spark, tmp_path, places):
    """Return a helper that snapshots a job's view after batch 0 crashes and again after batch 1."""

    def collect_snapshots(
        job_type, read_view, first_batch, second_batch, **job_options
    ):
        topic = create_topic(spark, tmp_path, first_batch, second_batch)
        job = job_type(topic, *places, **job_options)
        assert inject_failure_after_write(job, ONE_SEGMENT_PER_BATCH, batch_id=0)
        first_snapshot = sorted(collect_rows(read_view(job)))
        job = job_type(topic, *places, **job_options)
        job.drain(ONE_SEGMENT_PER_BATCH)
        return first_snapshot, sorted(collect_rows(read_view(job)))

    return collect_snapshots


def test_late_play_updates_existing_minute_count(watch):
    assert watch(
        MinuteUpsertStream,
        lambda job: job.table.read(),
        [(make_payload(), at(1))],
        [(make_payload(), at(days=2))],
    ) == ([(at(), "pop", 1, 0, at(1))], [(at(), "pop", 2, 1, at(days=2))])


def test_sliding_window_counts_update_after_each_batch(watch):
    assert watch(
        SlidingCountStream,
        lambda job: job.table.read().select("window_start", "count"),
        [make_payload()],
        [make_payload(at(1))],
        window=120,
    ) == ([(at(-1), 1), (at(), 1)], [(at(-1), 1), (at(), 2), (at(1), 1)])


def test_deduplicates_across_restarts(watch):
    assert watch(
        DedupeStream,
        lambda job: job.counts().select("count"),
        [make_payload(), make_payload()],
        [(make_payload(), at(days=30)), make_payload() + b" "],
    ) == ([(1,)], [(2,)])


def test_ranking_adds_initial_totals_once(spark, watch):
    assert watch(
        GenreRankingStream,
        lambda job: job.ranking.read(),
        [make_payload()],
        [make_payload()],
        ledger=create_counts_df(spark, [(at(), "rock", 2)]),
    ) == ([("pop", 1, 1, 2), ("rock", 2, 0, 1)], [("pop", 2, 2, 1), ("rock", 2, 0, 1)])


def test_track_enters_chart_with_cumulative_play_count(watch):
    assert watch(
        HourlyTrackChartStream,
        lambda job: job.charts.read(),
        [make_payload(track="t1"), make_payload(track="t1"), make_payload(track="t2")],
        [make_payload(track="t2"), make_payload(track="t2")],
        size=1,
    ) == ([(at(), 1, "t1", 2)], [(at(), 1, "t2", 3)])


def test_later_plays_retract_surge_alert(spark, watch):
    assert watch(
        SurgeAlertStream,
        lambda job: job.alerts.read(),
        [make_payload()] * 10,
        [make_payload(genre="rock")],
        archive=create_records_df(spark, [record(), record(genre="rock")]),
    ) == ([(at(), "pop", 10, 1.0, 0.5)], [])


def test_late_play_merges_sessions_across_midnight(watch):
    midnight = 12 * 60
    multi_day_payloads = [
        make_payload(at(minute)) for minute in range(midnight - 3 * 1_440, midnight, 30)
    ]
    session_start = at(midnight - 3 * 1_440)
    assert watch(
        SessionStream,
        lambda job: job.sessions().drop("user_id"),
        [*multi_day_payloads, make_payload(at(midnight + 30))],
        [make_payload(at(midnight))],
    ) == (
        [
            (session_start, at(midnight - 30), 144),
            (at(midnight + 30), at(midnight + 30), 1),
        ],
        [(session_start, at(midnight + 30), 146)],
    )


def test_window_is_emitted_once_when_it_closes(spark, tmp_path, places):
    future_message = (make_payload(at(days=365)), at(1))
    topic = create_topic(spark, tmp_path, [(make_payload(), at(1)), future_message])

    def append_and_drain(*values):
        if values:
            topic.restore(create_messages_df(spark, values).coalesce(1))
        job = FinalCountStream(topic, *places)
        job.drain()
        return job, collect_rows(job.closed_minutes(), "window_start", "count")

    assert append_and_drain()[1] == []
    just_before_close = (make_payload(), at(11, microseconds=-1))
    assert append_and_drain(just_before_close, (make_payload(at(11)), at(11)))[1] == [
        (at(), 2)
    ]
    job, emitted = append_and_drain((make_payload(), at(11)))
    assert emitted == [(at(), 2)]
    assert sorted(collect_rows(job.set_aside.read(), "reason")) == [
        ("future_dated",),
        ("late",),
    ]
    state_df = tables.Table(spark, f"{places[0]}/open").read()
    assert collect_rows(state_df, "window_start") == [(at(11),)]


def test_window_stays_open_while_backlogged_partition_lags(spark, tmp_path, places):
    topic = create_topic(spark, tmp_path)
    for minutes in ((60, 0), (61, 1), (62, 30)):
        messages_df = create_messages_df(
            spark, [(make_payload(at(minute)), at(minute)) for minute in minutes]
        )
        topic.restore(
            messages_df.withColumn("partition_id", F.col("msg_offset")).coalesce(1)
        )
    assert inject_failure_after_write(
        FinalCountStream(topic, *places), ONE_SEGMENT_PER_BATCH, batch_id=2
    )
    job = FinalCountStream(topic, *places)
    assert sorted(collect_rows(job.closed_minutes(), "window_start")) == [
        (at(0),),
        (at(1),),
    ]
    job.drain(ONE_SEGMENT_PER_BATCH)
    assert sorted(collect_rows(job.closed_minutes(), "window_start")) == [
        (at(0),),
        (at(1),),
        (at(30),),
    ]
    assert (job.open_minutes().count(), job.set_aside.read().count()) == (3, 0)


def test_quarantines_play_arriving_after_window_closes(spark, tmp_path, places, caplog):
    segments = (
        [(make_payload(at(minute)), at(minute))] for minute in (60, 61, 0, 62, 0)
    )
    job = FinalCountStream(create_topic(spark, tmp_path, *segments), *places)
    job.drain(ONE_SEGMENT_PER_BATCH)
    assert collect_rows(job.closed_minutes(), "window_start", "count") == [(at(), 1)]
    assert job.open_minutes().count() == 3
    assert collect_rows(job.set_aside.read(), "reason", "value") == [
        ("minute_closed", make_payload())
    ]
    assert "Batch 4 set aside 1 plays whose minute had closed" in caplog.text


def test_batch_log_resumes_numbering_and_totals_after_crash(spark, tmp_path, places):
    topic = create_topic(
        spark,
        tmp_path,
        [make_payload(), b"{cut off", make_payload()],
        [make_payload()] * 4,
    )
    job = BatchLogStream(topic, *places, size=2)
    assert inject_failure_after_write(job, Batching(size=2), batch_id=1)
    assert job.log().count() == 2
    job = BatchLogStream(topic, *places, size=2)
    job.drain(Batching(size=2))
    entries = collect_rows(job.log(), "batch_no", "messages", "rejected", "total_plays")
    assert sorted(entries) == [(1, 2, 1, 1), (2, 2, 0, 3), (3, 2, 0, 5), (4, 1, 0, 6)]
    assert sorted(collect_rows(job.results.read(), "count")) == [(1,), (1,), (2,), (2,)]


def test_compaction_removes_superseded_sessions(spark, tmp_path, places, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_PART", 3)
    segments = ([make_payload(at(minute))] for minute in (0, 50, 25))
    job = SessionStream(create_topic(spark, tmp_path, *segments), *places)
    job.drain(ONE_SEGMENT_PER_BATCH)
    assert collect_rows(job.changes.read()) == [("u1", at(0), at(50), 3, 1)]


@pytest.mark.parametrize(
    "job_type", [SessionStream, HourlyTrackChartStream, DedupeStream]
)
def test_doubling_batches_within_one_day_adds_little_io(spark, tmp_path, job_type):
    payloads = [
        make_payload(at(-720, seconds=7 * n), f"u{n // 2}", f"t{n % 997}")
        for n in range(12_000)
    ]
    topic = create_topic(
        spark, tmp_path, *(payloads[n : n + 1_000] for n in range(0, 12_000, 1_000))
    )
    io_metrics = []
    for num_segments in (2, 1):
        job = job_type(
            topic,
            f"{tmp_path}/output{num_segments}",
            f"{tmp_path}/checkpoint{num_segments}",
        )
        with measuring(spark) as row_counts:
            job.drain(Batching(segments=num_segments))
        io_metrics.append(row_counts)
    for metric in ("read", "written"):
        assert 0 < io_metrics[1][metric] < 1.3 * io_metrics[0][metric]
