import re
import threading
import time
from collections import Counter

import pytest

from playcounts.jobs import publish
from playcounts.jobs.publish import Limits, publish_generated, publish_records
from playcounts.operators.decoding import messages_to_plays, records_to_plays
from playcounts.plans.counting import publish_plays
from playcounts.schemas import GENRES, RECORD_FIELDS
from playcounts.sources.datasets import read_records
from playcounts.sources.synthetic import generate_records
from playcounts.sources.topics import FolderTopic
from tests.support import (
    NOON,
    at,
    collect_multiset,
    measuring,
    record,
    create_records_df,
    collect_rows,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path))


@pytest.fixture
def records(spark):
    return create_records_df(spark, [record(user=f"u{i}") for i in range(20)])


def test_published_archive_round_trips(spark, awkward_dir):
    published_df = publish_plays(spark, awkward_dir)
    assert collect_multiset(published_df, *RECORD_FIELDS) == collect_multiset(
        read_records(spark, awkward_dir)
    )
    assert set(collect_rows(published_df, "topic", "msg_key")) == {
        ("music-plays", None)
    }


@pytest.mark.parametrize("per_second", [None, 1_000])
def test_publish_limits_bound_rows_read_and_written(spark, samples, topic, per_second):
    with measuring(spark) as row_counts:
        archive_df = read_records(spark, str(samples / "sf0.01"))
        publish_records(archive_df, topic, Limits(per_second, total=100))
    assert row_counts["written"] == (200 if per_second else 100)
    assert row_counts["read"] < archive_df.count() / 4
    assert topic.read().count() == 100


@pytest.mark.parametrize("small_quota", [0, 100])
def test_total_limit_publishes_first_records(records, topic, monkeypatch, small_quota):
    monkeypatch.setattr(publish, "MESSAGES_PER_SEGMENT", small_quota)
    publish_records(records, topic, Limits(total=3))
    assert sorted(collect_rows(messages_to_plays(topic.read()), "user_id")) == [
        ("u0",),
        ("u1",),
        ("u2",),
    ]


def test_duration_overrides_total_and_respects_rate_limit(topic):
    start_time = time.monotonic()
    publish_generated(topic, Limits(per_second=2, total=1, duration=2))
    assert time.monotonic() - start_time >= 1.5
    assert messages_to_plays(topic.read()).count() == 4


def test_stop_event_ends_publishing(topic):
    stop_event = threading.Event()
    threading.Timer(1, stop_event.set).start()
    publish_generated(topic, Limits(per_second=0.01), stop=stop_event)
    assert topic.read().count() == 1


@pytest.mark.parametrize("limit", [{"per_second": 0}, {"total": -1}, {"duration": -1}])
def test_rejects_invalid_limits(limit):
    with pytest.raises(ValueError):
        Limits(**limit)


def test_generated_records_are_valid_and_uniformly_distributed(spark):
    plays = collect_rows(
        records_to_plays(generate_records(spark, range(8_000), NOON, per_second=4))
    )
    users, tracks, genres, timestamps = zip(*plays)
    assert all(re.fullmatch(r"u[1-9]\d{3}", user) for user in users)
    assert all(re.fullmatch(r"t[1-9]\d{5}", track) for track in tracks)
    assert all(850 < Counter(genres)[genre] < 1_150 for genre in GENRES)
    assert list(timestamps) == [at(seconds=i / 4) for i in range(8_000)]


def test_generated_record_depends_only_on_index_and_seed(spark):
    all_rows = collect_rows(generate_records(spark, range(10), NOON, seed=1))
    assert (
        collect_rows(generate_records(spark, range(5, 10), NOON, seed=1))
        == all_rows[5:]
    )
    assert collect_rows(generate_records(spark, range(10), NOON, seed=2)) != all_rows
