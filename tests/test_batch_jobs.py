"""Tests for the output that batch jobs write, with a focus on reruns and idempotency."""

from datetime import UTC, datetime

import pytest

from playcounts.errors import ReconciliationError
from playcounts.jobs import intake, ledger
from playcounts.jobs.history import PlayHistory
from playcounts.sources.datasets import read_ledger
from playcounts.storage import tables
from tests.support import (
    at,
    collect_multiset,
    create_counts_df,
    measuring,
    create_messages_df,
    make_payload,
    record,
    create_records_df,
    collect_rows,
    create_topic,
)

RECURSIVE_READ_OPTIONS = {"header": True, "recursiveFileLookup": True}


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_backfill_overwrites_only_affected_day_partitions(spark, tmp_path, file_format):
    previous_day_payloads = [
        make_payload(at(days=-1), genre=genre) for genre in (None, "")
    ]
    first_batch = create_messages_df(
        spark, [*previous_day_payloads, make_payload(), b"["]
    )
    intake.backfill_counts(first_batch, str(tmp_path), file_format)
    second_batch = create_messages_df(spark, [make_payload(genre="rock")] * 2)
    for _ in range(2):
        counts = intake.backfill_counts(second_batch, str(tmp_path), file_format)
    assert dict(collect_rows(counts, "genre", "count")) == {None: 1, "": 1, "rock": 2}
    raw_df = spark.read.load(f"{tmp_path}/counts", file_format, header=True)
    assert collect_multiset(raw_df.selectExpr("string(day)", "int(count)")) == {
        ("2025-11-02", 1): 2,
        ("2025-11-03", 2): 1,
    }
    assert (
        spark.read.load(
            f"{tmp_path}/counts", file_format, **RECURSIVE_READ_OPTIONS
        ).count()
        == 3
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/quarantine"), "value") == [
        (b"[",)
    ]


def test_ingest_splits_valid_and_quarantined_messages_in_one_pass(spark, tmp_path):
    topic = create_topic(spark, tmp_path, [make_payload(), None])
    with measuring(spark) as row_counts:
        plays, quarantine = intake.ingest_messages(topic.read(), f"{tmp_path}/sorted")
    assert row_counts == {"read": 2, "written": 2}
    assert collect_rows(plays, "msg_offset", "played_at") == [(0, at())]
    assert collect_rows(quarantine, "msg_offset", "reason", "value") == [
        (1, "bad_json", None)
    ]
    assert spark.read.parquet(f"{tmp_path}/sorted/outcome=quarantined").count() == 1


def test_recomputes_minute_counts_with_clock_corrections(spark, tmp_path):
    tz_aware_payload = b'{"genre": "pop", "timestamp": "2025-11-03T10:00Z"}'
    cases = [
        (make_payload(at(hours=14, seconds=20)), "zone", at(seconds=20)),
        (make_payload(at(hours=-12, seconds=-20)), "zone", at(seconds=-20)),
        (make_payload(at(hours=1, seconds=20.000001)), "ahead", at()),
        (make_payload(at(hours=15)), "ahead", at()),
        (make_payload(at(days=-20_300)), "unset", at()),
        (make_payload(at(seconds=20)), "none", at(seconds=20)),
        (tz_aware_payload, "none", at(hours=-2)),
        (b'{"genre": "pop", "timestamp": "2025-11-03"}', "none", at(hours=-12)),
    ]
    messages = create_messages_df(spark, [payload for payload, *_ in cases])
    plays = intake.recount_with_corrected_clocks(messages, str(tmp_path)).orderBy(
        "msg_offset"
    )
    assert collect_rows(plays, "correction", "corrected_at") == [
        row[1:] for row in cases
    ]
    counts = collect_rows(
        spark.read.parquet(f"{tmp_path}/counts"), "window_start", "count"
    )
    assert dict(counts) == {at(): 5, at(-1): 1, at(hours=-2): 1, at(hours=-12): 1}


def test_timestamp_audit_writes_rejected_records(spark, tmp_path):
    expected_rejects = {
        None: "missing",
        "2025-11-03": "date_only",
        "2025-11-31 12:00": "impossible",
    }
    expected_rejects["now"] = "malformed"
    timestamps = [*expected_rejects, "2025-11-03 12:00", "2025-11-03T12:00Z"]
    records = create_records_df(
        spark, [("u1", "t1", "pop", timestamp) for timestamp in timestamps]
    )
    intake.audit_timestamps(records, f"{tmp_path}/refused")
    rejected_df = spark.read.parquet(f"{tmp_path}/refused")
    assert dict(collect_rows(rejected_df, "timestamp", "verdict")) == expected_rejects


def test_history_deduplicates_plays_across_timestamp_formats(spark, tmp_path):
    history = PlayHistory(spark, str(tmp_path))
    history.load_archive(
        create_records_df(spark, [record(genre=None), ("u1", "t1", "pop", "soon")])
    )
    duplicate = (
        b'{"user_id": "u1", "track_id": "t1", "timestamp": "2025-11-03 14:00+02:00"}'
    )
    for _ in range(2):
        history.merge_messages(
            create_messages_df(spark, [duplicate, make_payload(at(days=-9)), b"{}"])
        )
    plays = sorted(collect_rows(history.plays.read(), "played_at", "origin"))
    assert plays == [(at(days=-9), "topic"), (at(), "archive")]
    assert history.plays.parts() == ["2025-10-25", "2025-11-03"]
    assert collect_rows(history.unreadable_records.read(), "timestamp") == [("soon",)]
    assert collect_rows(history.rejected_messages.read(), "value") == [(b"{}",)]


def test_merging_late_plays_avoids_full_partition_scan(spark, tmp_path):
    history = PlayHistory(spark, str(tmp_path))
    history.load_archive(
        create_records_df(spark, [record(at(seconds=n)) for n in range(40_000)])
    )
    late_payloads = [
        make_payload(at(seconds=second)) for second in (100, 39_100, 39_100.5)
    ]
    with measuring(spark) as row_counts:
        history.merge_messages(create_messages_df(spark, late_payloads))
    assert row_counts["read"] < 5_000
    assert collect_multiset(history.plays.read(), "origin") == {
        ("archive",): 40_000,
        ("topic",): 1,
    }


@pytest.mark.parametrize("limit", [0, 1_000])
def test_history_deduplicates_sparse_and_edge_case_plays(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", limit)
    outlier_timestamps = [
        datetime(year, 10, 10, tzinfo=UTC) for year in (1, 1582, 9999)
    ]
    timestamps = [
        *outlier_timestamps,
        *(at(hours=n, microseconds=n * n) for n in range(50)),
    ]
    existing = [(timestamp, None, "", None) for timestamp in timestamps]
    new = [(timestamp, "", None, None) for timestamp in timestamps]
    history = PlayHistory(spark, str(tmp_path))
    history.load_archive(
        create_records_df(spark, [record(*play) for play in existing * 2])
    )
    # Synthetic invalid messages: one truncated, and one with a null value and arrival time.
    invalid_values = [b"{", (None, None)]
    all_values = [
        *invalid_values,
        *(make_payload(*play) for play in existing + new * 2),
    ]
    for values in (all_values, [], invalid_values, all_values):
        history.merge_messages(create_messages_df(spark, values))
    actual = collect_multiset(
        history.plays.read(), "played_at", "user_id", "track_id", "genre", "origin"
    )
    expected = [(*play, "archive") for play in existing] + [
        (*play, "topic") for play in new
    ]
    assert actual == dict.fromkeys(expected, 1)
    assert collect_multiset(history.rejected_messages.read(), "value") == {
        (b"{",): 1,
        (None,): 1,
    }


def test_history_deduplicates_play_in_gregorian_cutover_gap(spark, tmp_path):
    gap_timestamp = datetime(1582, 10, 10, tzinfo=UTC)
    history = PlayHistory(spark, str(tmp_path))
    history.load_archive(create_records_df(spark, [record(gap_timestamp)]))
    history.merge_messages(create_messages_df(spark, [make_payload(gap_timestamp)]))
    assert collect_rows(history.plays.read(), "played_at", "origin") == [
        (gap_timestamp, "archive")
    ]


def test_rerunning_compaction_overwrites_table(spark, tmp_path):
    partials = create_counts_df(
        spark, [(at(), "pop", 1), (at(), "pop", 1), (at(), "pop", 3)]
    )
    ledger.compact_ledger(partials, str(tmp_path))
    table = ledger.compact_ledger(partials, str(tmp_path))
    assert collect_rows(table.read(), "count", "partials") == [(5, 3)]


def test_reconciliation_fails_when_counts_shift_between_genres(spark):
    check = ledger.genre_totals_check(
        create_counts_df(spark, [(at(), None, 2), (at(), "", 1)])
    )
    with pytest.raises(ReconciliationError):
        check(create_counts_df(spark, [(at(), None, 1), (at(), "", 2)]))


def test_drop_replayed_rows_is_idempotent(spark, awkward_dir, tmp_path):
    repaired_df = ledger.drop_replayed_rows(
        read_ledger(spark, awkward_dir), f"{tmp_path}/once"
    )
    rerun_df = ledger.drop_replayed_rows(repaired_df, f"{tmp_path}/twice")
    assert collect_multiset(rerun_df.drop("copies")) == collect_multiset(
        repaired_df.drop("copies")
    )


def test_downsampling_rolls_up_complete_hours_and_is_idempotent(spark, tmp_path):
    counts = create_counts_df(
        spark, [(at(minute), "pop", 1) for minute in (-60, -1, 0, 45)]
    )
    for _ in range(2):
        counts = ledger.downsample(counts, at(30), str(tmp_path)).read()
        assert sorted(collect_rows(counts.drop("genre"))) == [
            ("hour", at(-60), at(0), 2),
            ("minute", at(0), at(1), 1),
            ("minute", at(45), at(46), 1),
        ]


def test_each_load_reports_its_own_changes(spark, tmp_path):
    table = ledger.MinuteCounts(spark, str(tmp_path))
    for load_id, genres in {
        "monday": ["pop", "rock"],
        "friday": ["rock", "rock", "jazz"],
    }.items():
        table.start_from(create_counts_df(spark, [(at(), "pop", 5)]))
        table.add_messages(
            create_messages_df(spark, [make_payload(genre=genre) for genre in genres]),
            load_id,
        )
    assert sorted(collect_rows(table.effect_of("friday").drop("window_start"))) == [
        ("jazz", 1, 1, "inserted"),
        ("pop", 6, 0, "kept"),
        ("rock", 3, 2, "updated"),
    ]
