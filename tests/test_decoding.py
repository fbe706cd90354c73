import json
import random

from playcounts.functions.payloads import encode_payload
from playcounts.operators.decoding import decode_messages, split_rejects, with_record
from playcounts.operators.recovery import recover_plays
from playcounts.plans.intake import quarantine_bad_messages, recover_quarantined_plays
from playcounts.schemas import PLAY_FIELDS, RECORD_FIELDS
from tests import awkward
from tests.support import (
    NOON,
    collect_multiset,
    create_messages_df,
    make_payload,
    create_records_df,
    collect_rows,
)


def decode_payload_in_python(value):
    """Return the four fields of a string-only payload, or None if it is not a single JSON object."""
    try:
        parsed = json.loads(value.decode())
    except ValueError:
        return None
    return tuple(map(parsed.get, RECORD_FIELDS)) if isinstance(parsed, dict) else None


def test_rejects_malformed_payloads_as_bad_json(spark):
    decoded_df = decode_messages(create_messages_df(spark, awkward.MALFORMED_PAYLOADS))
    expected = [(value, "bad_json") for value in awkward.MALFORMED_PAYLOADS]
    assert collect_rows(decoded_df, "value", "reason") == expected


def test_decodes_fields_of_edge_case_payloads(spark):
    decoded_df = decode_messages(create_messages_df(spark, awkward.EDGE_CASE_PAYLOADS))
    assert collect_rows(decoded_df, "reason", "user_id", "track_id", "genre") == [
        ("missing_timestamp", None, None, None),
        ("missing_timestamp", None, None, None),
        ("missing_timestamp", None, None, None),
        ("bad_timestamp", None, None, None),
        ("missing_timestamp", None, None, None),
        (None, None, None, None),
        (None, None, None, "rock"),
        (None, "5", "true", "-80"),
        (None, None, None, None),
        (None, None, None, "\U0001f3b8\n"),
        (None, None, None, None),
    ]


def test_decoding_fuzzed_payloads_matches_python_json(spark):
    # The corruption is synthetic.
    rng = random.Random(5)
    fragments = [
        b"",
        b'"',
        b"\\",
        b",",
        b":",
        b"{",
        b"}",
        b"[",
        b"]",
        b" ",
        b"\t",
        b"\x00",
        b"\x7f",
    ]
    fragments += [b"\xc3\xa9", b"\xc3", b"n", b'\\"', b"/"]
    values = set()
    while len(values) < 10_000:
        value = bytearray(make_payload())
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(value))
            value[position : position + rng.randint(0, 2)] = rng.choice(fragments)
        values.add(bytes(value))
    decoded = collect_rows(
        with_record(create_messages_df(spark, values)),
        "value",
        "is_object",
        *RECORD_FIELDS,
    )
    actual = {
        value: tuple(fields) if is_object else None
        for value, is_object, *fields in decoded
    }
    assert actual == {value: decode_payload_in_python(value) for value in values}


def test_encode_decode_round_trip_preserves_records(spark):
    records_df = create_records_df(spark, awkward.records())
    encoded_df = records_df.select(encode_payload().alias("value"))
    assert collect_multiset(
        with_record(encoded_df), *RECORD_FIELDS
    ) == collect_multiset(records_df)
    assert all(
        tuple(json.loads(value)) == RECORD_FIELDS
        for (value,) in collect_rows(encoded_df)
    )


def test_splits_messages_into_plays_and_rejects(spark):
    date_only = b'{"timestamp": "2025-11-03"}'
    plays_df, rejects_df = split_rejects(
        create_messages_df(spark, [make_payload(), date_only, b"{"]), strict=True
    )
    assert collect_rows(plays_df) == [(0, 0, NOON, "u1", "t1", "pop", NOON)]
    assert collect_rows(rejects_df) == [
        (0, 1, NOON, "bad_timestamp", date_only),
        (0, 2, NOON, "bad_json", b"{"),
    ]


def test_recovers_plays_when_repair_is_unambiguous(spark):
    # The malformed payloads are synthetic.
    timestamps = {
        "": "2025-11-03T12:00",
        "epoch_seconds": "1762171200",
        "day_first": "03.11.2025 12:00",
    }
    genre = 'café "7" $1 ' + "\\long" * 2_000
    values, expected = [], []
    for timestamp_repair, timestamp in timestamps.items():
        fields = dict(zip(RECORD_FIELDS, ("u1", None, genre, timestamp)))
        payloads = {
            "": json.dumps(fields).encode(),
            "latin_1": json.dumps(fields, ensure_ascii=False).encode("latin-1"),
            "list": json.dumps(list(fields.values())).encode(),
            "closing_brace": json.dumps(fields).encode()[:-1],
        }
        for payload_repair, value in payloads.items():
            values.append(value)
            if repairs := f"{payload_repair},{timestamp_repair}".strip(","):
                expected.append((repairs, "u1", None, genre, NOON))
    unrecoverable = [
        None,
        b"",
        b"\x00\xff",
        make_payload()[:-5],
        b'{"timestamp": "31.11.2025"}',
        b"{}",
    ]
    _, rejects_df = split_rejects(create_messages_df(spark, values + unrecoverable))
    assert collect_rows(recover_plays(rejects_df), "repairs", *PLAY_FIELDS) == expected


def test_recovery_skips_corrupt_utf8_and_flags_implausible_timestamps(spark):
    # The malformed payloads are synthetic.
    corrupt_utf8 = make_payload().replace(b"pop", "música".encode() + b"\xff")
    timestamps = ["1762171190", "1760000000", "1762181200", "04.10.2025 12:00"]
    values = [
        corrupt_utf8,
        *(json.dumps({"timestamp": timestamp}).encode() for timestamp in timestamps),
    ]
    _, rejects_df = split_rejects(create_messages_df(spark, values))
    recovered = collect_rows(recover_plays(rejects_df), "msg_offset", "doubtful")
    assert recovered == [(1, False), (2, True), (3, True), (4, True)]


def test_recovered_plays_are_subset_of_quarantined_messages(spark, awkward_dir):
    recovered_df = recover_quarantined_plays(spark, awkward_dir)
    key_cols = ("partition_id", "msg_offset")
    assert collect_multiset(recovered_df, *key_cols) < collect_multiset(
        quarantine_bad_messages(spark, awkward_dir), *key_cols
    )
    assert set(collect_rows(recovered_df, "repairs")) >= {
        ("latin_1",),
        ("list",),
        ("closing_brace",),
    }
