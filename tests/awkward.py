"""Edge-case rows for the tests. All rows, including the malformed ones, are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from playcounts.schemas import RECORD_FIELDS
from tests.support import NOON, at, make_payload, record

LABEL_VARIANTS = [
    "pop",
    "Pop",
    " pop",
    "pop ",
    "rock",
    "hip-hop",
    "Hip Hop",
    "hip\thop",
    "-",
    " ",
]
AMBIGUOUS_LABELS = [None, "", "null", "NULL", "\\N", "80", "080", "genre", "#pop"]
SPECIAL_CHAR_LABELS = [
    "a,b",
    'a"b',
    '"',
    '""',
    '"a"',
    "a\\",
    'a\\"',
    ",",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
]
# The last two sort differently by code point than by UTF-16 code unit.
NON_ASCII_LABELS = ["café", "café", "﻿pop", "ｐop", "\U0001f3b8"]
LABELS = [
    *LABEL_VARIANTS,
    *AMBIGUOUS_LABELS,
    *SPECIAL_CHAR_LABELS,
    *NON_ASCII_LABELS,
    "long " * 1_000,
]

LISTENERS = [None, "", "u1", "U1", " u1", "u2", "u3", "1", "u1\n"]
TRACKS = [None, "", "t1", "T1", "t2", "t3", "t10", "t20", "/music/" * 150]

VALID_TIMESTAMPS = [
    "2025-10-26",
    "2025-10-26T00:30",
    "2025-10-26 01:30:00",
    "2025-10-26T02:30+02:00",
    "2025-10-26T02:30:00.5+01:00",
    "2025-10-26T23:59:59.999999Z",
    "2025-10-27T00:00:00",
    "2025-03-09T02:30:00.000000",
    "2025-11-02T01:30:00.000001",
    "2024-02-29T12:00:00-18:00",
    "1969-12-31T23:59:59.999999",
    "1970-01-01T00:00:00",
    "2026-11-03T12:00:00",
    "1582-10-10T12:00:00",
]
# Device sentinels for a missing timestamp. Their windows and weeks extend outside years 1 to 9999.
BOUNDARY_TIMESTAMPS = [
    "0001-01-01T00:00:00",
    "0001-01-01T00:00:00+02:00",
    "9999-12-31T23:59:59.999999",
]
INVALID_TIMESTAMPS = [
    "",
    "now",
    "2025",
    "21:00:00",
    "1761480000",
    "2025-13-01",
    "2025-02-29T12:00:00",
    "2025-10-26T24:00:00",
    "2025-10-26T12:00:60.000000",
    "2025-10-26T12:00:00+18:01",
    "2025-10-26T12:00:00.1234567",
    "2025-10-26T12:00:00.123+02",
    "2025-10-26T12:00:00\n",
    " 2025-10-26T12:00:00",
    "2025-10-26Z",
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"12",
    b'"text"',
    b"upstream timed out",
    b'["u1", "t1", "pop", "2025-11-03"]',
    b"[" + make_payload() + b"]",
    make_payload()[:-1],
    make_payload()[:-1] + b",}",
    make_payload() + make_payload(),
    make_payload() + b"," + make_payload(),
    make_payload() + b"]}",
    b'],"items":[' + make_payload(),
    make_payload() + b'],"items":[{},' + make_payload(),
    make_payload() + b'],"other":[{}',
    make_payload() + b" x",
    b"\xef\xbb\xbf" + make_payload(),
    make_payload().replace(b'"', b"'"),
    make_payload().replace(b"pop", b"p\xe9p"),
    make_payload().replace(b"pop", b"p\np"),
    make_payload().replace(b"pop", b"p\\op"),
    make_payload().replace(b'"pop"', b"NaN"),
    make_payload().replace(b'"pop"', b"007"),
]
EDGE_CASE_PAYLOADS = [
    b"{}",
    b'{"timestamp": null}',
    b'{"Timestamp": "2025-11-03"}',
    b'{"timestamp": 1762171200}',
    b'{"timestamp": "2025-11-03", "timestamp": null}',
    b'{"timestamp": "2025-11-03", "Genre": "pop"}',
    b'{"timestamp": "2025-11-03", "genre": "pop", "genre": "rock"}',
    b'{"timestamp": "2025-11-03", "user_id": 5, "track_id": true, "genre": -80}',
    b'{"timestamp": "2025-11-03", "device": {"genre": "jazz"}, "items": 1, "unreadable": "x"}',
    b'{"timestamp": "2025-11-03", "g\\u0065nre": "\\ud83c\\udfb8\\n"}',
    b' \n{\n\t"timestamp" : "2025-11-03"\r\n}\n',
]

_WINDOW = "2025-10-06 10:00:00,2025-10-06 10:01:00"
MALFORMED_LINES = [
    "",
    " ",
    ",,,",
    _WINDOW,
    f"{_WINDOW},7",
    f"{_WINDOW},pop",
    f"{_WINDOW},pop,",
    f"{_WINDOW},pop,many",
    f"{_WINDOW},pop,-1",
    f"{_WINDOW},pop,1.0",
    f"{_WINDOW},pop, 1",
    f"{_WINDOW},pop,1234567890123",
    f"{_WINDOW},pop,1,",
    f"{_WINDOW},a,b,1",
    f"{_WINDOW},pop,1{_WINDOW},rock,2",
    "2025-13-06 10:00:00,2025-10-06 10:01:00,pop,1",
    "2025-10-06T10:00:00,2025-10-06 10:01:00,pop,1",
    "window_start,window_end,genre,count ",
]


def csv_line(genre, count):
    """Serialize one result record with Python's standard CSV writer."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow([*_WINDOW.split(","), genre, count])
    return buffer.getvalue().removesuffix("\r\n")


def records():
    rng = random.Random(1)
    timestamps = [*VALID_TIMESTAMPS, *BOUNDARY_TIMESTAMPS, *INVALID_TIMESTAMPS, None]
    rows = [
        tuple(map(rng.choice, (LISTENERS, TRACKS, LABELS, timestamps)))
        for _ in range(300)
    ]
    # Gaps on both sides of the burst and session thresholds, spanning several day boundaries.
    gaps = [0, 0, 1, 5, 59.999999, 60, 1_799.999999, 1_800, 1_800.000001, 7_200]
    for listener in LISTENERS:
        event_time = datetime(2025, 10, 25, 22, tzinfo=UTC)
        for gap in [*rng.choices(gaps, k=80), *[6] * rng.randint(8, 12)]:
            event_time += timedelta(seconds=gap)
            rows.append(
                record(
                    event_time, listener, rng.choice(TRACKS), rng.choice(LABELS[:13])
                )
            )
    return rows + rng.sample(rows, 100)


def messages():
    rng = random.Random(2)
    payloads = [json.dumps(dict(zip(RECORD_FIELDS, row))).encode() for row in records()]
    arrivals = [(payload, at(rng.uniform(-900, 900))) for payload in payloads]
    arrivals += [(payload, NOON) for payload in MALFORMED_PAYLOADS + EDGE_CASE_PAYLOADS]
    # Arrival times on both sides of the early-arrival cutoff and each allowed-lateness threshold.
    for minutes in (0, 1, 2, 6, 11, 61, 1_441):
        arrivals += [
            (make_payload(genre="blues"), at(minutes, microseconds=delta))
            for delta in (-1, 0)
        ]
    arrivals += [
        (make_payload(at(20, seconds=second), genre=None), at(21))
        for second in range(12)
    ]
    arrivals += rng.sample(arrivals, 100)
    offsets = rng.sample(range(2**40 - 100_000, 2**40 + 100_000), len(arrivals))
    return [
        (rng.choice([100, 101]), offset, arrival_time, payload)
        for offset, (payload, arrival_time) in zip(offsets, arrivals)
    ]


def ledger_rows():
    rng = random.Random(3)
    midnights = [
        datetime(*day, tzinfo=UTC)
        for day in ((1970, 1, 1), (2025, 11, 1), (2025, 12, 1))
    ]
    rows = []
    for _ in range(400):
        start = rng.choice(midnights) + timedelta(minutes=rng.randint(-12, 12))
        count = rng.choice([0, 1, 1, 2, 5_000_000_000])
        window = (start, start + timedelta(minutes=1))
        rows.append((rng.randint(0, 5), *window, rng.choice(LABELS), count))
    zero_count_day = datetime(2026, 1, 1, 0, 0, 30, 5, tzinfo=UTC)
    return [*rows, *rng.sample(rows, 40), (0, zero_count_day, zero_count_day, "pop", 0)]


def result_lines():
    valid_lines = [
        csv_line(genre, count) for genre in LABELS for count in ("007", "999999999999")
    ]
    quoted_line = '"2025-10-06 10:00:00","2025-10-06 10:01:00","","3"'
    lines = [
        *valid_lines,
        *MALFORMED_LINES,
        "window_start,window_end,genre,count",
        quoted_line,
    ]
    return [(1_000_000, line_no, line) for line_no, line in enumerate(lines, start=1)]


_ADDED_ROWS = {
    "plays": records,
    "play_messages": messages,
    "count_ledger": ledger_rows,
    "result_lines": result_lines,
    "genres": lambda: [("unplayed",)],
}


def write_data_sets(sample_dir, output_dir):
    for name, make_rows in _ADDED_ROWS.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        extra_rows = [
            dict(zip(table.column_names, row, strict=True)) for row in make_rows()
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_data_sets(sample_dir, output_dir):
    for name in _ADDED_ROWS:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        pq.write_table(
            table if name == "genres" else table[:0], output_dir / f"{name}.parquet"
        )
    return str(output_dir)
