import random
import re
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from playcounts.functions import times
from tests.awkward import VALID_TIMESTAMPS, INVALID_TIMESTAMPS
from tests.support import at, create_df, collect_rows

ISO_8601 = re.compile(
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?",
    re.ASCII,
)


def parse_in_python(text):
    try:
        timestamp = datetime.fromisoformat(text) if ISO_8601.fullmatch(text) else None
    except ValueError:
        return None
    if timestamp is None or abs(timestamp.utcoffset() or timedelta()) > timedelta(
        hours=18
    ):
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def parse_in_spark(spark, texts, strict=False):
    df = create_df(spark, [(text,) for text in texts], "text STRING")
    return dict(
        collect_rows(
            df, "text", times.parse_instant(F.col("text"), strict).alias("instant")
        )
    )


def test_parses_only_valid_timestamp_formats(spark):
    parsed = parse_in_spark(spark, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, None])
    assert [text for text, timestamp in parsed.items() if timestamp] == VALID_TIMESTAMPS
    assert all(parsed[text] == parse_in_python(text) for text in VALID_TIMESTAMPS)


def test_parsing_matches_python_on_fuzzed_timestamps(spark):
    rng = random.Random(4)
    texts = set()
    while len(texts) < 30_000:
        chars = list(
            rng.choice([*VALID_TIMESTAMPS, *["2025-10-17T18:35:52.901243"] * 15])
        )
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                [*"0123569-+:. TZ\n٣", ""]
            )
        texts.add("".join(chars))
    assert parse_in_spark(spark, texts) == {
        text: parse_in_python(text) for text in texts
    }


def test_strict_parsing_rejects_date_without_time(spark):
    parsed = parse_in_spark(spark, ["2025-11-03", "2025-11-03T12:00"], strict=True)
    assert parsed == {"2025-11-03": None, "2025-11-03T12:00": at()}


def test_calendar_functions_use_utc_before_epoch(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    date_col = times.utc_date("instant")
    assert collect_rows(
        create_df(spark, [(timestamp,)], "instant TIMESTAMP"),
        times.format_utc(times.period_start("instant", times.MINUTE)).alias("minute"),
        times.utc_hour("instant").alias("hour"),
        date_col.cast("string").alias("day"),
        times.week_start(date_col).cast("string").alias("monday"),
    ) == [("1969-12-31 23:59:00", 23, "1969-12-31", "1969-12-29")]


@pytest.mark.parametrize(
    "zone", ["Europe/Warsaw", "America/St_Johns", "Asia/Kathmandu", "UTC"]
)
def test_zone_offsets_follow_dst_transitions(spark, zone):
    timestamps = [at(hours=-half_hours / 2) for half_hours in range(500)]
    offset_col = times.format_offset(times.zone_offset("instant", zone))
    offsets = collect_rows(
        create_df(
            spark, [(timestamp,) for timestamp in timestamps], "instant TIMESTAMP"
        ),
        offset_col,
    )
    assert offsets == [
        (timestamp.astimezone(ZoneInfo(zone)).isoformat()[-6:],)
        for timestamp in timestamps
    ]
