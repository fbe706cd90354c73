"""Timestamp parsing, truncation and formatting.

All calendar logic uses UTC regardless of ``spark.sql.session.timeZone``, so jobs produce the same
results in an externally configured session. That rules out ``date_trunc``, ``to_date`` and
``date_format``, which depend on the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

MICROS_PER_SECOND = 1_000_000

# Timestamp format for window bounds in result files.
WINDOW_FORMAT = "yyyy-MM-dd HH:mm:ss"

# ISO 8601 regex fragments. These validate the format only; the cast validates the values.
_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?"
_ZONE = r"(?:Z|[+-]\d{2}:\d{2})"


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"^(?:{pattern})\z")


def parse_as_utc(text: Column) -> Column:
    """Parse a format-checked naive date or timestamp as UTC, returning null if it is invalid."""
    since_epoch = text.try_cast("timestamp_ntz") - _ntz_epoch()
    micros = F.call_function("div", since_epoch, F.expr("INTERVAL '0.000001' SECOND"))
    return F.timestamp_micros(micros)


def _has_common_format(text: Column) -> Column:
    """Whether a text, if the cast accepts it, is spelled like ``2025-10-17T18:35:52.901243``.

    Nearly all are, and this is much cheaper than a pattern: between a year of four digits and a
    fraction of six, only fields of two digits fill 26 bytes.
    """
    padded_fraction = F.concat(F.lit("1"), F.substring_index(text, ".", -1), F.lit("1"))
    has_six_digits = F.floor(padded_fraction.try_cast("int") / 10**7) == 1
    return (F.octet_length(text) == 26) & (F.instr(text, "-") == 5) & has_six_digits


def parse_instant(text: Column, strict: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid. Never raises, even in ANSI mode.

    Naive timestamps are treated as UTC. Date-only values parse as midnight unless ``strict`` is set.
    Year 0 and partial values that Spark's cast accepts, like ``2025`` or ``21:00:00``, are rejected.
    """
    naive_pattern = _DATE + (_TIME if strict else f"(?:{_TIME})?")
    # The cast only recognizes a zone offset if the seconds field is present.
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    return (
        F.when(text.startswith("0000"), None)
        .when(
            _has_common_format(text) | matches(text, naive_pattern), parse_as_utc(text)
        )
        .when(matches(text, _DATE + _TIME + _ZONE), with_seconds.try_cast("timestamp"))
    )


def classify_timestamp(text: Column, parsed_ts: Column) -> Column:
    """Classify a string by strict ISO 8601 conformance, given its ``parse_instant`` result."""
    return (
        F.when(text.isNull(), "missing")
        .when(
            parsed_ts.isNull() & matches(text, f"{_DATE}{_TIME}{_ZONE}?"), "impossible"
        )
        .when(parsed_ts.isNull(), "malformed")
        .when(F.octet_length(text) == len("yyyy-MM-dd"), "date_only")
        .when(
            text.endswith("Z") | F.substring(text, -len("+HH:mm"), 1).isin("+", "-"),
            "zoned",
        )
        .otherwise("naive")
    )


def instant_literal(moment: datetime) -> Column:
    """Create a timestamp literal. A naive ``datetime`` is treated as UTC, not system local time."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(ts: Column | str, seconds: int) -> Column:
    """Return the index since the Unix epoch of the fixed-length period containing the timestamp."""
    return F.floor(F.unix_seconds(ts) / seconds)


def period_start(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour, day or other fixed period."""
    return F.timestamp_seconds(period_number(ts, seconds) * seconds)


def plus_seconds(ts: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(ts: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the timestamp's UTC hour of day, from 0 to 23."""
    return F.pmod(period_number(ts, HOUR), F.lit(24)).cast("int")


def week_start(day: Column) -> Column:
    """Return the Monday that starts the date's week."""
    return F.date_sub(day, F.weekday(day))


def format_utc(ts: Column | str) -> Column:
    """Format a timestamp in UTC as ``WINDOW_FORMAT``."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), _ntz_epoch()).cast("string")


def zone_offset(ts: Column | str, zone: str) -> Column:
    """Return the time zone's UTC offset in seconds at the given timestamp."""
    return F.unix_seconds(F.from_utc_timestamp(ts, zone)) - F.unix_seconds(ts)


def format_offset(seconds: Column) -> Column:
    """Format a UTC offset as a string such as ``+02:00``."""
    abs_seconds = F.abs(seconds)
    sign = F.when(seconds < 0, "-").otherwise("+")
    return F.format_string(
        "%s%02d:%02d",
        sign,
        F.floor(abs_seconds / HOUR),
        F.floor(abs_seconds % HOUR / MINUTE),
    )


def arrived_late(
    played_at: Column | str, received_at: Column | str, allowed_lateness: int
) -> Column:
    """Check whether a play arrived at least ``allowed_lateness`` seconds after its minute ended."""
    minute_end = (period_number(played_at, MINUTE) + 1) * MINUTE
    return F.unix_seconds(received_at) >= minute_end + allowed_lateness
