"""Reprocess quarantined messages with more lenient parsing.

Only errors with an unambiguous fix are repaired. Missing or impossible timestamps are never
imputed, and repaired timestamps are validated against the message's arrival time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.functions.times import (
    HOUR,
    MINUTE,
    matches,
    seconds_between,
    format_utc,
)
from playcounts.operators.decoding import with_play_time, with_record
from playcounts.schemas import MESSAGE_ENVELOPE, PLAY_FIELDS, RECORD_FIELDS

_LIST_OF_FIELDS = r"\[" + ",".join([r'\s*(null|"(?:[^"\\]++|\\.)*+")\s*'] * 4) + r"\]"
_AS_OBJECT = (
    "{" + ",".join(f'"{name}":${i}' for i, name in enumerate(RECORD_FIELDS, 1)) + "}"
)
_DAY_FIRST = r"^(\d{2})\.(\d{2})\.(\d{4})"

# Matches a two-, three- or four-byte UTF-8 sequence that has been decoded as Latin-1.
_UTF_8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"
)

# A repair rule: (name, condition, repaired value).
Repair = tuple[str, Column, Column]


def recover_plays(
    rejects: DataFrame, max_delay: int = HOUR, max_lead: int = MINUTE
) -> DataFrame:
    """Recover plays from rejected messages, listing the ``repairs`` applied to each.

    A play is flagged ``doubtful`` if its timestamp was repaired and is more than ``max_delay``
    seconds before its arrival or ``max_lead`` seconds after it. Review these before counting them.
    """
    records = with_record(
        _apply_first_repair(rejects, "value", _payload_repairs(F.col("value")))
    )
    plays = with_play_time(
        _apply_first_repair(records, "timestamp", _time_repairs(F.col("timestamp")))
    )
    is_plausible = seconds_between("played_at", "received_at").between(
        -max_lead, max_delay
    )
    return plays.filter(F.col("reason").isNull()).select(
        *MESSAGE_ENVELOPE,
        F.concat_ws(",", "value_repair", "timestamp_repair").alias("repairs"),
        *PLAY_FIELDS,
        (F.col("timestamp_repair").isNotNull() & ~is_plausible).alias("doubtful"),
    )


def _payload_repairs(value: Column) -> list[Repair]:
    text = value.cast("string")
    as_object = F.regexp_replace(text, _LIST_OF_FIELDS, _AS_OBJECT)
    as_latin_1 = F.decode(value, "ISO-8859-1")
    repairs = [
        # A multi-byte UTF-8 sequence indicates corrupt UTF-8, which Latin-1 decoding would garble.
        (
            "latin_1",
            ~F.is_valid_utf8(text) & ~as_latin_1.rlike(_UTF_8_SEQUENCE),
            as_latin_1,
        ),
        ("list", matches(text, _LIST_OF_FIELDS), as_object),
        ("closing_brace", text.like('{%"'), F.concat(text, F.lit("}"))),
    ]
    return [
        (name, condition, repaired.cast("binary"))
        for name, condition, repaired in repairs
    ]


def _time_repairs(text: Column) -> list[Repair]:
    from_epoch = F.timestamp_seconds(text.try_cast("bigint"))
    return [
        ("epoch_seconds", matches(text, r"\d{10}"), format_utc(from_epoch)),
        (
            "day_first",
            text.rlike(_DAY_FIRST),
            F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1"),
        ),
    ]


def _apply_first_repair(df: DataFrame, column: str, repairs: list[Repair]) -> DataFrame:
    """Apply the first matching repair to ``column`` and record its name in ``<column>_repair``."""
    repair_name, value = F.lit(None), F.col(column)
    for name, condition, repaired in reversed(repairs):
        repair_name = F.when(condition, name).otherwise(repair_name)
        value = F.when(condition, repaired).otherwise(value)
    return df.withColumns({f"{column}_repair": repair_name, column: value})
