"""Correction of play timestamps for missing time zones and device clock errors."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcounts.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_div,
    instant_literal,
    classify_timestamp,
)
from playcounts.operators.decoding import with_play_time, with_record
from playcounts.schemas import MESSAGE_ENVELOPE, PLAY_FIELDS

# Range of valid UTC offsets, in whole hours.
ZONE_HOURS = (-12, 14)

# A clock that was never set counts from the Unix epoch (1970).
UNSET_BEFORE = datetime(1971, 1, 1, tzinfo=UTC)


def correct_clocks(messages: DataFrame, tolerance_seconds: int = 20) -> DataFrame:
    """Decode messages into plays, adding ``corrected_at`` and the first applicable ``correction``.

    A play is sent when it starts, so ``played_at`` should be within ``tolerance_seconds`` of
    ``received_at``.

    - ``zone``: a timezone-naive timestamp is off by whole hours. The offset is subtracted.
    - ``unset``: the timestamp is before 1971. ``received_at`` is used.
    - ``ahead``: the timestamp is later than the arrival time. ``received_at`` is used.
    - ``none``: all other plays, however late they arrive, as the device may have been offline.
    """
    hour_micros = HOUR * MICROS_PER_SECOND
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    skew_micros = F.unix_micros("played_at") - F.unix_micros("received_at")
    offset_hours = floor_div(skew_micros + hour_micros // 2, hour_micros)
    is_local_time = (
        (offset_hours != 0)
        & offset_hours.between(*ZONE_HOURS)
        & (F.abs(skew_micros - offset_hours * hour_micros) <= tolerance_micros)
        & (classify_timestamp(F.col("timestamp"), F.col("played_at")) == "naive")
    )
    correction = (
        F.when(is_local_time, "zone")
        .when(F.col("played_at") < instant_literal(UNSET_BEFORE), "unset")
        .when(skew_micros > tolerance_micros, "ahead")
        .otherwise("none")
    )
    played_at_utc = F.timestamp_micros(
        F.unix_micros("played_at") - offset_hours * hour_micros
    )
    corrected_at = (
        F.when(F.col("correction") == "none", F.col("played_at"))
        .when(F.col("correction") == "zone", played_at_utc)
        .otherwise(F.col("received_at"))
    )
    return (
        with_play_time(with_record(messages))
        .filter(F.col("played_at").isNotNull())
        .select(*MESSAGE_ENVELOPE, *PLAY_FIELDS, correction.alias("correction"))
        .withColumn("corrected_at", corrected_at)
    )
