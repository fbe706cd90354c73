"""Work along the time axis of each listener or genre.

A window over a listener takes a single shuffle, but would put all plays of a shared account into
one task. The time of such hot listeners is cut into slots instead. Only a row or two per slot ever
meet per listener, and their number follows the calendar, not the number of plays.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcounts.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
    plus_seconds,
)
from playcounts.operators.decoding import records_to_plays
from playcounts.operators.frequent import count_keys, split_hot_keys, estimate_num_tasks

# Silence of more than this ends a session, and parts two plays that follow each other.
SESSION_GAP = 30 * MINUTE

# Four weeks of one account's plays spread over some 40,000 slots of this length.
SLOT_SECONDS = MINUTE

Transform = Callable[[DataFrame], DataFrame]
SlotTransform = Callable[[DataFrame, int], DataFrame]


def transform_per_listener(
    records: DataFrame, whole: Transform, in_slots: SlotTransform
) -> DataFrame:
    """Apply ``whole`` to the plays of ordinary listeners, and ``in_slots`` to those of hot ones.

    ``whole`` gets its plays partitioned by listener, over more tasks the more plays there are.
    ``in_slots`` is given that number of tasks too.
    """
    heard = records.filter(F.col("user_id").isNotNull())
    counted = count_keys(heard, "user_id")
    ordinary, hot = split_hot_keys(heard, "user_id", counted)
    tasks = estimate_num_tasks(heard, counted)
    result = whole(records_to_plays(ordinary).repartition(tasks, "user_id"))
    return (
        result
        if hot is None
        else result.unionByName(in_slots(records_to_plays(hot), tasks))
    )


def _is_within_gap(earlier: Column, later: Column, gap: int) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier) <= gap * MICROS_PER_SECOND


def assign_overlapping_slots(
    rows: DataFrame, instant: str, slot: int, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add ``slot``, and copy rows into the neighbouring slots whose rows need to see them.

    A frame that reaches so many seconds back or ahead can then be partitioned by slot. ``is_copy``
    marks the rows to drop afterwards.
    """
    first = period_number(plus_seconds(instant, -look_ahead), slot)
    last = period_number(plus_seconds(instant, look_back), slot)
    return rows.withColumn("slot", F.explode(F.sequence(first, last))).withColumn(
        "is_copy", F.col("slot") != period_number(instant, slot)
    )


def with_previous_play(
    records: DataFrame, fields: Sequence[str], gap: int = SESSION_GAP
) -> DataFrame:
    """Each different play of a listener, with the one before it as the struct ``previous``.

    Plays are told apart, and ordered, by ``played_at`` and then by ``fields``. ``previous`` is null
    if the listener had been silent for more than ``gap`` seconds.
    """
    order = ["played_at", *fields]
    play = F.struct(*order)
    in_time = Window.partitionBy("user_id").orderBy(*order)

    def whole(plays: DataFrame) -> DataFrame:
        linked = plays.select(
            "user_id", *order, F.lag(play).over(in_time).alias("previous")
        )
        return linked.filter(~F.col("previous").eqNullSafe(play))

    def in_slots(plays: DataFrame, _tasks: int) -> DataFrame:
        in_slot = Window.partitionBy("user_id", "slot").orderBy(*order)
        linked = (
            plays.select("user_id", *order)
            .distinct()
            .withColumn("slot", period_number("played_at", SLOT_SECONDS))
            .withColumn("previous", F.lag(play).over(in_slot))
            .withColumn("next_at", F.lead("played_at").over(in_slot))
        )
        # The first play of a slot follows the last play of an earlier slot.
        at_edge = F.col("previous").isNull() | F.col("next_at").isNull()
        across_slots = F.coalesce("previous", F.lag(play).over(in_time))
        edges = linked.filter(at_edge).withColumn("previous", across_slots)
        return linked.filter(~at_edge).unionByName(edges).drop("slot", "next_at")

    is_near = _is_within_gap(F.col("previous.played_at"), F.col("played_at"), gap)
    return transform_per_listener(records, whole, in_slots).withColumn(
        "previous", F.when(is_near, F.col("previous"))
    )


def with_next_start(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Each different play of a listener, with ``next_at``: the start of the next later one.

    Plays are told apart by ``played_at`` and the ``fields``.
    """
    play = ["user_id", "played_at", *fields]

    def next_start(*per: str) -> Column:
        backwards = Window.partitionBy(*per).orderBy(F.unix_micros("played_at").desc())
        return F.min("played_at").over(
            backwards.rangeBetween(Window.unboundedPreceding, -1)
        )

    def whole(plays: DataFrame) -> DataFrame:
        return (
            plays.select(play).distinct().withColumn("next_at", next_start("user_id"))
        )

    def in_slots(plays: DataFrame, tasks: int) -> DataFrame:
        slotted = plays.select(
            *play, period_number("played_at", SLOT_SECONDS).alias("slot")
        )
        # Both sides of the join take whole plays from this shuffle, so it runs only once.
        spread = slotted.repartition(tasks, "user_id", "slot")
        following = F.lead("opening.played_at").over(
            Window.partitionBy("user_id").orderBy("slot")
        )
        slots = (
            spread.groupBy("slot", "user_id")
            .agg(F.min(F.struct("played_at", *fields)).alias("opening"))
            .withColumn("next_opening", following)
        )
        different = spread.distinct().join(slots, ["user_id", "slot"], "left")
        next_at = F.coalesce(next_start("user_id", "slot"), "next_opening")
        return different.select(*play, next_at.alias("next_at"))

    return transform_per_listener(records, whole, in_slots)


def assign_run_numbers(
    spans: DataFrame, per: Sequence[str], start: str, end: str, gap: int
) -> DataFrame:
    """Add ``run_no``, from 1: a key's spans share it if no pause over ``gap`` seconds parts them.

    Spans may overlap. One task takes all spans of a key, so those of a hot key must be summaries,
    of which there is a bounded number per slot of time.
    """
    in_time = Window.partitionBy(*per).orderBy(start, end)
    reached = F.max(end).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens_run = F.when(_is_within_gap(reached, F.col(start), gap), 0).otherwise(1)
    return (
        spans.withColumn("opens_run", opens_run)
        .withColumn("run_no", F.sum("opens_run").over(in_time))
        .drop("opens_run")
    )


def session_slot(gap: int) -> Column:
    """A play's ``slot``: the longest in which a listener's plays surely belong to one session.

    With the default gap, even a listener who never pauses has only 48 a day.
    """
    return period_number("played_at", gap).alias("slot")


def session_aggregates() -> list[Column]:
    """Aggregates that give a group of plays its first and last play time, and its size."""
    return [
        F.min("played_at").alias("session_start"),
        F.max("played_at").alias("session_end"),
        F.count("*").alias("plays"),
    ]


def build_partial_sessions(plays: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """The ``session_extent`` of each listener's plays in each ``session_slot``."""
    heard = plays.filter(F.col("user_id").isNotNull())
    return heard.groupBy("user_id", session_slot(gap)).agg(*session_aggregates())


def merge_sessions(pieces: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Put pieces of sessions, or sessions and new pieces, together into whole sessions."""
    return (
        assign_run_numbers(pieces, ["user_id"], "session_start", "session_end", gap)
        .groupBy("user_id", "run_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("plays").alias("plays"),
        )
        .drop("run_no")
    )
