"""Maintenance jobs for the ledger of partial counts and its derived tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcounts.errors import ReconciliationError
from playcounts.functions.times import HOUR, MINUTE, instant_literal, period_start
from playcounts.operators.counting import count_plays, counts_per_period, total_plays
from playcounts.operators.decoding import messages_to_plays
from playcounts.schemas import COUNT_FIELDS, COUNT_KEY
from playcounts.storage.divisions import by_day
from playcounts.storage.folders import write_once
from playcounts.storage.tables import Validator, Table


def genre_totals_check(source: DataFrame) -> Validator:
    """Return a validator that reconciles the written per-genre totals against the source."""

    def validate_totals(written: DataFrame) -> None:
        negated_source = source.select("genre", (-F.col("count")).alias("count"))
        deltas = total_plays(
            written.select("genre", "count").unionByName(negated_source)
        )
        for genre, delta in deltas.filter(F.col("total_plays") != 0).take(1):
            raise ReconciliationError(
                f"the total of genre {genre!r} changed by {delta}"
            )

    return validate_totals


def compact_ledger(ledger: DataFrame, path: str) -> Table:
    """Overwrite the table at ``path`` with one aggregated count per window and genre.

    ``partials`` holds the number of ledger rows merged into each output row.
    """
    merged = ledger.groupBy(*COUNT_KEY).agg(
        F.sum("count").alias("count"), F.count("*").alias("partials")
    )
    table = Table(ledger.sparkSession, path)
    table.replace(merged, check=genre_totals_check(ledger))
    return table


def drop_replayed_rows(ledger: DataFrame, path: str) -> DataFrame:
    """Write the ledger to a new directory, deduplicating rows replayed after a restart.

    A batch has one row per window and genre, so identical rows are replays, counted in ``copies``.
    """
    deduplicated = ledger.groupBy("batch_id", *COUNT_FIELDS).agg(
        F.count("*").alias("copies")
    )
    return write_once(deduplicated, path)


def downsample(counts: DataFrame, cutoff: datetime, path: str) -> Table:
    """Write counts at hourly grain before the cutoff and at minute grain from then on.

    Only complete hours are rolled up, so windows never overlap. ``path`` may point to the table
    that ``counts`` is read from.
    """
    is_before_cutoff = F.col("window_start") < period_start(
        instant_literal(cutoff), HOUR
    )
    window_start = F.when(
        is_before_cutoff, period_start("window_start", HOUR)
    ).otherwise(period_start("window_start", MINUTE))
    duration = F.when(is_before_cutoff, HOUR).otherwise(MINUTE)
    downsampled = (
        counts.groupBy(window_start.alias("window_start"), "genre")
        .agg(F.sum("count").alias("count"))
        .select(
            F.when(is_before_cutoff, "hour").otherwise("minute").alias("grain"),
            "window_start",
            F.timestamp_seconds(F.unix_seconds("window_start") + duration).alias(
                "window_end"
            ),
            "genre",
            "count",
        )
    )
    table = Table(counts.sparkSession, path)
    table.replace(downsampled, check=genre_totals_check(counts))
    return table


class MinuteCounts:
    """An incrementally loaded table of play counts, with one row per minute and genre."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, by_day("window_start"))

    def start_from(self, ledger: DataFrame) -> None:
        """Initialize the table from a ledger if the table does not exist yet."""
        if not self.table.exists():
            self.table.replace(
                self._as_rows(counts_per_period(ledger, MINUTE), load=None)
            )

    def add_messages(self, messages: DataFrame, load: str) -> None:
        """Upsert the messages' play counts, adding to existing totals. Skips already applied loads."""
        if self.table.has_applied(load):
            return
        is_current_load = F.col("load") == load

        def merge_counts(df: DataFrame) -> DataFrame:
            def get_latest_value(column: str) -> Column:
                return F.coalesce(
                    F.max(F.when(is_current_load, F.col(column))), F.max(column)
                )

            return df.groupBy("window_start", "genre").agg(
                F.sum("count").alias("count"),
                get_latest_value("load").alias("load"),
                get_latest_value("added").alias("added"),
                ((F.count("*") == 1) & F.bool_and("inserted")).alias("inserted"),
            )

        self.table.merge(
            self._as_rows(count_plays(messages_to_plays(messages)), load),
            merge_counts,
            load,
        )

    def effect_of(self, load: str) -> DataFrame:
        """Return all rows with the change made by ``load``, which must be the latest load."""
        is_changed = F.col("load") == load
        action = F.when(is_changed & F.col("inserted"), "inserted").when(
            is_changed, "updated"
        )
        return self.table.read().select(
            "window_start",
            "genre",
            "count",
            F.when(is_changed, F.col("added")).otherwise(0).alias("added"),
            action.otherwise("kept").alias("action"),
        )

    @staticmethod
    def _as_rows(counts: DataFrame, load: str | None) -> DataFrame:
        """Add audit columns: the last load to change the row, its count delta, and an insert flag."""
        return counts.select(
            "window_start",
            "genre",
            "count",
            F.lit(load).cast("string").alias("load"),
            F.col("count").alias("added"),
            F.lit(True).alias("inserted"),
        )
