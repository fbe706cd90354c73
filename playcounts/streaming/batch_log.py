"""Play counts in small fixed-size batches, with a log of per-batch metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.functions.times import MINUTE, floor_div, period_start, plus_seconds
from playcounts.operators.decoding import REJECT_SCHEMA, reject_struct, decode_messages
from playcounts.operators.ranking import with_row_number, with_running_total
from playcounts.schemas import COUNT_FIELDS, COUNT_SCHEMA
from playcounts.sources.topics import ARRIVAL_ORDER, Topic
from playcounts.storage.batches import BatchFolder
from playcounts.storage.scratch import cached, materialize, materialize_and_sum, release
from playcounts.streaming.base import StreamJob

MESSAGES_PER_BATCH = 10


class BatchLogStream(StreamJob):
    """Counts plays in logical batches of ``size`` messages and logs each to ``output/log``.

    Batches follow arrival order. A Spark job per batch would be mostly overhead, so each load (the
    messages the stream ingests at once) is split and aggregated together. Any remainder forms a
    partial batch, so the stream's batch size should be a multiple of ``size``. Counts are written
    to ``output/results`` as CSV, and invalid messages to ``output/quarantine``.
    """

    _LOG_SCHEMA = (
        "batch_no BIGINT, messages BIGINT, plays BIGINT, rejected BIGINT, result_rows BIGINT, "
        "first_window TIMESTAMP, last_window TIMESTAMP, last_received_at TIMESTAMP, "
        "total_plays BIGINT"
    )

    def __init__(
        self, topic: Topic, output: str, checkpoint: str, size: int = MESSAGES_PER_BATCH
    ):
        if size < 1:
            raise ValueError("a batch holds at least one message")
        spark = topic.spark
        self.results = BatchFolder(
            spark, f"{output}/results", COUNT_SCHEMA, "csv", key="load"
        )
        self.quarantine = BatchFolder(
            spark, f"{output}/quarantine", REJECT_SCHEMA, key="load"
        )
        self._log = BatchFolder(spark, f"{output}/log", self._LOG_SCHEMA, key="load")
        self._size = size
        self._totals_before: dict[int, tuple[int, int]] = {0: (0, 0)}
        super().__init__(topic, checkpoint, [self.results, self.quarantine, self._log])

    def log(self) -> DataFrame:
        """Return one row per batch, numbered from 1, with a running total in ``total_plays``."""
        return self._log.read().drop("load")

    def store(self, messages: DataFrame, batch_id: int) -> None:
        prior_batches, prior_plays = self._totals_before.get(batch_id) or self._logged(
            batch_id
        )
        window_start = period_start("played_at", MINUTE).alias("window_start")
        decoded = decode_messages(messages).select(
            *ARRIVAL_ORDER, window_start, "genre", reject_struct()
        )
        is_valid = F.col("reject").isNull()
        with cached(decoded):
            ordered = decoded.orderBy(*ARRIVAL_ORDER)
            indexed, message_count, play_count = materialize_and_sum(
                ordered.withColumn("mark", F.monotonically_increasing_id()),
                F.lit(1),
                is_valid.cast("int"),
            )
        batch_no = floor_div(F.col("row_no"), self._size) + prior_batches + 1
        aggregated = materialize(
            with_row_number(indexed, "mark")
            .groupBy(batch_no.alias("batch_no"), "window_start", "genre", "reject")
            .agg(F.count("*").alias("count"), F.max("received_at").alias("received_at"))
            .withColumn("window_end", plus_seconds("window_start", MINUTE))
        )
        self.results.add(batch_id, aggregated.filter(is_valid).select(*COUNT_FIELDS))
        self.quarantine.add(batch_id, aggregated.filter(~is_valid).select("reject.*"))
        self._log.add(batch_id, _build_log_entries(aggregated, is_valid, prior_plays))
        release(indexed, aggregated)
        totals = (
            prior_batches - (-message_count // self._size),
            prior_plays + play_count,
        )
        self._totals_before = {batch_id + 1: totals}

    def _logged(self, load_id: int) -> tuple[int, int]:
        """Recover the batch and play totals before ``load_id`` from the log after a restart."""
        prior_entries = self._log.read().filter(F.col("load") < load_id)
        batch_count, play_count = prior_entries.agg(
            F.max("batch_no"), F.max("total_plays")
        ).first()
        return batch_count or 0, play_count or 0


def _build_log_entries(
    aggregated: DataFrame, is_valid: Column, prior_plays: int
) -> DataFrame:
    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    entries = aggregated.groupBy("batch_no").agg(
        F.sum("count").alias("messages"),
        count_messages_if(is_valid).alias("plays"),
        count_messages_if(~is_valid).alias("rejected"),
        F.count_if(is_valid).alias("result_rows"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.max("received_at").alias("last_received_at"),
    )
    entries_with_totals = with_running_total(
        entries, "batch_no", F.col("plays"), "total_plays"
    )
    return entries_with_totals.withColumn(
        "total_plays", F.col("total_plays") + prior_plays
    )
