"""Rankings and alerts that are refreshed after each batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcounts.functions.times import HOUR, MINUTE
from playcounts.operators.counting import (
    CHART_SIZE,
    count_plays,
    merge_partials,
    total_plays,
)
from playcounts.operators.decoding import messages_to_plays
from playcounts.operators.ranking import top_rows, with_rank_and_share
from playcounts.sources.topics import Topic
from playcounts.storage.divisions import by_day, partition_by_hour
from playcounts.storage.scratch import cached, materialize_and_sum
from playcounts.storage.tables import Table
from playcounts.streaming.base import StreamJob


class GenreRankingStream(StreamJob):
    """Maintains the all-time genre ranking; ``new_plays`` counts the plays added by the stream.

    The ranking is seeded with the counts in ``ledger``, which are not added again on restart.
    """

    def __init__(self, topic: Topic, output: str, checkpoint: str, ledger: DataFrame):
        self.ranking = Table(topic.spark, output)
        self._add(
            total_plays(ledger).withColumn("new_plays", F.lit(0)), "starting sums"
        )
        super().__init__(topic, checkpoint, [self.ranking])

    def store(self, messages: DataFrame, batch_id: int) -> None:
        totals = (
            messages_to_plays(messages)
            .groupBy("genre")
            .agg(F.count("*").alias("total_plays"))
        )
        self._add(totals.withColumn("new_plays", F.col("total_plays")), batch_id)

    def _add(self, totals: DataFrame, load_id: int | str) -> None:
        self.ranking.merge(
            totals.withColumn("rank", F.lit(None).cast("int")), self._rank, load_id
        )

    @staticmethod
    def _rank(df: DataFrame) -> DataFrame:
        totals = df.groupBy("genre").agg(
            F.sum("total_plays").alias("total_plays"),
            F.sum("new_plays").alias("new_plays"),
        )
        return with_rank_and_share(totals, "total_plays").select(df.columns)


class HourlyTrackChartStream(StreamJob):
    """Maintains the most played tracks per hour in ``output/charts``.

    Each batch appends counts for all its tracks to ``output/counts``, so a track outside the top N
    can enter the chart later. Both tables are partitioned by hour, and only the affected partitions
    are re-ranked.
    """

    _SCHEMA = "hour_start TIMESTAMP, position INT, track_id STRING, plays BIGINT"

    def __init__(
        self, topic: Topic, output: str, checkpoint: str, size: int = CHART_SIZE
    ):
        self._counts = Table(
            topic.spark, f"{output}/counts", partition_by_hour("hour_start")
        )
        self.charts = Table(
            topic.spark,
            f"{output}/charts",
            partition_by_hour("hour_start"),
            self._SCHEMA,
        )
        self._size = size
        super().__init__(topic, checkpoint, [self._counts, self.charts])

    def store(self, messages: DataFrame, batch_id: int) -> None:
        plays = messages_to_plays(messages).filter(F.col("track_id").isNotNull())
        counts = count_plays(plays, HOUR, keys=["track_id"]).select(
            F.col("window_start").alias("hour_start"), "track_id", "count"
        )
        with cached(counts):
            self._counts.append(counts, batch_id, fold=self._add_up)
            affected_partitions = self._counts.parts_of(counts)
        totals = self._add_up(self._counts.read(affected_partitions))
        sort_order = [F.desc("count"), F.asc("track_id")]
        charts = top_rows(totals, sort_order, self._size, per=["hour_start"]).select(
            "hour_start", "position", "track_id", F.col("count").alias("plays")
        )
        self.charts.replace(charts, affected_partitions, batch_id)

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return merge_partials(counts, ["hour_start", "track_id"])


class SurgeAlertStream(StreamJob):
    """Flags windows in which a genre's share of plays is at least ``factor`` times its baseline.

    Baseline shares are computed from ``archive``, and alerts are written to ``output/alerts``. Each
    batch recomputes the affected daily partitions, which also retracts alerts that later plays have
    invalidated.
    """

    _SCHEMA = "window_start TIMESTAMP, genre STRING, count BIGINT, share DOUBLE, usual_share DOUBLE"

    def __init__(
        self,
        topic: Topic,
        output: str,
        checkpoint: str,
        archive: DataFrame,
        window: int = 10 * MINUTE,
        factor: int = 2,
        min_plays: int = 10,
    ):
        self._counts = Table(topic.spark, f"{output}/counts", by_day("window_start"))
        self.alerts = Table(
            topic.spark, f"{output}/alerts", by_day("window_start"), self._SCHEMA
        )
        baseline = archive.groupBy(F.col("genre").alias("label")).agg(
            F.count("*").alias("archived")
        )
        self._usual, self._archive_size = materialize_and_sum(
            baseline, F.col("archived")
        )
        self._window = window
        self._factor = factor
        self._min_plays = min_plays
        super().__init__(topic, checkpoint, [self._counts, self.alerts])

    def store(self, messages: DataFrame, batch_id: int) -> None:
        counts = count_plays(messages_to_plays(messages), self._window)
        partitions = self._counts.merge(counts, merge_partials, batch_id)
        self.alerts.replace(
            self._surges(self._counts.read(partitions)), partitions, batch_id
        )

    def _surges(self, counts: DataFrame) -> DataFrame:
        count = F.col("count")
        window_total = F.col("in_window")
        baseline_count = F.coalesce("archived", F.lit(0))
        baseline_total = max(1, self._archive_size)
        # Cross-multiply integers so that rounding cannot exclude a share exactly at the threshold.
        is_surge = (
            count.cast("decimal(38)") * baseline_total
            >= window_total.cast("decimal(38)") * baseline_count * self._factor
        )
        return (
            counts.withColumn(
                "in_window", F.sum(count).over(Window.partitionBy("window_start"))
            )
            .filter(count >= self._min_plays)
            .join(self._usual, F.col("genre").eqNullSafe(F.col("label")), "left")
            .filter(is_surge)
            .select(
                "window_start",
                "genre",
                count,
                (count / window_total).alias("share"),
                (baseline_count / baseline_total).alias("usual_share"),
            )
        )
