"""Machine learning models.

Evaluation metrics are logged and attached as metadata to one column of each model's result, e.g.
``result.schema["risk"].metadata``. This metadata is preserved when the result is written to
Parquet.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcounts.functions.times import instant_literal
from playcounts.models import (
    forecast,
    lapse,
    recommender,
    scenes,
    segments,
    track_genre,
)
from playcounts.operators.decoding import records_to_plays
from playcounts.sources.datasets import read_genre_list, read_records
from playcounts.storage.folders import write_once
from playcounts.storage.scratch import create_scratch_folder

log = logging.getLogger(__name__)

# Train/test split: models are trained on plays before this timestamp and evaluated on the rest.
CUTOFF = datetime(2025, 10, 27, tzinfo=UTC)


def _with_metrics_metadata(
    df: DataFrame, column: str, **metrics: float | None
) -> DataFrame:
    log.info("Quality of %s: %s", column, metrics)
    return df.withMetadata(column, metrics)


def discover_listening_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listener and track to a scene (a community in the listener-track graph)."""
    members = scenes.list_members(scenes.find_scenes(read_records(spark, data_dir)))
    return _with_metrics_metadata(
        members, "scene_id", modularity=scenes.modularity(members)
    )


def recommend_tracks(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten tracks to each listener, excluding those they played before the cutoff."""
    plays = records_to_plays(read_records(spark, data_dir))
    is_train = F.col("played_at") < instant_literal(cutoff)
    recommendations = recommender.suggest(plays.filter(is_train))
    hit_rate, popular_hit_rate = recommender.hit_rates(
        recommendations, plays.filter(~is_train)
    )
    return _with_metrics_metadata(
        recommendations.personal,
        "score",
        hit_rate=hit_rate,
        popular_hit_rate=popular_hit_rate,
    )


def listener_taste_segments(
    spark: SparkSession, data_dir: str, summary_path: str | None = None
) -> DataFrame:
    """Cluster listeners into eight segments by their genre distribution.

    Each segment's size and mean distribution are written to ``summary_path``, which must be a new
    directory and defaults to a scratch location.
    """
    genres = read_genre_list(spark, data_dir)
    segmentation = segments.segment_listeners(read_records(spark, data_dir), genres)
    summary_path = summary_path or f"{create_scratch_folder(spark, 'segments')}/summary"
    write_once(segmentation.segments, summary_path)
    log.info("The size and mean mix of each segment are in %s", summary_path)
    return segmentation.listeners


def forecast_hourly_genre_plays(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return hourly forecast and actual plays per listed genre for the week after the cutoff."""
    plays = records_to_plays(read_records(spark, data_dir))
    predictions = forecast.forecast_week(
        plays, cutoff, read_genre_list(spark, data_dir)
    )
    error, baseline_error = forecast.forecast_errors(predictions)
    return _with_metrics_metadata(
        predictions, "forecast", absolute_error=error, baseline_error=baseline_error
    )


def predict_listener_lapse(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each recent listener's risk of churn (no plays in the week after the cutoff)."""
    predictions = lapse.predict_churn(
        records_to_plays(read_records(spark, data_dir)), cutoff
    )
    return _with_metrics_metadata(
        predictions, "risk", area_under_roc=lapse.roc_auc(predictions)
    )


def predict_track_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every track, holding out those whose ID ends in 0 for evaluation."""
    predictions = track_genre.predict_genres(
        read_records(spark, data_dir),
        read_genre_list(spark, data_dir),
        held_out=F.col("track_id").endswith("0"),
    )
    accuracy = track_genre.held_out_accuracy(predictions)
    return _with_metrics_metadata(
        predictions, "predicted_genre", held_out_accuracy=accuracy
    )
