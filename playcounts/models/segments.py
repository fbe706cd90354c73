"""Listener segmentation by genre mix."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.operators.ranking import top_rows
from playcounts.schemas import GENRES
from playcounts.storage.scratch import materialize, materialize_and_sum

SEGMENTS = 8


class Segmentation(NamedTuple):
    listeners: DataFrame
    """``user_id``, ``plays``, ``segment`` and the ``distance`` to the segment's mean mix."""

    segments: DataFrame
    """``segment``, its number of ``listeners``, and their ``mean_mix`` as a map by genre."""


def segment_listeners(
    records: DataFrame,
    genres: Sequence[str] = GENRES,
    count: int = SEGMENTS,
    seed: int = 0,
) -> Segmentation:
    """Cluster listeners with k-means by the share of each listed genre in their plays.

    Listeners with identical genre mixes share a segment. Produces ``count`` segments, unless there
    are fewer distinct mixes.
    """
    genre_shares = [
        F.count_if(F.col("genre") == genre) / F.count("*") for genre in genres
    ]
    listeners = materialize(
        records.filter(F.col("user_id").isNotNull() & F.col("genre").isin(*genres))
        .groupBy("user_id")
        .agg(F.count("*").alias("plays"), _vector(genre_shares).alias("mix"))
    )
    mixes, num_mixes = materialize_and_sum(listeners.groupBy("mix").count(), F.lit(1))
    if num_mixes > count:
        assignments = _assign_kmeans_clusters(listeners, mixes, count, seed)
    else:
        ranked_mixes = top_rows(mixes, [F.asc("mix")], count)
        segment_ids = ranked_mixes.select(
            "mix", (F.col("position") - 1).alias("segment")
        )
        assignments = listeners.join(F.broadcast(segment_ids), "mix")
    assignments, centroids = fill_empty_segments(
        assignments, min(count, num_mixes), len(genres)
    )

    mean_mix = F.map_from_arrays(F.lit(list(genres)).cast("array<string>"), "centre")
    return Segmentation(
        _with_distance(assignments, centroids).select(
            "user_id", "plays", "segment", "distance"
        ),
        centroids.select("segment", "listeners", mean_mix.alias("mean_mix")),
    )


def fill_empty_segments(
    assignments: DataFrame, count: int, width: int
) -> tuple[DataFrame, DataFrame]:
    """Fill each segment that k-means left empty with the mix farthest from its current centroid.

    Returns the listener assignments and the centroid (``centre``) of each of the ``count`` segments.
    """
    centroids = _compute_centroids(assignments, width)
    non_empty_segments = {
        row.segment for row in centroids.select("segment").take(count)
    }
    for empty_segment in sorted(set(range(count)) - non_empty_segments):
        farthest = (
            _with_distance(assignments, centroids)
            .orderBy(F.desc("distance"), "mix")
            .first()
        )
        should_reassign = F.col("mix") == F.lit(farthest.mix)
        assignments = assignments.withColumn(
            "segment",
            F.when(should_reassign, empty_segment).otherwise(F.col("segment")),
        )
        centroids = _compute_centroids(assignments, width)
    return assignments, centroids


def _vector(elements: list[Column]) -> Column:
    return F.array(*elements).cast("array<double>")


def _assign_kmeans_clusters(
    listeners: DataFrame, mixes: DataFrame, count: int, seed: int
) -> DataFrame:
    """Fit k-means on the distinct mixes, weighted by listener count, and assign each listener."""
    features = array_to_vector(F.col("mix"))
    kmeans = KMeans(
        k=count, seed=seed, weightCol="count", predictionCol="segment", tol=1e-3
    )
    model = kmeans.fit(mixes.withColumn("features", features))
    return model.transform(listeners.withColumn("features", features)).drop("features")


def _compute_centroids(assignments: DataFrame, width: int) -> DataFrame:
    centroid = _vector([F.avg(F.col("mix")[i]) for i in range(width)]).alias("centre")
    return materialize(
        assignments.groupBy("segment").agg(F.count("*").alias("listeners"), centroid)
    )


def _with_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    squared_diffs = F.zip_with("mix", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids), "segment").withColumn(
        "distance", distance
    )
