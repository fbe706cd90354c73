"""Track genre classification based on a track's listeners and the other tracks they play."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.operators.lookup import Lookup
from playcounts.reports.affinity import get_listener_track_pairs
from playcounts.reports.record_quality import get_most_frequent_genres
from playcounts.schemas import GENRES
from playcounts.storage.scratch import materialize, materialize_and_sum

# Pseudocount, in tracks, that smooths each listener's genre distribution towards the prior.
_SMOOTHING_TRACKS = 2


def predict_genres(
    records: DataFrame, genres: Sequence[str] = GENRES, held_out: Column | None = None
) -> DataFrame:
    """Return each track's ``known_genre``, if any, and a ``predicted_genre`` from ``genres``.

    Uses naive Bayes with listeners as features. Each listener contributes a lift per genre: its
    share of their other tracks relative to the prior. A track without listeners gets the most
    common genre.

    ``held_out`` is a condition on ``track_id``. The labels of matching tracks are hidden from the
    model, so they can be evaluated with ``held_out_accuracy``.
    """
    if not genres:
        raise ValueError("there are no genres to choose from")
    tracks = Lookup(
        get_most_frequent_genres(records, genres).select(
            "track_id",
            F.col("usual_genre").alias("known_genre"),
            (F.lit(False) if held_out is None else held_out).alias("held_out"),
            "plays",
        ),
        "track_id",
        weight="plays",
    )
    label = F.when(~F.col("held_out"), F.col("known_genre")).alias("label")
    genre_indicators = [
        F.col("label").eqNullSafe(genre).cast("int") for genre in genres
    ]
    edges, *genre_totals = materialize_and_sum(
        tracks.join(get_listener_track_pairs(records)).select(
            "user_id", "track_id", label
        ),
        *genre_indicators
    )
    priors = [(total + 1) / (sum(genre_totals) + len(genres)) for total in genre_totals]

    listener_profiles = edges.groupBy("user_id").agg(
        F.array(*map(F.sum, genre_indicators)).alias("taste"),
        F.count("*").alias("tracks"),
    )

    def log_odds(genre_idx: int) -> Column:
        leave_one_out_count = F.col("taste")[genre_idx] - genre_indicators[genre_idx]
        lift = leave_one_out_count / priors[genre_idx] + _SMOOTHING_TRACKS
        return F.sum(F.log(lift)) + F.log(F.lit(priors[genre_idx]))

    genre_scores = [
        F.struct(log_odds(genre_idx).alias("odds"), F.lit(genre).alias("genre"))
        for genre_idx, genre in enumerate(genres)
    ]
    predictions = (
        Lookup(listener_profiles, "user_id", weight="tracks")
        .join(edges)
        .groupBy("track_id")
        .agg(F.array_max(F.array(*genre_scores))["genre"].alias("guess"))
    )
    most_common_genre = F.lit(genres[priors.index(max(priors))])
    return materialize(
        tracks.table.join(predictions, "track_id", "left").select(
            "track_id",
            "known_genre",
            "held_out",
            F.coalesce("guess", most_common_genre).alias("predicted_genre"),
        )
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on held-out tracks that have a known genre."""
    is_correct = (F.col("predicted_genre") == F.col("known_genre")).cast("int")
    return predictions.filter("held_out").agg(F.avg(is_correct)).first()[0]
