"""Track similarity by shared listeners, and listener similarity by shared tracks."""

from pyspark.sql import DataFrame

from playcounts.operators.similarity import find_top_k_similar_sets, find_similar_pairs


def get_listener_track_pairs(records: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``user_id`` and ``track_id``."""
    return records.select("user_id", "track_id").dropna().distinct()


def find_similar_tracks(
    records: DataFrame, count: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each track's most similar tracks by Jaccard similarity of their full listener sets."""
    track_listeners = get_listener_track_pairs(records).toDF("item", "set_id")
    return find_top_k_similar_sets(track_listeners, count, min_shared).toDF(
        "track_id", "position", "similar_track_id", "shared_listeners", "jaccard"
    )


def find_similar_listeners(
    records: DataFrame, threshold: float = 0.5, min_tracks: int = 10
) -> DataFrame:
    """Return pairs of accounts with highly similar track sets, a pattern typical of play farms."""
    listener_tracks = get_listener_track_pairs(records).toDF("set_id", "item")
    return find_similar_pairs(listener_tracks, threshold, min_tracks).toDF(
        "user_a", "user_b", "shared_tracks", "jaccard"
    )
