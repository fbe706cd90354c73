"""Reports based on the track transition graph.

A transition (a "move" in column names) is a play that follows the same listener's play of a
different track within the session gap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcounts.operators.graph import connected_components, page_rank
from playcounts.operators.lookup import Lookup
from playcounts.operators.timeline import with_previous_play
from playcounts.storage.scratch import materialize


def _build_transition_graph(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes with ``plays`` and ``moves_in``, and edges weighted by transition count."""
    prev_track = F.col("previous.track_id")
    pair_counts = materialize(
        with_previous_play(records.filter(F.col("track_id").isNotNull()), ["track_id"])
        .groupBy(
            F.nullif(prev_track, F.col("track_id")).alias("source"),
            F.col("track_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    is_transition = F.col("source").isNotNull()
    tracks = pair_counts.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("plays"),
        F.sum(F.when(is_transition, F.col("weight")).otherwise(0)).alias("moves_in"),
    )
    return tracks, pair_counts.filter(is_transition)


def compute_track_pagerank(
    records: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each track's PageRank in the transition graph."""
    tracks, transitions = _build_transition_graph(records)
    ranked = page_rank(tracks, transitions, iterations, damping)
    return ranked.select(F.col("node").alias("track_id"), "score", "moves_in")


def find_sequence_groups(
    records: DataFrame, min_transitions: int = 2, max_plays_per_transition: int = 10
) -> DataFrame:
    """Infer albums and playlists as connected components of frequent track transitions.

    Two tracks are linked if their transitions, summed over both directions, number at least
    ``min_transitions`` and at least one per ``max_plays_per_transition`` plays of each track.
    A group's id is its smallest track id.
    """
    tracks, transitions = _build_transition_graph(records)
    tracks = Lookup(tracks, "node", weight="plays")
    endpoints = ("source", "target")
    edges = (
        transitions.groupBy(
            F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
        )
        .agg(F.sum("weight").alias("moves"))
        .filter(F.col("moves") >= min_transitions)
    )
    for endpoint in endpoints:
        edges = tracks.join(
            edges, columns={"node": endpoint, "plays": f"{endpoint}_plays"}
        )
        edges = edges.filter(
            F.col("moves") * max_plays_per_transition >= F.col(f"{endpoint}_plays")
        )

    components = materialize(connected_components(edges))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    memberships = Lookup(groups, "component", weight="group_size").join(components)
    return tracks.table.join(memberships, "node", "left").select(
        F.col("node").alias("track_id"),
        F.coalesce("group_id", "node").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
