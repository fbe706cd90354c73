"""Detection of listener and track communities (scenes), which are finer-grained than genres."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.operators.communities import propagate_labels
from playcounts.operators.lookup import Lookup
from playcounts.reports.affinity import get_listener_track_pairs
from playcounts.storage.scratch import materialize


@dataclass(frozen=True)
class ListenerCommunities:
    """Listener-track edges, and the ``community`` and ``degree`` of each listener and track."""

    ties: DataFrame
    listeners: Lookup
    tracks: Lookup


def find_scenes(records: DataFrame) -> ListenerCommunities:
    """Assign each listener, and each track with a listener, to a community by label propagation.

    Each edge counts once regardless of play count, so accounts that loop a track carry no extra
    weight. Genre labels are not used.
    """
    edges = materialize(get_listener_track_pairs(records))
    return ListenerCommunities(edges, *propagate_labels(edges, "user_id", "track_id"))


def list_members(communities: ListenerCommunities) -> DataFrame:
    """Return one row per listener and per track, with its community and membership statistics.

    ``ties`` is the member's degree, and ``ties_in_scene`` counts its intra-community edges.
    ``scene_listeners`` and ``scene_tracks`` give the community's size, and ``cohesion`` is the
    fraction of its members' edges that stay inside it.
    """
    listeners, tracks = (
        vertices.table.select(
            F.col("community").alias("scene_id"),
            F.lit(member_type).alias("member_type"),
            F.col(id_col).alias("member_id"),
            F.col("degree").alias("ties"),
            F.col("inside").alias("ties_in_scene"),
        )
        for vertices, member_type, id_col in (
            (communities.listeners, "listener", "user_id"),
            (communities.tracks, "track", "track_id"),
        )
    )
    members = materialize(listeners.union(tracks))
    community_stats = members.groupBy("scene_id").agg(
        F.count("*").alias("members"),
        F.count_if(F.col("member_type") == "listener").alias("scene_listeners"),
        F.count_if(F.col("member_type") == "track").alias("scene_tracks"),
        (F.sum("ties_in_scene") / F.sum("ties")).alias("cohesion"),
    )
    return (
        Lookup(community_stats, "scene_id", weight="members")
        .join(members)
        .drop("members")
    )


def modularity(members: DataFrame) -> float | None:
    """Return the fraction of intra-community edges minus the fraction expected by chance."""

    def sum_for_type(col_name: str, member_type: str) -> Column:
        return F.sum(
            F.when(F.col("member_type") == member_type, F.col(col_name)).otherwise(0.0)
        )

    internal_edges, degree_product_sum, total_edges = (
        members.groupBy("scene_id")
        .agg(
            sum_for_type("ties_in_scene", "listener").alias("inside"),
            sum_for_type("ties", "listener").alias("of_listeners"),
            sum_for_type("ties", "track").alias("of_tracks"),
        )
        .agg(
            F.sum("inside"),
            F.sum(F.col("of_listeners") * F.col("of_tracks")),
            F.sum("of_tracks"),
        )
        .first()
    )
    return (
        internal_edges / total_edges - degree_product_sum / total_edges**2
        if total_edges
        else None
    )
