"""Track recommendations based on what others in a listener's community play."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.models.scenes import ListenerCommunities, find_scenes
from playcounts.operators.lookup import Lookup
from playcounts.operators.ranking import enumerate_rows, top_rows
from playcounts.reports.affinity import get_listener_track_pairs
from playcounts.session import get_shuffle_partitions
from playcounts.storage.scratch import materialize, release

NUM_RECOMMENDATIONS = 10

# Maximum total listener degree of a small community, whose track ranking fits in a single row.
SMALL_SCENE_TIES = 100_000

_EDGES_PER_TASK = 500_000
_CHART_ENTRIES_PER_ROW = 4_096


class Recommendations(NamedTuple):
    """Two DataFrames with ``user_id``, ``position``, ``track_id`` and ``score``."""

    personal: DataFrame
    popular: DataFrame


class HitRates(NamedTuple):
    """The fraction of listeners who later played at least one of their recommended tracks."""

    personal: float | None
    popular: float | None


def suggest(history: DataFrame, count: int = NUM_RECOMMENDATIONS) -> Recommendations:
    """Recommend each listener's top ``count`` unplayed tracks, or all of them if there are fewer.

    A track's personal score is the number of listeners in the community who play it, plus its share
    of all listeners. That share is below 1, so it breaks ties and acts as a fallback when the
    community has no candidates left. The popular list is the baseline and ranks by share alone.

    Every track is eligible, but no cross join is needed: a listener with n played tracks needs only
    the top n + ``count`` entries of a ranking.
    """
    communities = find_scenes(history)
    listeners = communities.listeners
    community_sizes = listeners.table.groupBy("community").agg(
        F.sum("degree").alias("volume"), F.count("*").alias("members")
    )
    with_sizes = materialize(
        listeners.join_summary(listeners.table, community_sizes, "community", "members")
    )
    is_small = F.col("volume") <= SMALL_SCENE_TIES
    small_community_listeners, large_community_listeners = (
        with_sizes.filter(condition).select("user_id", "community", "degree")
        for condition in (is_small, ~is_small)
    )
    recs = _recommend_for_small_communities(
        communities, small_community_listeners, count
    )
    if not large_community_listeners.isEmpty():
        large_recs = _recommend_for_large_communities(
            communities,
            Lookup(large_community_listeners, "user_id", weight="degree"),
            count,
        )
        recs = Recommendations(
            *(left.union(right) for left, right in zip(recs, large_recs))
        )
    release(with_sizes)
    return recs


def _popularity_score(communities: ListenerCommunities) -> Column:
    return F.col("degree") / (communities.listeners.key_count + 1)


def _recommend_for_small_communities(
    communities: ListenerCommunities, listeners: DataFrame, count: int
) -> Recommendations:
    """Filter played tracks out of both rankings within a row, to avoid shuffling candidates."""
    parallelism = listeners.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(communities.listeners.total_weight / _EDGES_PER_TASK), parallelism
    )
    played_tracks = materialize(
        communities.ties.repartition(num_partitions, "user_id")
        .join(listeners.hint("merge"), "user_id")
        .groupBy("user_id", "community")
        .agg(F.collect_list("track_id").alias("played"))
    )

    def collect_ranking(score: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.struct((-score).alias("deficit"), "track_id"))
        )

    edges = played_tracks.select("community", F.explode("played").alias("track_id"))
    community_rankings = (
        communities.tracks.join(edges, columns={"degree": "degree"})
        .repartition(num_partitions, "community")
        .groupBy("community", "track_id", "degree")
        .count()
        .groupBy("community")
        .agg(
            collect_ranking(F.col("count") + _popularity_score(communities)).alias(
                "chart"
            )
        )
    )
    max_candidates = (listeners.agg(F.max("degree")).first()[0] or 0) + count
    top_tracks = communities.tracks.table.orderBy(F.desc("degree"), "track_id").limit(
        max_candidates
    )
    global_ranking = top_tracks.agg(
        collect_ranking(_popularity_score(communities))
    ).scalar()

    num_candidates = F.array_size("played") + count
    candidate_lists = [
        F.struct(
            F.lit("personal").alias("list"), F.concat("own", "overall").alias("offers")
        ),
        F.struct(F.lit("popular").alias("list"), F.col("overall").alias("offers")),
    ]
    unplayed = F.slice(F.array_except("offered", "played"), 1, count)
    negated_score = F.element_at(
        "deficit", F.array_position("offered", F.col("track_id")).cast("int")
    )
    recs = materialize(
        played_tracks.repartition(num_partitions, "community")
        .join(community_rankings.hint("merge"), "community")
        .withColumns(
            {
                "own": F.slice("chart", 1, num_candidates),
                "overall": F.slice(global_ranking, 1, num_candidates),
            }
        )
        .select("user_id", "played", F.inline(F.array(*candidate_lists)))
        .withColumns(
            {"offered": F.col("offers.track_id"), "deficit": F.col("offers.deficit")}
        )
        .select("*", F.posexplode(unplayed).alias("place", "track_id"))
        .withColumns({"position": F.col("place") + 1, "score": -negated_score})
        .select("list", "user_id", "position", "track_id", "score")
    )
    release(played_tracks)
    return Recommendations(
        *(
            recs.filter(F.col("list") == name).drop("list")
            for name in Recommendations._fields
        )
    )


def _recommend_for_large_communities(
    communities: ListenerCommunities, listeners: Lookup, count: int
) -> Recommendations:
    """Recommend using one row per ranking entry, so no task holds a whole community or listener."""
    edges = materialize(
        listeners.join(communities.ties, columns={"community": "chart"})
    )
    listener_counts = edges.groupBy("chart", "track_id").count()
    global_entries = communities.tracks.table.select(
        F.lit(None).alias("chart"), "track_id", F.lit(0).alias("count"), "degree"
    )
    popularity = _popularity_score(communities)
    personal_score = (F.col("count") + popularity).alias("personal")
    entries = materialize(
        communities.tracks.join(listener_counts, columns={"degree": "degree"})
        .unionByName(global_entries)
        .select("chart", "track_id", personal_score, popularity.alias("popular"))
    )
    rankings = materialize(
        enumerate_rows(entries.orderBy("chart", F.desc("personal"), "track_id"))
    )

    candidates = _candidate_chart_rows(
        listeners, rankings, communities.tracks.key_count, count
    )
    candidate_counts = candidates.groupBy("row_no").agg(F.count("*").alias("demand"))
    unplayed = materialize(
        Lookup(rankings.join(candidate_counts, "row_no"), "row_no", weight="demand")
        .join(candidates)
        .groupBy("user_id", "track_id")
        .agg(F.max("personal").alias("personal"), F.max("popular").alias("popular"))
        .join(edges, ["user_id", "track_id"], "left_anti")
    )

    def select_top_tracks(score_col: str) -> DataFrame:
        top_tracks = top_rows(
            unplayed, [F.desc(score_col), F.asc("track_id")], count, per=["user_id"]
        )
        return top_tracks.select(
            "user_id", "position", "track_id", F.col(score_col).alias("score")
        )

    return Recommendations(select_top_tracks("personal"), select_top_tracks("popular"))


def _candidate_chart_rows(
    listeners: Lookup, rankings: DataFrame, track_count: int, count: int
) -> DataFrame:
    """Return each listener's top ``row_no`` values from their community and global rankings.

    The global ranking sorts first, so its row numbers start at 0.
    """
    bounds = rankings.filter(F.col("chart").isNotNull()).groupBy(
        F.col("chart").alias("community")
    )
    bounds = bounds.agg(F.min("row_no").alias("top"), F.count("*").alias("length"))

    def build_row_range(first_row: Column, length: Column) -> Column:
        last_row = first_row + F.least(length, F.col("degree") + count) - 1
        return F.struct(first_row.cast("bigint").alias("first"), last_row.alias("last"))

    ranges = F.array(
        build_row_range(F.col("top"), F.col("length")),
        build_row_range(F.lit(0), F.lit(track_count)),
    )
    # Split long ranges into chunks and distribute them across tasks before exploding into rows.
    chunk_start = F.explode(
        F.sequence("first", "last", F.lit(_CHART_ENTRIES_PER_ROW))
    ).alias("piece")
    row_numbers = F.sequence(
        "piece", F.least("last", F.col("piece") + _CHART_ENTRIES_PER_ROW - 1)
    )
    return (
        listeners.join_summary(listeners.table, bounds, "community", weight="length")
        .select("user_id", F.inline(ranges))
        .select("user_id", chunk_start, "last")
        .repartition(get_shuffle_partitions(rankings.sparkSession), "user_id", "piece")
        .select("user_id", F.explode(row_numbers).alias("row_no"))
    )


def hit_rates(recs: Recommendations, future_plays: DataFrame) -> HitRates:
    """Compute the hit rate of both recommendation lists against subsequent plays."""
    personal, popular = (
        df.select("user_id", "track_id", F.lit(name).alias("list"))
        for name, df in recs._asdict().items()
    )
    played = get_listener_track_pairs(future_plays).withColumn("is_hit", F.lit(1))
    rates = (
        personal.union(popular)
        .join(played, ["user_id", "track_id"], "left")
        .groupBy("list", "user_id")
        .agg(F.max(F.zeroifnull("is_hit")).alias("is_hit"))
        .agg(
            *(
                F.avg(F.when(F.col("list") == name, F.col("is_hit")))
                for name in HitRates._fields
            )
        )
    )
    return HitRates(*rates.first())
