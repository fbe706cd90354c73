"""Iterative graph algorithms, checkpointed to shared scratch space to truncate lineage."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.operators.lookup import Lookup
from playcounts.storage.scratch import materialize, materialize_and_sum, release

# ID of the virtual node that PageRank adds to handle dangling nodes. Real IDs are never negative.
_DANGLING_HUB = -1

_CHECKPOINT_INTERVAL = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add the weighted PageRank as ``score`` to ``nodes``, which has one row per ``node``.

    ``edges`` has ``source``, ``target`` and ``weight``. A dangling node (one with no outgoing
    edges) distributes its score evenly over all nodes. Scores start uniform and always sum to 1.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out")
    )
    degrees = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).groupBy("node")
    stats = nodes.join(out_weights, "node", "left").join(
        degrees.count(), "node", "left"
    )
    indexed = Lookup(
        stats.withColumn("code", F.monotonically_increasing_id()), "node", "count"
    )
    transitions = materialize(_transition_weights(indexed, edges))

    senders = Lookup(transitions.groupBy("code").count(), "code", weight="count")
    from_hub = F.col("code") == _DANGLING_HUB
    damped_score = damping * F.col("score") + F.when(from_hub, 1 - damping).otherwise(0)
    receiver = F.col("receiver").alias("code")
    scores = (
        transitions.filter(from_hub)
        .groupBy(receiver)
        .agg(F.sum("share").alias("score"))
    )
    checkpoint = scores
    with senders.pin(transitions) as join:
        for remaining in reversed(range(iterations)):
            new_score = F.sum(F.col("share") * damped_score).alias("score")
            scores = join(scores).groupBy(receiver).agg(new_score)
            if remaining % _CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores)
                release(checkpoint)
                checkpoint = scores
    if iterations:
        release(transitions)
    senders.release()
    return indexed.table.join(scores, "code").select(*nodes.columns, "score")


def _transition_weights(nodes: Lookup, edges: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from each ``code`` to each ``receiver``.

    The virtual hub holds the total score of the dangling nodes: it receives the same contributions
    as they do and distributes them evenly over all nodes. Each iteration is therefore one join and
    one aggregation, with no total to collect to the driver in between.
    """
    source_edges = nodes.join(
        edges, columns={"node": "source", "code": "code", "out": "out"}
    )
    target_columns = {"node": "target", "code": "receiver", "out": "onward"}
    transitions = nodes.join(source_edges, columns=target_columns).select(
        "code", "receiver", "onward", (F.col("weight") / F.col("out")).alias("share")
    )
    from_hub = nodes.table.select(
        F.lit(_DANGLING_HUB), "code", "out", F.lit(1 / max(nodes.key_count, 1))
    )
    transitions = transitions.union(from_hub)
    to_hub = (
        transitions.filter(F.col("onward").isNull())
        .groupBy("code", F.lit(_DANGLING_HUB).alias("receiver"))
        .agg(F.sum("share").alias("share"))
    )
    return transitions.drop("onward").unionByName(to_hub)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected ``source``-``target`` edges.

    A component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, ICDE 2020): every node merges into the neighbour with the smallest hash, which shrinks
    any graph by a constant factor, so even a long chain takes a logarithmic number of iterations.
    """
    edges = materialize(edges.select("source", "target"))
    mappings = []
    for iteration in count():
        mapping = Lookup(
            _pick_representatives(edges, iteration), "node", weight="degree"
        )
        mappings.append(mapping.table.select("node", "component"))
        contracted, num_edges = materialize_and_sum(
            _contract_edges(edges, mapping), F.lit(1)
        )
        release(edges)
        edges = contracted
        if not num_edges:
            break
    release(edges)

    components = mappings.pop()
    for earlier in reversed(mappings):
        later = components.toDF("component", "final")
        components = earlier.join(later, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("holder")
        )

    return (
        edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            F.least(sort_key("source"), sort_key("target")).alias("ticket"),
        )
        .groupBy("node")
        .agg(F.min("ticket")["holder"].alias("component"), F.count("*").alias("degree"))
    )


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = mapping.join(
            edges, columns={"node": endpoint, "component": f"new_{endpoint}"}
        )
    endpoints = ("new_source", "new_target")
    return (
        edges.select(
            F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
        )
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )
