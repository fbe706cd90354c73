"""Community detection in a bipartite graph, such as listeners and the tracks they play.

Larger graphs need more iterations, most of which change few labels. The edges are therefore
shuffled only once per side, into bounded-size blocks that are cached on the executors. An iteration
shuffles the community sizes and the changed labels, as one array per pair of blocks.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcounts.operators import votes
from playcounts.operators.lookup import Lookup

# Pickle the module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(votes)

# Minimum number of nodes per side in a community. Nodes leave smaller communities if they can.
MIN_MEMBERS = 4

# Approximate maximum number of edges per block. A node with over a third as many is a hub, whose
# edges are salted across several blocks.
EDGES_PER_BLOCK = 3_000_000

# Minimum number of edges that justifies a separate task.
_EDGES_PER_CORE = 250_000

# Resend all labels after this many iterations, to truncate the chain of incremental updates.
_MAX_UPDATES = 32

# Convergence tolerance: smaller modularity gains come from rounding or tie-breaking.
_NO_GAIN = 1e-8


class _Labels(NamedTuple):
    """Community labels for one side, stored per block and separately for the few hubs."""

    blocks: RDD
    hubs: votes.ColumnarTable


def propagate_labels(
    edges: DataFrame, left_col: str, right_col: str
) -> tuple[Lookup, Lookup]:
    """Return left and right lookups of each node's ``community``, ``degree`` and ``inside`` count.

    ``inside`` counts the node's edges within its community. ``edges`` has one row per distinct pair
    of ``left_col`` and ``right_col``, and should be materialized. Every right node starts in its
    own community. The sides then alternate, and each node joins the community to which it has the
    most edges in excess of the number expected by chance.

    With one side fixed, the assignments on the other are independent and together maximise the
    bipartite modularity (Barber, Physical Review E 76, 2007), so a track that everyone plays does
    not pull everyone into one community. The minimum community size rises with each iteration;
    otherwise a heavy listener and a few rare tracks would remain a community of their own.

    Once the minimum reaches ``MIN_MEMBERS``, iteration continues until modularity stops improving.
    The final, non-improving iteration is discarded.
    """
    edges = edges.select(left_col, right_col).dropna()
    total = edges.count()
    cores = edges.sparkSession.sparkContext.defaultParallelism
    width = max(
        math.ceil(total / EDGES_PER_BLOCK), min(total // _EDGES_PER_CORE, cores), 1
    )
    left = _Side(edges, left_col, total, width)
    right = _Side(edges, right_col, total, width)
    try:
        left.lay_out(right)
        left_labels, modularity = _choose(
            left, right, right.lay_out(left), min_members=1
        )
        accepted = [left_labels]
        for iteration in count(1):
            min_members = min(iteration, MIN_MEMBERS)
            right_labels, _ = _choose(right, left, accepted[0], min_members)
            left_labels, new_modularity = _choose(
                left, right, right_labels, min_members
            )
            if iteration > MIN_MEMBERS and new_modularity < modularity + _NO_GAIN:
                break
            for labels in accepted:
                labels.blocks.unpersist()
            accepted, modularity = [left_labels, right_labels], new_modularity
        return left.table(accepted[0], right, accepted[1]), right.table(
            accepted[1], left, accepted[0]
        )
    finally:
        left.release()
        right.release()


class _Side:
    """One side of the graph: its nodes, edges and cached neighbour labels, partitioned by block."""

    def __init__(self, edges: DataFrame, name: str, total: int, width: int):
        self._edges = edges
        self.name = name
        self.total = total
        self.width = width
        self._persisted: list[RDD] = []
        self._last: list[RDD] = []
        self._stale: list[RDD] = []
        self._updates = 0

        threshold = math.ceil(EDGES_PER_BLOCK / 3)
        initial_label = F.xxhash64(name)
        degrees = edges.groupBy(name).agg(
            F.count("*").alias("degree"), initial_label.alias("own")
        )
        hubs = (
            degrees.filter(F.col("degree") > threshold).collect()
            if total > threshold
            else []
        )
        self._hub_ids = [hub[name] for hub in hubs]
        self._hub_communities = np.array([hub.own for hub in hubs], np.int64)
        self.hub_degrees = np.array([hub.degree for hub in hubs], np.int64)
        num_salts = math.ceil(self.hub_degrees.max(initial=1) / threshold)
        salt = F.pmod(F.xxhash64(*edges.columns), F.lit(num_salts))
        salt = F.when(F.col(name).isin(self._hub_ids), salt).otherwise(0)
        self.block = F.pmod(F.hash(name).cast("bigint") + salt, F.lit(width)).cast(
            "int"
        )

    def lay_out(self, others: "_Side") -> _Labels:
        """Partition the edges into this side's blocks and return a unique label for each node."""
        hub_ids, num_blocks = self._hub_ids, self.width

        def serialize_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if non_empty := [batch for batch in batches if batch.num_rows]:
                edges = pa.Table.from_batches(non_empty)
                payload = pickle.dumps(votes.lay_out(edges, hub_ids, num_blocks))
                yield pa.record_batch(
                    [non_empty[0]["block"][:1], [payload]], ["block", "parts"]
                )

        self._layout = (
            self._edges.select(
                F.col(self.name).alias("node"),
                F.col(others.name).alias("other"),
                self.block.alias("block"),
                others.block.alias("other_block"),
            )
            .repartitionById(num_blocks, "block")
            .withColumn("community", F.xxhash64("node"))
            .mapInArrow(serialize_block, "block INT, parts BINARY")
            .rdd.flatMapValues(lambda payload: pickle.loads(payload).items())
            .partitionBy(num_blocks)
        )
        self.links = self.persist(_filter_blocks(self._layout, "links"))
        self.routes = self.persist(_filter_blocks(self._layout, "routes"))
        nodes = _filter_blocks(self._layout, "nodes")
        # Count each hub as a community member in only one of its blocks.
        hub_blocks = nodes.flatMapValues(
            lambda part: part[1]["hub"][part[1]["hub"] >= 0].tolist()
        )
        home_blocks = (
            {hub: block for block, hub in hub_blocks.collect()} if hub_ids else {}
        )
        self.hub_homes = np.array(
            [home_blocks[hub] for hub in sorted(home_blocks)], np.int64
        )
        return _Labels(
            nodes, {"community": self._hub_communities, "home": self.hub_homes}
        )

    def hear(self, others: "_Side", labels: _Labels) -> RDD:
        """Return each block's neighbour labels, with the community sizes on the opposite side."""
        width, nodes = self.width, labels.blocks
        options = {"hubs": labels.hubs, "width": width}
        partials = _map_blocks(votes.tally, nodes, **options).partitionBy(width)
        sizes = _map_blocks(
            votes.add_up, partials, enough_members=MIN_MEMBERS
        ).partitionBy(width)
        sized_labels = self.persist(
            _map_blocks_preserving_partitioning(votes.describe, nodes, sizes, **options)
        )

        sent, received = [], []
        if self._updates % _MAX_UPDATES:
            sent = [self._last[0].mapValues(lambda part: ("told", part[1]))]
            received = self._last[1:]
        deltas = _map_blocks(
            votes.tell, others.routes, sized_labels, *sent
        ).partitionBy(width)
        updated = self.persist(
            _map_blocks_preserving_partitioning(votes.listen, *received, deltas)
        )
        self._stale, self._last = self._last, [sized_labels, updated]
        self._updates += 1
        return updated

    def table(self, labels: _Labels, others: "_Side", other_labels: _Labels) -> Lookup:
        """Materialize a lookup table with one row per node."""
        parts = _filter_blocks(self._layout, "ids"), self.links, labels.blocks
        rows = _map_blocks(
            votes.report, *parts, self.hear(others, other_labels), hubs=labels.hubs
        )
        schema = self._edges.select(self.name).schema
        schema = (
            schema.add("community", "long").add("degree", "long").add("inside", "long")
        )
        nodes = (
            self._edges.sparkSession.createDataFrame(rows, schema, verifySchema=False)
            .groupBy(self.name, "community")
            .agg(F.sum("degree").alias("degree"), F.sum("inside").alias("inside"))
        )
        return Lookup(nodes, self.name, "degree")

    def persist(self, blocks: RDD) -> RDD:
        """Persist the blocks until ``release`` is called. Lost partitions are recomputed."""
        self._persisted.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        return blocks

    def forget(self) -> None:
        """Unpersist the RDDs superseded by the latest ``hear`` result. Call after computing it."""
        while self._stale:
            self._stale.pop().unpersist()

    def release(self) -> None:
        """Unpersist all RDDs cached by this side."""
        for blocks in self._persisted:
            if blocks.is_cached:
                blocks.unpersist()


def _choose(
    side: _Side, others: _Side, labels: _Labels, min_members: int
) -> tuple[_Labels, float]:
    """Return the best labels for one side given the other's, and the resulting modularity."""
    params = {"total": max(side.total, 1), "min_members": min_members}
    assignments = side.persist(
        _map_blocks_preserving_partitioning(
            votes.choose, side.links, side.hear(others, labels), **params
        )
    )
    gain = _filter_blocks(assignments, "gain").values().values().sum()
    side.forget()
    hub_labels = np.empty(0, np.int64)
    if len(side.hub_degrees):
        select_best = partial(votes.winning_votes, degree=side.hub_degrees, **params)
        hub_votes = _map_blocks(
            votes.deal_votes, assignments, width=side.width
        ).partitionBy(side.width)
        local_best = _map_blocks(
            lambda _, parts: [select_best(list(parts.values()))], hub_votes
        )
        global_best = local_best.reduce(lambda acc, x: select_best([acc, x]))
        hub_labels = global_best["community"]
        gain = gain + float(global_best["gain"].sum())
    return (
        _Labels(assignments, {"community": hub_labels, "home": side.hub_homes}),
        gain / params["total"],
    )


def _filter_blocks(blocks: RDD, name: str) -> RDD:
    return blocks.filter(lambda record: record[1][0] == name)


def _map_blocks(
    step: Callable, *sources: RDD, stays: bool = False, **options: object
) -> RDD:
    """Apply ``step`` to each block's parts. Sources are co-partitioned, so there is no shuffle."""

    def map_partition(block: int, records: votes.Records) -> Iterator:
        if parts := dict(part for _, part in records):
            yield from step(block, parts, **options)

    return reduce(RDD.union, sources).mapPartitionsWithIndex(
        map_partition, preservesPartitioning=stays
    )


_map_blocks_preserving_partitioning = partial(_map_blocks, stays=True)
