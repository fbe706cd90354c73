"""The array arithmetic that ``communities`` runs in its tasks, each on one block of nodes.

Records are pairs of a block's number and a named part. A part that another block has sent is named
by that block's number. A table is a dict of equally long arrays.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ColumnarTable = dict[str, np.ndarray]
Records = Iterator[tuple[int, tuple[str | int, object]]]


def lay_out(edges: pa.Table, hubs: list, width: int) -> dict:
    """Number a block's nodes, and their neighbours, from ``node``, ``other`` and ``other_block``.

    Both are numbered in the order of their ids. What a block sends along a route therefore lines up
    with the neighbours that the receiver expects, and no id has to travel again.
    """
    ids, node = _sorted_dictionary_encode(edges["node"])
    other_block = edges["other_block"].to_numpy().astype(np.int64)
    _, neighbour = np.unique(
        other_block << 32 | _sorted_dictionary_encode(edges["other"])[1],
        return_inverse=True,
    )
    stops = np.sort(other_block << 32 | node)
    stops = stops[np.diff(stops, prepend=-1) > 0]
    community = np.empty(len(ids), np.int64)
    community[node] = edges["community"].to_numpy()
    hub = pc.index_in(ids, pa.array(hubs, ids.type)).fill_null(-1).to_numpy()
    nodes = {"degree": np.bincount(node), "hub": hub}
    return {
        "ids": ids,
        "links": nodes | {"neighbour": neighbour[np.argsort(node)].astype(np.int32)},
        "routes": {
            to: stops[at].astype(np.int32)
            for to, at in _partition_keys(stops >> 32, width)
        },
        "nodes": nodes | {"community": community},
    }


def tally(block: int, parts: dict, hubs: ColumnarTable, width: int) -> Records:
    """Send the block's share of each community's size to the task that adds it up."""
    nodes = _apply_hub_labels(parts["nodes"], hubs)
    communities, code = _dictionary_encode(nodes["community"])
    is_member = nodes["hub"] < 0
    is_member[~is_member] = hubs["home"][nodes["hub"][~is_member]] == block
    shares = {
        "community": communities,
        "volume": _sum_by_group(code, nodes["degree"]),
        "members": _sum_by_group(code, is_member),
    }
    for to, at in _partition_keys(communities, width):
        yield to, (block, _take(shares, at))


def add_up(block: int, parts: dict, enough_members: int) -> Records:
    """Answer each block's shares with the whole sizes, in the same order."""
    shares = concat_tables(parts.values())
    _, code = _dictionary_encode(shares["community"])
    members = _downcast_counts(
        np.minimum(_sum_by_group(code, shares["members"]), np.uint64(enough_members))
    )
    sizes = {"volume": _sum_by_group(code, shares["volume"]), "members": members}
    ends = np.cumsum([len(part["community"]) for part in parts.values()])
    for sender, asked in zip(parts, np.split(code, ends[:-1])):
        yield sender, (block, _take(sizes, asked))


def describe(block: int, parts: dict, hubs: ColumnarTable, width: int) -> Records:
    """Each node's community, with the size that came back for it."""
    communities, code = _dictionary_encode(
        _apply_hub_labels(parts["nodes"], hubs)["community"]
    )
    senders = sorted(name for name in parts if isinstance(name, int))
    asked = np.concatenate([at for _, at in _partition_keys(communities, width)])
    sizes = _take(concat_tables(parts[sender] for sender in senders), np.argsort(asked))
    yield block, ("labels", _take(sizes | {"community": communities}, code))


def tell(block: int, parts: dict) -> Records:
    """Send each label to the blocks of the node's neighbours, unless they were ``told`` it."""
    labels, told = parts["labels"], parts.get("told")
    is_new = np.ones(len(labels["community"]), bool)
    if told:
        is_new = np.any([labels[name] != told[name] for name in labels], axis=0)
    for to, route in parts["routes"].items():
        if (changed := is_new[route]).any():
            yield to, (block, (np.packbits(changed), _take(labels, route[changed])))


def listen(block: int, parts: dict) -> Records:
    """Bring the labels of the block's neighbours up to date."""
    heard = dict(parts.pop("heard", {}))
    for sender, (bits, news) in parts.items():
        if known := heard.get(sender):
            rows = np.arange(len(known["community"]))
            changed = np.flatnonzero(np.unpackbits(bits))
            rows[changed] = len(rows) + np.arange(len(changed))
            news = _take(concat_tables([known, news]), rows)
        heard[sender] = news
    yield block, ("heard", heard)


def choose(block: int, parts: dict, total: int, min_members: int) -> Records:
    """The best community of each ordinary node, their summed gain, and the votes for hubs."""
    links = parts["links"]
    heard = _concat_neighbour_labels(parts)
    communities, code = _dictionary_encode(heard["community"])
    example = np.empty(len(communities), np.int64)
    example[code] = np.arange(len(code))
    sizes = _take(heard, example)
    pairs, count = np.unique(
        _edge_source_indices(links) << 32 | code[links["neighbour"]], return_counts=True
    )
    node, choice = pairs >> 32, pairs.astype(np.int32)
    best, gains = _select_best_communities(
        node, choice, count, links["degree"], sizes, total, min_members
    )
    hub = links["hub"]
    for_hub = (hub >= 0)[node]
    votes = _take(sizes, choice[for_hub]) | {
        "hub": hub[node[for_hub]],
        "count": count[for_hub],
    }
    nodes = {"community": communities[best], "degree": links["degree"], "hub": hub}
    yield block, ("nodes", nodes)
    yield block, ("gain", float(gains[hub < 0].sum()))
    yield block, ("votes", votes)


def deal_votes(block: int, parts: dict, width: int) -> Records:
    """Send the votes for hubs to one task per community."""
    for to, at in _partition_keys(parts["votes"]["community"], width):
        yield to, (block, _take(parts["votes"], at))


def winning_votes(
    ballots: list[ColumnarTable], degree: np.ndarray, total: int, min_members: int
) -> ColumnarTable:
    """Add up the votes for hubs, and keep the best community of each, in the order of the hubs."""
    votes = concat_tables(ballots)
    _, code = _dictionary_encode(votes["community"])
    pairs = votes["hub"].astype(np.int64) << 32 | code
    _, first, pair = np.unique(pairs, return_index=True, return_inverse=True)
    votes = _take(votes, first) | {"count": _sum_by_group(pair, votes["count"])}
    rows = np.arange(len(first))
    best, gains = _select_best_communities(
        votes["hub"], rows, votes["count"], degree, votes, total, min_members
    )
    return _take(votes, best) | {"gain": gains}


def report(_: int, parts: dict, hubs: ColumnarTable) -> Iterator[tuple]:
    """Each node's id and community, its edges in this block, and how many of them stay inside."""
    links = parts["links"]
    community = _apply_hub_labels(parts["nodes"], hubs)["community"]
    node = _edge_source_indices(links)
    inside = _sum_by_group(
        node,
        _concat_neighbour_labels(parts)["community"][links["neighbour"]]
        == community[node],
    )
    return zip(
        *(
            column.tolist()
            for column in (parts["ids"], community, links["degree"], inside)
        )
    )


def concat_tables(tables: Iterable[ColumnarTable]) -> ColumnarTable:
    """The rows of all the tables, one after another."""
    tables = list(tables)
    return {
        name: np.concatenate([table[name] for table in tables]) for name in tables[0]
    }


def xxhash64(numbers: np.ndarray) -> np.ndarray:
    """XXH64 with seed 42 of each 64-bit number, which is what the SQL function gives."""
    one = 0x9E3779B185EBCA87
    two = 0xC2B2AE3D27D4EB4F
    three = 0x165667B19E3779F9
    state = numbers.view(np.uint64) * two
    state = (state << 31 | state >> 33) * one ^ np.uint64(0x27D4EB2F165667C5 + 42 + 8)
    state = (state << 27 | state >> 37) * one + 0x85EBCA77C2B2AE63
    state = (state ^ state >> 33) * two
    state = (state ^ state >> 29) * three
    return (state ^ state >> 32).view(np.int64)


def _select_best_communities(
    node: np.ndarray,
    choice: np.ndarray,
    count: np.ndarray,
    degree: np.ndarray,
    sizes: ColumnarTable,
    total: int,
    min_members: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Each node's best row of ``sizes``, and its edges to it beyond chance. Nodes are in order."""
    pull = count / degree[node] - (sizes["volume"] / float(total))[choice]
    # More than any two pulls differ by, so a fragment wins only against other fragments.
    handicap = np.where(sizes["members"] < min_members, 2.0, 0.0)
    # Too small to outweigh a real difference, this settles ties the same way in every run.
    nudge = xxhash64(sizes["community"]) / 2.0**63 * 1e-9
    merit = pull - handicap[choice] + nudge[choice]
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    highest = np.repeat(
        np.maximum.reduceat(merit, starts), np.diff(starts, append=len(node))
    )
    best = np.flatnonzero(merit == highest)
    best = best[np.lexsort((sizes["community"][choice[best]], node[best]))]
    best = best[np.diff(node[best], prepend=-1) > 0]
    return choice[best], pull[best] * degree[node[best]]


def _concat_neighbour_labels(parts: dict) -> ColumnarTable:
    return concat_tables(labels for _, labels in sorted(parts["heard"].items()))


def _edge_source_indices(links: ColumnarTable) -> np.ndarray:
    return np.repeat(np.arange(len(links["degree"]), dtype=np.int64), links["degree"])


def _apply_hub_labels(nodes: ColumnarTable, hubs: ColumnarTable) -> ColumnarTable:
    community = nodes["community"].copy()
    is_hub = nodes["hub"] >= 0
    community[is_hub] = hubs["community"][nodes["hub"][is_hub]]
    return nodes | {"community": community}


def _sorted_dictionary_encode(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The different ids in order, and the place of each given one among them."""
    if pa.types.is_string(ids.type):
        ids = ids.cast(pa.large_string())
    coded = ids.combine_chunks().dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    return (
        coded.dictionary.take(order),
        np.argsort(order.to_numpy())[coded.indices.to_numpy()],
    )


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def _partition_keys(keys: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each block that gets some of the keys, in order, with the places of those."""
    targets = keys % width
    order = np.argsort(targets, kind="stable")
    blocks, starts = np.unique(targets[order], return_index=True)
    return zip(blocks.tolist(), np.split(order, starts[1:]))


def _take(table: ColumnarTable, rows: np.ndarray) -> ColumnarTable:
    return {name: column[rows] for name, column in table.items()}


def _sum_by_group(group: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    return _downcast_counts(np.bincount(group, amounts))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max())))
