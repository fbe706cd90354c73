"""SimHash fingerprinting and near-duplicate edge generation within LSH buckets."""

from collections.abc import Iterable, Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playcounts.llm.tasks.arrays import (
    sizes_to_offsets,
    byte_lengths,
    joined_bytes,
    is_run_start,
    ranges,
    split_words,
)

BITS = 64

# Matches the seed of Spark's ``xxhash64``, so shingle hashes can be reproduced in SQL.
HASH_SEED = 42


def simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash fingerprint as a signed 64-bit integer."""
    hashes, counts = _shingle_hashes(texts, shingle_words)
    has_words = counts > 0
    starts = sizes_to_offsets(counts)[:-1][has_words]
    thresholds = (counts[has_words] // 2).astype(np.uint64)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(BITS):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints[has_words] |= (bit_counts > thresholds).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per text.

    Each word is followed by a single space, so every shingle is a slice of the same buffer.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = byte_lengths(words.values)
    buffer = np.insert(
        joined_bytes(words.values), sizes_to_offsets(lengths)[1:], ord(" ")
    ).tobytes()
    offsets = sizes_to_offsets(lengths + 1)

    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = ranges(sizes_to_offsets(words.counts)[:-1], counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, counts)] - 1
    shingles = map(buffer.__getitem__, map(slice, starts.data, ends.data))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(starts)), counts


def link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield (``source``, ``target``) fingerprint edges from rows sorted by ``mask`` and ``bucket``.

    The edges form the same connected components as all same-bucket pairs within ``radius`` would,
    but there are fewer edges than input rows.
    """
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("mask", "bucket", "fingerprint")]
        rows = np.concatenate([pending, columns], axis=1)
        last_bucket = np.flatnonzero(is_run_start(rows[0]) | is_run_start(rows[1])).max(
            initial=0
        )
        complete, pending = np.split(rows, [last_bucket], axis=1)
        yield _spanning_edges(*complete, radius)
    yield _spanning_edges(*pending, radius)


def _spanning_edges(
    masks: np.ndarray, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Build a spanning forest by comparing rows within each bucket at offsets 1, 2, and so on."""
    is_start = is_run_start(masks) | is_run_start(buckets)
    bucket_ends = np.append(np.flatnonzero(is_start), len(is_start))[
        np.cumsum(is_start)
    ]
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.astype(np.uint64)
    roots = np.arange(len(nodes))
    rows = np.arange(len(fingerprints))
    for offset in count(1):
        rows = rows[rows + offset < bucket_ends[rows]]
        if not len(rows):
            break
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
        roots = _union_roots(roots, node_ids[matches], node_ids[matches + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find, attaching the larger root to the smaller until each pair shares a root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
