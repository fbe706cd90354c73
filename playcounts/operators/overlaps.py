"""Vectorized overlap counting for ``similarity``, where each task processes one block of sets.

Sets are assigned integer codes from 0 in order of size, and a set's block is its code modulo the
number of blocks. Each item is given as a posting list of the sets that contain it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MATCHES_AT_ONCE = 500_000


@dataclass(frozen=True)
class SetEncoding:
    """Run-length encoded set metadata. Each array has one entry per run of equivalent codes.

    ``mask`` is a bitmask of the few most frequent items in the set, and ``rest`` is an upper bound
    on the number of its other frequent items. Codes from ``first_large`` up belong to no block.
    """

    first: np.ndarray
    size: np.ndarray
    mask: np.ndarray
    rest: np.ndarray
    first_large: int
    blocks: int
    code_bytes: int


def deal_lists(
    batches: Iterator[pa.RecordBatch], coding: SetEncoding
) -> Iterator[pa.RecordBatch]:
    """Serialize each posting list once for every block that contains one of its sets."""
    for batch in batches:
        codes = batch["codes"].flatten().to_numpy()
        lengths = batch["codes"].value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        items = np.repeat(np.arange(len(lengths)), lengths)
        routes = np.sort(
            (codes % coding.blocks << 32 | items)[codes < coding.first_large]
        )
        routes = routes[np.diff(routes, prepend=-1) > 0]
        blocks, offsets = np.unique(routes >> 32, return_index=True)
        packed = (
            codes.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : coding.code_bytes]
        )
        packed = packed.copy().view(f"V{coding.code_bytes}").ravel()
        for block, item_idx in zip(
            blocks.tolist(), np.split(routes & 0xFFFFFFFF, offsets[1:])
        ):
            yield pa.record_batch(
                {
                    "block": pa.array([block], pa.int32()),
                    "lengths": [lengths[item_idx].astype("<i4").tobytes()],
                    "codes": [
                        packed[
                            _concat_ranges(starts[item_idx], lengths[item_idx])
                        ].tobytes()
                    ],
                }
            )


def contenders(
    batches: Iterator[pa.RecordBatch], coding: SetEncoding, count: int, min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Count all matches for a block's sets and yield the nearest-neighbour candidate pairs."""
    packed = bytearray()
    entries = []
    width = coding.code_bytes
    for row in (row for batch in batches for row in batch.to_pylist()):
        codes = (
            _view_packed_codes(row["codes"] + bytes(8), width) & (1 << 8 * width) - 1
        )
        lengths = np.frombuffer(row["lengths"], "<i4")
        ends = np.cumsum(lengths, dtype=np.int64)
        local_idx = np.flatnonzero(
            (codes % coding.blocks == row["block"]) & (codes < coding.first_large)
        )
        item = np.searchsorted(ends, local_idx, side="right")
        entries.append(
            (
                codes[local_idx],
                len(packed) // width + (ends - lengths)[item],
                lengths[item],
            )
        )
        packed += row["codes"]
    if not entries:
        return
    packed += bytes(8)
    for pairs in _count_matches(packed, width, *map(np.concatenate, zip(*entries))):
        candidates = _prune_candidates(*pairs, coding, count, min_shared)
        yield pa.record_batch(
            [column[candidates] for column in pairs], ["code", "other_code", "matched"]
        )


def _count_matches(
    packed: bytearray,
    width: int,
    codes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Count the posting lists shared by each pair of sets, one chunk of sets at a time."""
    postings = _view_packed_codes(packed, width)
    bits = 8 * width
    order = np.argsort(codes)
    set_starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
    chunk_ids = (np.cumsum(lengths[order]) - lengths[order])[
        set_starts
    ] // _MATCHES_AT_ONCE
    for rows in np.split(order, set_starts[1:][np.diff(chunk_ids) > 0]):
        min_code = codes[rows[0]]
        matches = (
            postings[_concat_ranges(starts[rows], lengths[rows])] & (1 << bits) - 1
        )
        matches |= np.repeat((codes[rows] - min_code) << bits, lengths[rows])
        pairs, match_counts = np.unique(matches, return_counts=True)
        yield (pairs >> bits) + min_code, pairs & (1 << bits) - 1, match_counts


def _prune_candidates(
    code: np.ndarray,
    other_code: np.ndarray,
    match_counts: np.ndarray,
    coding: SetEncoding,
    count: int,
    min_shared: int,
) -> np.ndarray:
    """Return the indices of pairs that may reach ``min_shared`` and rank in the top ``count``."""
    popcount = np.array([mask.bit_count() for mask in range(coding.mask.max() + 1)])
    run = np.searchsorted(coding.first, code, side="right") - 1
    max_frequent = popcount[coding.mask] + coding.rest
    indices = np.flatnonzero(
        (match_counts + max_frequent[run] >= min_shared) & (code != other_code)
    )
    code, other_code, run = code[indices], other_code[indices], run[indices]
    other_run = np.searchsorted(coding.first, other_code, side="right") - 1

    size = coding.size[run]
    other_size = coding.size[other_run]
    min_overlap = (
        match_counts[indices] + popcount[coding.mask[run] & coding.mask[other_run]]
    )
    max_overlap = min_overlap + np.minimum(coding.rest[run], coding.rest[other_run])
    max_overlap = np.minimum(max_overlap, np.minimum(size, other_size))
    min_jaccard, max_jaccard = (
        np.where(overlap >= min_shared, overlap / (size + other_size - overlap), 0)
        for overlap in (min_overlap, max_overlap)
    )
    candidates = np.flatnonzero(max_jaccard)
    # Large sets belong to no block, so every block emits its local top candidates for them.
    large_candidates = candidates[other_code[candidates] >= coding.first_large]
    top_candidates = (
        rows[max_jaccard[rows] >= _kth_best_score(keys[rows], min_jaccard[rows], count)]
        for keys, rows in ((code, candidates), (other_code, large_candidates))
    )
    return indices[np.union1d(*top_candidates)]


def _kth_best_score(keys: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count``-th highest score for each row's key, or 0 if the key has fewer rows."""
    order = np.lexsort((-scores, keys))
    _, group_ids, group_sizes = np.unique(keys, return_inverse=True, return_counts=True)
    kth_idx = np.cumsum(group_sizes) - group_sizes + np.minimum(group_sizes, count) - 1
    return np.where(group_sizes >= count, scores[order[kth_idx]], 0)[group_ids]


def _view_packed_codes(packed: bytes | bytearray, width: int) -> np.ndarray:
    """Return an int64 view whose low bytes are the codes. Requires 8 bytes of trailing padding."""
    return np.ndarray((len(packed) - 8) // width, "<i8", packed, strides=(width,))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
