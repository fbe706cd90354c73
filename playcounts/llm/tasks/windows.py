"""Word n-gram windows for a block of documents, and the packed row format used to shuffle them.

A window is a hash of its words (``names``) and the position of its first word in the block
(``places``). All windows for one (block, hash bucket) pair are packed into two binary columns of a
single row. This costs 10 to 12 shuffle bytes per window, versus about 40 with one row per window.

The saving requires many more windows per block than there are buckets, so terabyte-scale corpora
need larger blocks. If blocks are too small, the work stays linear but costs one row per window.

Each block also has a metadata row with a negative bucket. It holds the block's documents and the
windows duplicated within the block, which need no cross-block check.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playcounts.llm.tasks.arrays import (
    binary_array,
    sizes_to_offsets,
    byte_lengths,
    combine_hashes,
    is_duplicated,
    joined_bytes,
    is_run_start,
    split_words,
)

POSITION_BYTES = 4


class Block(NamedTuple):
    """Windows of a fixed ``length``, sorted by position.

    ``documents`` holds each document's ``row_key`` and ``first`` position. A one-position gap
    follows each document, so windows at adjacent positions always belong to the same document.
    """

    number: int
    documents: pa.StructArray
    length: int
    names: np.ndarray
    places: np.ndarray

    def extended_to(self, length: int) -> "Block":
        """Return the longer windows whose sub-windows are all present, combining hashes in pairs."""
        hashes = self.names
        positions = self.places
        current_length = self.length
        while current_length < length:
            step = min(current_length, length - current_length)
            is_contiguous = positions[step:] - positions[:-step] == step
            hashes = combine_hashes(
                hashes[:-step][is_contiguous], hashes[step:][is_contiguous]
            )
            positions = positions[:-step][is_contiguous]
            current_length += step
        return self._replace(length=length, names=hashes, places=positions)


def build_unigram_block(block_id: int, row_keys: pa.Array, texts: pa.Array) -> Block:
    """Tokenize the texts into a block of single-word windows."""
    words = split_words(texts)
    vocabulary, codes = words.encoded()
    vocabulary_hashes = map(
        xxhash.xxh3_64_intdigest, vocabulary.cast(pa.large_binary()).to_pylist()
    )
    hashes = np.fromiter(vocabulary_hashes, np.uint64, len(vocabulary))[codes]
    doc_offsets = pa.array(sizes_to_offsets(words.counts + 1)[:-1])
    documents = pa.StructArray.from_arrays(
        [row_keys, doc_offsets], ["row_key", "first"]
    )
    return Block(block_id, documents, 1, hashes, np.arange(len(hashes)) + words.owners)


def questions(block: Block, buckets: int, name_bytes: int) -> pa.Table:
    """Pack the block's distinct hashes into one row per non-empty bucket, plus a metadata row."""
    hashes = block.names >> (64 - 8 * name_bytes)
    order = np.argsort(hashes)
    hashes = hashes[order]
    positions = block.places[order]
    distinct_idx = np.flatnonzero(is_run_start(hashes))
    duplicate_idx = np.flatnonzero(is_duplicated(hashes))

    bucket_ids = (
        ((hashes[distinct_idx] >> (8 * name_bytes - 32)) * buckets) >> 32
    ).astype(np.int64)
    bucket_starts = np.flatnonzero(is_run_start(bucket_ids))
    output_idx = np.concatenate([distinct_idx, duplicate_idx])
    offsets = np.append(bucket_starts, [len(distinct_idx), len(output_idx)])
    doc_list_offsets = np.append(
        np.zeros(len(bucket_starts) + 1), len(block.documents)
    ).astype(np.int32)
    metadata_bucket = (
        -1 - xxhash.xxh3_64_intdigest(str(block.number).encode()) % buckets
    )
    return pa.table(
        {
            "block": np.full(len(bucket_starts) + 1, block.number),
            "bucket": np.append(bucket_ids[bucket_starts], metadata_bucket).astype(
                np.int32
            ),
            "names": _pack(hashes[output_idx], name_bytes, offsets),
            "places": _pack(positions[output_idx], POSITION_BYTES, offsets),
            "documents": pa.ListArray.from_arrays(doc_list_offsets, block.documents),
        }
    )


def filter_shared_hashes(rows: pa.Table, name_bytes: int) -> pa.Table:
    """Filter one bucket's rows to the hashes that occur in more than one block."""
    if rows["bucket"][0].as_py() < 0:
        return rows
    hashes = _unpack(rows["names"], name_bytes)
    positions = _unpack(rows["places"], POSITION_BYTES)
    order = np.argsort(hashes)
    is_repeated = np.empty(len(hashes), bool)
    is_repeated[order] = is_duplicated(hashes[order])

    offsets = sizes_to_offsets(is_repeated)[
        sizes_to_offsets(byte_lengths(rows["places"]) // POSITION_BYTES)
    ]
    columns = dict(zip(rows.column_names, rows.columns))
    columns["names"] = _pack(hashes[is_repeated], name_bytes, offsets)
    columns["places"] = _pack(positions[is_repeated], POSITION_BYTES, offsets)
    return pa.table(columns).filter(np.diff(offsets) > 0)


def filter_repeated_windows(rows: pa.Table, length: int, name_bytes: int) -> Block:
    """Return a block's repeated windows from its metadata row and filtered bucket rows."""
    positions, order = np.unique(
        _unpack(rows["places"], POSITION_BYTES), return_index=True
    )
    hashes = _unpack(rows["names"], name_bytes)[order]
    documents = pc.list_flatten(rows["documents"]).combine_chunks()
    return Block(
        rows["block"][0].as_py(), documents, length, hashes, positions.astype(np.int64)
    )


def covered_spans(block: Block) -> pa.Table:
    """Return each ``row_key`` that has windows, with the merged word ``spans`` they cover."""
    doc_offsets = block.documents.field("first").to_numpy()
    doc_idx = np.searchsorted(doc_offsets, block.places, side="right") - 1
    starts = (block.places - doc_offsets[doc_idx]).astype(np.int32)
    is_span_start = is_run_start(doc_idx) | (np.diff(starts, prepend=0) > block.length)
    ends = starts[np.roll(is_span_start, -1)] + block.length
    spans = pa.StructArray.from_arrays([starts[is_span_start], ends], ["start", "end"])
    matched_doc_idx, span_counts = np.unique(doc_idx[is_span_start], return_counts=True)
    return pa.table(
        {
            "row_key": block.documents.field("row_key").take(matched_doc_idx),
            "spans": pa.ListArray.from_arrays(
                sizes_to_offsets(span_counts).astype(np.int32), spans
            ),
        }
    )


def _pack(values: np.ndarray, width: int, offsets: np.ndarray) -> pa.Array:
    """Pack the low ``width`` bytes of each value into a binary array split at ``offsets``."""
    low_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return binary_array(low_bytes.ravel(), offsets * width).cast(pa.binary())


def _unpack(column: pa.ChunkedArray, width: int) -> np.ndarray:
    low_bytes = joined_bytes(column.combine_chunks()).reshape(-1, width)
    padded = np.zeros((len(low_bytes), 8), np.uint8)
    padded[:, :width] = low_bytes
    return padded.view("<u8").ravel()
