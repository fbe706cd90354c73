"""Arrow and NumPy utilities for splitting texts into blocks and words."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 * 2**20


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, each at most ``block_bytes`` bytes excluding its last text."""
    block_ids = sizes_to_offsets(byte_lengths(texts))[:-1] // block_bytes
    boundaries = [*np.flatnonzero(is_run_start(block_ids)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks by ``text`` size to bound a task's working memory."""
    for batch in batches:
        for block_slice in block_slices(batch["text"], block_bytes):
            yield batch[block_slice]


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def joined_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a null-free string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``data`` between consecutive ``offsets``."""
    buffers = [
        pa.py_buffer(np.ascontiguousarray(arr))
        for arr in (offsets.astype(np.int64), data)
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, *buffers])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    equals_previous = ~is_run_start(sorted_values)
    return equals_previous | np.roll(equals_previous, -1)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    return _mix_bits(_mix_bits(left) + right)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    # Constants from the SplitMix64 generator.
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words(NamedTuple):
    """Flattened words in order, the index of each word's text, and the word count per text."""

    values: pa.Array
    owners: np.ndarray
    counts: np.ndarray

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        dict_array = self.values.dictionary_encode()
        return dict_array.dictionary, dict_array.indices.to_numpy()

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.counts))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = byte_lengths(parts.flatten()) > 0
    text_ids = parts.value_parent_indices().to_numpy()[is_word]
    return Words(
        parts.flatten().filter(is_word),
        text_ids,
        np.bincount(text_ids, minlength=len(texts)),
    )
