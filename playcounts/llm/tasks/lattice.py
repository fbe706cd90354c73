"""Lattice of all segmentations of a word into vocabulary pieces, vectorized across words."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from playcounts.llm.tasks.arrays import sizes_to_offsets, byte_lengths, joined_bytes

# Words are padded to a common length with this symbol, a separate piece with probability 1.
_PADDING = 256
_SYMBOLS = 257

# Number of byte positions whose edges are held in memory at once, regardless of word length.
_POSITIONS_AT_ONCE = 65_536


class Lattice:
    """A trie of pieces, which must include all 256 single bytes so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self._size = len(pieces)
        self._longest = max(map(len, pieces))
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in [*pieces, [_PADDING]]:
            node = 0
            for symbol in piece:
                node = children.setdefault(node * _SYMBOLS + symbol, len(children) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(np.fromiter(children, np.int64))
        self._no_piece = len(terminal_nodes)
        self._piece_at = np.full(len(children) + 1, self._no_piece, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def log_marginals(self, words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        weights = np.append(log_probs, [0, -np.inf])
        marginals = np.zeros(len(words))
        for word_indices, symbols in _padded_batches(words):
            marginals[word_indices] = self._forward(symbols, weights)[-1]
        return marginals

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece, given the word frequencies in ``counts``.

        Each word's count is propagated backward from its end. At each position it is split among
        the pieces that end there, in proportion to their contribution to the forward probability.
        """
        weights = np.append(log_probs, [0, -np.inf])
        piece_counts = np.zeros(len(weights))
        for word_indices, symbols in _padded_batches(words):
            forward = self._forward(symbols, weights)
            node_counts = np.zeros_like(forward)
            node_counts[-1] = counts[word_indices]
            for chunk in reversed(_chunk_ranges(symbols)):
                pieces = self._pieces_ending(symbols, chunk)
                edge_counts = np.zeros(pieces.shape)
                for last in reversed(chunk):
                    row = last - chunk.start
                    path_scores = _path_log_probs(forward, last, weights[pieces[row]])
                    expected = (
                        np.exp(path_scores - forward[last + 1]) * node_counts[last + 1]
                    )
                    edge_counts[row, : len(expected)] = expected
                    node_counts[last + 1 - len(expected) : last + 1] += expected[::-1]
                piece_counts += np.bincount(
                    pieces.ravel(), edge_counts.ravel(), len(piece_counts)
                )
        return piece_counts[: self._size]

    def _forward(self, symbols: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Run the forward pass. Row i holds the log probability of each word's first i bytes."""
        forward = np.zeros((len(symbols) + 1, symbols.shape[1]))
        for chunk in _chunk_ranges(symbols):
            for last, pieces in zip(chunk, self._pieces_ending(symbols, chunk)):
                forward[last + 1] = np.logaddexp.reduce(
                    _path_log_probs(forward, last, weights[pieces])
                )
        return forward

    def _pieces_ending(self, symbols: np.ndarray, chunk: range) -> np.ndarray:
        """Return the piece id of each lattice edge, indexed by (end position, length - 1, word).

        The trie is traversed from all positions at once, one byte per step.
        """
        start = max(chunk.start - self._longest + 1, 0)
        flat_symbols = symbols[start : chunk.stop].ravel()
        n_words = symbols.shape[1]
        positions = np.arange(len(flat_symbols))
        nodes = np.zeros(len(flat_symbols), np.int64)
        pieces_by_length = []
        while len(positions):
            nodes = (
                self._branches.get_indexer(nodes * _SYMBOLS + flat_symbols[positions])
                + 1
            )
            pieces = np.full(len(flat_symbols), self._no_piece, np.int32)
            pieces[positions] = self._piece_at[nodes]
            pieces_by_length.append(pieces.reshape(-1, n_words)[chunk.start - start :])
            is_active = (nodes > 0) & (positions + n_words < len(flat_symbols))
            positions = positions[is_active] + n_words
            nodes = nodes[is_active]
        return np.stack(pieces_by_length, axis=1)


def _path_log_probs(
    forward: np.ndarray, last: int, edge_weights: np.ndarray
) -> np.ndarray:
    """Return log probabilities of paths ending at byte ``last`` in a piece of length 1, 2, etc."""
    max_length = min(len(edge_weights), last + 1)
    return forward[last + 1 - max_length : last + 1][::-1] + edge_weights[:max_length]


def _chunk_ranges(symbols: np.ndarray) -> list[range]:
    length, n_words = symbols.shape
    step = max(_POSITIONS_AT_ONCE // n_words, 1)
    return [range(start, min(start + step, length)) for start in range(0, length, step)]


def _padded_batches(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch words by length, yielding their indices and a padded byte matrix (column per word)."""
    lengths = byte_lengths(words)
    data = joined_bytes(words)
    offsets = sizes_to_offsets(lengths)
    length_buckets = np.ceil(3 * np.log2(np.maximum(lengths, 1)))
    for bucket in np.unique(length_buckets):
        bucket_indices = np.flatnonzero(length_buckets == bucket)
        positions = np.arange(max(lengths[bucket_indices].max(), 1))[:, None]
        batch_size = max(_POSITIONS_AT_ONCE // len(positions), 16)
        for start in range(0, len(bucket_indices), batch_size):
            word_indices = bucket_indices[start : start + batch_size]
            symbols = np.full((len(positions), len(word_indices)), _PADDING, np.int16)
            in_bounds = positions < lengths[word_indices]
            symbols[in_bounds] = data[(offsets[word_indices] + positions)[in_bounds]]
            yield word_indices, symbols
