"""Vectorized extraction of surface-level text features."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playcounts.llm.stop_words import STOP_WORDS
from playcounts.llm.tasks.arrays import (
    block_slices,
    sizes_to_offsets,
    byte_lengths,
    combine_hashes,
    joined_bytes,
    is_run_start,
    split_words,
)

_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "symbol_share": "#$%&*+<=>@\\^_`{|}~",
    "punctuation_share": ".,;:",
    "exclamation_share": "!?",
}

FEATURES = (
    "log_words",
    "mean_word_length",
    "log_words_per_line",
    "stop_word_share",
    "repeated_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
    *_CHARACTER_CLASSES,
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute the ``FEATURES`` matrix, one row per text. Null and empty texts get all zeros."""
    features = np.zeros((len(texts), len(FEATURES)))
    for block_slice in block_slices(texts):
        block = texts[block_slice].fill_null("")
        columns = _word_features(block) | _character_features(block)
        features[block_slice] = np.column_stack([columns[name] for name in FEATURES])
    return features


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    lengths = byte_lengths(texts)
    data = joined_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(chars.encode())] = class_id
    class_ids = byte_to_class[data]
    n_classes = len(_CHARACTER_CLASSES) + 1
    class_ids_by_text = (
        class_ids[start:end] for start, end in pairwise(sizes_to_offsets(lengths))
    )
    counts = np.array(
        [np.bincount(ids, minlength=n_classes) for ids in class_ids_by_text]
    )
    return dict(zip(_CHARACTER_CLASSES, counts.T[1:] / np.maximum(lengths, 1)))


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    vocab, codes = words.encoded()
    text_ids = words.owners
    word_ids = codes.astype(np.uint64)
    is_stop_word = pc.is_in(vocab, pa.array(STOP_WORDS)).to_numpy(zero_copy_only=False)
    trigrams = combine_hashes(
        combine_hashes(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    in_same_text = text_ids[:-2] == text_ids[2:]

    lines = pc.split_pattern(texts, "\n")
    has_word = byte_lengths(pc.ascii_trim_whitespace(lines.flatten())) > 0
    line_text_ids = lines.value_parent_indices().to_numpy()[has_word]
    line_ids = (
        lines.flatten()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.uint64)[has_word]
    )

    n_texts = len(texts)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(np.bincount(line_text_ids, minlength=n_texts), 1)
    repeated_trigrams = _count_repeats(
        trigrams[in_same_text], text_ids[2:][in_same_text], n_texts
    )
    return {
        "log_words": np.log1p(words.counts),
        "mean_word_length": words.sum_by_text(byte_lengths(vocab)[codes]) / n_words,
        "log_words_per_line": np.log1p(words.counts / n_lines),
        "stop_word_share": words.sum_by_text(is_stop_word[codes]) / n_words,
        "repeated_word_share": _count_repeats(word_ids, text_ids, n_texts) / n_words,
        "stutter_share": words.sum_by_text(
            ~(is_run_start(codes) | is_run_start(text_ids))
        )
        / n_words,
        "repeated_trigram_share": repeated_trigrams / n_words,
        "repeated_line_share": _count_repeats(line_ids, line_text_ids, n_texts)
        / n_lines,
    }


def _count_repeats(
    item_ids: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate items in each text, excluding first occurrences."""
    keys = combine_hashes(item_ids, text_ids.astype(np.uint64))
    order = np.argsort(keys)
    return np.bincount(text_ids[order[~is_run_start(keys[order])]], minlength=n_texts)
