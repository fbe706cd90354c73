"""Batch tokenization with a cache, so that each distinct word is tokenized only once."""

import json
import re
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playcounts.llm.tasks.arrays import (
    binary_array,
    sizes_to_offsets,
    byte_lengths,
    joined_bytes,
    ranges,
)

ID_TYPE = np.dtype("<u4")

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_VISIBLE = np.isin(np.arange(256), range(ord("!"), ord("~") + 1))

_SPANS_REMEMBERED = 120_000
_CACHE_BYTES = 4 * 2**20
_SPANS_PER_CALL = 256

# Pre-tokenization regex used by byte-level tokenizers.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Matches short texts in Latin, Greek and Cyrillic script, which all regex engines split the same.
_ORDINARY_TEXT = re.compile(r"[\t\n\r -~\xa1-\u052f\u2010-\u2027]{0,16000}")


def merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Convert a byte-level BPE vocabulary to ranks for ``tiktoken``, which merges 4x as fast.

    ``tiktoken`` produces the same ids if they follow the merge order and each token's bytes merge
    back to that token. Returns None if the tokenizer does not meet these conditions.
    """
    model = json.loads(tokenizer_json)["model"]
    alphabet = sorted(ByteLevel.alphabet())
    if model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
        return None
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    if any(
        [part.value for part in tokenize(token)] != [token]
        for token in alphabet + merged
    ):
        return None
    vocab = model["vocab"]
    if any(vocab[earlier] >= vocab[later] for earlier, later in pairwise(merged)):
        return None
    # Printable bytes map to themselves; the rest map, in order, to code points starting at 256.
    printable = [ord(char) for char in alphabet if ord(char) < 256]
    char_to_byte = dict(
        zip(alphabet, [*printable, *sorted({*range(256)} - {*printable})])
    )
    return {
        bytes(map(char_to_byte.get, token)): vocab[token] for token in alphabet + merged
    }


class BulkEncoder:
    """Batch encoder that produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer pre-tokenizes with a fixed regex before merging bytes. Texts are split
    into spans at positions where that regex always splits, and the ids of recent spans are cached.
    If ``merge_ranks`` are provided, spans matching ``_ORDINARY_TEXT`` are encoded with
    ``tiktoken``. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None = None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._may_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or {*token.content} & {*" \n.,"}
                for token in added_tokens.values()
            )
        )
        self._added_texts = [token.content for token in added_tokens.values()]
        self._by_ranks = None
        if ranks and self._may_cut:
            self._by_ranks = tiktoken.Encoding(
                "ranks",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        self._cuts_before = np.ones(256, bool)
        self._cuts_before[_WHITESPACE_LEAD_BYTES] = False

        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._cuts_before[token.content.encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text (0 for null texts)."""
        texts = texts.fill_null("")
        if not self._may_cut:
            return self._encode_each(texts.to_pylist())
        if len(self._spans) > _SPANS_REMEMBERED or self._spans.nbytes > _CACHE_BYTES:
            self._forget()

        data = joined_bytes(texts)
        text_offsets = sizes_to_offsets(byte_lengths(texts))
        is_boundary = self._mark_cuts(data)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        n_cached = len(self._spans)
        dict_array = pa.concat_arrays(
            [self._spans, binary_array(data, offsets)]
        ).dictionary_encode()
        self._spans, codes = (
            dict_array.dictionary,
            dict_array.indices.to_numpy()[n_cached:],
        )
        self._learn(self._spans[n_cached:])

        sizes = np.diff(self._id_edges)[codes]
        ids = self._ids[ranges(self._id_edges[codes], sizes)]
        return ids, np.diff(
            sizes_to_offsets(sizes)[np.searchsorted(offsets, text_offsets)]
        )

    def _forget(self) -> None:
        self._spans = pa.array([], pa.large_binary())
        self._ids, self._id_edges = np.empty(0, ID_TYPE), np.zeros(1, np.int64)

    def _mark_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries over all byte offsets, including the end.

        Boundaries occur at a space before a visible character, after a single newline between two
        visible characters, and at a period or comma after a letter.
        """
        mask = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        mask[spaces] = self._cuts_before[data[spaces + 1]]
        newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
        mask[newlines + 1] |= (
            _IS_VISIBLE[data[newlines - 1]] & self._cuts_before[data[newlines + 1]]
        )
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        mask[punctuation] |= _IS_LETTER[data[punctuation - 1]]
        return mask

    def _learn(self, spans: pa.Array) -> None:
        """Encode spans in chunks and cache the ids, split per span using token byte lengths."""
        data = joined_bytes(spans)
        offsets = sizes_to_offsets(byte_lengths(spans))
        is_chunk_start = ~self._mark_cuts(data)[offsets]
        is_chunk_start[::_SPANS_PER_CALL] = True
        buffer = data.tobytes()
        chunks = [
            buffer[start:end].decode()
            for start, end in pairwise(offsets[is_chunk_start].tolist())
        ]
        ids, _ = self._encode_each(chunks)
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets[1:]
        )
        self._id_edges = np.append(self._id_edges, len(self._ids) + id_offsets)
        self._ids = np.append(self._ids, ids)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [np.array(self._ids_of(text), ID_TYPE) for text in texts]
        counts = np.fromiter(map(len, id_arrays), np.int64, len(id_arrays))
        return np.concatenate([np.empty(0, ID_TYPE), *id_arrays]), counts

    def _ids_of(self, text: str) -> list[int]:
        is_ordinary = self._by_ranks and _ORDINARY_TEXT.fullmatch(text)
        if is_ordinary and not any(token in text for token in self._added_texts):
            return self._by_ranks.encode_ordinary(text)
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
