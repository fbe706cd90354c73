from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playcounts.llm import plans
from playcounts.llm.packing import assemble_sequences, pack_documents
from playcounts.llm.tasks import encoding
from playcounts.llm.tasks.first_fit import first_fit
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_document_rows,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import collect_multiset, create_df, collect_rows

COMMON_FRAGMENTS = [*"  \n\t'é.,!—", "  ", "\n\n", "the", "'s", "ll", "12"]
EDGE_CASE_FRAGMENTS = [*"\x00\x1c\x85\u00a0\u1680\u2003\u3000音🎵", "<|endoftext|>"]
TEXTS = st.one_of(
    st.lists(st.lists(st.sampled_from(COMMON_FRAGMENTS)).map("".join), min_size=1),
    st.lists(
        st.lists(st.sampled_from(COMMON_FRAGMENTS + EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    ),
    st.lists(
        st.text(st.characters(min_codepoint=0x20, max_codepoint=0x52F)), min_size=1
    ),
    st.lists(st.none() | st.text(), min_size=1),
)


@pytest.fixture(scope="module")
def path():
    return plans.tokenizer_file(plans.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    ranks = encoding.merge_ranks(tokenizer.to_str())
    assert len(ranks) == 50_256
    return encoding.BulkEncoder(tokenizer.to_str(), ranks)


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_ids(encoder, tokenizer, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [get_token_ids(tokenizer, text) for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, counts.cumsum()[:-1])
    ] == expected


@given(TEXTS)
@settings(max_examples=800, deadline=None, database=None)
def test_span_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


def test_splitting_matches_tokenizer_for_common_characters(encoder, tokenizer):
    for char in map(chr, [*range(0x530), *range(0x2000, 0x2030)]):
        assert_same_ids(encoder, tokenizer, ["a_b __1_ !_\n_  _".replace("_", char)])


def test_span_cache_is_bounded(monkeypatch, encoder, tokenizer):
    monkeypatch.setattr(encoding, "_SPANS_REMEMBERED", 100)
    for seed in range(5):
        assert_same_ids(encoder, tokenizer, [generate_prose(1_000, seed)])
    assert len(encoder._spans) < 1_000


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    other_tokenizer = Tokenizer.from_file(plans.tokenizer_file("word_bpe_49k.json"))
    assert encoding.merge_ranks(other_tokenizer.to_str()) is None
    assert_same_ids(
        encoding.BulkEncoder(other_tokenizer.to_str()), other_tokenizer, EDGE_CASE_TEXTS
    )


@given(st.lists(st.integers(1, 20)))
@settings(database=None, deadline=None)
def test_first_fit_tree_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), []
    for size in sizes:
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + size <= 20
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    assert list(zip(*first_fit(np.array(sizes), 20))) == expected


def test_packs_each_token_once_into_dense_contiguous_sequences(spark, path, tokenizer):
    texts = [generate_prose(1 + seed * 37 % 300, seed) for seed in range(600)]
    rows = with_edge_case_rows(
        make_document_rows(
            [*texts, " a" * 255, " a" * 256, generate_prose(30_000, 0), "x" * 50_000]
        )
    )
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    pieces = (
        pack_documents(documents_df, path, 256, group_bytes=400_000)
        .toArrow()
        .to_pylist()
    )

    expected = Counter()
    for doc_id, text, _ in rows:
        ids = np.array([*get_token_ids(tokenizer, text), 0], "<u4")
        for start in range(0, len(ids), 256):
            piece_ids = ids[start : start + 256]
            expected[doc_id, start, len(piece_ids), len(ids), piece_ids.tobytes()] += 1
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) == 256
    assert sum(sequence_lengths.values()) > 0.99 * 256 * len(sequence_lengths)


def test_duplicate_rows_are_balanced_identically_regardless_of_partitioning(
    spark, path
):
    rows = [(1, "ten bytes.", "web")] * 3_900 + make_document_rows(["short text"] * 100)
    single_partition_df, multi_partition_df = (
        pack_documents(
            make_documents_df(spark, rows, partitions), path, group_bytes=4_001
        )
        for partitions in (1, 7)
    )
    assert collect_multiset(single_partition_df) == collect_multiset(multi_partition_df)
    group_sizes = Counter(
        sequence_id >> 32
        for (sequence_id,) in collect_rows(single_partition_df, "sequence_id")
    )
    assert len(group_sizes) == 10
    assert max(group_sizes.values()) < 500


@pytest.mark.usefixtures("as_if_large")
def test_packs_all_duplicates_across_partitions(spark, path):
    rows = make_document_rows(["same text"] * 50) * 20
    pieces_df = pack_documents(
        make_documents_df(spark, rows, partitions=7), path, group_bytes=1_000
    )
    assert collect_multiset(pieces_df, "doc_id") == {
        (doc_id,): 20 for doc_id in range(50)
    }


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    placements = [(1, 2, [7]), (1, 0, [5, 6]), (2, 0, [1, 2, 3]), (2, 3, [4])]
    rows = [
        (*position, len(ids), np.array(ids, "<u4").tobytes())
        for *position, ids in placements
    ]
    pieces_df = create_df(
        spark, rows, "sequence_id BIGINT, offset BIGINT, length BIGINT, ids BINARY"
    )
    sequences_df = assemble_sequences(pieces_df, capacity=8, pad_id=9).orderBy(
        "sequence_id"
    )
    assert [
        (np.frombuffer(ids, "<u4").tolist(), offsets)
        for ids, offsets in collect_rows(sequences_df, "ids", "piece_offsets")
    ] == [([5, 6, 7, 9, 9, 9, 9, 9], [0, 2]), ([1, 2, 3, 4], [0, 3])]


def test_empty_input_returns_no_pieces(spark, path):
    assert pack_documents(make_documents_df(spark, []), path).count() == 0
