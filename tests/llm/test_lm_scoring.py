import math
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playcounts.llm import plans
from playcounts.llm.lm_scoring import UnigramVocabulary, score_documents
from playcounts.llm.tasks import lattice
from playcounts.llm.text import is_held_out
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    make_document_rows,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_rows

TOY_VOCABULARY = UnigramVocabulary.from_weights(
    {
        " ": 9,
        " a": 5,
        "a": 8,
        "b": 7,
        "ab": 6,
        "ba": 3,
        "aba": 4,
        " abab": 2,
        "é": 2,
        "z": 0.01,
    }
)
PIECE_PROBABILITIES = dict(zip(TOY_VOCABULARY.pieces, TOY_VOCABULARY.probabilities))
HELD_OUT_FOLDS = 10


def enumerate_segmentations(word):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in PIECE_PROBABILITIES:
            yield from (
                [word[:end], *rest] for rest in enumerate_segmentations(word[end:])
            )


def chance(pieces, chances=PIECE_PROBABILITIES):
    return math.prod(chances[piece] for piece in pieces)


def expected_uses(word_counts):
    piece_counts = Counter()
    for word, count in word_counts.items():
        segmentations = list(enumerate_segmentations(word.encode()))
        marginal = sum(map(chance, segmentations))
        for segmentation in segmentations:
            for piece in segmentation:
                piece_counts[piece] += count * chance(segmentation) / marginal
    return piece_counts


def tokenize(text):
    return [*(f" {word}" for word in split_words(ascii_lower(text))), "\n"]


def score(spark, rows, vocabulary=TOY_VOCABULARY, **options):
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    held_out = is_held_out(F.col("doc_id"), HELD_OUT_FOLDS)
    return score_documents(documents_df, vocabulary, held_out, **options)


@pytest.mark.parametrize("positions_at_once", [3, 65_536])
def test_forward_backward_matches_exhaustive_enumeration(
    monkeypatch, positions_at_once
):
    monkeypatch.setattr(lattice, "_POSITIONS_AT_ONCE", positions_at_once)
    counts = {
        " ababab": 3,
        "a": 1,
        " abéba": 2,
        "🎵": 5,
        "": 1,
        " abababababa": 7,
        "bab": 4,
    }
    words = pa.array(counts)
    log_probs = np.log(TOY_VOCABULARY.probabilities)
    trie = lattice.Lattice(TOY_VOCABULARY.pieces)
    marginals = [
        sum(map(chance, enumerate_segmentations(word.encode()))) for word in counts
    ]
    assert trie.log_marginals(words, log_probs) == pytest.approx(np.log(marginals))
    expected = expected_uses(counts)
    actual = trie.expected_uses(words, np.array(list(counts.values())), log_probs)
    assert actual == pytest.approx([expected[piece] for piece in TOY_VOCABULARY.pieces])


def test_very_long_word_does_not_underflow():
    trie = lattice.Lattice(TOY_VOCABULARY.pieces)
    log_marginal = trie.log_marginals(
        pa.array(["z" * 100_000]), np.log(TOY_VOCABULARY.probabilities)
    )
    assert log_marginal == pytest.approx(
        [100_000 * math.log(PIECE_PROBABILITIES[b"z"])]
    )


@pytest.mark.parametrize(("steps", "broadcast_bytes"), [(0, 2**20), (1, 600), (0, 0)])
def test_scores_match_brute_force_at_any_broadcast_limit(spark, steps, broadcast_bytes):
    rows = with_edge_case_rows(
        make_document_rows(
            [*(generate_prose(30, seed) for seed in range(40)), "AB ab " * 20_000]
        )
    )

    def is_held_out_id(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % HELD_OUT_FOLDS == 0

    train_counts = Counter(
        token
        for row in rows
        if not is_held_out_id(row[0])
        for token in tokenize(row[1])
    )
    smoothed_total, piece_probs = (
        train_counts.total() + 0.1 * (len(train_counts) + 1),
        PIECE_PROBABILITIES,
    )
    if steps:
        piece_counts = expected_uses(train_counts)
        total = piece_counts.total() + len(PIECE_PROBABILITIES)
        piece_probs = {
            piece: (piece_counts[piece] + len(PIECE_PROBABILITIES) * p) / total
            for piece, p in PIECE_PROBABILITIES.items()
        }

    def compute_expected_row(doc_id, text, _):
        token_counts = Counter(tokenize(text))
        n_known = sum(n for token, n in token_counts.items() if train_counts[token])
        base_score = sum(
            n * math.log10((train_counts[token] + 0.1) / smoothed_total)
            for token, n in token_counts.items()
        )
        log_marginal = sum(
            n
            * math.log10(
                sum(
                    chance(pieces, piece_probs)
                    for pieces in enumerate_segmentations(token.encode())
                )
            )
            for token, n in token_counts.items()
        )
        return (
            doc_id,
            is_held_out_id(doc_id),
            token_counts.total(),
            n_known,
            train_counts.total(),
            base_score,
            log_marginal,
        )

    def sort_key(row):
        return str(row[:3])

    actual = collect_rows(
        score(spark, rows, adaptation_steps=steps, broadcast_bytes=broadcast_bytes)
    )
    expected = sorted((compute_expected_row(*row) for row in rows), key=sort_key)
    assert [(row[:5], row[5:]) for row in sorted(actual, key=sort_key)] == [
        (row[:5], pytest.approx(row[5:], rel=1e-9)) for row in expected
    ]


def test_unigram_model_scores_are_read_as_log_probabilities(tmp_path):
    def encode_piece(piece, score, piece_type=1):
        """Encode one piece as a protobuf entry of a synthetic SentencePiece model file."""
        text = piece.replace(" ", "\N{LOWER ONE EIGHTH BLOCK}").encode()
        fields = (
            bytes([0x0A, len(text)])
            + text
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    path = tmp_path / "unigram.model"
    path.write_bytes(
        encode_piece("<unk>", 0, piece_type=2)
        + encode_piece(" ab", -0.5)
        + encode_piece("é", -2.25)
    )
    vocabulary = UnigramVocabulary.from_sentencepiece(str(path))
    piece_probs = dict(zip(vocabulary.pieces, vocabulary.probabilities))
    assert len(piece_probs) == 256 + 2
    assert math.log(piece_probs[b" ab"] / piece_probs["é".encode()]) == pytest.approx(
        1.75
    )


def test_adapting_pretrained_vocabulary_favors_held_out_prose_over_gibberish(spark):
    path = plans.tokenizer_file(plans.LATTICE_VOCABULARY)
    vocabulary = UnigramVocabulary.from_sentencepiece(path)
    assert vocabulary.probabilities.sum() == pytest.approx(1)
    unseen_text = generate_prose(200, "unseen")
    # The reversed text serves as synthetic gibberish. Rows with null IDs are held out.
    held_out_rows = [(None, unseen_text, None), (None, unseen_text[::-1] + " x", None)]
    rows = [
        *make_document_rows(generate_prose(200, seed) for seed in range(300)),
        *held_out_rows,
    ]

    def score_held_out(steps):
        scored_df = score(spark, rows, vocabulary, adaptation_steps=steps).filter(
            "doc_id IS NULL"
        )
        return [
            value for _, value in sorted(collect_rows(scored_df, "n_tokens", "score"))
        ]

    (prose_before, gibberish_before), (prose_after, gibberish_after) = score_held_out(
        0
    ), score_held_out(2)
    assert prose_after > prose_before > gibberish_before
    assert prose_after > 0.6 * gibberish_after


def test_handles_empty_input_and_empty_training_set(spark):
    assert collect_rows(score(spark, [])) == []
    held_out_only_df = score(spark, [(None, "ab", None)])
    assert collect_rows(held_out_only_df, "n_known", "train_tokens", "base_score") == [
        (0, 0, 0.0)
    ]
