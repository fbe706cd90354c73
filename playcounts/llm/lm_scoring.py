"""Language model scoring by marginal likelihood over a subword lattice.

The unigram model draws pieces independently from an existing vocabulary (Kudo, ACL 2018). A text's
probability is the sum over all its segmentations, computed by the forward algorithm in log space.
No piece spans two words, so the sum factorises by word, and each distinct word in the corpus is
scored once, regardless of its frequency.

The most frequent words are broadcast, up to a size limit. The rest contain no hot keys and are
looked up with a join. The limit affects only the query plan, never the scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.llm.rows import (
    id_type,
    limit_arrow_batch_size,
    save,
    save_and_sum,
    save_with_row_id,
)
from playcounts.llm.tasks.arrays import sizes_to_offsets, split_words, text_blocks
from playcounts.llm.tasks.lattice import Lattice
from playcounts.storage.scratch import release

# In the lattice, words start with a space and texts end with a newline. Neither occurs in a word.
WORD_START = " "
TEXT_END = "\n"

_BLOCK_BYTES = 4 * 2**20
_BYTES_PER_WORD = 32
_SCORE_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class UnigramVocabulary:
    """Subword pieces as bytes, with probabilities that sum to 1. Every single byte is a piece."""

    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[str, float]) -> "UnigramVocabulary":
        """Normalise weights into probabilities. Missing single bytes get the minimum weight."""
        piece_weights = {bytes([value]): min(weights.values()) for value in range(256)}
        piece_weights |= {piece.encode(): weight for piece, weight in weights.items()}
        values = np.fromiter(piece_weights.values(), float)
        return cls(list(piece_weights), values / values.sum())

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load pieces and scores from a SentencePiece model file.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        pieces by frequency, so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        ]
        ids.sort(key=model.get_score, reverse=True)
        scores = np.array([model.get_score(n) for n in ids])
        are_ranks = np.array_equal(scores, scores.round())
        weights = 1 / np.arange(1, len(ids) + 1) if are_ranks else np.exp(scores)
        pieces = (
            model.id_to_piece(n).replace("\N{LOWER ONE EIGHTH BLOCK}", " ") for n in ids
        )
        return cls.from_weights(dict(zip(pieces, weights)))


def score_documents(
    documents: DataFrame,
    vocabulary: UnigramVocabulary,
    held_out: Column,
    adaptation_steps: int = 2,
    smoothing: float = 0.1,
    broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Score each ASCII-lowercased text as a sequence of words followed by an end token.

    The vocabulary's probabilities are first adapted to the documents that are not ``held_out``,
    using expectation maximisation (EM); 0 steps leaves them unchanged. The set of pieces is fixed.

    Returns one row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, and two log10 probabilities. ``score`` comes from the lattice,
    and ``base_score`` from a word-level baseline with additive ``smoothing``.

    Null or empty text is scored as the end token alone, and texts and words are never truncated.
    A null ``held_out`` is treated as true. Duplicate rows are included in both training and
    scoring, other columns are ignored, and empty input returns an empty result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    corpus = documents.select(
        "doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "text"
    )
    is_known = (F.col("count") > 0).cast("long")
    counts, train_tokens, n_distinct = save_and_sum(
        _count_tokens(corpus), F.col("count"), is_known
    )

    lattice = Lattice(vocabulary.pieces)
    log_probs = np.log(vocabulary.probabilities)
    for _ in range(adaptation_steps):
        log_probs = _run_em_step(
            counts, lattice, log_probs, prior=vocabulary.probabilities
        )

    @F.arrow_udf("double")
    def log10_marginal(tokens: pa.Array) -> pa.Array:
        return pa.array(lattice.log_marginals(tokens, log_probs) / math.log(10))

    smoothed_total = train_tokens + smoothing * (n_distinct + 1)
    token_scores = save(
        counts.select(
            "token",
            "occurrences",
            is_known.alias("n_known"),
            F.log10((F.col("count") + smoothing) / smoothed_total).alias("base_score"),
            log10_marginal(_token_with_prefix()).alias("score"),
        )
    )
    release(counts)
    return _sum_token_scores(corpus, token_scores, broadcast_bytes).select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _token_with_prefix() -> Column:
    token = F.col("token")
    return F.when(token == TEXT_END, token).otherwise(
        F.concat(F.lit(WORD_START), token)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, plus the dictionary code and text index of each occurrence."""
    words = split_words(pc.ascii_lower(texts))
    dictionary, codes = words.encoded()
    end_offsets = sizes_to_offsets(words.counts)[1:]
    return (
        pa.concat_arrays([dictionary.cast(pa.string()), pa.array([TEXT_END])]),
        np.insert(codes, end_offsets, len(dictionary)),
        np.insert(words.owners, end_offsets, np.arange(len(texts))),
    )


def _count_tokens(corpus: DataFrame) -> DataFrame:
    """Count each ``token`` in all documents (``occurrences``) and in training data (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            dictionary, codes, doc_idx = _tokenize(block["text"])
            is_train = ~block["held_out"].to_numpy(zero_copy_only=False)[doc_idx]
            yield pa.record_batch(
                {
                    "token": dictionary,
                    "occurrences": np.bincount(codes, minlength=len(dictionary)),
                    "count": np.bincount(codes[is_train], minlength=len(dictionary)),
                }
            )

    return (
        corpus.select("held_out", "text")
        .mapInArrow(count_partition, "token STRING, occurrences BIGINT, count BIGINT")
        .groupBy("token")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("count").alias("count"))
    )


def _run_em_step(
    counts: DataFrame, lattice: Lattice, log_probs: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Run one EM step, with the prior contributing an average of one pseudocount per piece.

    Each task emits, and the driver collects, at most one value per piece.
    """

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            piece_counts += lattice.expected_uses(
                batch["spelling"], batch["count"].to_numpy(), log_probs
            )
        piece_ids = np.flatnonzero(piece_counts)
        yield pa.record_batch({"piece": piece_ids, "uses": piece_counts[piece_ids]})

    totals = (
        counts.filter(F.col("count") > 0)
        .select(_token_with_prefix().alias("spelling"), "count")
        .mapInArrow(run_e_step, "piece BIGINT, uses DOUBLE")
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    weights = prior * len(prior)
    weights[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
    return np.log(weights / weights.sum())


def _is_broadcast_token(token_scores: DataFrame, budget: int) -> Column:
    """Return a filter for tokens with the most occurrences per byte, up to ``budget`` total bytes.

    The cutoff comes from a log-scale histogram with eight buckets per doubling, which is small
    enough to collect.
    """
    size = F.octet_length("token") + _BYTES_PER_WORD
    bucket = F.floor(8 * F.log2(F.col("occurrences") / size))
    for bucket_id, n_bytes in sorted(
        token_scores.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True
    ):
        budget -= n_bytes
        if budget < 0:
            return bucket > bucket_id
    return F.lit(True)


def _sum_token_scores(
    corpus: DataFrame, token_scores: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Compute each document's ``n_tokens`` and sum ``_SCORE_COLUMNS`` over its tokens."""
    is_common = _is_broadcast_token(token_scores, broadcast_bytes)
    broadcast_scores = corpus.sparkSession.sparkContext.broadcast(
        token_scores.filter(is_common)
        .select("token", *_SCORE_COLUMNS)
        .toArrow()
        .combine_chunks()
    )

    def sum_common_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            dictionary, codes, doc_idx = _tokenize(block["text"])
            lookup_idx = pc.index_in(
                dictionary, value_set=broadcast_scores.value["token"]
            )
            columns = {name: block[name] for name in ("doc_id", "held_out")}
            columns["n_tokens"] = np.bincount(doc_idx)
            for column in _SCORE_COLUMNS:
                values = (
                    broadcast_scores.value[column]
                    .take(lookup_idx)
                    .fill_null(0)
                    .to_numpy()
                )
                columns[column] = np.bincount(doc_idx, values[codes])
            is_rare = lookup_idx.is_null().to_numpy(zero_copy_only=False)[codes]
            offsets = sizes_to_offsets(
                np.bincount(doc_idx[is_rare], minlength=len(block))
            ).astype(np.int32)
            columns["rare"] = pa.ListArray.from_arrays(
                offsets, dictionary.take(codes[is_rare])
            )
            yield pa.record_batch(columns)

    score_fields = ", ".join(f"{column} DOUBLE" for column in _SCORE_COLUMNS)
    passthrough_fields = f"doc_id {id_type(corpus)}, held_out BOOLEAN"
    schema = (
        f"{passthrough_fields}, n_tokens BIGINT, {score_fields}, rare ARRAY<STRING>"
    )
    partial_sums = save_with_row_id(corpus.mapInArrow(sum_common_scores, schema))
    broadcast_scores.destroy()

    rare_sums = (
        partial_sums.select("row_id", F.explode("rare").alias("token"))
        .join(token_scores.filter(~is_common), "token")
        .groupBy("row_id")
        .agg(
            F.struct(*(F.sum(column).alias(column) for column in _SCORE_COLUMNS)).alias(
                "rest"
            )
        )
    )
    totals = {
        column: F.col(column) + F.zeroifnull(f"rest.{column}")
        for column in _SCORE_COLUMNS
    }
    return (
        partial_sums.drop("rare").join(rare_sums, "row_id", "left").withColumns(totals)
    )
