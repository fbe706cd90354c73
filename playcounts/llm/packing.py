"""Pack tokenised documents into training sequences using first-fit decreasing in random groups.

A document is split only if it exceeds the sequence length, into full-length pieces and a remainder.
Pieces are hash-partitioned into groups of a target size, so each group is a representative sample
of piece lengths, and groups are packed independently. Texts are tokenised once, and their token ids
are shuffled once.
"""

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcounts.llm.rows import (
    repartition_groups_evenly,
    id_type,
    limit_arrow_batch_size,
    save_and_sum,
)
from playcounts.llm.tasks.arrays import (
    binary_array,
    sizes_to_offsets,
    combine_hashes,
    ranges,
    text_blocks,
)
from playcounts.llm.tasks.encoding import ID_TYPE, BulkEncoder, merge_ranks
from playcounts.llm.tasks.first_fit import first_fit
from playcounts.operators.lookup import Lookup
from playcounts.storage.scratch import release

_BLOCK_BYTES = 2**20

# A sequence id holds the group id in its high bits and the in-group index in this many low bits.
_SEQUENCE_BITS = 32


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1_024,
    eos_id: int = 0,
    group_bytes: int = 4 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and pack into sequences of up to ``capacity`` tokens.

    ``tokenizer_path`` points to a JSON file for the ``tokenizers`` library, and only needs to be
    readable on the driver. Each group holds the pieces of about ``group_bytes`` of text.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id``, and
    ``offset`` in that sequence. Every token belongs to exactly one piece, and sequences have no
    gaps. The output is deterministic for a given input and seed, regardless of partitioning.

    A null or empty text produces only the EOS token, and a long text spans as many sequences as
    needed. Ties between pieces of equal length are broken by hash. Duplicate rows are all packed,
    and are assigned to groups independently. ``doc_id`` may be null, other columns are ignored, and
    empty input produces no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be 1 or more")
    limit_arrow_batch_size(documents.sparkSession)
    texts, total_bytes = _hash_and_measure(documents, seed)
    num_groups = total_bytes // group_bytes + 1
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_json, merge_ranks(tokenizer_json))
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = BulkEncoder(*tokenizer.value)
        copies_seen = Counter()
        for block in text_blocks(batches, _BLOCK_BYTES):
            ids, counts = encoder.encode(block["text"])
            ids_with_eos = np.insert(ids, sizes_to_offsets(counts)[1:], eos_id)
            random_keys = _row_random_keys(block, copies_seen)
            yield _split_into_pieces(
                block["doc_id"], random_keys, ids_with_eos, counts + 1, capacity
            )
        # The Python worker is reused in later stages, so release this stage's unused buffers.
        pa.default_memory_pool().release_unused()

    def pack_group(pieces: pa.Table) -> pa.Table:
        group_id = pieces["group"][0].as_py()
        pieces = pieces.sort_by([("length", "descending"), ("lot", "ascending")])
        bins, offsets = first_fit(pieces["length"].to_numpy(), capacity)
        return (
            pieces.drop_columns(["lot", "group"])
            .append_column("sequence_id", [(group_id << _SEQUENCE_BITS) + bins])
            .append_column("offset", [offsets])
        )

    span_fields = "start BIGINT, length BIGINT, doc_tokens BIGINT"
    piece_schema = f"doc_id {id_type(documents)}, {span_fields}, ids BINARY"
    group_id = F.pmod("lot", F.lit(num_groups)).cast("int")
    pieces = texts.mapInArrow(
        encode_and_split, f"{piece_schema}, lot BIGINT"
    ).withColumn("group", group_id)
    grouped = repartition_groups_evenly(pieces, "group", num_groups).groupBy("group")
    return grouped.applyInArrow(
        pack_group, f"{piece_schema}, sequence_id BIGINT, offset BIGINT"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1_024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids``, unpadded ``length`` and ``piece_offsets``.

    Token ids are padded to ``capacity`` unless the length is a power of two, which is already a
    valid batch shape. The offsets mark the document boundaries that attention must not cross.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        "length",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def _hash_and_measure(documents: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return the texts with ``row_hash`` and ``copies_before``, and their total size in bytes.

    ``copies_before`` counts the row's duplicates in earlier partitions.
    """
    hashed = documents.select(
        "doc_id",
        "text",
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("row_hash"),
        F.spark_partition_id().alias("task"),
    )
    agg_exprs = F.count("*").alias("copies"), F.sum(F.octet_length("text")).alias(
        "size"
    )
    counts, total_bytes = save_and_sum(
        hashed.groupBy("row_hash", "task").agg(*agg_exprs), F.col("size")
    )

    join_key = F.xxhash64("row_hash", "task").alias("origin")
    offset = F.sum("copies").over(
        Window.partitionBy("row_hash").orderBy("task")
    ) - F.col("copies")
    offsets = counts.select(join_key, "copies", offset.alias("copies_before"))
    offset_lookup = Lookup(
        offsets.filter(F.col("copies_before") > 0), "origin", weight="copies"
    )
    release(counts)
    texts = offset_lookup.join(hashed.select("*", join_key), how="left").fillna(
        0, "copies_before"
    )
    return texts.select("doc_id", "text", "row_hash", "copies_before"), total_bytes


def _row_random_keys(block: pa.RecordBatch, copies_seen: Counter) -> np.ndarray:
    """Derive a pseudorandom key for each row from its hash and its index among its duplicates.

    A retried task generates the same keys, regardless of row order.
    """
    row_hashes = block["row_hash"].to_numpy().astype(np.uint64)
    copy_indices = block["copies_before"].to_numpy().astype(np.uint64)
    for i, key in enumerate(zip(row_hashes.tolist(), copy_indices.tolist())):
        copy_indices[i] += copies_seen[key]
        copies_seen[key] += 1
    return combine_hashes(row_hashes, copy_indices)


def _split_into_pieces(
    doc_ids: pa.Array,
    random_keys: np.ndarray,
    ids: np.ndarray,
    counts: np.ndarray,
    capacity: int,
) -> pa.RecordBatch:
    pieces_per_doc = -(-counts // capacity)
    doc_indices = np.repeat(np.arange(len(counts)), pieces_per_doc)
    starts = ranges(np.zeros_like(counts), pieces_per_doc) * capacity
    lengths = np.minimum(counts[doc_indices] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": counts[doc_indices],
            "ids": binary_array(ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize).cast(
                pa.binary()
            ),
            "lot": combine_hashes(
                random_keys[doc_indices], starts.astype(np.uint64)
            ).view(np.int64),
        }
    )
