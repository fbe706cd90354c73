"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and covering LSH (Pagh, SODA 2016).

A covering family has 2 ** (radius + 1) - 1 bit masks, built so that for any ``radius`` bits at
least one mask excludes them all. Two fingerprints within the Hamming radius are therefore
guaranteed to share a bucket under some mask, and the result matches an all-pairs comparison.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively on their
remaining bits, which preserves the guarantee, and each bucket emits only a spanning forest.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.llm.rows import (
    join_salted,
    limit_arrow_batch_size,
    save,
    save_and_sum,
    tiebreak_order,
    summarize,
    replicate_documents,
)
from playcounts.llm.tasks.arrays import block_slices
from playcounts.llm.tasks.fingerprints import BITS, link_buckets, simhashes
from playcounts.operators.graph import connected_components
from playcounts.storage.scratch import release

MAX_RADIUS = 8

_BUCKET = ["mask", "bucket"]


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams, ASCII-lowercased and joined by a space; duplicates are counted. A
    text shorter than ``shingle_words`` is one shingle. Null and blank texts have fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for block_slice in block_slices(texts):
            fingerprints[block_slice] = simhashes(texts[block_slice], shingle_words)
        return pa.array(fingerprints)

    return fingerprint(text)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    bucket_size: int = 4_096,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``radius``.

    Returns one row per document: ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` (the
    component's smallest ``doc_id``; null only if all are null), ``component_size``, and ``kept``,
    which flags one row with that id. Null and empty texts have fingerprint 0 and are linked like
    any other; long texts are not truncated. Duplicate rows are all counted, and at most one is
    kept. Other columns are ignored, and empty input produces an empty result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    summaries = summarize(
        documents, simhash(F.col("text"), shingle_words).alias("fingerprint")
    )
    fingerprint_stats = save(
        summaries.groupBy("fingerprint").agg(
            F.min(tiebreak_order()).alias("eldest"), F.count("*").alias("members")
        )
    )
    components = hamming_components(
        fingerprint_stats.select("fingerprint"), radius, bucket_size
    )
    labeled = save(
        fingerprint_stats.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    release(fingerprint_stats)
    component_stats = labeled.groupBy("component").agg(
        F.min("eldest").alias("keeper"), F.sum("members").alias("component_size")
    )
    membership = labeled.select("fingerprint", "component")
    component_lookup = join_salted(
        membership, component_stats, "component", by="fingerprint"
    )
    return join_salted(summaries, component_lookup, "fingerprint").select(
        "doc_id",
        "row_key",
        "fingerprint",
        F.col("keeper.row_key.doc_id").alias("component_id"),
        "component_size",
        (F.col("keeper.row_id") == F.col("row_id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns."""
    decisions = find_near_duplicates(documents, **options)
    return replicate_documents(documents, decisions, F.col("kept").cast("int"))


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build a covering family of signed 64-bit masks that all include the bits of ``fixed_mask``.

    Each free bit is assigned a non-zero binary vector of length radius + 1, and mask v includes the
    bits whose vectors have an odd dot product with v. Any ``radius`` vectors are all orthogonal to
    some v, so for any ``radius`` free bits, some mask excludes them all. Unit vectors and other
    odd-weight vectors are assigned first, which keeps the masks balanced when few bits are free.
    """
    vectors = sorted(
        range(1, 2 ** (radius + 1)), key=lambda v: (~v.bit_count() & 1, v.bit_count())
    )
    free_bits = [bit for bit in range(BITS) if not fixed_mask >> bit & 1]
    assigned = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    masks = (
        sum(
            1 << bit
            for bit in range(BITS)
            if bit not in assigned or (assigned[bit] & v).bit_count() & 1
        )
        for v in vectors
    )
    return sorted({mask - (mask >> (BITS - 1) << BITS) for mask in masks})


def hamming_components(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return each ``fingerprint`` that has a neighbor within ``radius``, and its ``component``.

    Input fingerprints must be distinct. Pairwise comparison is limited to buckets of at most
    ``bucket_size`` fingerprints. Each covering round halves a bucket's free bits, so all buckets
    fit that limit after a few rounds.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_size < 2**radius:
        raise ValueError(
            f"expected a radius up to {MAX_RADIUS}, and bucket_size >= 2 ** radius"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return link_buckets(batches, radius)

    forests = []
    pending = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    masks = [0]
    while masks:
        entries = _expand_masks(pending, masks, radius)
        sizes = entries.groupBy(_BUCKET).count()
        oversized, n_oversized = save_and_sum(
            sizes.filter(F.col("count") > bucket_size), F.lit(1)
        )
        within_limit, masks = entries, []
        if n_oversized:
            within_limit = save(entries.join(oversized, _BUCKET, "left_anti"))
            pending = save(entries.join(oversized, _BUCKET, "left_semi"))
            # The number of masks is bounded by the radius and depth, regardless of data size.
            masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        sorted_df = within_limit.repartition(*_BUCKET).sortWithinPartitions(_BUCKET)
        forests.append(
            save(
                sorted_df.mapInArrow(
                    find_edges, "source BIGINT, target BIGINT"
                ).distinct()
            )
        )
        release(oversized, within_limit)

    components = connected_components(reduce(DataFrame.union, forests))
    release(*forests)
    return components.toDF("fingerprint", "component")


def _expand_masks(pending: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each fingerprint into one row per mask in the covering family of its current mask."""
    families = [covering_masks(radius, mask) for mask in masks]
    if len(masks) == 1:
        family = F.lit(families[0]).cast("array<long>")
        entries = pending.select("fingerprint", F.explode(family).alias("mask"))
    else:
        lookup = pending.sparkSession.createDataFrame(
            pa.table({"mask": masks, "family": families})
        )
        joined = pending.join(F.broadcast(lookup), "mask")
        # Deduplicate because two families can share a mask.
        entries = joined.select(
            "fingerprint", F.explode("family").alias("mask")
        ).distinct()
    return entries.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))
