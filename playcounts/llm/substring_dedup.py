"""Substring deduplication by prefix doubling over word windows.

The first level counts all short windows in the corpus. Later levels extend only repeated windows: a
window of twice the length is a candidate if all its subwindows are repeated, and its hash is
derived from its two halves (Karp, Miller and Rosenberg, STOC 1972). Later levels therefore do not
read the text, and their cost is proportional to the amount of duplication.

Each level takes two shuffles: from document blocks to hash buckets, and back. A block emits each
hash only once, so even a passage that makes up a third of the corpus does not cause skew. Blocks
and buckets have a fixed size, and each level is written to the shared scratch directory before the
next one starts.

Windows are compared by hash: 48 bits at the first level and 64 bits at later levels.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.llm.rows import (
    repartition_groups_evenly,
    limit_arrow_batch_size,
    row_key,
    save,
    save_and_sum,
    total_text_bytes,
)
from playcounts.llm.tasks import windows
from playcounts.llm.tasks.arrays import BLOCK_BYTES, text_blocks
from playcounts.llm.text import GAP, WORD, let
from playcounts.session import get_shuffle_partitions
from playcounts.storage.scratch import release

SPANS = "ARRAY<STRUCT<start: INT, end: INT>>"

# The first level has by far the most windows, and a hash collision there only adds a candidate.
_FIRST_HASH_BYTES = 6
_HASH_BYTES = 8

_BLOCKS_PER_BUCKET = 2


@dataclass(frozen=True)
class _Level:
    """All repeated windows of one length, stored as packed rows."""

    rows: DataFrame
    length: int
    name_bytes: int

    def spans(self) -> DataFrame:
        """Return each ``row_key`` with repeated windows, and the word ``spans`` they cover."""
        length, hash_bytes = self.length, self.name_bytes

        def to_spans(rows: pa.Table) -> pa.Table:
            return windows.covered_spans(
                windows.filter_repeated_windows(rows, length, hash_bytes)
            )

        key_type = (
            self.rows.schema["documents"].dataType.elementType["row_key"].dataType
        )
        schema = f"row_key {key_type.simpleString()}, spans {SPANS}"
        return (
            self.rows.groupBy("block")
            .applyInArrow(to_spans, schema)
            .dropDuplicates(["row_key"])
        )

    def questions(self, length: int, buckets: int) -> DataFrame:
        """Generate the next level's candidate windows of ``length`` words."""
        prev_length = self.length
        hash_bytes = self.name_bytes

        def extend_windows(rows: pa.Table) -> pa.Table:
            block = windows.filter_repeated_windows(
                rows, prev_length, hash_bytes
            ).extended_to(length)
            return windows.questions(block, buckets, _HASH_BYTES)

        return self.rows.groupBy("block").applyInArrow(extend_windows, self.rows.schema)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    doublings: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Duplicates may be in the same document. All occurrences are detected on the original input, and
    all are removed. The search starts at ``window`` halved ``doublings`` times: by default 9 words,
    then 18, then 35. It stops at ``window``, since any longer repeat consists of repeats of that
    length, or earlier if no candidates remain.

    Returns the documents with the deduplicated ``text``, in which each word keeps its trailing
    whitespace; ``removed_spans``, as zero-based, end-exclusive word offsets; and ``n_removed``.
    Existing columns with these names are overwritten. Null texts and texts shorter than the window
    are unchanged, and long texts are searched in full. Duplicate rows count as repeats of each
    other, ids may be null, and empty input produces an empty result.
    """
    if window < 1 or doublings < 0:
        raise ValueError(
            "expected a window of 1 or more words, and 0 or more doublings"
        )
    lengths = sorted({-(-window // 2**halvings) for halvings in range(doublings + 1)})
    keyed = documents.select(row_key(documents), F.struct("*").alias("row"))
    with_spans = keyed.withColumn("spans", F.lit(None).cast(SPANS))
    for level in _iter_levels(
        documents, lengths, block_bytes, is_filter=len(lengths) > 1
    ):
        if level.length == window:
            with_spans = keyed.join(save(level.spans()), "row_key", "left")

    text = F.col("row.text")
    spans = F.coalesce("spans", F.array().cast(SPANS))
    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.size(spans) > 0, _remove_spans(text, spans)).otherwise(text),
        )
        .withField("removed_spans", spans)
        .withField("n_removed", n_removed.cast("long"))
    )
    return with_spans.select(row.alias("row")).select("row.*")


def longest_repeats(
    documents: DataFrame, shortest: int = 8, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Estimate repeat lengths by doubling the window from ``shortest`` until no candidates remain.

    Returns each ``doc_id`` and its ``repeat_length``: the largest tested length at which it has a
    repeated window, or 0. Its longest repeat is at least that long, and less than twice as long.
    """
    lengths = (shortest * 2**doublings for doublings in count())
    keyed = documents.select("doc_id", row_key(documents))
    level_matches = [
        save(level.spans().select("row_key", F.lit(level.length)))
        for level in _iter_levels(documents, lengths, block_bytes, is_filter=False)
    ]
    max_lengths = (
        reduce(
            DataFrame.union,
            level_matches,
            keyed.select("row_key", F.lit(0).alias("length")),
        )
        .groupBy("row_key")
        .agg(F.max("length").alias("repeat_length"))
    )
    return keyed.join(max_lengths, "row_key").select("doc_id", "repeat_length")


def _iter_levels(
    documents: DataFrame, lengths: Iterable[int], block_bytes: int, is_filter: bool
) -> Iterator[_Level]:
    """Yield each level that has repeated windows, releasing its files once the next is written.

    ``is_filter`` indicates that the first level is only a candidate prefilter for the second.
    """
    limit_arrow_batch_size(documents.sparkSession)
    min_buckets = total_text_bytes(documents) // (_BLOCKS_PER_BUCKET * block_bytes) + 1
    buckets = max(min_buckets, get_shuffle_partitions(documents.sparkSession))
    level = None
    for length in lengths:
        if level:
            hash_bytes = _HASH_BYTES
            candidates = level.questions(length, buckets)
        else:
            hash_bytes = _FIRST_HASH_BYTES if is_filter else _HASH_BYTES
            candidates = _initial_window_hashes(
                documents, length, buckets, hash_bytes, block_bytes
            )
        matches = _find_cross_block_duplicates(
            repartition_groups_evenly(candidates, "bucket", buckets), hash_bytes
        )
        repeated, has_repeats = save_and_sum(matches, F.length("places"))
        if level:
            release(level.rows)
        level = _Level(repeated, length, hash_bytes)
        if not has_repeats:
            break
        yield level
    release(level.rows)


def _initial_window_hashes(
    documents: DataFrame, length: int, buckets: int, hash_bytes: int, block_bytes: int
) -> DataFrame:
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for block_id, rows in zip(block_ids, text_blocks(batches, block_bytes)):
            block = windows.build_unigram_block(
                block_id, rows["row_key"], rows["text"]
            ).extended_to(length)
            yield from windows.questions(block, buckets, hash_bytes).to_batches()

    keyed = documents.select(row_key(documents), "text")
    key_type = keyed.schema["row_key"].dataType.simpleString()
    return keyed.mapInArrow(
        hash_windows,
        "block BIGINT, bucket INT, names BINARY, places BINARY, "
        f"documents ARRAY<STRUCT<row_key: {key_type}, first: BIGINT>>",
    )


def _find_cross_block_duplicates(candidates: DataFrame, hash_bytes: int) -> DataFrame:
    def filter_bucket(rows: pa.Table) -> pa.Table:
        return windows.filter_shared_hashes(rows, hash_bytes)

    return candidates.groupBy("bucket").applyInArrow(filter_bucket, candidates.schema)


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(slices), "")

    return let(F.regexp_extract_all(text, F.lit(WORD + GAP), 0), join_remaining_words)
