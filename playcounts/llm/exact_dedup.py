"""Exact deduplication using content-defined chunking. Runs entirely in the JVM.

Each text is split at content-defined boundaries. Chunks are deduplicated by their bytes, in the
only shuffle that carries text, to count the distinct chunks per hash and detect collisions. Each
document is then represented by its recipe, the ordered list of its chunk IDs. Equal recipes
guarantee equal texts, even when hashes collide.
"""

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcounts.llm.rows import (
    join_salted,
    row_key,
    save,
    save_and_sum,
    tiebreak_order,
    summarize,
    replicate_documents,
)
from playcounts.llm.text import WHITESPACE, text_or_empty
from playcounts.operators.lookup import Lookup

# This charset maps each byte to one character, so a regex can match raw UTF-8 bytes.
_BYTES_AS_TEXT = "ISO-8859-1"


@dataclass(frozen=True)
class Chunker:
    """Splits after the first anchor at least ``min_bytes`` into a chunk, or else at ``max_bytes``.

    An anchor is a run of ``anchor_bytes`` bytes, each in its own random quarter of the byte values.
    This acts as a rolling hash with two bits per byte that matches once in 4 ** anchor_bytes
    positions. An edit therefore changes only nearby chunks, and shared passages share chunks.
    """

    min_bytes: int = 256
    max_bytes: int = 8_192
    anchor_bytes: int = 5
    digest: Callable[[Column], Column] = F.xxhash64

    def __post_init__(self) -> None:
        if not 0 < self.anchor_bytes <= self.min_bytes <= self.max_bytes:
            raise ValueError("expected 0 < anchor_bytes <= min_bytes <= max_bytes")

    def chunks(self, text: Column) -> Column:
        """Split the text's UTF-8 bytes into an array of chunks. Empty text yields no chunks."""
        anchor = "".join(map(_random_byte_class, range(self.anchor_bytes)))
        min_skip = self.min_bytes - self.anchor_bytes
        max_skip = self.max_bytes - self.anchor_bytes
        pattern = f"(?s).{{{min_skip},{max_skip}}}?{anchor}|.{{1,{self.max_bytes}}}"
        matches = F.regexp_extract_all(
            F.decode(text.cast("binary"), _BYTES_AS_TEXT), F.lit(pattern), 0
        )
        return F.transform(matches, lambda chunk: F.encode(chunk, _BYTES_AS_TEXT))


def _random_byte_class(seed: int) -> str:
    values = sorted(random.Random(seed).sample(range(256), 64))
    return "[" + "".join(f"\\x{value:02x}" for value in values) + "]"


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    chunker: Chunker = Chunker(),
) -> DataFrame:
    """Group documents with identical text after ``normalize``, and select one to keep per group.

    The row with the longest original text is kept, with ties broken by smallest ``doc_id`` (nulls
    last). Returns one row per document: ``doc_id``, ``row_key``, ``recipe``, ``keep_id``,
    ``group_size``, ``kept``, and ``text_sha256`` of the normalised text (informational only).

    Null text is treated as empty, and long texts are compared in full. Duplicate rows are all
    counted and at most one is kept. Other columns are ignored, and empty input returns an empty
    result.
    """
    text = normalize(text_or_empty())
    chunks = chunker.chunks(text)
    summaries = summarize(
        documents,
        F.length(text_or_empty()).alias("length"),
        F.sha2(text, 256).alias("text_sha256"),
        F.transform(chunks, lambda chunk: chunker.digest(chunk)).alias("digests"),
    )
    occurrences = documents.select(
        row_key(documents), F.posexplode(chunks).alias("place", "chunk")
    )
    recipes = _with_chunk_ids(
        summaries, occurrences.withColumn("digest", chunker.digest("chunk"))
    )

    sort_key = F.struct(
        (-F.col("length")).alias("shortness"), tiebreak_order().alias("seniority")
    )
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key)["seniority"].alias("keeper"), F.count("*").alias("group_size")
    )
    return join_salted(recipes, groups, "recipe").select(
        "doc_id",
        "row_key",
        "recipe",
        F.col("keeper.row_key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.row_id") == F.col("row_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate documents using ``find_exact_duplicates``, preserving all columns."""
    decisions = find_exact_duplicates(documents, **options)
    return replicate_documents(documents, decisions, F.col("kept").cast("int"))


def _with_chunk_ids(summaries: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Add ``recipe``. Each chunk ID is a digest plus a variant number that resolves collisions."""
    distinct_chunks = occurrences.select("digest", "chunk").distinct()
    colliding_digests, n_collisions = save_and_sum(
        distinct_chunks.groupBy("digest").count().filter(F.col("count") > 1), F.lit(1)
    )
    if n_collisions:
        colliding_chunks = save(
            Lookup(colliding_digests, "digest", "count").join(occurrences)
        )
        enriched = summaries.join(
            _collision_variants_by_row(colliding_chunks), "row_key", "left"
        )
    else:
        enriched = summaries.withColumn("variants", F.lit(None).cast("map<int, int>"))

    def build_chunk_id(digest: Column, position: Column) -> Column:
        variant = F.coalesce(F.try_element_at("variants", position), F.lit(1))
        return F.struct(digest.alias("digest"), variant.alias("variant"))

    return enriched.withColumn("recipe", F.transform("digests", build_chunk_id)).drop(
        "variants"
    )


def _collision_variants_by_row(colliding_chunks: DataFrame) -> DataFrame:
    """For each ``row_key``, map the positions of its colliding chunks to their variant numbers."""
    variant_number = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    distinct_chunks = colliding_chunks.select("digest", "chunk").distinct()
    variants = distinct_chunks.select("chunk", variant_number.alias("number"))
    return (
        join_salted(colliding_chunks, variants, "chunk", by="row_key")
        .groupBy("row_key")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("place", "number"))).alias(
                "variants"
            )
        )
    )
