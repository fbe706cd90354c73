"""Frequent values: approximate heavy hitters for reports, and exact hot keys for skew handling."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it has more rows than this and is among the ``HOT_KEYS`` most frequent keys.
HOT_KEY_ROWS = 100_000
HOT_KEYS = 10_000

# Target row count for a task that must hold all of its rows, to sort or deduplicate them.
ROWS_PER_TASK = 400_000

# The error of a frequent-items sketch with n counters is at most (this / n) times the row count.
_SKETCH_ERROR = 3.5

# Per-task sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 1_000


@dataclass(frozen=True)
class KeyCount:
    """The hashes of a table's ``hot`` keys, and its ``total`` row count."""

    hot: list[int]
    total: int


def count_keys(rows: DataFrame, key: str) -> KeyCount:
    """Find the hot keys and count all rows, in one pass that reads only the key column."""
    counts = rows.groupBy(F.xxhash64(key).alias("hash")).count()
    hot_hash = F.when(F.col("count") > HOT_KEY_ROWS, F.col("hash"))
    # The rollup has one row per hot key, plus two null-key rows: non-hot subtotal and grand total.
    groups = (
        counts.withColumn("hot", hot_hash)
        .rollup("hot")
        .agg(F.sum("count").alias("size"))
    )
    largest = groups.orderBy(F.desc("size")).take(HOT_KEYS + 2)
    hot_hashes = [group.hot for group in largest if group.hot is not None]
    return KeyCount(hot_hashes[:HOT_KEYS], largest[0].size if largest else 0)


def split_hot_keys(
    rows: DataFrame, key: str, key_stats: KeyCount | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows by non-hot and hot keys. The second result is None if no key is hot.

    A non-hot key has at most ``HOT_KEY_ROWS`` rows, or ``1 / HOT_KEYS`` of the total, so it fits in
    a single task. Runs ``count_keys`` unless ``key_stats`` is provided.
    """
    hot_hashes = (key_stats or count_keys(rows, key)).hot
    if not hot_hashes:
        return rows, None
    is_hot = F.xxhash64(key).isin(hot_hashes)
    return rows.filter(~is_hot), rows.filter(is_hot)


def estimate_num_tasks(rows: DataFrame, key_stats: KeyCount | None = None) -> int:
    """Return the number of tasks needed for ``ROWS_PER_TASK`` rows each, at least one per core.

    Triggers a count unless ``key_stats`` is provided.

    Adaptive query execution coalesces partitions by compressed size, so it would put millions of
    narrow rows in one task. It does not override an explicit partition count.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    total = key_stats.total if key_stats else rows.count()
    return max(math.ceil(total / ROWS_PER_TASK), cores)


def heavy_hitters(
    rows: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return all non-null values in at least ``share`` of the rows, with ``estimate`` and ``total``.

    An estimate is off by at most ``error`` times the total, so no value below ``share - 2 * error``
    is reported. Each task keeps one fixed-size sketch, and the bound holds for the merged sketch
    regardless of row order or partitioning.
    """
    if not 0 < 2 * error < share <= 1:
        raise ValueError("the error must lie between zero and half the share")
    num_counters = F.lit(math.ceil(_SKETCH_ERROR / error))
    sketch = F.call_function("approx_top_k_accumulate", F.col(column), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    return (
        rows.filter(F.col(column).isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        # Without a grouping key, Spark would try to merge zero sketches in an empty task and fail.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(
            F.inline(F.call_function("approx_top_k_estimate", "sketch", num_counters)),
            "total",
        )
        .toDF(column, "estimate", "total")
        .filter(F.col("estimate") >= (share - error) * F.col("total"))
    )
