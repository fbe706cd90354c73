"""DataFrame helpers that keep work distributed across the cluster when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playcounts.session import get_shuffle_partitions, temporary_settings
from playcounts.storage.scratch import materialize, materialize_and_sum

_SAVE_CONF = {
    # A step's shuffle files are no longer needed once its result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # If a retried task produces different shuffle output, rerun all of its downstream tasks too.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_COPIES_PER_BATCH = 32


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already configures a size.

    With the default of 64 MB, each task holds several off-heap buffers of that size. The setting is
    not restored afterwards, because Spark only reads it when the query executes.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 4 * 2**20)


def save(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared scratch storage, clean up shuffle files and return the copy."""
    with temporary_settings(rows.sparkSession, _SAVE_CONF):
        return materialize(rows)


def save_and_sum(
    rows: DataFrame, *terms: Column
) -> tuple[DataFrame, *tuple[float, ...]]:
    """Like ``save``, but also return the sum of each term, computed in the same pass."""
    with temporary_settings(rows.sparkSession, _SAVE_CONF):
        return materialize_and_sum(rows, *terms)


def save_with_row_id(rows: DataFrame) -> DataFrame:
    """Like ``save``, but add a unique ``row_id``, materialized so that it survives executor loss."""
    return save(rows.withColumn("row_id", F.monotonically_increasing_id()))


def id_type(documents: DataFrame) -> str:
    return documents.schema["doc_id"].dataType.simpleString()


def row_key(documents: DataFrame) -> Column:
    """Build the key for joining results back to documents: ``doc_id`` and a hash of the full row.

    The key is never null and distinguishes rows that share an id. Duplicate rows get the same key.
    """
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    # Cast to the exact type the key has when read back, so a join can reuse an earlier shuffle.
    key_schema = f"STRUCT<doc_id: {id_type(documents)}, content: BIGINT>"
    return (
        F.struct("doc_id", F.xxhash64("text", metadata_json))
        .cast(key_schema)
        .alias("row_key")
    )


def summarize(documents: DataFrame, *columns: Column) -> DataFrame:
    """Materialize a narrow row per document: ``doc_id``, ``row_key``, ``columns`` and ``row_id``."""
    return save_with_row_id(documents.select("doc_id", row_key(documents), *columns))


def tiebreak_order() -> Column:
    """Return a unique sort key for ``summarize`` output that orders by ``doc_id``, nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "row_key", "row_id")


def replicate_documents(
    documents: DataFrame, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Replicate each document, unchanged, by the sum of ``copies`` for its ``row_key``.

    Duplicate rows are shuffled as a single row. Large copy counts are split across multiple tasks.
    """
    is_hot_key = F.col("copies") > _COPIES_PER_BATCH
    copy_counts, num_hot_keys = save_and_sum(
        decisions.filter(copies > 0)
        .groupBy("row_key")
        .agg(F.sum(copies).alias("copies")),
        is_hot_key.cast("int"),
    )
    keyed = documents.select(row_key(documents), F.struct("*").alias("row"))
    # Deduplication leaves rows sorted by key, so a merge join needs no extra shuffle or memory.
    deduplicated = keyed.dropDuplicates(["row_key"]).hint("merge")
    selected = deduplicated.join(copy_counts.filter(~is_hot_key), "row_key")
    if num_hot_keys:
        selected = selected.unionByName(
            _split_copies_into_batches(
                deduplicated.join(copy_counts.filter(is_hot_key), "row_key")
            )
        )
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _split_copies_into_batches(rows: DataFrame) -> DataFrame:
    """Split each row's ``copies`` count into batches and distribute them across partitions."""
    remaining_copies = F.sequence("copies", F.lit(1), F.lit(-_COPIES_PER_BATCH))
    return (
        rows.withColumn("copies", F.explode(remaining_copies))
        .repartition(get_shuffle_partitions(rows.sparkSession), "row_key", "copies")
        .withColumn("copies", F.least("copies", F.lit(_COPIES_PER_BATCH)))
    )


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, which jobs use to choose the number of groups."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def repartition_groups_evenly(
    rows: DataFrame, group_col: str, num_groups: int, max_per_task: int = 32
) -> DataFrame:
    """Assign similarly sized groups to partitions round-robin, by the integer ``group_col``.

    Hash partitioning would give some tasks several times their share, and the session's shuffle
    partition count does not scale with the input. Here each task gets at most ``max_per_task``
    groups, regardless of input size.
    """
    num_partitions = min(
        num_groups,
        max(get_shuffle_partitions(rows.sparkSession), -(-num_groups // max_per_task)),
    )
    return rows.repartitionById(num_partitions, group_col)


def join_salted(
    rows: DataFrame, lookup: DataFrame, join_key: str, by: str = "row_id"
) -> DataFrame:
    """Run an inner join salted by a hash of column ``by``, spreading each key across partitions.

    Lookup rows are replicated only for salts that occur with their key, so rare keys add no cost.
    """
    salt = F.pmod(F.xxhash64(by), F.lit(get_shuffle_partitions(rows.sparkSession)))
    salted = rows.withColumn("salt", salt)
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"]).drop("salt")


def with_prefix_sum(
    rows: DataFrame, value: Column, per: str, order: Sequence[str]
) -> DataFrame:
    """Add ``sum_before``, the exclusive prefix sum of ``value`` within each ``per`` group.

    Rows are range-partitioned and summed within each partition, then offset by the totals of the
    preceding partitions. The ``per`` column must not be null, and ``order`` must have no ties.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned = save(
        rows.repartitionByRange(num_partitions, per, *order).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    offset = F.sum("total").over(Window.partitionBy(per).orderBy("slice")) - F.col(
        "total"
    )
    partition_offsets = (
        partitioned.groupBy(per, "slice")
        .agg(F.sum(value).alias("total"))
        .select(per, "slice", offset.alias("slice_start"))
    )
    local_prefix_sum = (
        F.sum(value).over(Window.partitionBy(per, "slice").orderBy(*order)) - value
    )
    return (
        partitioned.withColumn("in_slice", local_prefix_sum)
        .join(partition_offsets, [per, "slice"])
        .select(
            *rows.columns,
            (F.col("slice_start") + F.col("in_slice")).alias("sum_before"),
        )
    )
