"""Skew-aware joins with per-track or per-listener lookup tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from playcounts.session import get_shuffle_partitions
from playcounts.storage.scratch import cached, materialize, materialize_and_sum, release

BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_VALUE = 16

# Each salt bucket holds at most 1/N of the rows of an average shuffle partition. Buckets are
# hash-partitioned, so they must be small enough for several to share a partition without skew.
_SALTS_PER_PARTITION = 16

# Joins a fixed DataFrame with a table of per-key values.
Joiner = Callable[[DataFrame], DataFrame]


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    size = F.lit(_BYTES_PER_VALUE * len(rows.columns))
    for field in rows.schema:
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size += F.zeroifnull(F.array_size(field.name)) * _BYTES_PER_VALUE
        elif not isinstance(data_type, AtomicType):
            raise ValueError(f"the size of column {field.name} cannot be checked")
    return size


class Lookup:
    """A materialized table with one row per key, whose size determines the join strategy.

    Tables up to ``BROADCAST_BYTES`` are broadcast. Larger ones use a salted shuffle join: the rows
    of a hot key are spread over several salt buckets, and its lookup row is replicated to each.

    ``weight`` names the column with the exact or approximate number of rows to join for each key.
    """

    def __init__(self, table: DataFrame, key: str, weight: str):
        self._key = key
        self._width = get_shuffle_partitions(table.sparkSession)
        self.table, size_bytes, self.key_count, self.total_weight = materialize_and_sum(
            table, _estimate_row_bytes(table), F.lit(1), F.col(weight)
        )
        self._hot = None
        if size_bytes > BROADCAST_BYTES:
            share = F.col(weight) / max(self.total_weight, 1)
            salts = F.ceil(share * self._width * _SALTS_PER_PARTITION)
            self._hot = materialize(
                self.table.withColumn("salts", salts).filter(F.col("salts") > 1)
            )

    def release(self) -> None:
        """Release the table's files. Call only after all results joined with it are written."""
        release(self.table, *([] if self._hot is None else [self._hot]))

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        columns: Mapping[str, str] | None = None,
        on: str | None = None,
    ) -> DataFrame:
        """Add the lookup columns to ``rows`` with an ``inner`` or ``left`` join.

        ``columns`` selects the columns to add and maps them to aliases. If it renames the join key,
        ``rows`` is joined on that alias. ``on`` may name another unique column as the join key.
        """
        on = on or self._key
        aliases = {on: on, **(columns or {name: name for name in self.table.columns})}
        key = aliases[on]
        lookup_df = self.table.select(
            [F.col(name).alias(alias) for name, alias in aliases.items()]
        )
        if self._hot is None:
            return rows.join(F.broadcast(lookup_df), key, how)
        salted = self._salted(rows, key, on, _deterministic_salt(rows, key))
        replicated = self._salted(lookup_df, key, on, _explode_salts())
        return salted.join(replicated, [key, "salt"], how).drop("salt")

    def join_summary(
        self, rows: DataFrame, summary: DataFrame, key: str, weight: str
    ) -> DataFrame:
        """Join ``rows`` with a summary that has at most one small row per row of this table.

        This table's size estimate also bounds the summary, so a small one is not materialized.
        """
        if self._hot is None:
            return rows.join(F.broadcast(summary), key)
        return Lookup(summary, key, weight).join(rows)

    @contextmanager
    def pin(self, rows: DataFrame) -> Iterator[Joiner]:
        """Yield a function for repeatedly joining ``rows`` with new values without reshuffling it.

        The values must have no more keys or columns than this table, so that its size estimate
        also bounds them. Each join broadcasts or shuffles only the values.
        """
        key = self._key
        if self._hot is None:
            yield lambda values: rows.join(F.broadcast(values), key)
            return

        join_keys = [key, "salt"]
        salted = self._salted(rows, key, key, _deterministic_salt(rows, key))
        with cached(
            salted.repartition(self._width, *join_keys).sortWithinPartitions(join_keys)
        ) as partitioned:

            def join(values: DataFrame) -> DataFrame:
                replicated = self._salted(values, key, key, _explode_salts())
                return partitioned.join(replicated, join_keys).drop("salt")

            yield join

    def _salted(self, rows: DataFrame, key: str, on: str, salt: Column) -> DataFrame:
        """Add the ``salt`` column, whose expression may refer to the key's bucket count, ``salts``.

        There are fewer hot keys than salts across all partitions, and only their hashes are
        broadcast.
        """
        hot = self._hot.groupBy(F.xxhash64(on).alias("hot_key")).agg(
            F.max("salts").alias("salts")
        )
        joined = rows.join(
            F.broadcast(hot), F.xxhash64(key) == F.col("hot_key"), "left"
        )
        return joined.fillna(1, "salts").select(*rows.columns, salt.alias("salt"))


def _deterministic_salt(rows: DataFrame, key: str) -> Column:
    """Hash the row and its partition ID into a salt that, unlike a random one, is retry-safe.

    The row values spread a key that is concentrated in one partition, and the partition ID spreads
    duplicate rows. Null keys never match, so their rows may take any salt.
    """
    row_hash = F.hash(F.spark_partition_id(), *rows.columns)
    return F.when(F.col(key).isNull(), row_hash).otherwise(
        F.pmod(row_hash, F.col("salts"))
    )


def _explode_salts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
