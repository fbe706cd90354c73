"""Versioned tables that support overwrites and appends with concurrent readers.

Spark's built-in overwrite deletes old files before the new ones are committed, and cannot overwrite
a path that the same job reads. Here every write goes to a new directory under ``data/`` and is
committed by a manifest in ``versions/`` that lists it. A failed write leaves the table unchanged.
"""

import json
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcounts.functions.times import HOUR
from playcounts.session import temporary_settings
from playcounts.storage.files import NO_SUCCESS_MARKER_OPTIONS, Location, OwnFolder
from playcounts.storage.scratch import cached

# Called with the written rows before the commit; raises to abort the write.
Validator = Callable[[DataFrame], None]

# Reduces rows to a smaller, equivalent set, such as one row per key.
MergeFunction = Callable[[DataFrame], DataFrame]

# Idempotency key for a write: a streaming batch ID, or any string for a one-off load.
LoadId = int | str

# Seconds to retain a replaced directory for readers that are still using it.
RETENTION = 6 * HOUR

# This many appends to a partition are compacted into one directory, once, to limit small files.
FOLDERS_PER_PART = 32

# Maximum number of rows in a load for broadcasting an 8-byte hash of each key.
BROADCAST_KEYS = 1_000_000

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"

# Parquet can skip pages on timestamp predicates only if timestamps are stored as INT64.
_TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
_SMALL_PAGE_ROWS = 250


def _filter_new_rows(
    existing_df: DataFrame, rows: DataFrame, key: Sequence[str], size: int
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. ``size`` is the incoming row count.

    For a small load, existing rows that cannot match are dropped in the scan instead of shuffled.
    """
    if size <= BROADCAST_KEYS:
        key_hashes_df = F.broadcast(rows.select(F.xxhash64(*key).alias("wanted")))
        existing_df = existing_df.join(
            key_hashes_df, F.xxhash64(*key) == F.col("wanted"), "left_semi"
        )
    existing_df = existing_df.select(
        [F.col(name).alias(f"stored_{name}") for name in key]
    )
    join_condition = [F.col(name).eqNullSafe(F.col(f"stored_{name}")) for name in key]
    return rows.join(existing_df, join_condition, "left_anti")


@dataclass
class _Snapshot:
    """Metadata for one version of a table."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_batch: int | None = None
    loads: list[str] = field(default_factory=list)

    def has_applied(self, load: LoadId | None) -> bool:
        if isinstance(load, int):
            return self.last_batch is not None and load <= self.last_batch
        return load in self.loads


class Table:
    """A versioned table that supports one writer at a time.

    ``part`` is the partition expression, for example ``by_day("window_start")``; its values become
    directory names. An update reads and rewrites only the affected partitions, so its cost scales
    with the size of the change rather than the table's history. ``schema`` is needed only to read a
    table before its first write. Files are sorted by the ``order`` column, so filters on it can
    skip most Parquet pages, which hold ``page_rows`` rows each. Directories written by this
    instance expire ``retention`` seconds after it replaces them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part: Column | None = None,
        schema: str | None = None,
        order: str | None = None,
        retention: float = RETENTION,
        page_rows: int = _SMALL_PAGE_ROWS,
    ):
        self.path = path
        self._root = Location(spark, path)
        self._part = F.lit(_DEFAULT_PARTITION) if part is None else part
        self._is_divided = part is not None
        self._schema = schema
        self._order = order
        self._retention = retention
        self._pages = {"parquet.page.row.count.limit": page_rows}
        self._newest_seen = 0
        self._own_writes: dict[str, tuple[OwnFolder, set[str]]] = {}
        self._replaced_at: dict[str, float] = {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self._read(self._current(), partitions, self._schema)

    def exists(self) -> bool:
        return self._current().number > 0

    def parts(self) -> list[str]:
        """Return the names of the non-empty partitions."""
        return sorted(self._current().folders)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``, e.g. one per day for a daily table."""
        if not self._is_divided:
            return [_DEFAULT_PARTITION]
        return sorted(
            partition for (partition,) in rows.select(self._part).distinct().collect()
        )

    def last_batch(self) -> int | None:
        """Return the ID of the last committed micro-batch, if any."""
        return self._current().last_batch

    def unused_folders(self) -> list[str]:
        """List data directories not in the current snapshot, such as orphans from earlier runs.

        They are safe to delete when no job is reading or writing the table.
        """
        in_use = set(chain.from_iterable(self._current().folders.values()))
        write_dirs = (f"data/{name}" for name in (self._root / "data").names())
        partition_dirs = (
            f"{write_dir}/{entry}"
            for write_dir in write_dirs
            for entry in (self._root / write_dir).names()
        )
        return [
            f"{self._root.path}/{folder}"
            for folder in partition_dirs
            if folder not in in_use
        ]

    def has_applied(self, load: LoadId | None) -> bool:
        return self._current().has_applied(load)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        load: LoadId | None = None,
        check: Validator | None = None,
    ) -> None:
        """Overwrite the whole table or, if ``partitions`` is given, a subset of its partitions.

        A partial overwrite replaces the partitions present in ``rows``, empties listed partitions
        that receive no rows, and leaves all others unchanged.
        """
        snapshot = self._current()
        if not snapshot.has_applied(load):
            self._replace(
                snapshot,
                rows,
                snapshot.folders if partitions is None else partitions,
                load,
                check,
            )

    def merge(
        self, updates_df: DataFrame, merge_fn: MergeFunction, load: LoadId | None = None
    ) -> list[str]:
        """Upsert rows and return the names of the affected partitions.

        ``merge_fn`` receives the union of the updates and those partitions' existing rows, and
        reduces it to one row per key. The partitions are returned even if the load was already
        applied, so a replayed batch can still refresh downstream data.
        """
        snapshot = self._current()
        with cached(updates_df):
            partitions = self.parts_of(updates_df)
            if not snapshot.has_applied(load):
                existing_df = self._read(snapshot, partitions, updates_df.schema)
                self._replace(
                    snapshot,
                    merge_fn(existing_df.unionByName(updates_df)),
                    partitions,
                    load,
                )
        return partitions

    def append(
        self,
        rows: DataFrame,
        load: LoadId | None = None,
        fold: MergeFunction | None = None,
    ) -> None:
        """Append the rows as new files. ``fold`` is applied during small-file compaction."""
        snapshot = self._current()
        if snapshot.has_applied(load):
            return
        folders, to_compact = dict(snapshot.folders), {}
        for partition, new_dirs in self._write(rows).items():
            folders[partition] = folders.get(partition, []) + new_dirs
            uncompacted_dirs = [
                folder
                for folder in folders[partition]
                if folder.startswith("data/write-")
            ]
            if len(uncompacted_dirs) >= FOLDERS_PER_PART:
                to_compact[partition] = uncompacted_dirs
        if to_compact:
            uncompacted_df = self._read(
                _Snapshot(folders=to_compact), None, rows.schema
            )
            compacted_dirs = self._write(
                fold(uncompacted_df) if fold else uncompacted_df, "gathered"
            )
            for partition in to_compact:
                folders[partition] = sorted(
                    {*folders[partition], *compacted_dirs.get(partition, ())}
                    - {*to_compact[partition]}
                )
        self._commit(snapshot, folders, rows.schema, load)

    def insert_missing(
        self,
        rows: DataFrame,
        key: Sequence[str],
        load: LoadId | None = None,
        among: Column | None = None,
        sizes: Mapping[str, int] | None = None,
    ) -> None:
        """Append the rows whose key is not already in the table, using null-safe equality.

        ``rows`` must have unique keys, and a key must always map to the same partition. The input
        is evaluated more than once, so cache it if it is expensive. ``among`` optionally filters
        the existing rows checked for matches. ``sizes`` gives precomputed row counts per partition.
        """
        if self.parts() and not self.has_applied(load):
            if sizes is None:
                sizes = dict(rows.groupBy(self._part).count().collect())
            existing_df = self.read(sizes).filter(
                F.lit(True) if among is None else among
            )
            rows = _filter_new_rows(existing_df, rows, key, sum(sizes.values()))
        self.append(rows, load)

    def _current(self) -> _Snapshot:
        versions_dir = self._root / "versions"
        if not self._newest_seen:
            versions = (
                int(name.removesuffix(".json")) for name in versions_dir.names()
            )
            self._newest_seen = max(versions, default=0)
        while (versions_dir / f"{self._newest_seen + 1}.json").exists():
            self._newest_seen += 1
        if not self._newest_seen:
            return _Snapshot()
        return _Snapshot(
            **json.loads((versions_dir / f"{self._newest_seen}.json").read_text())
        )

    def _read(
        self,
        snapshot: _Snapshot,
        partitions: Collection[str] | None,
        schema: StructType | str | None,
    ) -> DataFrame:
        if snapshot.schema:
            schema = StructType.fromJson(snapshot.schema)
        if schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        paths = [
            f"{self._root.path}/{folder}"
            for partition in (snapshot.folders if partitions is None else partitions)
            for folder in snapshot.folders.get(partition, ())
        ]
        return self._root.spark.read.schema(schema).parquet(*paths)

    def _replace(
        self,
        snapshot: _Snapshot,
        rows: DataFrame,
        partitions: Collection[str],
        load: LoadId | None,
        check: Validator | None = None,
    ) -> None:
        retained_dirs = {
            partition: folders
            for partition, folders in snapshot.folders.items()
            if partition not in partitions
        }
        new_dirs = self._write(rows)
        if check:
            check(self._read(_Snapshot(folders=new_dirs), None, rows.schema))
        self._commit(snapshot, retained_dirs | new_dirs, rows.schema, load)

    def _write(self, rows: DataFrame, kind: str = "write") -> dict[str, list[str]]:
        """Write to a new directory and return each partition's path relative to the table root."""
        write_dir = (self._root / "data").new_folder(kind)
        rows = rows.withColumn(_PARTITION_COLUMN, self._part)
        options = NO_SUCCESS_MARKER_OPTIONS
        if self._is_divided:
            # Rebalance so small partitions produce few files and large ones are split across tasks.
            rows = rows.hint("rebalance", _PARTITION_COLUMN)
        if self._order:
            rows = rows.sortWithinPartitions(_PARTITION_COLUMN, self._order)
            options = options | self._pages
        with temporary_settings(rows.sparkSession, _TIMESTAMP_PUSHDOWN_SETTINGS):
            rows.write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(
                write_dir.path
            )
        rel_path = write_dir.path.removeprefix(f"{self._root.path}/")
        self._own_writes[rel_path] = (write_dir, set(entries := write_dir.names()))
        return {
            entry.removeprefix(f"{_PARTITION_COLUMN}="): [f"{rel_path}/{entry}"]
            for entry in entries
        }

    def _commit(
        self,
        base: _Snapshot,
        folders: dict[str, list[str]],
        schema: StructType,
        load: LoadId | None,
    ) -> None:
        snapshot = _Snapshot(
            number=base.number + 1,
            schema=schema.jsonValue(),
            folders=folders,
            last_batch=load if isinstance(load, int) else base.last_batch,
            loads=[*base.loads, load] if isinstance(load, str) else base.loads,
        )
        with (self._root / "versions").publishing(
            f"{snapshot.number}.json"
        ) as staging_file:
            staging_file.write_text(json.dumps(asdict(snapshot)))
        self._remove_own_stale_folders(snapshot)

    def _remove_own_stale_folders(self, snapshot: _Snapshot) -> None:
        """Delete this instance's expired directories so a long-running stream can't fill the disk."""
        in_use = set(chain.from_iterable(snapshot.folders.values()))
        now = time.monotonic()
        for rel_path, (write_dir, entries) in list(self._own_writes.items()):
            for entry in [
                entry for entry in entries if f"{rel_path}/{entry}" not in in_use
            ]:
                if (
                    now - self._replaced_at.setdefault(f"{rel_path}/{entry}", now)
                    >= self._retention
                ):
                    write_dir.remove(entry)
                    entries.remove(entry)
                    del self._replaced_at[f"{rel_path}/{entry}"]
            if not entries:
                write_dir.remove()
                del self._own_writes[rel_path]
