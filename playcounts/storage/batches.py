"""Append-only storage with one subdirectory per micro-batch, such as the ledger of counts."""

from pyspark.sql import DataFrame, SparkSession

from playcounts.storage.files import (
    NO_SUCCESS_MARKER_OPTIONS,
    Location,
    file_reader,
    file_writer,
)


class BatchFolder:
    """A dataset partitioned as ``path/batch_id=N/``, which any Spark job can read as one table.

    Batches are immutable and written atomically, so a batch replayed after a stream restart is
    stored only once. ``key`` sets the name of the batch ID partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        key: str = "batch_id",
    ):
        self.path = path
        self._folder = Location(spark, path)
        self._folder.make_folder()
        self._format = file_format
        self._prefix = f"{key}="
        self._reader = file_reader(spark, file_format, f"{schema}, {key} BIGINT")
        for name in (self._folder / f"{self._prefix}0").names():
            if not name.endswith(f".{file_format}"):
                raise ValueError(
                    f"{path} holds batches in another format than {file_format}"
                )

    def add(self, batch_id: int, df: DataFrame) -> bool:
        """Write the batch unless it already exists, and return whether it was written."""
        name = f"{self._prefix}{batch_id}"
        if (self._folder / name).exists():
            return False
        with self._folder.publishing(name) as staging_dir:
            file_writer(df, self._format).options(**NO_SUCCESS_MARKER_OPTIONS).save(
                staging_dir.path
            )
        return True

    def last_batch(self) -> int | None:
        """Return the highest stored batch ID, or ``None`` if there are no batches."""
        names = [name for name in self._folder.names() if name.startswith(self._prefix)]
        return max(
            (int(name.removeprefix(self._prefix)) for name in names), default=None
        )

    def read(self) -> DataFrame:
        """Read all batches, including the batch ID column."""
        return self._reader.load(self.path)
