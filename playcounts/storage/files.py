"""Path utilities for any file system Spark can access, and file format readers and writers."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from playcounts.errors import ConcurrentWriteError
from playcounts.functions.times import WINDOW_FORMAT

FORMATS = ("parquet", "csv")

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is
# preserved. Null is written as an empty field and the empty string as a pair of quotes.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": WINDOW_FORMAT,
    "timeZone": "UTC",
}

# A multiline CSV file is not splittable and is read by a single task, so cap its size.
CSV_ROWS_PER_FILE = 2_000_000

# For writes that need no ``_SUCCESS`` marker because completion is tracked elsewhere.
NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


class Location:
    """A file or directory, accessed through the Hadoop file system for its URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the directory's entries in sorted order, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_into(self, target_dir: "Location") -> None:
        """Move this entry into ``target_dir``, which must not have an entry with the same name."""
        target_dir.make_folder()
        self._rename(target_dir / self._path.getName())

    def is_tied_to_this_machine(self) -> bool:
        """Return whether this is a relative local path while Spark is running on a cluster."""
        is_local = (
            self._files.getUri().getScheme() == "file" and not self._path.isAbsolute()
        )
        return is_local and not self.spark.sparkContext.master.startswith("local")

    def set_modified(self, epoch_millis: int) -> None:
        self._files.setTimes(self._path, epoch_millis, -1)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return a unique, unused path under this directory."""
        return OwnFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")

    @contextmanager
    def publishing(self, name: str) -> Iterator["Location"]:
        """Yield a hidden staging path, and rename it to ``name`` on success.

        The new entry becomes visible to readers of this directory atomically.
        """
        staging_path = self.new_folder("_pending")
        try:
            yield staging_path
            staging_path._rename(self / name)
        except BaseException:
            staging_path.remove()
            raise

    def _rename(self, target: "Location") -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise ConcurrentWriteError(f"{target.path} was created by another writer")


class OwnFolder(Location):
    """A uniquely named directory created by this run, and therefore the only kind it may delete."""

    def remove(self, entry: str | None = None) -> None:
        """Recursively delete the directory, or only the given entry in it."""
        self._files.delete((self / entry if entry else self)._path, True)

    def remove_when_spark_ends(self) -> None:
        self._files.deleteOnExit(self._path)


def _is_csv(file_format: str) -> bool:
    if file_format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {file_format!r}")
    return file_format == "csv"


def file_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a writer whose output round-trips losslessly through ``file_reader``."""
    writer = df.write.format(file_format)
    if _is_csv(file_format):
        writer = writer.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    return writer


def file_reader(
    spark: SparkSession, file_format: str, schema: StructType | str
) -> DataFrameReader:
    """Return a reader for ``file_writer`` output that fails on malformed records."""
    reader = spark.read.format(file_format).schema(schema)
    if _is_csv(file_format):
        # Spark reads an unquoted empty field as null regardless of ``nullValue``. A sentinel that
        # never occurs in the data ensures that a quoted empty field stays an empty string.
        reader = reader.options(
            **CSV_DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
        )
    return reader
