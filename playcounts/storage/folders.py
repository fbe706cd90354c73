"""Batch outputs stored as plain directories that ``spark.read`` and other tools read directly."""

from pyspark.sql import DataFrame

from playcounts.storage.files import (
    NO_SUCCESS_MARKER_OPTIONS,
    Location,
    file_reader,
    file_writer,
)


def write_once(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write Parquet to a new directory, partitioned by the given columns, and read it back."""
    df.write.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, file_format: str
) -> DataFrame:
    """Replace the partitions present in ``df``, and read back the full dataset.

    Unlike Spark's dynamic partition overwrite, this deletes nothing: once all new files are
    written, each replaced partition is moved to a hidden ``_replaced-*`` sibling directory.
    """
    root = Location(df.sparkSession, path)
    staging_dir = root.new_folder("_pending")
    backup_dir = root.new_folder("_replaced")
    try:
        # Rebalance so small partitions produce few files and large ones are split across tasks.
        writer = file_writer(df.hint("rebalance", partition_col), file_format)
        writer.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(partition_col).save(
            staging_dir.path
        )
        for name in staging_dir.names():
            if (root / name).exists():
                (root / name).move_into(backup_dir)
            (staging_dir / name).move_into(root)
    finally:
        staging_dir.remove()
    return (
        file_reader(df.sparkSession, file_format, df.schema)
        .load(path)
        .select(df.columns)
    )
