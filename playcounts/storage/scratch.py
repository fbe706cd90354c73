"""Scratch space for intermediate results, on storage that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playcounts.errors import PlayCountsError
from playcounts.session import temporary_settings
from playcounts.storage.files import NO_SUCCESS_MARKER_OPTIONS, Location, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MERGE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

_STEP_FOLDERS: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise PlayCountsError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def _allocate_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    return Location(spark, _shared_folder(spark)).new_folder(f"playcounts-{purpose}")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which is removed when the application ends."""
    scratch_dir = _allocate_scratch_folder(spark, purpose)
    scratch_dir.make_folder()
    scratch_dir.remove_when_spark_ends()
    return scratch_dir.path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and read it back.

    This truncates the lineage, survives executor loss, allows column pruning for each consumer,
    and gives the optimizer accurate size statistics.
    """
    scratch_dir = _allocate_scratch_folder(rows.sparkSession, "step")
    try:
        rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(scratch_dir.path)
    finally:
        scratch_dir.remove_when_spark_ends()
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        scratch_dir.path
    )
    _STEP_FOLDERS[materialized_df] = scratch_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again.

    Other DataFrames are ignored, so a loop can safely pass its initial input too.
    """
    for df in dfs:
        if scratch_dir := _STEP_FOLDERS.pop(df, None):
            scratch_dir.remove()


def observe_sums(
    rows: DataFrame, *exprs: Column
) -> tuple[DataFrame, Callable[[], list[float]]]:
    """Return the observed DataFrame and a function to get each expression's sum after an action."""
    observation = Observation()
    sum_exprs = [F.sum(expr).alias(f"sum_{index}") for index, expr in enumerate(exprs)]

    def get_sums() -> list[float]:
        # If Spark prunes the plan node as empty, it reports a row that ``get`` cannot convert.
        if not observation._jo.getRow().size():
            return [0] * len(exprs)
        return [total or 0 for total in observation.get.values()]

    return rows.observe(observation, *sum_exprs), get_sums


def materialize_and_sum(
    rows: DataFrame, *exprs: Column
) -> tuple[DataFrame, *tuple[float, ...]]:
    """Return the materialized DataFrame and each expression's sum, computed in the same pass."""
    observed_df, get_sums = observe_sums(rows, *exprs)
    return materialize(observed_df), *get_sums()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed.

    By default a cached plan keeps all the session's shuffle partitions, so every stage of a small
    micro-batch would launch thousands of tasks. This lets adaptive query execution coalesce them.
    """
    with temporary_settings(rows.sparkSession, {_MERGE_CACHED_PARTITIONS: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
