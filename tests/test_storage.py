from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playcounts.errors import ConcurrentWriteError, PlayCountsError, ReconciliationError
from playcounts.operators.counting import merge_partials
from playcounts.schemas import COUNT_KEY, COUNT_SCHEMA
from playcounts.storage import scratch, tables
from playcounts.storage.batches import BatchFolder
from playcounts.storage.divisions import by_day, partition_by_hour
from playcounts.storage.files import Location
from playcounts.storage.tables import Table
from tests.support import at, create_counts_df, collect_rows

TODAY, TOMORROW = at(), at(days=1)


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path), by_day("window_start"))
    seeded_table.replace(
        create_counts_df(spark, [(TODAY, None, 1), (TOMORROW, None, 2)])
    )
    return seeded_table


def read_stored_counts(table):
    return sorted(collect_rows(table.read(), "window_start", "count"))


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_batch_writes_are_idempotent(spark, tmp_path, file_format):
    folder = BatchFolder(spark, str(tmp_path / "ledger"), COUNT_SCHEMA, file_format)
    assert (folder.last_batch(), collect_rows(folder.read())) == (None, [])
    assert folder.add(9, create_counts_df(spark, [(TODAY, "pop", 1)]))
    assert not folder.add(9, create_counts_df(spark, [(TODAY, "pop", 5)]))
    assert folder.add(10, create_counts_df(spark, []))
    assert (folder.last_batch(), collect_rows(folder.read(), "batch_id", "count")) == (
        10,
        [(9, 1)],
    )


def test_batch_folder_rejects_mixed_file_formats(spark, tmp_path):
    BatchFolder(spark, str(tmp_path), COUNT_SCHEMA, "csv").add(
        0, create_counts_df(spark, [])
    )
    with pytest.raises(ValueError, match="another format"):
        BatchFolder(spark, str(tmp_path), COUNT_SCHEMA, "parquet")


def test_caching_coalesces_small_result_and_preserves_session_config(spark):
    config_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    original_value = spark.conf.get(config_key)
    with scratch.cached(
        spark.range(100).groupBy(F.col("id") % 50).count()
    ) as cached_df:
        assert set(collect_rows(cached_df, F.spark_partition_id())) == {(0,)}
        assert spark.conf.get(config_key) == original_value


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(["2025-11-04"]).inputFiles()
    assert table.merge(create_counts_df(spark, [(TODAY, None, 5)]), merge_partials) == [
        "2025-11-03"
    ]
    assert read_stored_counts(table) == [(TODAY, 6), (TOMORROW, 2)]
    assert table.read(["2025-11-04"]).inputFiles() == unaffected_files


@pytest.mark.parametrize("load", [0, "monday"])
def test_merge_with_same_load_id_is_idempotent_across_runs(spark, table, load):
    for writer in (table, Table(spark, table.path, by_day("window_start"))):
        writer.merge(create_counts_df(spark, [(TODAY, None, 5)]), merge_partials, load)
    assert read_stored_counts(table) == [(TODAY, 6), (TOMORROW, 2)]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, table):
    def inject_task_failure(df):
        return df.withColumn(
            "count", F.raise_error(F.lit("staged failure")).cast("bigint")
        )

    updates_df = create_counts_df(spark, [(TODAY, None, 5)])
    with pytest.raises(Exception, match="staged failure"):
        table.merge(updates_df, inject_task_failure, "monday")
    assert read_stored_counts(table) == [(TODAY, 1), (TOMORROW, 2)]
    table.merge(updates_df, merge_partials, "monday")
    assert read_stored_counts(table) == [(TODAY, 6), (TOMORROW, 2)]


def test_rows_failing_validation_are_not_committed(spark, table):
    def fail_validation(written_df):
        raise ReconciliationError(f"{written_df.count()} rows are too few")

    with pytest.raises(ReconciliationError, match="1 rows"):
        table.replace(
            create_counts_df(spark, [(TODAY, None, 7)]), check=fail_validation
        )
    assert read_stored_counts(table) == [(TODAY, 1), (TOMORROW, 2)]


@pytest.mark.parametrize("limit", [0, 100])
def test_insert_missing_skips_existing_keys_with_null_safe_equality(
    spark, table, monkeypatch, limit
):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", limit)
    table.insert_missing(
        create_counts_df(spark, [(TODAY, None, 8), (TODAY, "", 9)]), COUNT_KEY
    )
    assert read_stored_counts(table) == [(TODAY, 1), (TODAY, 9), (TOMORROW, 2)]


def test_small_files_are_compacted_only_once(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_PART", 2)
    files = []
    for count in (3, 4, 5):
        table.insert_missing(
            create_counts_df(spark, [(TODAY, str(count), count)]), COUNT_KEY
        )
        files.append(set(table.read(["2025-11-03"]).inputFiles()))
    assert list(map(len, files)) == [1, 2, 2] and files[0] == files[1] & files[2]
    assert read_stored_counts(table) == [
        (TODAY, 1),
        (TODAY, 3),
        (TODAY, 4),
        (TODAY, 5),
        (TOMORROW, 2),
    ]


def test_out_of_range_timestamps_go_to_boundary_partitions(spark, table):
    year_offsets = (-55, -54, 40, 900)
    table.append(
        create_counts_df(
            spark, [(at(days=365 * years), "pop", 1) for years in year_offsets]
        )
    )
    assert table.parts() == ["2000-01-01", "2025-11-03", "2025-11-04", "2050-01-01"]


def test_table_supports_hourly_partitioning(spark, tmp_path):
    hourly_table = Table(spark, str(tmp_path), partition_by_hour("window_start"))
    hourly_table.replace(
        create_counts_df(spark, [(at(-1), "pop", 1), (at(), "pop", 1)])
    )
    assert hourly_table.parts() == ["2025-11-03T11", "2025-11-03T12"]


@pytest.mark.parametrize(("retention", "left"), [(0, 1), (3_600, 4)])
def test_run_deletes_only_its_own_superseded_data_after_retention(
    spark, table, tmp_path, retention, left
):
    previous_run_folders = set((tmp_path / "data").iterdir())
    reopened_table = Table(
        spark, table.path, by_day("window_start"), retention=retention
    )
    for count in range(4):
        reopened_table.replace(create_counts_df(spark, [(TODAY, None, count)]))
    folders = set((tmp_path / "data").iterdir())
    assert (
        previous_run_folders < folders and len(folders - previous_run_folders) == left
    )
    assert read_stored_counts(table) == [(TODAY, 3)]


def test_superseded_partitions_are_listed_as_unused(spark, table, tmp_path):
    assert table.unused_folders() == []
    (original_partition_path,) = tmp_path.glob("data/*/part=2025-11-03")
    table.merge(create_counts_df(spark, [(TODAY, None, 5)]), merge_partials)
    assert table.unused_folders() == [str(original_partition_path)]


def test_rejects_second_concurrent_writer(spark, tmp_path):
    with pytest.raises(ConcurrentWriteError):
        with Location(spark, str(tmp_path)).publishing("entry") as staging_location:
            staging_location.write_text("second")
            (tmp_path / "entry").write_text("first")
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("entry", "first")
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    df, total = scratch.materialize_and_sum(spark.range(5), F.col("id"))
    assert total == 10
    assert all(checkpoint_dir.removeprefix("file:") in file for file in df.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(PlayCountsError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(cluster_session, "test")


def test_release_deletes_only_scratch_files(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    scratch_df = scratch.materialize(spark.range(5))
    files = [Location(spark, df.inputFiles()[0]) for df in (input_df, scratch_df)]
    scratch.release(input_df, scratch_df)
    assert [file.exists() for file in files] == [True, False]


@pytest.mark.parametrize(
    ("path", "is_tied"), [("./checkpoint", True), ("/mounted/share", False)]
)
def test_relative_path_is_driver_local_on_cluster(spark, path, is_tied):
    location = Location(spark, path)
    assert not location.is_tied_to_this_machine()
    location.spark = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"))
    assert location.is_tied_to_this_machine() == is_tied
