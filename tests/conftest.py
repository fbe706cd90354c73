import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from playcounts.operators import frequent, lookup
from playcounts.session import session_builder
from tests import awkward
from tests.support import noting_stages


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # A half-hour UTC offset with DST exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs, so cache generated code and skip checksum files.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory with the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sample data sets", pytrace=False
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(samples, tmp_path_factory):
    """Return a directory with the smallest sample plus rows covering all known edge cases."""
    return awkward.write_data_sets(
        samples / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(samples, tmp_path_factory):
    """Return a directory in which every dataset except ``genres`` is empty."""
    return awkward.write_empty_data_sets(
        samples / "sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Return a list that captures the physical plan of every write, including intermediate ones."""
    plans = []

    def with_plan_capture(write):
        def capture_and_write(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
            return write(writer, *args, **kwargs)

        return capture_and_write

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so small inputs take the code paths for large and skewed data."""
    monkeypatch.setattr(frequent, "HOT_KEY_ROWS", 40)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 300)


@pytest.fixture
def rows_per_task(spark, samples, monkeypatch):
    """Return a function that measures a plan's highest per-stage mean of shuffle rows per task.

    The plan runs on 50,000 plays with a target of 2,000 rows per task.
    """
    monkeypatch.setattr(frequent, "ROWS_PER_TASK", 2_000)

    def measure(plan):
        with noting_stages(spark) as stages:
            plan(spark, str(samples / "sf0.01")).toArrow()
        # Skip the stages that read per-key counts rather than play records.
        play_stages = (stage for stage in stages if stage.shuffleReadRecords() > 25_000)
        return max(
            stage.shuffleReadRecords() / stage.numTasks() for stage in play_stages
        )

    return measure


@pytest.fixture(params=["small", "large"])
def at_either_size(request):
    """Run a test twice: with the default thresholds and with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
