"""SparkSession helpers. These settings affect performance only, never job results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    # Capturing each expression's call site multiplies the JVM calls for every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation on, each stream gets its own class loader and recompiles its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Gives a stream its share of the cores while a long-running job publishes to it.
    "spark.scheduler.mode": "FAIR",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder configured with ``RECOMMENDED_SETTINGS``."""
    return SparkSession.builder.appName("playcounts").config(map=RECOMMENDED_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
