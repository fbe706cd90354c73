"""Synthetic play records for deployment smoke tests and load tests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcounts.functions.times import MICROS_PER_SECOND, instant_literal, format_utc
from playcounts.schemas import GENRES

# Inclusive ranges for the numeric part of generated ids.
USER_ID_RANGE = (1_000, 9_999)
TRACK_ID_RANGE = (100_000, 999_999)


def _build_records(
    df: DataFrame, row_id: Column, played_at: Column, seed: int
) -> DataFrame:
    """Build one record per row. Random values hash ``row_id``, so task retries are deterministic."""

    def random_int(field: str, low: int, high: int) -> Column:
        return (
            F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row_id), F.lit(high - low + 1))
            + low
        )

    iso_timestamp = F.replace(format_utc(played_at), F.lit(" "), F.lit("T"))
    fraction_micros = F.pmod(F.unix_micros(played_at), F.lit(MICROS_PER_SECOND))
    return df.select(
        F.format_string("u%d", random_int("user_id", *USER_ID_RANGE)).alias("user_id"),
        F.format_string("t%d", random_int("track_id", *TRACK_ID_RANGE)).alias(
            "track_id"
        ),
        F.lit(list(GENRES))[random_int("genre", 0, len(GENRES) - 1)].alias("genre"),
        F.format_string("%s.%06d", iso_timestamp, fraction_micros).alias("timestamp"),
    )


def generate_records(
    spark: SparkSession,
    row_ids: range,
    start: datetime,
    per_second: float = 1,
    seed: int = 0,
) -> DataFrame:
    """Generate records with uniformly distributed ids and genres. Record 0 occurs at ``start``."""
    elapsed_micros = (F.col("id") * (MICROS_PER_SECOND / per_second)).cast("bigint")
    played_at = F.timestamp_micros(
        F.unix_micros(instant_literal(start)) + elapsed_micros
    )
    df = spark.range(row_ids.start, row_ids.stop, row_ids.step)
    return _build_records(df, F.col("id"), played_at, seed)
