"""Data quality checks of raw play records against the apps' expected format, and genre imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcounts.functions.labels import normalize_label, is_unlabelled
from playcounts.functions.times import matches, parse_instant
from playcounts.operators.frequent import estimate_num_tasks
from playcounts.operators.lookup import Lookup
from playcounts.schemas import GENRES, RECORD_FIELDS
from playcounts.session import SHUFFLE_PARTITIONS, temporary_settings
from playcounts.storage.scratch import materialize

# Each task holds every distinct value it reads in memory, at many times their on-disk size.
_PROFILE_BYTES_PER_TASK = 8 * 2**20


def profile_fields(records: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Compute null, empty, distinct and invalid counts and max length for each of the four fields.

    Values are pre-aggregated, so each validation rule runs once per distinct value. Timestamps
    are nearly all unique, so the profile is materialized eagerly with bounded partition sizes.
    """
    field, value = F.col("field"), F.col("value")
    unpivoted = records.unpivot([], list(RECORD_FIELDS), "field", "value")
    value_counts = unpivoted.groupBy(field, value).count()
    # Zero-count placeholders ensure every field gets a row even if there are no records.
    placeholders = records.sparkSession.range(1).select(
        F.explode(F.lit(list(RECORD_FIELDS))).alias("field"), F.lit(0).alias("count")
    )
    is_valid = (
        F.when(field == "user_id", matches(value, r"u\d+"))
        .when(field == "track_id", matches(value, r"t\d+"))
        .when(field == "genre", value.isin(*genres))
        .otherwise(parse_instant(value).isNotNull())
    )
    null_count, empty_count, invalid_count = (
        F.sum(F.when(condition, F.col("count")).otherwise(0))
        for condition in (value.isNull(), value == "", value.isNotNull() & ~is_valid)
    )
    profile = (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(field)
        .agg(
            F.sum("count").alias("row_count"),
            null_count.alias("null_count"),
            empty_count.alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            invalid_count.alias("invalid_count"),
        )
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": _PROFILE_BYTES_PER_TASK,
        SHUFFLE_PARTITIONS: estimate_num_tasks(records),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(records.sparkSession, small_partition_conf):
        return materialize(profile)


def audit_labels(records: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Return each distinct genre label with its play count, status and matching listed genre."""
    label = F.col("label")
    listed_genres = F.lit(sorted(genres)).cast("array<string>")
    normalized_match = F.get(
        F.filter(
            listed_genres,
            lambda genre: normalize_label(genre) == normalize_label(label),
        ),
        0,
    )
    status = (
        F.when(label.isin(*genres), "listed")
        .when(is_unlabelled(normalize_label(label)), "missing")
        .when(normalized_match.isNotNull(), "variant")
        .otherwise("unlisted")
    )
    return (
        records.groupBy(F.col("genre").alias("label"))
        .agg(F.count("*").alias("plays"))
        .select(
            label,
            F.when(label.isin(*genres), label)
            .otherwise(normalized_match)
            .alias("listed_genre"),
            status.alias("status"),
            "plays",
        )
    )


def get_most_frequent_genres(
    records: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Return each track's ``plays`` and ``unlabelled`` counts and its most frequent listed genre.

    Ties break alphabetically. ``usual_genre`` is null for a track without any listed genre.
    """
    genre = F.col("genre")
    sort_key = F.when(
        genre.isin(*genres), F.struct((-F.col("count")).alias("deficit"), genre)
    )
    return (
        records.filter(F.col("track_id").isNotNull())
        .groupBy("track_id", genre)
        .count()
        .groupBy("track_id")
        .agg(
            F.sum("count").alias("plays"),
            F.sum(F.when(is_unlabelled(genre), F.col("count")).otherwise(0)).alias(
                "unlabelled"
            ),
            F.min(sort_key)["genre"].alias("usual_genre"),
        )
    )


def impute_missing_genres(
    records: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Fill missing genres with the track's most frequent genre, flagging those rows as ``filled``.

    All records are returned. Those that already have a genre bypass the join.
    """
    can_impute = (F.col("unlabelled") > 0) & F.col("usual_genre").isNotNull()
    genre_lookup = Lookup(
        get_most_frequent_genres(records, genres).filter(can_impute),
        "track_id",
        weight="unlabelled",
    )
    is_genre_missing = is_unlabelled(F.col("genre"))
    imputed_records = genre_lookup.join(
        records.filter(is_genre_missing), "left"
    ).withColumns(
        {
            "genre": F.coalesce("usual_genre", "genre"),
            "filled": F.col("usual_genre").isNotNull(),
        }
    )
    labelled_records = records.filter(~is_genre_missing).withColumn(
        "filled", F.lit(False)
    )
    return labelled_records.unionByName(
        imputed_records.select(labelled_records.columns)
    )
