"""One-week forecasts of hourly plays per genre."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcounts.functions.times import DAY, HOUR, WEEK, instant_literal, period_number
from playcounts.schemas import GENRES
from playcounts.storage.scratch import materialize

_HOURS_PER_DAY = DAY // HOUR
_HOURS_PER_WEEK = WEEK // HOUR

# At this many historical plays, a genre's daily profile and the global one are weighted equally.
_MIN_PLAYS_FOR_GENRE_PROFILE = 1_000


class ForecastErrors(NamedTuple):
    """Absolute errors, summed over all genres and hours."""

    forecast: float | None
    baseline: float | None


def forecast_week(
    plays: DataFrame,
    cutoff: datetime,
    genres: Sequence[str] = GENRES,
    history_weeks: int = 3,
) -> DataFrame:
    """Forecast plays for each listed genre and each of the 168 hours starting at the cutoff's hour.

    ``forecast`` is the genre's hourly mean (the ``baseline``) multiplied by hour-of-day and
    day-of-week seasonal factors. All are estimated from the weeks before the cutoff. Later plays
    are used only for ``actual``.
    """
    cutoff_hour = period_number(instant_literal(cutoff), HOUR)
    hour_offsets = range(-history_weeks * _HOURS_PER_WEEK, _HOURS_PER_WEEK)
    hourly_counts = (
        plays.filter(F.col("genre").isin(*genres))
        .groupBy(
            "genre", (period_number("played_at", HOUR) - cutoff_hour).alias("hour")
        )
        .count()
        .filter(F.col("hour").between(hour_offsets[0], hour_offsets[-1]))
    )
    # From here on there is one row per listed genre and hour, regardless of input size.
    grid = (
        plays.sparkSession.range(hour_offsets.start, hour_offsets.stop, numPartitions=1)
        .select(F.col("id").alias("hour"))
        .withColumn("genre", F.explode(F.lit(list(genres)).cast("array<string>")))
        .join(hourly_counts, ["genre", "hour"], "left")
        .fillna(0, "count")
    )
    epoch_hour = F.col("hour") + cutoff_hour
    hour_of_day = F.pmod(epoch_hour, F.lit(_HOURS_PER_DAY))
    day_of_week = F.pmod(F.floor(epoch_hour / _HOURS_PER_DAY), F.lit(7))

    def historical_mean(*partition_cols: Column | str) -> Column:
        return F.avg(F.when(F.col("hour") < 0, F.col("count"))).over(
            Window.partitionBy(*partition_cols)
        )

    def seasonal_factor(period_mean: Column, overall_mean: Column) -> Column:
        return F.coalesce(F.try_divide(period_mean, overall_mean), F.lit(1.0))

    level = historical_mean("genre")
    historical_plays = level * history_weeks * _HOURS_PER_WEEK
    genre_weight = historical_plays / (historical_plays + _MIN_PLAYS_FOR_GENRE_PROFILE)
    genre_profile = seasonal_factor(historical_mean("genre", hour_of_day), level)
    global_profile = seasonal_factor(historical_mean(hour_of_day), historical_mean())
    daily_seasonality = (
        genre_weight * genre_profile + (1 - genre_weight) * global_profile
    )
    weekly_seasonality = seasonal_factor(
        historical_mean(day_of_week), historical_mean()
    )
    return materialize(
        grid.withColumns(
            {
                "forecast": level * daily_seasonality * weekly_seasonality,
                "baseline": level,
            }
        )
        .filter(F.col("hour") >= 0)
        .select(
            "genre",
            F.timestamp_seconds(epoch_hour * HOUR).alias("hour_start"),
            "forecast",
            "baseline",
            F.col("count").alias("actual"),
        )
    )


def forecast_errors(forecast: DataFrame) -> ForecastErrors:
    """Return the total absolute error of the forecast and the baseline against actual plays."""
    error_sums = (
        F.sum(F.abs(F.col(col_name) - F.col("actual")))
        for col_name in ForecastErrors._fields
    )
    return ForecastErrors(*forecast.agg(*error_sums).first())
