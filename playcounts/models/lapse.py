"""Listener churn prediction."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.functions.times import DAY, instant_literal, seconds_between
from playcounts.storage.scratch import materialize_and_sum


def predict_churn(
    plays: DataFrame, cutoff: datetime, lookback_days: int = 14, horizon_days: int = 7
) -> DataFrame:
    """Predict churn ``risk`` for each listener active in the ``lookback_days`` before the cutoff.

    A listener has churned (``lapsed``) if they have no plays in the ``horizon_days`` from the
    cutoff. The logistic regression is trained on a snapshot one horizon earlier, whose labels are
    known by the cutoff, so no later data leaks into the prediction.
    """
    is_training = F.col("days_back") > 0
    examples, num_training, num_churned = materialize_and_sum(
        _build_examples(plays, cutoff, lookback_days, horizon_days),
        is_training.cast("int"),
        (is_training & F.col("lapsed")).cast("int"),
    )
    if 0 < num_churned < num_training:
        risk = _fit_churn_model(examples.filter(is_training))
    else:
        # A classifier needs examples of both classes, so fall back to the smoothed base rate.
        risk = F.lit((num_churned + 1) / (num_training + 2))
    return examples.filter(~is_training).select(
        "user_id", "recent_plays", risk.alias("risk"), "lapsed"
    )


def _fit_churn_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression over ``habits``."""
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        examples.select(
            array_to_vector(F.col("habits")).alias("features"),
            F.col("lapsed").cast("double").alias("label"),
        )
    )
    weights = model.coefficients.toArray().tolist()
    terms = (F.col("habits")[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_examples(
    plays: DataFrame, cutoff: datetime, lookback_days: int, horizon_days: int
) -> DataFrame:
    """Build listener features (``habits``) and labels as of the cutoff and one horizon earlier."""
    days_since_cutoff = seconds_between(instant_literal(cutoff), "played_at") / DAY
    daily_activity = (
        plays.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", F.floor(days_since_cutoff).alias("day_no"))
        .agg(F.count("*").alias("plays"), F.max(days_since_cutoff).alias("last_play"))
        .filter(
            F.col("day_no").between(-lookback_days - horizon_days, horizon_days - 1)
        )
        .withColumn("days_back", F.explode(F.lit([0, horizon_days])))
    )
    day_offset = F.col("day_no") + F.col("days_back")

    def in_last_days(days: int, value: Column) -> Column:
        return F.when(day_offset.between(-days, -1), value)

    recent_plays = F.sum(in_last_days(lookback_days, F.col("plays")))
    active_days = F.count(in_last_days(lookback_days, day_offset))
    recency_days = -F.max(
        in_last_days(lookback_days, F.col("last_play") + F.col("days_back"))
    )
    observed_days = -F.min(in_last_days(lookback_days, day_offset))
    activity_rate = active_days / (observed_days + 1)
    features = F.array(
        F.log1p(recent_plays),
        F.log1p(active_days),
        F.count(in_last_days(horizon_days, day_offset)),
        recency_days,
        F.log1p(recency_days),
        observed_days,
        activity_rate,
        # Expected active days missed: inactivity is a stronger signal for a daily listener.
        activity_rate * recency_days,
    )
    return (
        daily_activity.groupBy("user_id", "days_back")
        .agg(
            recent_plays.alias("recent_plays"),
            features.alias("habits"),
            (F.count_if(day_offset.between(0, horizon_days - 1)) == 0).alias("lapsed"),
        )
        .filter(F.col("recent_plays").isNotNull())
    )


def roc_auc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC: the probability that a churned listener scores above a retained one.

    Returns None unless both classes are present.
    """
    if predictions.select("lapsed").distinct().count() < 2:
        return None
    scored = predictions.select("risk", F.col("lapsed").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        scored
    )
