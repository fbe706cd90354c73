"""Model-based quality filter: an additive model with pairwise interactions over surface features.

The model is trained on a bounded sample of labelled documents, whose features are collected to the
driver while the text stays on the executors. Scoring sums lookup table entries in a single pass,
without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcounts.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from playcounts.llm.rows import limit_arrow_batch_size, save_and_sum
from playcounts.llm.tasks.features import FEATURES, text_features
from playcounts.storage.scratch import release


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    boosting_params: BoostingParams = BoostingParams(),
    seed: int = 0,
) -> AdditiveModel:
    """Fit a binary text classifier on ``label_col`` of ``labels``, joined on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by a hash of their id, which bounds the
    data that is broadcast and collected. Null ids and labels other than 0 and 1 are ignored, and
    multiple labels for one id are averaged. With no examples, the model always predicts 0.5.
    """
    limit_arrow_batch_size(documents.sparkSession)
    labelled, num_labelled = save_and_sum(
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi"),
        F.lit(1),
    )
    # Downsample within each task so that only about ``max_examples`` ids reach the final limit.
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2**53
    candidates = labelled.filter(uniform * num_labelled < max_examples)
    sampled_labels = candidates.orderBy(uniform, "doc_id").limit(max_examples)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = pa.FixedSizeListArray.from_arrays(
            text_features(texts).ravel(), len(FEATURES)
        )
        return features.cast(pa.list_(pa.float64()))

    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("features"))
        .orderBy(uniform, "features")
        .limit(max_examples)
        .toArrow()
    )
    release(labelled)
    features = np.reshape(
        pc.list_flatten(examples["features"]).to_numpy(), (-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["label"].to_numpy(), boosting_params)


def score_quality(
    documents: DataFrame, model: AdditiveModel, name: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1, computed from ``text`` only.

    Null text is scored as empty, long texts are not truncated, and identical texts get identical
    scores. Empty input produces empty output. An existing column called ``name`` is overwritten.
    """
    limit_arrow_batch_size(documents.sparkSession)

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_features(texts)))

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on the score.
    return documents.withColumn(name, predict_probability.asNondeterministic()("text"))


def keep_quality_documents(
    documents: DataFrame, model: AdditiveModel, threshold: float = 0.3
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with all columns unchanged."""
    scored = score_quality(documents.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") >= threshold).select("row.*")
