"""Logistic regression training, scoring and evaluation over named feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def train_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], reg_param: float = 0.02
) -> PipelineModel:
    """Fit a logistic regression that predicts the probability of a boolean ``label``.

    One low-weight synthetic example per class acts as a prior, so fitting succeeds even when the
    training data is empty or contains only one class.
    """
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        *[lit(0.0)] * len(feature_cols), col("id").cast("double"), lit(0.01)
    )
    weighted_df = train_df.select(
        *feature_cols, col("label").cast("double"), lit(1.0).alias("weight")
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(weighted_df.union(prior_df))


def score_users(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Return each ``user_id`` with its predicted positive-class probability as ``score``."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(features_df).select("user_id", probability.alias("score"))


def evaluate_scores(labelled_df: DataFrame) -> dict[str, float | None]:
    """Count ``positives`` and ``negatives``, and compute the ROC ``auc`` if both are present."""
    scores_df = labelled_df.select("score", col("label").cast("double"))
    positives, negatives = scores_df.agg(
        *[count_if(col("label") == c) for c in (1, 0)]
    ).first()
    auc = None
    if positives and negatives:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        ).evaluate(scores_df)
    return {"positives": positives, "negatives": negatives, "auc": auc}
