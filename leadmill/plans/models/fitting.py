"""Shared helpers for the model jobs: priors, model persistence and AUC evaluation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.sources.files import scratch_folder
from leadmill.sources.outputs import Outputs

# Feature hashing avoids collecting a vocabulary and needs no special handling for unseen values.
NUM_HASHED_FEATURES = 1 << 15

# Spark's solvers require an iteration limit. This one is high enough that only the convergence
# tolerance stops them.
MAX_ITERATIONS = 2**31 - 1

SCORE_BINS = 10_000


def feature_hasher(feature_cols: Sequence[str]) -> FeatureHasher:
    """Build a hasher that maps string and numeric columns to a `features` vector, skipping nulls."""
    return FeatureHasher(
        inputCols=[*feature_cols], outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )


def with_pseudo_observations(
    train_df: DataFrame, label_col: str, labels: Sequence[int]
) -> DataFrame:
    """Add one pseudo-observation with null features per label value, as in Laplace smoothing.

    This ensures the model sees every class, even if the training period is missing one or is empty.
    """
    prior_df = train_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )
    return train_df.unionByName(prior_df, allowMissingColumns=True)


def fit_logistic(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    prior_strength: float,
) -> PipelineModel:
    """Fit a logistic regression on hashed string and numeric columns, for a 0/1 label.

    The L2 penalty is a Gaussian prior with variance 1 / `prior_strength` on each weight. It shrinks
    the weights of rare values on small datasets and weakens as the row count grows.
    """
    hasher = feature_hasher(feature_cols)
    df = with_pseudo_observations(
        train_df.select(*feature_cols, label_col), label_col, (0, 1)
    )
    regression = LogisticRegression(
        labelCol=label_col,
        family="binomial",
        regParam=prior_strength / df.count(),
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    return PipelineModel(
        [hasher, _strip_training_summary(regression.fit(hasher.transform(df)), df)]
    )


def _strip_training_summary(
    model: LogisticRegressionModel, df: DataFrame
) -> LogisticRegressionModel:
    """Save and reload a model fitted on `df` to drop its training summary.

    The summary references the SparkSession, which then gets serialized with every task, and Spark
    can't serialize a session in which any job has used an `Observation`.
    """
    model_path = f"{scratch_folder(df.sparkSession, 'model')}/regression"
    model.write().session(df.sparkSession).save(model_path)
    return LogisticRegressionModel.load(model_path)


def with_score(model: Transformer, df: DataFrame) -> DataFrame:
    """Add `score`: the positive-class probability predicted by a model from `fit_logistic`."""
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(df).select(*df.columns, score)


def evaluate_auc(holdout_df: DataFrame, label_col: str) -> dict[str, Any]:
    """Return the scored row count and ROC AUC; the AUC is None unless both classes are present.

    AUC is computed from a histogram of the scores, which avoids sorting or collecting the rows.
    """
    bins = holdout_df.groupBy(F.floor(F.col("score") * SCORE_BINS)).agg(
        F.sum(label_col), F.count("*")
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_count in sorted(bins.collect()):
        concordant_pairs += bin_positives * (
            negatives + (bin_count - bin_positives) / 2
        )
        positives = positives + bin_positives
        negatives = negatives + bin_count - bin_positives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"held_out_rows": positives + negatives, "area_under_roc": auc}


def save_model(
    outputs: Outputs, name: str, model: PipelineModel, metrics: Mapping[str, Any]
) -> None:
    """Save a model to a new directory, then report its path and evaluation metrics."""
    relative_path = f"models/{uuid4().hex}"
    model.write().session(outputs.spark).save(f"{outputs.path(name)}/{relative_path}")
    outputs.report(name, {"model": relative_path, **metrics})


def load_model(spark: SparkSession, output_dir: str, name: str) -> PipelineModel:
    """Load the latest model that the job `name` successfully saved to `output_dir`."""
    outputs = Outputs(spark, output_dir)
    report = outputs.last_report(name)
    if report is None:
        raise FileNotFoundError(f"{outputs.path(name)} holds no model")
    return PipelineModel.load(f"{outputs.path(name)}/{report['model']}")
