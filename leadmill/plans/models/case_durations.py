"""Forecast case duration from sale to closing, using features known when the case starts."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.plans.cases.events import (
    extract_case_attributes,
    read_cases_with_days_to_close,
    read_live_cases,
)
from leadmill.plans.models import fitting
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.files import materialize
from leadmill.sources.outputs import Outputs

MODEL_NAME = "case_duration_forecast"
FEATURES = ("resort_family", "property_type")

# Prior strength: a resort family with about this many closed cases has its effect shrunk by half.
PRIOR_CASES = 3


def fit_duration_model(train_df: DataFrame, train_count: int) -> PipelineModel:
    """Fit a ridge regression on log1p(actual_days), scaling the penalty by 1 / `train_count`.

    The log transform makes resort family and property type effects multiplicative, and the
    forecast targets the median instead of being skewed by the long tail.
    """
    labeled_df = train_df.select(*FEATURES, F.log1p("actual_days").alias("label"))
    if not train_count:
        labeled_df = fitting.with_pseudo_observations(labeled_df, "label", [0])
    hasher = fitting.feature_hasher(FEATURES)
    regression = LinearRegression(
        regParam=PRIOR_CASES / max(train_count, 1),
        standardization=False,
        solver="l-bfgs",
        maxIter=fitting.MAX_ITERATIONS,
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(labeled_df))])


def with_forecast(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Add predicted_days to `cases`, which must contain the `FEATURES` columns."""
    predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(cases).select(
        *cases.columns, predicted_days.alias("predicted_days")
    )


def case_duration_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_before: date = date(2017, 7, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on closed cases that started before `train_before`, and forecast every dated case.

    actual_days is measured to the first closing and is null if there is none after the start. The
    report compares the holdout MAE with a baseline that always predicts the training median.
    """
    duration = F.when(F.col("days_to_close") >= 0, F.col("days_to_close"))
    is_train = duration.isNotNull() & (F.col("start_date") < F.lit(train_before))
    cases = materialize(
        read_cases_with_days_to_close(spark, input_dir, rules).select(
            "propertyid",
            is_train.alias("is_train"),
            duration.alias("actual_days"),
            *FEATURES,
        )
    )
    train_df = cases.where("is_train")
    count, median = train_df.agg(
        F.count("*"), F.percentile_approx("actual_days", 0.5)
    ).first()
    model = fit_duration_model(train_df, count)

    outputs = Outputs(spark, output_dir)
    forecasts = outputs.store(MODEL_NAME, with_forecast(model, cases).drop(*FEATURES))
    actual = F.col("actual_days")
    metrics = forecasts.where(~F.col("is_train")).agg(
        F.count(actual).alias("held_out_rows"),
        F.avg(F.abs(actual - F.col("predicted_days"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.lit(median))).alias("error_of_training_median"),
    )
    fitting.save_model(outputs, MODEL_NAME, model, metrics.first().asDict())
    return forecasts


def forecast_new_cases(
    spark: SparkSession, input_dir: str, model_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Forecast durations for a dump's cases using the model saved by `case_duration_forecast`."""
    model = fitting.load_model(spark, model_dir, MODEL_NAME)
    cases = extract_case_attributes(read_live_cases(spark, input_dir, rules))
    return with_forecast(model, cases).select("propertyid", "predicted_days")
