"""Predict contact types from agent notes, for calls with a missing or unreliable outcome."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions.text import is_present
from leadmill.plans.calls.log import deduplicate_calls, with_contact_type
from leadmill.plans.models import fitting
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.dumps import read_dump
from leadmill.sources.files import materialize
from leadmill.sources.outputs import Outputs

MODEL_NAME = "contact_type_from_notes"
CONTACT_TYPES = [terms.ADMIN, terms.CONTACTED, terms.NOT_CONTACTED]


def fit_note_classifier(training_data: DataFrame) -> PipelineModel:
    """Fit a Naive Bayes model that predicts contact_type from description, in a single pass.

    Term frequencies are binary, so text pasted repeatedly into a note doesn't dominate the model.
    """
    label = F.array_position(F.lit(CONTACT_TYPES), F.col("contact_type")) - 1
    notes = training_data.select("description", label.alias("label"))
    examples = fitting.with_pseudo_observations(
        notes, "label", range(len(CONTACT_TYPES))
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=fitting.NUM_HASHED_FEATURES,
        binary=True,
    )
    return Pipeline(stages=[hashing_tf, NaiveBayes()]).fit(
        examples.withColumn("words", _words())
    )


def with_predicted_type(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """Add predicted_type to calls that have a description."""
    predicted_type = F.get(F.lit(CONTACT_TYPES), F.col("prediction").cast("int"))
    classified = model.transform(calls.withColumn("words", _words()))
    return classified.select(*calls.columns, predicted_type.alias("predicted_type"))


def contact_type_from_notes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_before: date = date(2018, 12, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on labelled calls before `train_before` and classify every call that has a note."""
    is_before_cutoff = F.coalesce(
        F.col("call_date") < F.lit(train_before), F.lit(False)
    )
    is_train = (is_before_cutoff & F.col("contact_type").isNotNull()).alias("is_train")
    activity = with_contact_type(read_dump(spark, input_dir, "activity"), rules)
    calls = deduplicate_calls(activity, is_train, "contact_type", "description")
    calls = materialize(calls.where(is_present("description")).drop("loaded_at"))
    model = fit_note_classifier(calls.where("is_train"))

    outputs = Outputs(spark, output_dir)
    predictions = outputs.store(
        MODEL_NAME, with_predicted_type(model, calls).drop("description")
    )
    is_correct = (F.col("contact_type") == F.col("predicted_type")).cast("int")
    metrics = predictions.where(~F.col("is_train")).agg(
        F.count(is_correct).alias("held_out_rows"), F.avg(is_correct).alias("accuracy")
    )
    fitting.save_model(outputs, MODEL_NAME, model, metrics.first().asDict())
    return predictions


def classify_new_notes(
    spark: SparkSession, input_dir: str, model_dir: str
) -> DataFrame:
    """Classify a dump's notes with the model saved by `contact_type_from_notes`."""
    calls = deduplicate_calls(read_dump(spark, input_dir, "activity"), "description")
    model = fitting.load_model(spark, model_dir, MODEL_NAME)
    classified = with_predicted_type(model, calls.where(is_present("description")))
    return classified.select("dispid", "predicted_type")


def _words() -> Column:
    """Tokenize the full note into lowercase words, dropping numbers as uninformative."""
    note = F.lower(F.coalesce("description", F.lit("")))
    return F.regexp_extract_all(note, F.lit(r"\p{L}+"), 0)
