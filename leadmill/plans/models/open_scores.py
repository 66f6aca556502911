"""Predict email open probability from the campaign, send time and address history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.parsing import whole_number
from leadmill.functions.text import strip
from leadmill.operators.skew import lookup_join
from leadmill.operators.versions import earliest_per_key, latest_per_key
from leadmill.plans.models import fitting
from leadmill.sources.dumps import read_dump
from leadmill.sources.files import materialize
from leadmill.sources.outputs import Outputs

MODEL_NAME = "email_open_scores"
ADDRESS_HISTORY_NAME = f"{MODEL_NAME}_address_history"
FEATURES = (
    "category",
    "subject",
    "domain",
    "hour",
    "weekday",
    "past_reads",
    "past_unread",
)


def read_latest_sends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each send's latest version, dropping undated ones. was_read is 0, 1 or null (unknown)."""
    sends = read_dump(spark, input_dir, "email_sends").select(
        "send_id",
        "loaded_at",
        "email_id",
        F.lower(strip("email_address")).alias("address"),
        "date_sent",
        F.when(F.col("is_read").isin("0", "1"), F.col("is_read"))
        .cast("int")
        .alias("was_read"),
    )
    return (
        latest_per_key(sends, "send_id")
        .where(F.col("date_sent").isNotNull())
        .drop("loaded_at")
    )


def aggregate_address_history(training_data: DataFrame) -> DataFrame:
    """Count the read and unread training sends per address."""
    return training_data.groupBy("address").agg(
        F.sum("was_read").alias("reads"), F.sum(1 - F.col("was_read")).alias("unread")
    )


def build_send_features(
    sends: DataFrame, history: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Build `FEATURES`. Training sends use leave-one-out history to avoid target leakage."""
    emails = catalogue.where(F.col("channel") == "email")
    campaigns = earliest_per_key(emails, "email_id", by="entry_id").select(
        "email_id",
        whole_number("category_id").cast("string").alias("category"),
        "subject",
    )
    sends_with_history = lookup_join(sends, history, "address", "left")
    joined = lookup_join(sends_with_history, campaigns, "email_id", "left")

    def leave_one_out_log_count(count_col: str, label: int) -> Column:
        is_in_history = F.col("is_train") & F.col("was_read").eqNullSafe(label)
        return F.log1p(F.zeroifnull(F.col(count_col) - is_in_history.cast("int")))

    return joined.withColumns(
        {
            "domain": F.substring_index("address", "@", -1),
            "hour": F.hour("date_sent").cast("string"),
            "weekday": F.weekday("date_sent").cast("string"),
            "past_reads": leave_one_out_log_count("reads", 1),
            "past_unread": leave_one_out_log_count("unread", 0),
        }
    ).select("send_id", "is_train", "was_read", *FEATURES)


def email_open_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_before: date = date(2018, 12, 1),
) -> DataFrame:
    """Train the email open model on sends before `train_before` and score every labelled send."""
    outputs = Outputs(spark, output_dir)
    sends = materialize(
        read_latest_sends(spark, input_dir)
        .where(F.col("was_read").isNotNull())
        .withColumn("is_train", F.to_date("date_sent") < F.lit(train_before))
    )
    history = outputs.store(
        ADDRESS_HISTORY_NAME, aggregate_address_history(sends.where("is_train"))
    )
    examples = materialize(
        build_send_features(sends, history, read_dump(spark, input_dir, "campaigns"))
    )
    model = fitting.fit_logistic(
        examples.where("is_train"), FEATURES, "was_read", prior_strength=30
    )

    scores = outputs.store(
        MODEL_NAME, fitting.with_score(model, examples).drop(*FEATURES)
    )
    metrics = fitting.evaluate_auc(scores.where(~F.col("is_train")), "was_read")
    fitting.save_model(outputs, MODEL_NAME, model, metrics)
    return scores


def score_new_sends(spark: SparkSession, input_dir: str, model_dir: str) -> DataFrame:
    """Score a dump's sends with the model saved to `model_dir` by `email_open_scores`."""
    send_features = build_send_features(
        read_latest_sends(spark, input_dir).withColumn("is_train", F.lit(False)),
        Outputs(spark, model_dir).read(ADDRESS_HISTORY_NAME),
        read_dump(spark, input_dir, "campaigns"),
    )
    model = fitting.load_model(spark, model_dir, MODEL_NAME)
    return fitting.with_score(model, send_features).select("send_id", "score")
