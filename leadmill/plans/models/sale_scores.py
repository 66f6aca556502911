"""Predict a lead's propensity to buy from the features available at lead creation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.contacts import zip5
from leadmill.functions.parsing import is_flag_set
from leadmill.functions.text import strip
from leadmill.plans.leads.cleansing import TRACKING_TAGS, read_cleansed_leads
from leadmill.plans.models import fitting
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.files import materialize
from leadmill.sources.outputs import Outputs

NAME = "lead_sale_scores"
FEATURES = (
    "brand",
    "source",
    "sub_source",
    "hearduson",
    *TRACKING_TAGS,
    "hasform",
    "mortgage",
    "resort_name",
    "state",
    "zip_region",
)


def normalize_lead_features(leads: DataFrame) -> DataFrame:
    """Normalize the flag and free-text `FEATURES` of cleansed leads and derive zip_region."""
    return leads.withColumns(
        {
            **{flag: is_flag_set(flag) for flag in ("hasform", "mortgage")},
            **{
                column: F.lower(strip(column))
                for column in ("hearduson", "resort_name", "state")
            },
            "zip_region": zip5("zip_code").substr(1, 1),
        }
    )


def lead_sale_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_before: date = date(2018, 10, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train the propensity model on leads created before `train_before` and score every lead."""
    is_train = F.coalesce(F.col("datecr") < F.lit(train_before), F.lit(False)).alias(
        "is_train"
    )
    leads = normalize_lead_features(read_cleansed_leads(spark, input_dir, rules))
    leads = materialize(leads.select("dealid", is_train, "was_sold", *FEATURES))
    model = fitting.fit_logistic(
        leads.where("is_train"), FEATURES, "was_sold", prior_strength=30
    )

    outputs = Outputs(spark, output_dir)
    scores = outputs.store(NAME, fitting.with_score(model, leads).drop(*FEATURES))
    metrics = fitting.evaluate_auc(scores.where(~F.col("is_train")), "was_sold")
    fitting.save_model(outputs, NAME, model, metrics)
    return scores


def score_new_leads(
    spark: SparkSession, input_dir: str, model_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score a dump's leads with the model saved to `model_dir` by `lead_sale_scores`."""
    leads = normalize_lead_features(
        read_cleansed_leads(spark, input_dir, rules)
    ).select("dealid", *FEATURES)
    return fitting.with_score(fitting.load_model(spark, model_dir, NAME), leads).drop(
        *FEATURES
    )
