"""Case stage durations in days. The gap between events is attributed to the stage being entered."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.plans.cases.events import (
    DEFAULT_AS_OF,
    extract_case_attributes,
    read_cases_with_days_to_close,
    read_live_cases,
    read_stage_events,
    compute_stage_gaps,
)
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.outputs import HEADERLESS_CSV, Outputs

# The dashboards read columns by position, so these schemas must stay in sync with the charts.
DASHBOARD_SCHEMA = """
    propertyid bigint, check_requested bigint, closed bigint, doc_date bigint, estoppel bigint,
    execution bigint, inventory bigint, inventory_active bigint, inventory_new bigint,
    inventory_ready_to_relist bigint, inventory_scheduled bigint, inventory_unsold bigint,
    purchase_agreement bigint, sale_date bigint, transferred bigint, welcome bigint,
    status string, sold boolean, property_type string, since_update bigint, resort_family string,
    total_days bigint, start_date date"""
TRANSFER_DASHBOARD_SCHEMA = """
    propertyid bigint, check_requested bigint, closed bigint, doc_date bigint, estoppel bigint,
    execution bigint, inventory bigint, inventory_active bigint, inventory_new bigint,
    inventory_ready_to_relist bigint, inventory_scheduled bigint, inventory_unsold bigint,
    purchase_agreement bigint, sale_date bigint, transfer_days bigint, transferred bigint,
    welcome bigint, status string, sold boolean, since_update bigint, resort_family string,
    total_days bigint, start_date date"""

TRANSFER_STAGES = (
    *sorted({*terms.CASE_STAGES, terms.TRANSFER_STAGE} - {terms.HOLD}),
    terms.HOLD,
)


def stage_column_name(stage: str) -> str:
    """The report column of a stage: 'Inventory - New' is inventory_new."""
    return re.sub(r"\W+", "_", stage.lower())


def compute_stage_days(
    cases_df: DataFrame, events_df: DataFrame, stages: Sequence[str]
) -> DataFrame:
    """Return one row per case with events, holding the days to each stage (null if never reached).

    since_update is the gap ending at the 'Today' event, or 0 if the case is sold.
    """

    def sum_days_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("gap_days")))

    stage = F.col("stage")
    stage_columns = [stage_column_name(name) for name in stages]
    stage_days_df = (
        compute_stage_gaps(events_df)
        .groupBy("propertyid")
        .agg(
            *(
                sum_days_if(stage == name).alias(column)
                for name, column in zip(stages, stage_columns)
            ),
            sum_days_if(stage == terms.TODAY).alias("idle_days"),
            sum_days_if(stage != terms.TODAY).alias("worked_days"),
        )
    )
    since_update = F.when(F.col("sold"), 0).otherwise(F.col("idle_days"))
    return stage_days_df.join(extract_case_attributes(cases_df), "propertyid").select(
        "propertyid",
        *stage_columns,
        "status",
        "sold",
        "property_type",
        since_update.alias("since_update"),
        "resort_family",
        (F.zeroifnull("worked_days") + F.zeroifnull(since_update)).alias("total_days"),
        "start_date",
    )


def stage_days_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the days each live case took to reach each stage, and publish the dashboard dataset.

    The dataset has no header and no hold column. It is rejected if its schema has drifted from
    `DASHBOARD_SCHEMA`, and a failed run leaves the previous dataset intact.
    """
    cases_df = read_live_cases(spark, input_dir, rules)
    events_df = read_stage_events(
        spark, input_dir, cases_df, (*terms.CASE_STAGES, terms.TODAY), as_of
    )
    report_df = compute_stage_days(cases_df, events_df, terms.CASE_STAGES)
    return _publish_report(
        Outputs(spark, output_dir), "stage_days_report", report_df, DASHBOARD_SCHEMA
    )


def transfer_stage_days_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2018, 10, 3),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export and publish the stage report for transfer cases, including their extra stage."""
    cases_df = read_live_cases(spark, input_dir, rules).where(
        F.col("mt_tr") == terms.TRANSFER_TYPE
    )
    events_df = read_stage_events(
        spark,
        input_dir,
        cases_df,
        (*TRANSFER_STAGES, terms.TODAY),
        as_of,
        fixed_labels={terms.TRANSFER_LABEL: terms.TRANSFER_STAGE},
    )
    report_df = compute_stage_days(cases_df, events_df, TRANSFER_STAGES).drop(
        "property_type"
    )
    store = Outputs(spark, output_dir)
    return _publish_report(
        store, "transfer_stage_days_report", report_df, TRANSFER_DASHBOARD_SCHEMA
    )


def stage_duration_summary(
    spark: SparkSession,
    input_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the mean, median, p90 and max days to each stage by resort family and property type.

    The percentiles are exact. They come from a histogram of days to avoid sorting a group's cases.
    """
    cases_df = read_live_cases(spark, input_dir, rules)
    events_df = read_stage_events(
        spark, input_dir, cases_df, (*terms.CASE_STAGES, terms.TODAY), as_of
    )
    group_keys = ("resort_family", "property_type", "stage")
    histogram_df = (
        compute_stage_gaps(events_df)
        .where(F.col("stage") != terms.TODAY)
        .groupBy("propertyid", "stage")
        .agg(F.sum("gap_days").alias("days"))
        .join(extract_case_attributes(cases_df), "propertyid")
        .groupBy(*group_keys, "days")
        .agg(F.count("*").alias("cases"))
    )
    group_window = Window.partitionBy(*group_keys)

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("in_group") * percent, F.col("days"))
        )

    return (
        histogram_df.withColumn(
            "so_far", F.sum("cases").over(group_window.orderBy("days"))
        )
        .withColumn("in_group", F.sum("cases").over(group_window))
        .groupBy(*group_keys)
        .agg(
            F.sum("cases").alias("case_count"),
            (F.sum(F.col("days") * F.col("cases")) / F.sum("cases")).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def case_closing_curve(
    spark: SparkSession,
    input_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the Kaplan-Meier share of cases closed by each day after sale, per property type.

    Averaging only closed cases underestimates the duration, since slow cases are still open. Here
    open cases are right-censored at the as-of date. There is one row for each day with closings.
    Cases that start after the as-of date, or whose first closing is dated before their start, have
    no valid duration and are excluded.
    """
    observed_days = F.datediff(F.lit(as_of), "start_date")
    days_to_close = F.col("days_to_close")
    cumulative_window = Window.partitionBy("property_type").orderBy("days")
    at_risk_window = Window.partitionBy("property_type").orderBy(F.desc("days"))
    survival_probability = F.product(1 - F.col("closed") / F.col("open_before")).over(
        cumulative_window
    )
    return (
        read_cases_with_days_to_close(spark, input_dir, rules)
        .withColumn("days", F.least(days_to_close, observed_days))
        .where(F.col("days") >= 0)
        .groupBy("property_type", "days")
        .agg(
            F.sum(F.count("*")).over(at_risk_window).alias("open_before"),
            F.count_if(days_to_close <= observed_days).alias("closed"),
        )
        .where(F.col("closed") > 0)
        .withColumn("closed_share", 1 - survival_probability)
    )


def _publish_report(
    store: Outputs, name: str, report_df: DataFrame, schema: str
) -> DataFrame:
    exported_df = store.export(name, report_df)
    store.export(f"{name}_dashboard", exported_df.drop("hold"), schema, HEADERLESS_CSV)
    return exported_df
