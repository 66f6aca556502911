"""Preview the impact of a rule change on the main outputs before deploying it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.plans.attribution.positional import DECAY, attribute
from leadmill.plans.audiences import messaging, postal
from leadmill.plans.calls.log import classify_calls, find_last_agents
from leadmill.plans.cases.durations import compute_stage_days
from leadmill.plans.cases.events import read_live_cases, read_stage_events
from leadmill.plans.graph.access import open_graph
from leadmill.plans.graph.campaigns import campaign_conversions
from leadmill.plans.leads.cleansing import build_lead_mart
from leadmill.rules import DEFAULT_RULES, Rules, read_rules
from leadmill.session import run_concurrently
from leadmill.sources.dumps import read_dump
from leadmill.sources.files import materialize


def rule_change_impact(
    spark: SparkSession, input_dir: str, rule_file: str, graph_dir: str | None = None
) -> DataFrame:
    """Compare key metrics of eight outputs under the default rules and those in `rule_file`.

    The metrics are row counts per source, contact type or property type, the sizes of three lists,
    and decay weight and conversions per campaign. No published or stored data is modified.
    """
    scenarios = {
        "default_value": DEFAULT_RULES,
        "new_value": read_rules(spark, rule_file),
    }
    touches = open_graph(spark, input_dir, graph_dir).touches()
    touches = materialize(touches.select("dealid", "campaign_id", "sent_at"))

    def run_scenario(name: str) -> DataFrame:
        metrics = _compute_metrics(
            spark, input_dir, graph_dir, touches, scenarios[name]
        )
        metric_dfs = (
            df.withColumn("output_name", F.lit(output))
            for output, df in metrics.items()
        )
        return materialize(
            reduce(DataFrame.union, metric_dfs).withColumnRenamed("value", name)
        )

    baseline, proposed = run_concurrently(
        spark, *(partial(run_scenario, name) for name in scenarios)
    )
    return (
        baseline.unionByName(proposed, allowMissingColumns=True)
        .groupBy("output_name", "group_label")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in scenarios))
    )


def _compute_metrics(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None,
    touches: DataFrame,
    rules: Rules,
) -> dict[str, DataFrame]:
    """Return (group_label, value) for each output, using the same transformations as its job."""
    read_input = partial(read_dump, spark, input_dir)
    leads = messaging.with_audience_checks(read_input("deals"), rules)
    agents = find_last_agents(read_input("activity"), read_input("agents"), rules)
    audiences = {
        f"{name}_audience": messaging.screen_contacts(leads, agents, channel).where(
            "accepted"
        )
        for name, channel in messaging.CHANNELS.items()
    }
    screened = postal.with_suppression_checks_passed(
        *postal.read_postal_inputs(spark, input_dir, rules), rules
    )
    cases = read_live_cases(spark, input_dir, rules)
    events = read_stage_events(
        spark, input_dir, cases, (*terms.CASE_STAGES, terms.TODAY)
    )
    conversions = campaign_conversions(spark, input_dir, graph_dir, rules=rules)
    return {
        "lead_mart": _sum_by_group(build_lead_mart(spark, input_dir, rules), "source"),
        "classified_activity": _sum_by_group(
            classify_calls(read_input("activity"), rules), "contact_type"
        ),
        **{name: _count_rows(audience) for name, audience in audiences.items()},
        "crm_mail_list": _count_rows(postal.build_crm_letters(screened)),
        "stage_days_report": _sum_by_group(
            compute_stage_days(cases, events, terms.CASE_STAGES), "property_type"
        ),
        "attribute_decay": _sum_by_group(
            attribute(touches, [DECAY], rules), "campaign_id", "weight"
        ),
        "campaign_conversions": _sum_by_group(
            conversions, "campaign_name", "conversions"
        ),
    }


def _sum_by_group(
    df: DataFrame, group_col: str, value_col: str | None = None
) -> DataFrame:
    label = F.col(group_col).cast("string").alias("group_label")
    return df.groupBy(label).agg(
        _as_metric_value(F.sum(value_col) if value_col else F.count("*"))
    )


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.lit("all").alias("group_label"), _as_metric_value(F.count("*")))


def _as_metric_value(metric: Column) -> Column:
    return metric.cast("double").alias("value")
