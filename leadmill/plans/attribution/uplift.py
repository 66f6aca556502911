"""Incremental sales of SMS and postal campaigns, by coarsened exact matching (Iacus et al., 2012).

A lead is open on a send date if it has been created and not yet sold. A campaign's open recipients
are compared with controls: open leads that never received it and had the same covariates before
that date (brand, source, age band, call progress and email history). Send lists aren't randomized,
so the estimate is valid only to the extent that these covariates explain who was selected.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions.outcomes import contact_type
from leadmill.functions.text import contains_any
from leadmill.operators.skew import lookup_join
from leadmill.plans.graph.access import Graph, open_graph
from leadmill.plans.graph.tables import EMAIL, LIST_CHANNELS
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.files import materialize

# Inclusive upper bounds, in days, for bucketing a lead's age on the send date.
AGE_BAND_LIMITS = (7, 30, 90, 365)

# Recipients with no exact match on all covariates fall back to matching on the main ones.
MAIN_COVARIATES = ("age_band", "progress")
COVARIATES = (*MAIN_COVARIATES, "brand", "source", "emailed")

Z_95 = 1.96


def build_lead_histories(graph: Graph, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each lead's brand, source and first reached, booked, lost and emailed dates.

    Leads without a creation date are excluded.
    """

    def first_call_date(condition: Column, name: str) -> Column:
        return F.min(F.when(condition, F.col("call_date"))).alias(name)

    outcome = F.col("outcome")
    calls = (
        graph.call_edges()
        .groupBy("dealid")
        .agg(
            first_call_date(
                contact_type(outcome, rules) == terms.CONTACTED, "reached_on"
            ),
            first_call_date(outcome.contains(terms.APPOINTMENT_SET), "booked_on"),
            first_call_date(
                contains_any(outcome, map(str.lower, rules.terminal_outcome_codes)),
                "lost_on",
            ),
        )
    )
    emails = graph.touch_totals(channels=[EMAIL]).select(
        "dealid", F.to_date("oldest.sent_at").alias("emailed_on")
    )
    return (
        graph.contacts(with_origin=True)
        .where(F.col("datecr").isNotNull())
        .select("dealid", "brand", "source", "datecr", "salesdate")
        .join(calls, "dealid", "left")
        .join(emails, "dealid", "left")
    )


def count_open_leads_by_day(
    histories: DataFrame, days: list[date], within_days: int
) -> DataFrame:
    """Count open_leads per given day and stratum, and open_sales: those sold within `within_days`.

    A lead's state changes on only a few dates. Each change emits -1 for the old stratum and +1 for
    the new one, and running sums give the counts, so the rows per lead don't depend on `days`.
    """
    change_dates = F.array(
        "datecr",
        *(F.date_add("datecr", limit + 1) for limit in AGE_BAND_LIMITS),
        *(
            F.date_add(f"{event}_on", 1)
            for event in ("lost", "booked", "reached", "emailed")
        ),
        F.date_sub("salesdate", within_days),
        "salesdate",
    )
    sign, since = F.col("sign"), F.col("since")
    deltas = (
        histories.withColumn("since", F.explode(F.array_distinct(change_dates)))
        .withColumn("sign", F.explode(F.lit([-1, 1])))
        .withColumn("day", F.date_add(since, F.least(sign, F.lit(0))))
    )
    stratum_window = Window.partitionBy("traits").orderBy(since)
    running_counts = (
        _filter_open_leads(deltas, within_days)
        .groupBy("traits", since)
        .agg(
            F.sum(F.sum(sign)).over(stratum_window).alias("open_leads"),
            F.sum(F.sum(F.when(F.col("bought"), sign)))
            .over(stratum_window)
            .alias("open_sales"),
            F.coalesce(F.lead(since).over(stratum_window), F.lit(date.max)).alias(
                "until"
            ),
        )
    )
    days_in_range = F.filter(
        F.lit(days).cast("array<date>"),
        lambda d: (d >= since) & (d < running_counts.until),
    )
    return running_counts.where(F.col("open_leads") > 0).select(
        F.explode(days_in_range).alias("day"),
        "traits",
        "open_leads",
        F.zeroifnull("open_sales").alias("open_sales"),
    )


def estimate_uplift(
    histories: DataFrame, first_sends: DataFrame, within_days: int
) -> DataFrame:
    """Compare recipients (dealid, campaign_id, sent_on) with their matched controls, per campaign.

    Controls are never enumerated per campaign. Their counts are the open leads in a stratum,
    computed once per send date, minus the campaign's recipients in that stratum.
    """
    campaign_days = first_sends.select(
        "campaign_id", F.col("sent_on").alias("day")
    ).distinct()
    # Safe to collect: at most one row per calendar day.
    send_days = [day for (day,) in campaign_days.select("day").distinct().collect()]
    open_counts = count_open_leads_by_day(histories, send_days, within_days)
    is_send_day = F.col("sent_on") == F.col("day")
    recipient_days = lookup_join(first_sends, campaign_days, "campaign_id").join(
        histories, "dealid"
    )
    recipient_counts = (
        _filter_open_leads(recipient_days, within_days)
        .groupBy("campaign_id", "day", "traits")
        .agg(
            F.count("*").alias("listed_leads"),
            F.count_if("bought").alias("listed_sales"),
            F.count_if(is_send_day).alias("recipients"),
            F.count_if(is_send_day & F.col("bought")).alias("sales"),
        )
    )
    strata = (
        campaign_days.join(open_counts, "day")
        .join(recipient_counts, ["campaign_id", "day", "traits"], "left")
        .fillna(0)
        .withColumn("controls", F.col("open_leads") - F.col("listed_leads"))
        .withColumn("control_sales", F.col("open_sales") - F.col("listed_sales"))
    )
    return _aggregate_strata(strata)


def campaign_uplift(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    within_days: int = 30,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate each SMS and postal campaign's incremental sales within `within_days` of sending.

    A lead's window starts at its first dated touch from the campaign. sales and expected_sales
    cover matched recipients only; extra_sales is their difference, with a 95% confidence interval.
    """
    graph = open_graph(spark, input_dir, graph_dir, rules)
    first_sends = (
        graph.touches(channels=LIST_CHANNELS)
        .groupBy("dealid", "campaign_id")
        .agg(F.to_date(F.min("sent_at")).alias("sent_on"))
        .dropna()
    )
    histories = materialize(build_lead_histories(graph, rules))
    effects = estimate_uplift(histories, materialize(first_sends), within_days)
    campaigns = graph.campaigns().select("campaign_id", "channel", "campaign_name")
    return campaigns.join(effects, "campaign_id")


def _filter_open_leads(histories: DataFrame, within_days: int) -> DataFrame:
    """Keep leads open on `day`, adding their prior covariates and a subsequent-sale flag."""
    day = F.col("day")
    age = F.datediff(day, "datecr")
    covariates = {
        "age_band": sum((age > limit).cast("int") for limit in AGE_BAND_LIMITS),
        "progress": F.coalesce(
            *(
                F.when(F.col(f"{stage}_on") < day, stage)
                for stage in ("lost", "booked", "reached")
            )
        ),
        "emailed": F.coalesce(F.col("emailed_on") < day, F.lit(False)),
    }
    return (
        histories.where((age >= 0) & F.coalesce(F.col("salesdate") > day, F.lit(True)))
        .withColumns(covariates)
        .withColumn("traits", F.struct(*COVARIATES))
        .withColumn("bought", F.datediff("salesdate", day) <= within_days)
    )


def _aggregate_strata(strata: DataFrame) -> DataFrame:
    """Weight each control by the number of recipients it represents, and aggregate per campaign."""
    fallback_window = Window.partitionBy(
        "campaign_id", "day", *(f"traits.{name}" for name in MAIN_COVARIATES)
    )
    recipients = F.col("recipients")
    controls = F.col("controls")
    fallback_recipients = F.sum(F.when(controls == 0, recipients).otherwise(0)).over(
        fallback_window
    )
    fallback_controls = F.sum(controls).over(fallback_window)
    weight = F.try_divide(recipients, controls) + F.try_divide(
        fallback_recipients, fallback_controls
    )
    weighted = strata.withColumns(
        {"weight": F.zeroifnull(weight), "matched": fallback_controls > 0}
    )

    def sum_matched(column: str) -> Column:
        return F.sum(F.when(F.col("matched"), F.col(column)).otherwise(0))

    expected_sales = F.sum(F.col("weight") * F.col("control_sales"))
    incremental_sales = sum_matched("sales") - expected_sales
    # Sales are rare, so use the Poisson approximation (variance = count), which is conservative.
    margin = Z_95 * F.sqrt(
        sum_matched("sales") + F.sum(F.col("weight") ** 2 * F.col("control_sales"))
    )
    return weighted.groupBy("campaign_id").agg(
        F.sum(recipients).alias("recipients"),
        sum_matched("recipients").alias("matched_recipients"),
        sum_matched("sales").alias("sales"),
        expected_sales.alias("expected_sales"),
        incremental_sales.alias("extra_sales"),
        (incremental_sales - margin).alias("extra_sales_low"),
        (incremental_sales + margin).alias("extra_sales_high"),
        F.try_divide(incremental_sales, sum_matched("recipients")).alias("uplift"),
    )
