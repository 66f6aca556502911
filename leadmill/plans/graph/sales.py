"""Per-lead graph reports on the messages and calls behind a period's sales and new leads.

Period bounds are exclusive. Reports read the graph in `graph_dir`, or derive it from the dumps.
On an indexed graph they avoid shuffling edges and read only the months of their period.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions.parsing import days_between, is_strictly_between
from leadmill.operators.collapse import id_block, collect_sorted_list
from leadmill.operators.skew import lookup_join
from leadmill.plans.graph.access import Graph, open_graph
from leadmill.plans.graph.index import created_between, sold_between
from leadmill.plans.graph.tables import CHANNELS, EMAIL, SMS
from leadmill.rules import DEFAULT_RULES, Rules

PERIOD_START = date(2019, 1, 1)
PERIOD_END = date(2019, 1, 24)


def buyer_email_touches(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    after: date = PERIOD_START,
    before: date = PERIOD_END,
) -> DataFrame:
    """Return the emails sent to each lead who bought in the period and has a completed-sale call.

    messages is the sorted list of their campaign names, including duplicates. touches also counts
    emails without a campaign name.
    """
    graph = open_graph(spark, input_dir, graph_dir)

    def count_emails_per_campaign(subgraph: Graph) -> DataFrame:
        buyers = subgraph.contacts_where(
            is_strictly_between("salesdate", after, before)
        )
        sales = subgraph.call_edges(
            buyers, outcomes=F.col("outcome") == terms.COMPLETED_SALE
        )
        emails = (
            subgraph.touches(buyers, [EMAIL]).groupBy("dealid", "campaign_id").count()
        )
        return buyers.join(sales.select("dealid").distinct(), "dealid").join(
            emails, "dealid"
        )

    email_counts = graph.per_lead(
        count_emails_per_campaign, sold_between(after, before)
    )
    name_count = F.struct("campaign_name", F.col("count").cast("int").alias("times"))
    name_counts = F.sort_array(
        F.collect_list(F.when(F.col("campaign_name").isNotNull(), name_count))
    )
    names = F.flatten(
        F.transform(name_counts, lambda x: F.array_repeat(x.campaign_name, x.times))
    )
    return (
        _with_campaign(email_counts, graph, "campaign_name")
        .groupBy("dealid", "datecr", "salesdate", "email")
        .agg(names.alias("messages"), F.sum("count").alias("touches"))
    )


def won_lead_activity(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    after: date = PERIOD_START,
    before: date = PERIOD_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the calls for each lead won in the period. Leads without calls are excluded."""

    def count_won_lead_calls(subgraph: Graph) -> DataFrame:
        won_leads = subgraph.contacts_where(
            _is_won(rules) & is_strictly_between("salesdate", after, before)
        )
        calls = (
            subgraph.call_edges(won_leads)
            .groupBy("dealid")
            .agg(F.count("*").alias("calls"))
        )
        return won_leads.select("dealid", "datecr", "salesdate", "email").join(
            calls, "dealid"
        )

    graph = open_graph(spark, input_dir, graph_dir)
    return graph.per_lead(count_won_lead_calls, sold_between(after, before))


def new_lead_activity(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    after: date = PERIOD_START,
    before: date = PERIOD_END,
) -> DataFrame:
    """Return the call outcomes and sale status of each called lead created in the period.

    Outcomes are sorted by call date, with undated calls last.
    """
    block_key = F.struct(F.col("call_date").isNull(), "call_date", id_block("dispid"))

    def with_outcomes(subgraph: Graph) -> DataFrame:
        new_leads = subgraph.contacts_where(
            is_strictly_between("datecr", after, before)
        )
        call_histories = collect_sorted_list(
            subgraph.call_edges(new_leads),
            "dealid",
            "outcome",
            block_key,
            F.col("dispid"),
            "outcomes",
        )
        return new_leads.join(call_histories, "dealid")

    graph = open_graph(spark, input_dir, graph_dir)
    call_count = F.size("outcomes").cast("bigint").alias("calls")
    return graph.per_lead(with_outcomes, created_between(after, before)).select(
        "dealid", "datecr", call_count, "sold", "cancel", "outcomes"
    )


def campaign_closes(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    sent_on: date = date(2019, 1, 7),
    within_days: int = 1,
) -> DataFrame:
    """Return called recipients of one day's SMS campaigns who bought in the next `within_days` days.

    calls counts all of a lead's calls, and calls_after counts those dated after `sent_on`.
    """
    graph = open_graph(spark, input_dir, graph_dir)
    end_exclusive = sent_on + timedelta(days=within_days + 1)

    def get_sms_buyers(subgraph: Graph) -> DataFrame:
        buyers = subgraph.contacts_where(
            is_strictly_between("salesdate", sent_on, end_exclusive)
        )
        recipients = (
            subgraph.touches(buyers, [SMS]).select("dealid", "campaign_id").distinct()
        )
        calls = (
            subgraph.call_edges(buyers)
            .groupBy("dealid")
            .agg(
                F.count("*").alias("calls"),
                F.count_if(F.col("call_date") > F.lit(sent_on)).alias("calls_after"),
            )
        )
        return buyers.join(calls, "dealid").join(recipients, "dealid")

    sms_buyers = graph.per_lead(get_sms_buyers, sold_between(sent_on, end_exclusive))
    campaigns = graph.campaigns().where(F.col("campaign_date") == F.lit(sent_on))
    campaign_lookup = campaigns.select("campaign_id", "campaign_name", "sms_version")
    return lookup_join(sms_buyers, campaign_lookup, "campaign_id").select(
        "dealid",
        "campaign_id",
        "status",
        "salesdate",
        "datecr",
        "date_asap",
        "days",
        "campaign_name",
        "sms_version",
        "calls",
        "calls_after",
    )


def last_message(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each won lead's message count and its last message's campaign name and channel."""
    graph = open_graph(spark, input_dir, graph_dir)
    latest_campaign_id = F.max("newest")["campaign_id"].alias("campaign_id")

    def with_message_stats(subgraph: Graph) -> DataFrame:
        won_leads = subgraph.contacts_where(_is_won(rules))
        totals_by_lead = subgraph.touch_totals(won_leads).groupBy("dealid")
        message_stats = totals_by_lead.agg(
            F.sum("touches").alias("messages_sent"), latest_campaign_id
        )
        return won_leads.join(message_stats, "dealid", "left")

    return _with_campaign(
        graph.per_lead(with_message_stats), graph, "campaign_name", "channel"
    ).select(
        "dealid",
        "datecr",
        "date_asap",
        "salesdate",
        "email",
        F.zeroifnull("messages_sent").alias("messages_sent"),
        F.col("campaign_name").alias("last_message"),
        F.col("channel").alias("last_channel"),
    )


def period_sale_campaigns(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    after: date = PERIOD_START,
    before: date = date(2019, 1, 26),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return every campaign received by each lead won in the period, flagging the latest one.

    Undated touches rank as oldest. A lead with no touches gets one row with a null campaign.
    """
    graph = open_graph(spark, input_dir, graph_dir)
    recency_key = F.struct("sent_at", "campaign_id")
    latest_campaign_id = F.max_by("campaign_id", recency_key).over(
        Window.partitionBy("dealid")
    )

    def with_campaigns(subgraph: Graph) -> DataFrame:
        won_leads = subgraph.contacts_where(
            _is_won(rules) & is_strictly_between("salesdate", after, before)
        )
        received_campaigns = (
            subgraph.touches(won_leads)
            .groupBy("dealid", "campaign_id")
            .agg(F.max("sent_at").alias("sent_at"))
            .withColumn("is_latest", F.col("campaign_id") == latest_campaign_id)
        )
        return won_leads.select("dealid", "salesdate", "email").join(
            received_campaigns, "dealid", "left"
        )

    lead_campaigns = graph.per_lead(with_campaigns, sold_between(after, before))
    return (
        _with_campaign(lead_campaigns, graph, "campaign_name")
        .select(
            "dealid", "campaign_id", "salesdate", "email", "campaign_name", "is_latest"
        )
        .fillna(False, ["is_latest"])
    )


def buyer_journeys(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    after: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Count messages by channel, calls and agents for each sale, optionally limited to a period.

    Only activity dated on or before the sale date counts. days_worked is the number of days from
    the first such message or call to the sale, or null if there is none.
    """
    sale_date = F.col("salesdate")

    def aggregate_presale_activity(subgraph: Graph) -> DataFrame:
        buyers = subgraph.contacts_where(is_strictly_between(sale_date, after, before))
        sales = buyers.select("dealid", sale_date)
        daily_touches = subgraph.touches(buyers).groupBy(
            "dealid", "channel", F.to_date("sent_at").alias("day")
        )
        call_edges = subgraph.call_edges(buyers)
        daily_calls = call_edges.groupBy(
            "dealid", "userid", F.col("call_date").alias("day")
        )
        messages, calls = (
            daily.count()
            .join(sales, "dealid")
            .where(F.col("day") <= sale_date)
            .groupBy("dealid")
            for daily in (daily_touches, daily_calls)
        )
        channel_aggs = (
            F.sum(F.when(F.col("channel") == channel, F.col("count"))).alias(
                f"{channel}_touches"
            )
            for channel in CHANNELS
        )
        call_aggs = F.sum("count").alias("calls"), F.count_distinct("userid").alias(
            "agents"
        )
        return (
            sales.join(
                messages.agg(*channel_aggs, F.min("day").alias("messaged")),
                "dealid",
                "left",
            )
            .join(calls.agg(*call_aggs, F.min("day").alias("called")), "dealid", "left")
            .fillna(0)
        )

    return (
        open_graph(spark, input_dir, graph_dir)
        .per_lead(aggregate_presale_activity, sold_between(after, before))
        .withColumn(
            "days_worked", days_between(F.least("messaged", "called"), sale_date)
        )
        .drop("messaged", "called")
    )


def _is_won(rules: Rules) -> Column:
    return F.col("status").isin(*rules.won_lead_statuses)


def _with_campaign(df: DataFrame, graph: Graph, *columns: str) -> DataFrame:
    campaigns = graph.campaigns().select("campaign_id", *columns)
    return lookup_join(df, campaigns, "campaign_id", "left")
