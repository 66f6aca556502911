"""Wide table with one row per lead. Calls and touches are aggregated to that grain before joining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.outcomes import is_lead_facing
from leadmill.plans.calls import log
from leadmill.plans.graph.access import open_graph
from leadmill.plans.graph.tables import CHANNELS
from leadmill.plans.leads.cleansing import read_cleansed_leads
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.dumps import read_dump

COUNT_COLUMNS = (
    *log.CONTACT_TYPE_COLUMNS,
    *(f"{channel}_touches" for channel in CHANNELS),
)


def with_engagement(
    leads: DataFrame,
    activity: DataFrame,
    touch_totals: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the `COUNT_COLUMNS` (defaulting to 0), last_call and last_touch_at."""
    calls = log.deduplicate_calls(
        log.with_contact_type(activity, rules),
        "dealid",
        "userid",
        "call_date",
        is_lead_facing("outcome", rules).alias("lead_facing"),
        *log.contact_type_flags(),
    )
    call_stats = calls.groupBy("dealid").agg(
        *(F.count_if(name).alias(name) for name in log.CONTACT_TYPE_COLUMNS),
        F.max(F.when(F.col("lead_facing"), log.call_recency_key())).alias("last_call"),
    )
    by_channel = {
        name: F.when(F.col("channel") == name, F.col("touches")) for name in CHANNELS
    }
    touch_stats = touch_totals.groupBy("dealid").agg(
        *(
            F.sum(touches).alias(f"{name}_touches")
            for name, touches in by_channel.items()
        ),
        F.max("newest.sent_at").alias("last_touch_at"),
    )
    joined = leads.join(call_stats, "dealid", "left").join(
        touch_stats, "dealid", "left"
    )
    return joined.fillna(0, list(COUNT_COLUMNS))


def lead_overview(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize each lead's source, calls by type, last agent and touches by channel for dashboards."""
    lead_columns = ("dealid", "brand", "source", "datecr", "salesdate")
    leads = with_engagement(
        read_cleansed_leads(spark, input_dir, rules).select(*lead_columns),
        read_dump(spark, input_dir, "activity"),
        open_graph(spark, input_dir, graph_dir).touch_totals(),
        rules,
    )
    agents = read_dump(spark, input_dir, "agents")
    was_called = F.col("last_call").isNotNull()
    return log.with_agent_names(leads.select("*", "last_call.userid"), agents).select(
        *lead_columns,
        *log.CONTACT_TYPE_COLUMNS,
        F.col("last_call.call_date").alias("last_call_date"),
        *(
            F.when(was_called, F.col(name)).alias(name)
            for name in ("agent_first", "agent_last")
        ),
        *(f"{channel}_touches" for channel in CHANNELS),
        "last_touch_at",
    )
