"""Response lag and message fatigue reports, for tuning response windows and frequency caps.

Both reports first aggregate to one row per lead and day, so window partitions are bounded by the
number of days rather than by message and call volume. They read the graph in `graph_dir`, or derive
it from the dumps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions.parsing import days_between
from leadmill.plans.graph.access import Graph, open_graph
from leadmill.plans.graph.layout import SCATTERED, ShuffledLayout
from leadmill.rules import DEFAULT_RULES, Rules


def response_lags(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count completed sales by the channel of the last preceding message and the days since it.

    Calls have no time of day, so only messages from earlier days count. share_so_far is the
    cumulative share of the channel's sales within a response window of lag_days. Dated sales with
    no preceding message have a null channel and lag. `rules` can set a different outcome to count.
    """
    prior_days_window = _lead_day_window().rangeBetween(Window.unboundedPreceding, -1)

    def get_sale_days(subgraph: Graph) -> DataFrame:
        sales = subgraph.call_edges(
            outcomes=F.col("outcome") == rules.converting_outcome
        )
        sales = subgraph.layout.reusable(sales.select("dealid", "call_date", "outcome"))
        daily = aggregate_daily_lead_activity(
            subgraph.touches(subgraph.contacts_in(sales)), sales, rules, subgraph.layout
        )
        return daily.withColumn("last", F.max("newest").over(prior_days_window)).where(
            "conversions > 0"
        )

    lag = days_between(F.to_date("last.sent_at"), "day").alias("lag_days")
    conversions = F.sum("conversions")
    channel_window = Window.partitionBy("channel")
    cumulative_conversions = conversions.over(channel_window.orderBy("lag_days"))
    return (
        open_graph(spark, input_dir, graph_dir)
        .per_lead(get_sale_days)
        .groupBy(F.col("last.channel").alias("channel"), lag)
        .agg(conversions.alias("conversions"))
        .withColumn(
            "share_so_far", cumulative_conversions / conversions.over(channel_window)
        )
    )


def message_fatigue(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    window_days: int = 7,
    within_days: int = terms.RESPONSE_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute opt-out and conversion rates after a message, by the number of recent messages.

    Each day on which a lead was messaged counts once, unless the lead opted out on or before it.
    recent_messages covers the trailing `window_days` days, including that day. opted_out and
    converted count the send_days followed by such a call within the next `within_days` days.
    """
    if min(window_days, within_days) < 1:
        raise ValueError("window_days and within_days must be at least 1")
    lead_window = _lead_day_window()
    cumulative_window = lead_window.rangeBetween(Window.unboundedPreceding, 0)
    response_window = lead_window.rangeBetween(1, within_days)
    window_columns = {
        "recent_messages": F.sum("messages").over(
            lead_window.rangeBetween(1 - window_days, 0)
        ),
        "has_opted_out": F.sum("opt_outs").over(cumulative_window) > 0,
        "opts_out": F.sum("opt_outs").over(response_window) > 0,
        "converts": F.sum("conversions").over(response_window) > 0,
    }

    def get_send_days(subgraph: Graph) -> DataFrame:
        is_opt_out_or_conversion = _is_opt_out() | (
            F.col("outcome") == rules.converting_outcome
        )
        calls = subgraph.call_edges(outcomes=is_opt_out_or_conversion)
        daily = aggregate_daily_lead_activity(
            subgraph.touches(), calls, rules, subgraph.layout
        )
        return daily.withColumns(window_columns).where(
            "messages > 0 AND NOT has_opted_out"
        )

    return (
        open_graph(spark, input_dir, graph_dir)
        .per_lead(get_send_days)
        .groupBy("recent_messages")
        .agg(
            F.count("*").alias("send_days"),
            F.count_if("opts_out").alias("opted_out"),
            (F.count_if("opts_out") / F.count("*")).alias("opt_out_rate"),
            F.count_if("converts").alias("converted"),
            (F.count_if("converts") / F.count("*")).alias("conversion_rate"),
        )
    )


def aggregate_daily_lead_activity(
    touches: DataFrame,
    calls: DataFrame,
    rules: Rules = DEFAULT_RULES,
    layout: ShuffledLayout = SCATTERED,
) -> DataFrame:
    """Return message, conversion and opt-out counts and the latest message per dealid and day.

    day_number is the days since the Unix epoch, for range windows. Undated rows are dropped.
    """
    touch = F.struct("sent_at", "campaign_id", "channel").alias("touch")
    touch_events = touches.select("dealid", F.to_date("sent_at").alias("day"), touch)
    call_events = calls.select("dealid", F.col("call_date").alias("day"), "outcome")
    return (
        layout.stack(touch_events, call_events)
        .where(F.col("day").isNotNull())
        .groupBy("dealid", "day")
        .agg(
            F.count("touch").alias("messages"),
            F.max("touch").alias("newest"),
            F.count_if(F.col("outcome") == rules.converting_outcome).alias(
                "conversions"
            ),
            F.count_if(_is_opt_out()).alias("opt_outs"),
        )
        .withColumn("day_number", F.unix_date("day"))
    )


def _is_opt_out() -> Column:
    return F.col("outcome").startswith(terms.OPT_OUT_PREFIX)


def _lead_day_window() -> WindowSpec:
    return Window.partitionBy("dealid").orderBy("day_number")
