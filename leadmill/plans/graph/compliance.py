"""Compliance reports on the graph: opt-out violations and contact frequency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.plans.graph.access import Graph, open_graph


def touches_after_opt_out(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Count messages sent after the date of a lead's first DNC call, per lead and channel."""

    def count_violations(subgraph: Graph) -> DataFrame:
        opt_outs = subgraph.layout.reusable(
            subgraph.call_edges(
                outcomes=F.col("outcome").startswith(terms.OPT_OUT_PREFIX)
            )
            .groupBy("dealid")
            .agg(F.min("call_date").alias("opted_out_on"))
        )
        touches = subgraph.touches(subgraph.contacts_in(opt_outs)).select(
            "dealid", "channel", "sent_at"
        )
        return (
            subgraph.layout.attach(touches, opt_outs)
            .where(F.to_date("sent_at") > F.col("opted_out_on"))
            .groupBy("dealid", "channel", "opted_out_on")
            .agg(
                F.count("*").alias("breaches"),
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
            )
        )

    return open_graph(spark, input_dir, graph_dir).per_lead(count_violations)


def contact_pressure(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    window_days: int = 7,
) -> DataFrame:
    """Return each lead's peak message count over `window_days` days, and when it first occurred.

    Each message emits +1 at its send time and -1 when it leaves the rolling window. A running sum
    of these deltas takes linear time, whereas a sliding window frame would be quadratic.
    """
    sent_at = F.col("sent_at")
    expires_at = sent_at + F.lit(timedelta(days=window_days))
    deltas = F.array(
        F.struct(sent_at.alias("moment"), F.lit(1).alias("change")),
        F.struct(expires_at.alias("moment"), F.lit(-1).alias("change")),
    )

    def compute_peaks(subgraph: Graph) -> DataFrame:
        touches = subgraph.touches().where(sent_at.isNotNull())
        return (
            subgraph.layout.timeline(
                touches.select("dealid", F.inline(deltas)), "moment", "change"
            )
            .with_running_sum("pressure", F.col("change"))
            .rows()
            .where(F.col("change") == 1)
            .groupBy("dealid")
            .agg(
                F.count("*").alias("touches"),
                F.max("pressure").alias("peak_touches"),
                F.min_by("moment", F.struct(-F.col("pressure"), "moment")).alias(
                    "peak_at"
                ),
            )
        )

    return open_graph(spark, input_dir, graph_dir).per_lead(compute_peaks)
