"""Per-campaign reports on the graph: conversions, engagement, outcomes, reach and overlap.

Reports read the graph in `graph_dir` if given, and otherwise derive it from the dumps. On an
indexed graph, they join touches to calls without shuffling either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.operators.sizing import get_shuffle_partitions
from leadmill.plans.graph.access import Graph, open_graph
from leadmill.plans.graph.tables import EMAIL
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.files import materialize

# With 2**14 sketch entries, the standard error is 0.8% for reach and about 0.005 for overlap.
SKETCH_BITS = 14

# Approximate audience sketches (up to 256 KB each) per block. Each joined row holds two blocks.
AUDIENCES_PER_BLOCK = 32


def campaign_conversions(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    within_days: int = terms.RESPONSE_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count completed sales within `within_days` after a message, by campaign name and sent count.

    Every (message, sale) pair counts, so one sale can be attributed to several messages and vice
    versa. Set `rules.converting_outcome` to count a different outcome.
    """
    graph = open_graph(spark, input_dir, graph_dir)

    def attribute_sales(subgraph: Graph) -> DataFrame:
        sales = subgraph.call_edges(
            outcomes=F.col("outcome") == rules.converting_outcome
        )
        sales = subgraph.layout.reusable(sales.select("dealid", "call_date"))
        touches = subgraph.touches(subgraph.contacts_in(sales)).select(
            "dealid", "campaign_id", "sent_at"
        )
        return subgraph.layout.with_responses(touches, sales, within_days)

    return (
        graph.per_lead(attribute_sales)
        .where(F.col("responses") > 0)
        .groupBy("campaign_id")
        .agg(F.sum("responses").alias("conversions"))
        .join(graph.campaigns(), "campaign_id")
        .groupBy("campaign_name", "sent_count")
        .agg(F.sum("conversions").alias("conversions"))
    )


def email_campaign_engagement(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    within_days: int = terms.RESPONSE_DAYS,
) -> DataFrame:
    """Count emails read, and emails followed by an appointment within `within_days`, per campaign.

    Reads timestamped before their send are excluded from mean_hours_to_read.
    """
    is_read = F.col("is_read") == "1"
    # Subtract directly, since timestamp_diff would apply the session's daylight saving time.
    seconds_to_read = (
        (F.col("date_read") - F.col("sent_at")).cast("decimal(18, 6)").cast("double")
    )

    def attribute_appointments(subgraph: Graph) -> DataFrame:
        appointments = subgraph.call_edges(
            outcomes=F.col("outcome").contains(terms.APPOINTMENT_SET)
        )
        touches = subgraph.touches(channels=[EMAIL]).select(
            "dealid",
            "campaign_id",
            "sent_at",
            is_read.alias("was_read"),
            F.when(is_read & (seconds_to_read >= 0), seconds_to_read / 3600).alias(
                "hours_to_read"
            ),
        )
        return subgraph.layout.with_responses(touches, appointments, within_days)

    is_booked = F.col("responses") > 0
    return (
        open_graph(spark, input_dir, graph_dir)
        .per_lead(attribute_appointments)
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("touches"),
            F.count_if("was_read").alias("read_touches"),
            (F.count_if("was_read") / F.count("*")).alias("read_rate"),
            F.count_if(is_booked).alias("booked"),
            F.count_if(is_booked & F.col("was_read")).alias("read_booked"),
            F.avg("hours_to_read").alias("mean_hours_to_read"),
        )
    )


def campaign_outcome_paths(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Count paths and leads for each call outcome among each campaign's recipients.

    A path is a (touch, call) pair for the same lead. Both sides are pre-aggregated and their
    counts multiplied, so individual paths are never materialized.
    """

    def join_counts(subgraph: Graph) -> DataFrame:
        touch_counts = (
            subgraph.touches()
            .groupBy("dealid", "campaign_id")
            .agg(F.count("*").alias("touches"))
        )
        call_counts = (
            subgraph.call_edges()
            .groupBy("dealid", "outcome")
            .agg(F.count("*").alias("calls"))
        )
        return touch_counts.join(call_counts, "dealid")

    return (
        open_graph(spark, input_dir, graph_dir)
        .per_lead(join_counts)
        .groupBy("campaign_id", "outcome")
        .agg(
            F.sum(F.col("touches") * F.col("calls")).alias("paths"),
            F.count("*").alias("leads"),
        )
    )


def approx_campaign_reach(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Count touches and estimate distinct leads by campaign, channel-month, channel and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser grains.
    """
    channel = F.col("channel")
    campaign = F.col("campaign_id")
    month = F.col("sent_month")
    grain = (
        F.when(F.grouping(campaign) == 0, "campaign")
        .when(F.grouping(month) == 0, "month")
        .when(F.grouping(channel) == 0, "channel")
        .otherwise("all")
    )
    return (
        open_graph(spark, input_dir, graph_dir)
        .touches()
        .groupBy(
            channel,
            campaign,
            F.trunc(F.to_date("sent_at"), "month").alias("sent_month"),
        )
        .agg(
            F.count("*").alias("touches"),
            F.hll_sketch_agg("dealid", SKETCH_BITS).alias("leads"),
        )
        .groupingSets(
            [[channel, campaign], [channel, month], [channel], []],
            channel,
            campaign,
            month,
        )
        .agg(
            grain.alias("grain"),
            F.sum("touches").alias("touches"),
            F.hll_sketch_estimate(F.hll_union_agg("leads")).alias("reach"),
        )
        .select("grain", channel, campaign, month, "touches", "reach")
    )


def approx_campaign_overlap(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Estimate the Jaccard similarity of the audiences of each pair of campaigns with touches.

    Each audience is first reduced to a fixed-size theta sketch, so the cost of the self-join
    depends on the number of campaigns rather than the number of leads. Sketches are grouped into
    blocks, and each block is shuffled once per block it is paired with.
    """
    audiences = materialize(
        open_graph(spark, input_dir, graph_dir)
        .touches()
        .groupBy("campaign_id")
        .agg(F.theta_sketch_agg("dealid", SKETCH_BITS).alias("leads"))
        .withColumn("size", F.theta_sketch_estimate("leads"))
    )
    num_blocks = audiences.count() // AUDIENCES_PER_BLOCK + 1
    block_id = F.pmod(F.hash("campaign_id"), F.lit(num_blocks)).alias("block")
    blocks = audiences.groupBy(block_id).agg(
        F.collect_list(F.struct(*audiences.columns))
    )
    min_block = F.lit(0)
    max_block = F.lit(num_blocks - 1)
    left = blocks.toDF("low", "a").withColumn(
        "high", F.explode(F.sequence("low", max_block))
    )
    right = blocks.toDF("high", "b").withColumn(
        "low", F.explode(F.sequence(min_block, "high"))
    )

    def compute_overlaps(a: Column) -> Column:
        is_cross_block = F.col("low") < F.col("high")
        candidates = F.filter(
            "b", lambda b: is_cross_block | (a.campaign_id < b.campaign_id)
        )
        return F.transform(candidates, lambda b: _overlap_struct(a, b))

    partitioned_left = left.repartition(
        min(num_blocks**2, get_shuffle_partitions(spark)), "low", "high"
    )
    pairs = F.flatten(F.transform("a", compute_overlaps))
    return partitioned_left.join(right.hint("merge"), ["low", "high"]).select(
        F.inline(pairs)
    )


def _overlap_struct(a: Column, b: Column) -> Column:
    intersection = F.theta_sketch_estimate(F.theta_intersection(a.leads, b.leads))
    # The Jaccard formula is rearranged so that the intersection is evaluated only once.
    jaccard = (
        1 / (1 - F.least(intersection, a["size"], b["size"]) / (a["size"] + b["size"]))
        - 1
    )
    return F.struct(
        F.least(a.campaign_id, b.campaign_id).alias("campaign_a"),
        F.greatest(a.campaign_id, b.campaign_id).alias("campaign_b"),
        jaccard.alias("jaccard"),
    )
