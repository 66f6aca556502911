"""Attribution by removal effects in a first-order Markov chain (Anderl et al., 2016).

Spark aggregates all journeys into transition counts between campaigns. Removing a campaign reduces
the conversion probability by the probability of reaching it times the probability of converting
from it. `absorbing_chain` computes both for all campaigns at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.absorbing_chain import (
    EXTERNAL_STATE,
    compute_success_probabilities,
)
from leadmill.operators.timeline import Timeline
from leadmill.plans.graph.access import open_graph
from leadmill.plans.graph.layout import SCATTERED, ShuffledLayout
from leadmill.sources.files import materialize


def count_journey_transitions(
    touches: DataFrame, contacts: DataFrame, layout: ShuffledLayout = SCATTERED
) -> DataFrame:
    """Count transitions (`steps`) by origin (null at the journey's start), campaign_id and sold.

    A journey is a lead's dated touches up to its sale date. `journeys` counts each lead once per
    campaign, on one of its inbound transitions. `first_at` is the time of the earliest transition.
    """
    dated_touches = touches.select("dealid", "campaign_id", "sent_at").dropna()
    is_sold = F.col("salesdate").isNotNull()
    journeys = (
        layout.attach(dated_touches, contacts.select("dealid", "salesdate"))
        .where(~is_sold | (F.to_date("sent_at") <= F.col("salesdate")))
        .select(*dated_touches.columns, is_sold.alias("sold"))
    )
    inbound_transitions = F.collect_list(F.struct("origin", "steps", "first_at"))
    return (
        layout.timeline(journeys, "sent_at", "campaign_id")
        .with_previous("origin", "campaign_id")
        .rows()
        .groupBy("dealid", "sold", "campaign_id", "origin")
        .agg(F.count("*").alias("steps"), F.min("sent_at").alias("first_at"))
        .groupBy("dealid", "sold", "campaign_id")
        .agg(F.posexplode(inbound_transitions).alias("place", "way"))
        .groupBy(F.col("way.origin").alias("origin"), "campaign_id", "sold")
        .agg(
            F.sum("way.steps").alias("steps"),
            F.count_if(F.col("place") == 0).alias("journeys"),
            F.min("way.first_at").alias("first_at"),
        )
    )


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute each campaign's journeys, removal_effect and credit_share.

    Takes the output of `count_journey_transitions`; rows for the same transition are summed. The
    removal effect is the fraction of the conversion probability lost if entering the campaign ends
    the journey. credit_share normalizes the effects to sum to 1.
    """
    transitions = materialize(transitions)
    # Ignore self-loops, which don't affect the probability of reaching any state.
    entry_count = F.when(
        ~F.col("origin").eqNullSafe(F.col("campaign_id")), F.col("steps")
    )
    campaigns = transitions.groupBy("campaign_id", F.lit(True).alias("all")).agg(
        F.sum("journeys").alias("journeys"),
        F.sum(entry_count).alias("entries"),
        F.min("first_at").alias("first_at"),
    )
    # Index states chronologically so most transitions stay near the diagonal and fill few tiles.
    timeline = Timeline.of(campaigns, "all", "first_at", "campaign_id").with_position(
        "state"
    )
    states = materialize(timeline.rows())
    transition_probs = _moves(
        transitions.withColumn("steps", entry_count).dropna(subset="steps"), states
    )
    success_probs = materialize(
        compute_success_probabilities(transition_probs, states.count())
    )
    is_external = F.col("state") == EXTERNAL_STATE
    sums = (
        F.sum(F.when(condition, F.col("success")))
        for condition in (is_external, ~is_external)
    )
    conversion_prob, campaign_total = success_probs.agg(*sums).first()
    return states.join(success_probs, "state").select(
        "campaign_id",
        "journeys",
        (F.col("success") / (conversion_prob or 1.0)).alias("removal_effect"),
        (F.col("success") / (campaign_total or 1.0)).alias("credit_share"),
    )


def markov_attribution(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Return each campaign's journey count, removal effect and normalized credit share."""
    graph = open_graph(spark, input_dir, graph_dir)
    return compute_removal_effects(
        graph.per_lead(
            lambda subgraph: count_journey_transitions(
                subgraph.touches(), subgraph.contacts(), subgraph.layout
            )
        )
    )


def _moves(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Compute transition probabilities, with `EXTERNAL_STATE` as both start and conversion."""
    # A campaign's conversions are its entries minus its exits on converted journeys.
    converted = transitions.where("sold")
    null_campaign = F.lit(None)
    counts = (
        transitions.select("origin", "campaign_id", "steps")
        .union(converted.select("campaign_id", null_campaign, "steps"))
        .union(
            converted.dropna(subset="origin").select(
                "origin", null_campaign, -F.col("steps")
            )
        )
        .groupBy("origin", "campaign_id")
        .agg(F.sum("steps").alias("steps"))
    )
    origins = states.selectExpr("campaign_id AS origin", "state AS source", "entries")
    targets = states.selectExpr("campaign_id", "state AS target")
    return (
        counts.join(origins, "origin", "left")
        .join(targets, "campaign_id", "left")
        .fillna({"source": EXTERNAL_STATE, "target": EXTERNAL_STATE, "entries": 1})
        .select("source", "target", (F.col("steps") / F.col("entries")).alias("chance"))
    )
