"""Four attribution models that credit a lead's touches by their position in its history.

Dated touches are ordered by send time, then campaign. `touch_seq` counts from the oldest touch,
`time_seq` counts from the newest, and `touches` is the lead's total number of dated touches.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.parsing import is_strictly_between
from leadmill.operators.skew import materialize_for_size_stats
from leadmill.plans.graph.access import Graph, StoredGraph, open_graph
from leadmill.plans.graph.layout import SCATTERED, ShuffledLayout
from leadmill.plans.graph.tables import touch_totals
from leadmill.plans.leads.cleansing import with_sale_metrics
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.datasets import Dataset
from leadmill.sources.dumps import read_dump
from leadmill.sources.schemas import parse_schema

LAST_TOUCH = "lastTouch"
FIRST_TOUCH = "firstTouch"
LINEAR = "linearTouch"
DECAY = "expDecay"
MODELS = (LAST_TOUCH, FIRST_TOUCH, LINEAR, DECAY)
SINGLE_TOUCH_MODELS = {LAST_TOUCH, FIRST_TOUCH}

ATTRIBUTION_SCHEMA = """
    model string, dealid bigint, campaign_id bigint, touch_time timestamp_ntz, touch_seq bigint,
    time_seq bigint, weight double, touches bigint"""


def attribute(
    touches: DataFrame,
    models: Sequence[str] = MODELS,
    rules: Rules = DEFAULT_RULES,
    layout: ShuffledLayout = SCATTERED,
) -> DataFrame:
    """Compute `ATTRIBUTION_SCHEMA` rows for the given models in a single pass over the touches."""
    if not models or not set(models) <= set(MODELS):
        raise ValueError(f"Choose models among {', '.join(MODELS)}, not {list(models)}")
    if set(models) <= SINGLE_TOUCH_MODELS:
        return _apply_model_weights(
            _first_and_last_positions(touch_totals(touches)), models, rules
        )
    return _apply_model_weights(_all_touch_positions(touches, layout), models, rules)


def attribution_table(graph: StoredGraph) -> Dataset:
    """Return the graph's attribution table, partitioned by model."""
    return graph.table("attributions", ATTRIBUTION_SCHEMA, partition_by="model")


def build_lineage_tag(graph: StoredGraph, rules: Rules) -> str:
    """Build a commit tag with a full run's inputs: the touch table version and the decay rate."""
    return json.dumps(
        {"touches": graph.touch_table.head().number, "decay_rate": rules.decay_rate}
    )


def store_attribution(
    graph: StoredGraph,
    rows: DataFrame,
    models: Sequence[str],
    lineage_tag: str | None = None,
) -> DataFrame:
    """Overwrite the given models' partitions of the graph's attribution table with `rows`.

    Writes a single commit and leaves other models unchanged. Returns the whole table.
    """
    table = attribution_table(graph)
    table.replace_partitions(rows, models, lineage_tag)
    return table.read()


def refresh_attribution(
    spark: SparkSession,
    graph_dir: str,
    models: Sequence[str] = MODELS,
    sent_before: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute the given models from a stored graph's touches, optionally before a cutoff date.

    Returns the attribution table aggregated by model and campaign.
    """
    graph = StoredGraph(spark, graph_dir)
    if not graph.touch_table.exists():
        raise FileNotFoundError(f"{graph_dir} holds no touches")

    def compute_weights(subgraph: Graph) -> DataFrame:
        is_before_cutoff = is_strictly_between(F.to_date("sent_at"), None, sent_before)
        return attribute(
            subgraph.touches().where(is_before_cutoff), models, rules, subgraph.layout
        )

    lineage_tag = (
        build_lineage_tag(graph, rules)
        if set(models) == set(MODELS) and not sent_before
        else None
    )
    return (
        store_attribution(graph, graph.per_lead(compute_weights), models, lineage_tag)
        .groupBy("model", "campaign_id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("dealid").alias("leads"),
            F.sum("weight").alias("total_weight"),
        )
    )


def attribute_last_touch(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Assign all credit for each lead to its last touch, and store the rows."""
    return _run_model(spark, input_dir, graph_dir, LAST_TOUCH, DEFAULT_RULES)


def attribute_first_touch(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Assign all credit for each lead to its first touch, and store the rows."""
    return _run_model(spark, input_dir, graph_dir, FIRST_TOUCH, DEFAULT_RULES)


def attribute_linear(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Split the credit for each lead evenly across its touches, and store the rows."""
    return _run_model(spark, input_dir, graph_dir, LINEAR, DEFAULT_RULES)


def attribute_decay(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply exponentially decaying weights from the newest touch backwards, and store the rows.

    Weights decay by position, not by elapsed time, and aren't normalized to sum to 1.
    """
    return _run_model(spark, input_dir, graph_dir, DECAY, rules)


def campaign_revenue_credit(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Attribute sales and revenue to campaigns under each model, using touches up to the sale date.

    Each lead's weights are normalized to sum to 1, so every model allocates the same totals.
    """
    graph = open_graph(spark, input_dir, graph_dir)
    sales = materialize_for_size_stats(
        with_sale_metrics(read_dump(spark, input_dir, "deals"))
        .where(F.col("salesdate").isNotNull())
        .select("dealid", "salesdate", "revenue")
    )
    # The decay weights are a geometric series; the other models' weights sum to 1 already.
    decay_sum = -F.expm1(-rules.decay_rate * F.col("touches")) / math.expm1(
        rules.decay_rate
    )
    total_weight = F.when(
        (F.col("model") == DECAY) & (F.col("touches") > 1), decay_sum
    ).otherwise(1.0)

    def compute_shares(subgraph: Graph) -> DataFrame:
        sold_lead_touches = subgraph.touches(subgraph.contacts_in(sales)).select(
            "dealid", "campaign_id", "sent_at"
        )
        touches = subgraph.layout.attach(sold_lead_touches, sales.drop("revenue"))
        eligible_touches = touches.where(F.to_date("sent_at") <= F.col("salesdate"))
        return (
            attribute(eligible_touches, rules=rules, layout=subgraph.layout)
            .groupBy("dealid", "model", "campaign_id")
            .agg(F.sum(F.col("weight") / total_weight).alias("share"))
            .join(sales, "dealid")
        )

    return (
        graph.per_lead(compute_shares)
        .groupBy("model", "campaign_id")
        .agg(
            F.sum("share").alias("credited_sales"),
            F.sum(F.col("share") * F.col("revenue")).alias("credited_revenue"),
        )
        .join(graph.campaigns(), "campaign_id")
        .select("model", "campaign_id", "channel", "credited_sales", "credited_revenue")
    )


def _apply_model_weights(
    ranked_touches: DataFrame, models: Sequence[str], rules: Rules
) -> DataFrame:
    """Return one row per model and ranked touch, dropping touches the model doesn't credit."""
    decay_weight = F.exp(-rules.decay_rate * F.col("time_seq"))
    weights = {
        LAST_TOUCH: F.when(F.col("time_seq") == 1, 1.0),
        FIRST_TOUCH: F.when(F.col("touch_seq") == 1, 1.0),
        LINEAR: 1.0 / F.col("touches"),
        DECAY: F.when(F.col("touches") == 1, 1.0).otherwise(decay_weight),
    }
    weight_structs = [
        F.struct(F.lit(model).alias("model"), weight.alias("weight"))
        for model, weight in weights.items()
        if model in models
    ]
    return (
        ranked_touches.withColumn("time_seq", F.col("touches") - F.col("touch_seq") + 1)
        .select("*", F.inline(F.array(*weight_structs)))
        .where(F.col("weight").isNotNull())
        .select(*parse_schema(ATTRIBUTION_SCHEMA).names)
    )


def _all_touch_positions(touches: DataFrame, layout: ShuffledLayout) -> DataFrame:
    dated_touches = touches.select(
        "dealid", "campaign_id", F.col("sent_at").alias("touch_time")
    ).dropna()
    timeline = layout.timeline(dated_touches, "touch_time", "campaign_id")
    return timeline.with_position("touch_seq").with_total("touches", F.lit(1)).rows()


def _first_and_last_positions(totals: DataFrame) -> DataFrame:
    """Return only each lead's first and last touch, using `touch_totals` to avoid a sort."""
    lead_totals = (
        totals.where(F.col("dated_touches") > 0)
        .groupBy("dealid")
        .agg(
            F.sum("dated_touches").alias("touches"),
            F.min("oldest").alias("oldest"),
            F.max("newest").alias("newest"),
        )
    )
    positions = F.array_distinct(F.array(F.lit(1), "touches"))
    touch = F.when(F.col("touch_seq") == 1, F.col("oldest")).otherwise(F.col("newest"))
    return lead_totals.withColumn("touch_seq", F.explode(positions)).withColumns(
        {"touch_time": touch["sent_at"], "campaign_id": touch["campaign_id"]}
    )


def _run_model(
    spark: SparkSession, input_dir: str, graph_dir: str | None, model: str, rules: Rules
) -> DataFrame:
    def rank_touches(subgraph: Graph) -> DataFrame:
        if model in SINGLE_TOUCH_MODELS:
            return _first_and_last_positions(subgraph.touch_totals())
        return _all_touch_positions(subgraph.touches(), subgraph.layout)

    weights = _apply_model_weights(
        open_graph(spark, input_dir, graph_dir).per_lead(rank_touches), [model], rules
    )
    attributions = store_attribution(StoredGraph(spark, graph_dir), weights, [model])
    return attributions.where(F.col("model") == model)
