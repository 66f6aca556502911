"""Incremental attribution refresh that recomputes only the leads whose touches changed.

The attribution table records the touch table commit it was computed from. Data files are immutable,
so only files added or removed since that commit are compared, and most of the history isn't read.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.skew import lookup_join
from leadmill.plans.attribution.positional import (
    LINEAR,
    attribute,
    attribution_table,
    build_lineage_tag,
)
from leadmill.plans.graph.access import StoredGraph
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.datasets import Dataset
from leadmill.sources.files import materialize

CHANGE_SCHEMA = """
    refresh_no int, dealid bigint, model string, campaign_id bigint, old_weight double,
    new_weight double"""
TOUCH_KEY = ("dealid", "campaign_id", "sent_at")


def attribution_changes(
    spark: SparkSession, graph_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply inserted, updated and deleted touches to all four stored models and log the changes.

    The resulting table matches a full recompute. Returns the change log of all refreshes so far,
    with the old and new weight per affected lead, model and campaign. A refresh with no changes
    writes nothing, and an interrupted refresh is retried under the same refresh number.
    """
    graph = StoredGraph(spark, graph_dir)
    if not graph.touch_table.exists():
        raise FileNotFoundError(f"{graph_dir} holds no touches")
    table = attribution_table(graph)
    lineage_tag = build_lineage_tag(graph, rules)
    change_log = graph.table(
        "attribution_changes", CHANGE_SCHEMA, partition_by="refresh_no"
    )
    leads = materialize(find_affected_leads(graph, rules))

    # The change log is committed first, tagged with the table version the refresh started from.
    last_refresh = json.loads(change_log.head().tag or "{}")
    was_interrupted = last_refresh.get("started_from") == table.head().number
    if leads.isEmpty() and not was_interrupted:
        return change_log.read()
    refresh_no = last_refresh.get("refresh_no", 0) + (not was_interrupted)
    weights = materialize(attribute(graph.touches(leads), rules=rules))
    changes = compare_attribution_weights(
        lookup_join(table.read(), leads, "dealid", "left_semi"), weights
    )
    refresh_tag = json.dumps(
        {"refresh_no": refresh_no, "started_from": table.head().number}
    )
    change_log.replace_partitions(
        changes.select(F.lit(refresh_no).alias("refresh_no"), "*"),
        [refresh_no],
        refresh_tag,
    )
    _replace_leads(table, leads, weights, lineage_tag)
    return change_log.read()


def find_affected_leads(graph: StoredGraph, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the leads whose dated touches, including duplicates, changed since the last run.

    All leads are affected unless the last run covered all models and used the same decay rate.
    """
    table = attribution_table(graph)
    lineage = json.loads(table.head().tag or "{}")
    if lineage.get("decay_rate") != rules.decay_rate:
        return (
            graph.touches()
            .select("dealid")
            .union(table.read().select("dealid"))
            .distinct()
        )
    try:
        old_touches, new_touches = graph.touch_table.rewritten_since(lineage["touches"])
    except FileNotFoundError:
        # The old files have expired, but the linear model has one row per attributed touch.
        old_touches = table.read([LINEAR]).withColumnRenamed("touch_time", "sent_at")
        new_touches = graph.touches()
    return (
        new_touches.select(*TOUCH_KEY, F.lit(1).alias("sign"))
        .union(old_touches.select(*TOUCH_KEY, F.lit(-1)))
        .dropna()
        .groupBy(*TOUCH_KEY)
        .agg(F.sum("sign").alias("gained"))
        .where(F.col("gained") != 0)
        .select("dealid")
        .distinct()
    )


def compare_attribution_weights(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Sum two sets of attribution rows into old and new weights per lead, model and campaign."""
    weight_cols = ("old_weight", "new_weight")
    return (
        old_rows.withColumnRenamed("weight", weight_cols[0])
        .unionByName(
            new_rows.withColumnRenamed("weight", weight_cols[1]),
            allowMissingColumns=True,
        )
        .groupBy("dealid", "model", "campaign_id")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in weight_cols))
    )


def _replace_leads(
    table: Dataset, leads: DataFrame, weights: DataFrame, lineage_tag: str
) -> None:
    """Replace the stored rows of `leads` with `weights`.

    Output is range-partitioned by lead, so files of long-inactive leads stop being rewritten.
    """

    def merge_weights(existing: DataFrame) -> DataFrame:
        unaffected = lookup_join(existing, leads, "dealid", "left_anti")
        return weights.unionByName(unaffected).repartitionByRange("dealid", "touch_seq")

    table.revise(
        lambda existing: lookup_join(existing, leads, "dealid", "left_semi"),
        merge_weights,
        lineage_tag,
    )
