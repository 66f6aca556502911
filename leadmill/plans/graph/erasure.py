"""Erase all leads of the people who request deletion, from every copy of the graph."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.merge import insert_if_absent
from leadmill.operators.skew import lookup_join
from leadmill.plans.attribution.positional import attribution_table
from leadmill.plans.graph.access import StoredGraph
from leadmill.plans.graph.timelines import TimelineStore
from leadmill.plans.leads.identity import build_identity_links, with_clusters
from leadmill.session import run_concurrently
from leadmill.sources.dumps import read_dump, read_table
from leadmill.sources.files import materialize
from leadmill.sources.scrubbing import scrub

# Graph folders that hold lead data. Rows that reference a contact are deleted before the contact.
ERASURE_ORDER = (
    (
        "attribution_changes",
        "attributions",
        "touches",
        "call_edges",
        "by_lead/touches",
        "by_lead/call_edges",
        "lead_history",
        "contact_changes",
    ),
    ("contacts", "by_lead/contacts"),
)


def erase_leads(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str,
    requests: str,
    timelines_dirs: Sequence[str] = (),
) -> DataFrame:
    """Erase the leads listed in the dealid column of a Parquet or CSV table; see `erase`.

    `timelines_dirs` are output folders of `lead_timelines`. Every lead ever erased from the graph
    is also removed from them. If any of them contains no timelines, nothing is erased anywhere.
    """
    graph = StoredGraph(spark, graph_dir)
    requests_df = read_table(spark, requests, "dealid bigint")
    stores = [TimelineStore.under(spark, folder) for folder in timelines_dirs]
    for store in stores:
        store.latest()
    report = erase(graph, read_dump(spark, input_dir, "deals"), requests_df)
    for store in stores:
        store.erase(graph.erased_table.read())
    return report


def erase(graph: StoredGraph, deals: DataFrame, requests: DataFrame) -> DataFrame:
    """Erase the requested dealids and all leads linked to them by shared emails or phones.

    Only their ids are retained, as tombstones, so that later loads exclude them. Campaigns and
    outcome types are kept. An interrupted run leaves no orphaned edges, and any later erasure
    completes it. Do not run this concurrently with a load.

    Returns dealid, request_dealid (the person's lowest requested id) and removed_rows (the number
    of rows the lead had in the current contact, call edge, touch and attribution tables).
    """
    if not graph.contact_table.exists():
        raise FileNotFoundError(f"{graph.location} holds no loaded graph")
    leads = materialize(resolve_erasure_leads(deals, requests))
    counts = count_rows_per_lead(graph, leads)
    totals = counts.select(
        "dealid", sum(map(F.col, counts.columns[1:])).alias("removed_rows")
    )
    report = materialize(leads.join(totals, "dealid"))
    insert_if_absent(graph.erased_table, leads.select("dealid"), ["dealid"])
    erased_ids = graph.erased_table.read()
    for folders in ERASURE_ORDER:
        actions = (
            partial(scrub, f"{graph.location}/{folder}", erased_ids)
            for folder in folders
        )
        run_concurrently(graph.spark, *actions)
    return report


def resolve_erasure_leads(deals: DataFrame, requests: DataFrame) -> DataFrame:
    """Return (dealid, request_dealid) for every lead in a requested lead's identity cluster.

    Requested leads are included even if they are missing from the dump.
    """
    requested = requests.select("dealid").dropna().distinct()
    leads = deals.select("dealid").join(
        requested.withColumn("asks", F.lit(True)), "dealid", "full"
    )
    clusters = materialize(with_clusters(leads, build_identity_links(deals)))
    requests_by_cluster = clusters.where("asks").groupBy("cluster_id")
    min_request_ids = requests_by_cluster.agg(F.min("dealid").alias("request_dealid"))
    return lookup_join(clusters, min_request_ids, "cluster_id").select(
        "dealid", "request_dealid"
    )


def count_rows_per_lead(graph: StoredGraph, leads: DataFrame) -> DataFrame:
    """Count each lead's contact, call, touch and attribution rows. `leads` must be distinct."""
    tables = {
        "contact_rows": graph.contact_table,
        "call_rows": graph.call_edge_table,
        "touch_rows": graph.touch_table,
        "attribution_rows": attribution_table(graph),
    }
    tagged = (
        table.read().select("dealid", F.lit(n).alias("table"))
        for n, table in tables.items()
    )
    counts = (
        reduce(DataFrame.union, tagged)
        .groupBy("dealid")
        .agg(*(F.count_if(F.col("table") == name).alias(name) for name in tables))
    )
    return leads.select("dealid").join(counts, "dealid", "left").fillna(0)
