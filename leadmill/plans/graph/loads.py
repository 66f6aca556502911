"""Jobs that write to the stored graph: the full load and its individual steps.

Edges are created only for stored contacts. If the graph has no contact table, a step run on its
own falls back to the leads in the dump; it never creates the table.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.skew import materialize_for_size_stats
from leadmill.operators.versions import earliest_per_key, split_into_load_batches
from leadmill.plans.calls.log import CALL_EXPORT, CALL_EXPORT_SCHEMA, parse_calls
from leadmill.plans.graph import tables
from leadmill.plans.graph.access import DumpGraph, Graph, StoredGraph
from leadmill.plans.leads.cleansing import (
    LEAD_EXPORT,
    LEAD_EXPORT_SCHEMA,
    build_lead_mart,
)
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.session import run_concurrently
from leadmill.sources.dumps import read_dump, read_recipients
from leadmill.sources.outputs import Outputs


def load_marketing_graph(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    exports_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge contacts, outcome types, campaigns, call edges and all touches into the stored graph.

    Leads and calls are read from `exports_dir` if given, otherwise from the dumps. Nodes are
    committed before edges, and the load is idempotent. Returns the stored touches.
    """
    location = StoredGraph(spark, graph_dir).location
    merge_contacts(spark, input_dir, location, exports_dir, rules)
    _, touches = run_concurrently(
        spark,
        lambda: load_calls(spark, input_dir, location, exports_dir),
        lambda: load_touches(spark, input_dir, location),
    )
    return touches


def load_calls(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Register all outcome types and upsert all call edges."""
    graph = StoredGraph(spark, graph_dir)
    columns = graph.call_edge_table.schema.names
    calls = materialize_for_size_stats(
        _load_calls(spark, input_dir, exports_dir).select(*columns)
    )
    graph.add_outcome_types(calls)
    graph.upsert_call_edges(
        tables.build_call_edges(calls, load_known_contacts(graph, input_dir))
    )
    return graph.call_edges().drop("loaded_at")


def load_touches(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Register all campaigns and merge their touches on all channels, with email engagement."""
    graph = StoredGraph(spark, graph_dir)
    campaign_entries = read_dump(spark, input_dir, "campaigns")
    sends = read_dump(spark, input_dir, "email_sends")
    contacts = load_known_contacts(graph, input_dir)
    graph.add_campaigns(campaign_entries)
    graph.upsert_email_touches(
        tables.build_email_touches(sends, graph.campaigns(), contacts)
    )
    _add_list_touches(
        graph, input_dir, campaign_entries, tables.LIST_CHANNELS, contacts
    )
    return graph.touches().select(*tables.TOUCH_COLUMNS)


def merge_contacts(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    exports_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Insert the new leads from a lead export as contacts, leaving existing contacts unchanged.

    first_load is the number of the load that inserted a contact. Changes to an existing lead's
    status or sale are recorded in a separate table, which reports also read.
    """
    graph = StoredGraph(spark, graph_dir)
    graph.add_contacts(_load_leads(spark, input_dir, exports_dir, rules))
    return graph.contact_table.read()


def merge_disposition_types(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    exports_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Insert new distinct call outcomes, batch by batch in load order."""
    graph = StoredGraph(spark, graph_dir)
    for batch in split_into_load_batches(
        _load_calls(spark, input_dir, exports_dir), batches
    ):
        graph.add_outcome_types(batch)
    return graph.outcome_types()


def merge_activity_edges(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    exports_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Insert new call edges, batch by batch in load order, keeping each call's earliest record."""
    graph = StoredGraph(spark, graph_dir)
    contacts = load_known_contacts(graph, input_dir)
    for batch in split_into_load_batches(
        _load_calls(spark, input_dir, exports_dir), batches
    ):
        graph.add_call_edges(tables.build_call_edges(batch, contacts, earliest_per_key))
    return graph.call_edges().drop("loaded_at")


def upsert_activity_edges(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    exports_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Insert new call edges and update the date and agent of existing ones, batch by batch."""
    graph = StoredGraph(spark, graph_dir)
    contacts = load_known_contacts(graph, input_dir)
    for batch in split_into_load_batches(
        _load_calls(spark, input_dir, exports_dir), batches
    ):
        graph.upsert_call_edges(tables.build_call_edges(batch, contacts))
    return graph.call_edges().drop("loaded_at")


def merge_campaigns(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Register each email, SMS and postal campaign once. Non-numeric counts become null."""
    graph = StoredGraph(spark, graph_dir)
    graph.add_campaigns(read_dump(spark, input_dir, "campaigns"))
    return graph.campaigns().drop("sms_image", "sms_text", "campaign_key")


def load_sms_touches(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Register the SMS campaigns, and add a touch per known recipient, campaign and date."""
    touches = _load_list_touches(StoredGraph(spark, graph_dir), input_dir, tables.SMS)
    return touches.select("dealid", "campaign_id", "sent_at")


def load_mail_touches(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Register the postal campaigns, and add a touch per recipient, campaign, list and date."""
    touches = _load_list_touches(StoredGraph(spark, graph_dir), input_dir, tables.MAIL)
    return touches.select("dealid", "campaign_id", "list_group", "sent_at")


def link_email_touches(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Add a touch for each email send and each contact with a matching email address."""
    graph = StoredGraph(spark, graph_dir)
    graph.add_campaigns(_entries(spark, input_dir, tables.EMAIL))
    sends = read_dump(spark, input_dir, "email_sends")
    contacts = load_known_contacts(graph, input_dir)
    graph.link_email_touches(
        tables.build_email_touches(sends, graph.campaigns(), contacts)
    )
    return graph.touches(channels=[tables.EMAIL]).select(
        "dealid", "campaign_id", "send_id"
    )


def update_email_engagement(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Overwrite send time, reads and opens on the stored email touches, batch by batch.

    Nulls also overwrite stored values, and the update inserts no touches. If the graph has no
    touch table, `link_email_touches` runs first.
    """
    graph = StoredGraph(spark, graph_dir)
    if not graph.touch_table.exists():
        link_email_touches(spark, input_dir, graph.location)
    campaigns = graph.campaigns()
    contacts = load_known_contacts(graph, input_dir)
    for batch in split_into_load_batches(
        read_dump(spark, input_dir, "email_sends"), batches
    ):
        graph.update_email_touches(
            tables.build_email_touches(batch, campaigns, contacts)
        )
    touches = graph.touches(channels=[tables.EMAIL])
    return touches.select(
        "dealid", "campaign_id", "send_id", *tables.ENGAGEMENT_COLUMNS
    )


def delete_campaign(
    spark: SparkSession, graph_dir: str, campaign_name: str, drop_campaign: bool = True
) -> DataFrame:
    """Delete the touches of an incorrectly loaded campaign and, by default, the campaign itself.

    Returns the remaining campaigns with their touch and lead counts.
    """
    graph = StoredGraph(spark, graph_dir)
    if not graph.campaign_table.exists():
        raise FileNotFoundError(f"{graph_dir} holds no campaigns")
    graph.delete_campaign(campaign_name, drop_campaign)
    reach = (
        graph.touches()
        .groupBy("campaign_id")
        .agg(F.count("*").alias("touches"), F.count_distinct("dealid").alias("leads"))
    )
    campaigns = graph.campaigns().select("campaign_id", "channel", "campaign_name")
    return campaigns.join(reach, "campaign_id", "left").fillna(0, ["touches", "leads"])


def index_graph(
    spark: SparkSession, graph_dir: str, buckets: int | None = None
) -> DataFrame:
    """Index a stored graph by lead and month, so that reports avoid shuffling edges.

    `buckets` defaults to an estimate based on the size of the graph. Returns the indexed contact,
    touch and call counts per sale month; the month is null for unsold leads.
    """
    graph = StoredGraph(spark, graph_dir)
    if not graph.contact_table.exists():
        raise FileNotFoundError(f"{graph_dir} holds no loaded graph")
    graph.build_index(buckets)

    def with_edge_counts(subgraph: Graph) -> DataFrame:
        touches = (
            subgraph.touches().groupBy("dealid").agg(F.count("*").alias("touches"))
        )
        calls = subgraph.call_edges().groupBy("dealid").agg(F.count("*").alias("calls"))
        return (
            subgraph.contacts()
            .join(touches, "dealid", "left")
            .join(calls, "dealid", "left")
        )

    edge_totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("touches", "calls")
    )
    return (
        graph.per_lead(with_edge_counts)
        .groupBy(F.trunc("salesdate", "month").alias("sold_month"))
        .agg(F.count("*").alias("contacts"), *edge_totals)
    )


def load_known_contacts(graph: StoredGraph, input_dir: str) -> DataFrame:
    """Return the contacts that edges may reference."""
    if graph.contact_table.exists():
        return graph.without_erased(graph.contact_table.read())
    return DumpGraph(graph.spark, input_dir).contacts()


def _load_list_touches(graph: StoredGraph, input_dir: str, channel: str) -> DataFrame:
    campaign_entries = _entries(graph.spark, input_dir, channel)
    graph.add_campaigns(campaign_entries)
    _add_list_touches(
        graph,
        input_dir,
        campaign_entries,
        [channel],
        load_known_contacts(graph, input_dir),
    )
    return graph.touches(channels=[channel])


def _add_list_touches(
    graph: StoredGraph,
    input_dir: str,
    campaign_entries: DataFrame,
    channels: Collection[str],
    contacts: DataFrame,
) -> None:
    manifest = tables.build_manifest(campaign_entries, channels)
    recipients = read_recipients(graph.spark, input_dir, manifest)
    touches = tables.build_list_touches(
        manifest, recipients, graph.campaigns(), contacts
    )
    graph.add_list_touches(touches)


def _entries(spark: SparkSession, input_dir: str, channel: str) -> DataFrame:
    return read_dump(spark, input_dir, "campaigns").where(F.col("channel") == channel)


def _load_leads(
    spark: SparkSession, input_dir: str, exports_dir: str | None, rules: Rules
) -> DataFrame:
    if exports_dir is None:
        return build_lead_mart(spark, input_dir, rules)
    return Outputs(spark, exports_dir).read(LEAD_EXPORT, LEAD_EXPORT_SCHEMA)


def _load_calls(
    spark: SparkSession, input_dir: str, exports_dir: str | None
) -> DataFrame:
    if exports_dir is None:
        return parse_calls(read_dump(spark, input_dir, "activity"))
    return Outputs(spark, exports_dir).read(CALL_EXPORT, CALL_EXPORT_SCHEMA)
