"""Access to the graph, either from stored tables or derived on the fly from the dumps."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from functools import cache, cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.contacts import valid_email
from leadmill.operators import merge
from leadmill.operators.sizing import estimate_source_bytes
from leadmill.operators.skew import lookup_join, materialize_for_size_stats
from leadmill.plans.calls.log import parse_calls
from leadmill.plans.graph import index, tables
from leadmill.plans.graph.layout import BUCKETED, SCATTERED, ShuffledLayout
from leadmill.plans.leads.cleansing import build_lead_mart, with_sale_metrics
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.datasets import Dataset
from leadmill.sources.dumps import read_dump, read_recipients
from leadmill.sources.files import materialize, scratch_folder
from leadmill.sources.schemas import pad_to_schema


class Graph(ABC):
    """Read interface used by reports. Table schemas are declared in `tables`."""

    layout: ShuffledLayout = SCATTERED

    @abstractmethod
    def contacts(self, with_origin: bool = False) -> DataFrame:
        """Return one row per lead. Brand and source may be null unless `with_origin` is set."""

    @abstractmethod
    def outcome_types(self) -> DataFrame:
        """Return one row per distinct outcome."""

    @abstractmethod
    def campaigns(self) -> DataFrame:
        """Return one row per campaign."""

    @abstractmethod
    def call_edges(
        self, for_contacts: DataFrame | None = None, outcomes: Column | None = None
    ) -> DataFrame:
        """Return call edges, optionally filtered by contact and by a predicate on the outcome."""

    @abstractmethod
    def touches(
        self,
        for_contacts: DataFrame | None = None,
        channels: Collection[str] = tables.CHANNELS,
    ) -> DataFrame:
        """Return the touches on the given channels, optionally filtered by contact."""

    @abstractmethod
    def touch_totals(
        self,
        for_contacts: DataFrame | None = None,
        channels: Collection[str] = tables.CHANNELS,
    ) -> DataFrame:
        """Return `tables.touch_totals` of the matching touches, for aggregate-only reports."""

    @abstractmethod
    def size_in_bytes(self) -> int:
        """Estimate the size of the edges when stored as Parquet."""

    def per_lead(
        self,
        report_fn: Callable[[Graph], DataFrame],
        month_filter: Column | None = None,
    ) -> DataFrame:
        """Run a report that processes each lead independently.

        An indexed graph runs it on each index part and reads only months matching `month_filter`.
        """
        return report_fn(self)

    def contacts_where(self, condition: Column) -> DataFrame:
        """Filter contacts. A small result is broadcast, so other contacts' edges aren't shuffled."""
        return materialize_for_size_stats(self.contacts().where(condition))

    def contacts_in(self, df: DataFrame) -> DataFrame:
        """Return the contacts whose dealid is in `df`, with only the columns `touches` needs."""
        matched = self.contacts().join(
            df.select("dealid").distinct(), "dealid", "left_semi"
        )
        return materialize_for_size_stats(matched.select("dealid", "email"))


class DumpGraph(Graph):
    """A graph derived from the dumps, equivalent to a full load. Dumps are read only as needed."""

    def __init__(
        self, spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.rules = rules
        self._dump = cache(partial(read_dump, spark, input_dir))

    def contacts(self, with_origin: bool = False) -> DataFrame:
        if with_origin:
            return tables.build_contacts(
                build_lead_mart(self.spark, self.input_dir, self.rules)
            )
        return self._contacts

    def outcome_types(self) -> DataFrame:
        return tables.build_outcome_types(parse_calls(self._dump("activity")))

    def campaigns(self) -> DataFrame:
        return self._campaigns

    def call_edges(
        self, for_contacts: DataFrame | None = None, outcomes: Column | None = None
    ) -> DataFrame:
        calls = _filter_by_outcome(parse_calls(self._dump("activity")), outcomes)
        return tables.build_call_edges(
            calls, self._contacts if for_contacts is None else for_contacts
        )

    def touches(
        self,
        for_contacts: DataFrame | None = None,
        channels: Collection[str] = tables.CHANNELS,
    ) -> DataFrame:
        contacts = self._contacts if for_contacts is None else for_contacts
        dfs = self._list_touches(contacts, channels)
        if tables.EMAIL in channels:
            dfs.append(
                tables.build_email_touches(
                    self._sends(for_contacts), self._campaigns, contacts
                )
            )
        return reduce(DataFrame.unionByName, dfs)

    def touch_totals(
        self,
        for_contacts: DataFrame | None = None,
        channels: Collection[str] = tables.CHANNELS,
    ) -> DataFrame:
        contacts = self._contacts if for_contacts is None else for_contacts
        dfs = [tables.touch_totals(df) for df in self._list_touches(contacts, channels)]
        if tables.EMAIL in channels:
            dfs.append(
                tables.aggregate_email_touch_totals(
                    self._sends(for_contacts), self._campaigns, contacts
                )
            )
        return reduce(DataFrame.unionByName, dfs)

    def size_in_bytes(self) -> int:
        return sum(
            estimate_source_bytes(self._dump(name))
            for name in ("activity", "email_sends")
        )

    def _sends(self, for_contacts: DataFrame | None) -> DataFrame:
        sends = self._dump("email_sends")
        return (
            sends
            if for_contacts is None
            else tables.filter_sends_to_contacts(sends, for_contacts)
        )

    def _list_touches(
        self, contacts: DataFrame, channels: Collection[str]
    ) -> list[DataFrame]:
        """Return text and postal touches as a one-element list, or [] if neither is requested."""
        list_channels = [name for name in tables.LIST_CHANNELS if name in channels]
        if not list_channels:
            return []
        manifest = tables.build_manifest(self._entries, list_channels)
        recipients = read_recipients(self.spark, self.input_dir, manifest)
        return [
            tables.build_list_touches(manifest, recipients, self._campaigns, contacts)
        ]

    @cached_property
    def _contacts(self) -> DataFrame:
        leads = with_sale_metrics(self._dump("deals"))
        return tables.build_contacts(
            leads.withColumn("email", valid_email("email_address"))
        )

    @cached_property
    def _entries(self) -> DataFrame:
        return self._dump("campaigns")

    @cached_property
    def _campaigns(self) -> DataFrame:
        return tables.build_campaigns(self._entries)


class StoredGraph(Graph):
    """A graph stored as tables under `location`, or in a scratch directory if none is given.

    Each write is a single idempotent commit, so an interrupted load can be rerun to completion.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = (location or scratch_folder(spark, "graph")).rstrip("/")
        self.contact_table = self.table("contacts", tables.CONTACT_SCHEMA)
        self.change_table = self.table("contact_changes", tables.CONTACT_CHANGE_SCHEMA)
        self.outcome_type_table = self.table(
            "outcome_types", tables.OUTCOME_TYPE_SCHEMA
        )
        self.campaign_table = self.table("campaigns", tables.CAMPAIGN_SCHEMA)
        self.call_edge_table = self.table("call_edges", tables.CALL_EDGE_SCHEMA)
        self.touch_table = self.table(
            "touches", tables.TOUCH_SCHEMA, partition_by="channel"
        )
        self.erased_table = self.table("erased", "dealid bigint")
        self.index = index.LeadIndex(spark, f"{self.location}/by_lead")

    def table(self, name: str, schema: str, partition_by: str | None = None) -> Dataset:
        """Return the named table in the graph's directory."""
        return Dataset(
            self.spark, f"{self.location}/{name}", schema, partition_by=partition_by
        )

    def contacts(self, with_origin: bool = False) -> DataFrame:
        """Return the contacts with the status, dates and sale from their latest lead export."""
        base_contacts = self.contact_table.read()
        if not self.change_table.exists():
            return base_contacts
        mutable_cols = self.change_table.schema.names[1:]
        changes = self.change_table.read().select(
            "dealid", F.struct(*mutable_cols).alias("now")
        )
        latest = F.coalesce("now", F.struct(*mutable_cols))
        joined = base_contacts.join(changes, "dealid", "left")
        return joined.withColumns({name: latest[name] for name in mutable_cols}).drop(
            "now"
        )

    def outcome_types(self) -> DataFrame:
        return self.outcome_type_table.read()

    def campaigns(self) -> DataFrame:
        return self.campaign_table.read()

    def call_edges(
        self, for_contacts: DataFrame | None = None, outcomes: Column | None = None
    ) -> DataFrame:
        return _filter_to_contacts(
            _filter_by_outcome(self.call_edge_table.read(), outcomes), for_contacts
        )

    def touches(
        self,
        for_contacts: DataFrame | None = None,
        channels: Collection[str] = tables.CHANNELS,
    ) -> DataFrame:
        return _filter_to_contacts(
            self.touch_table.read(partitions=channels), for_contacts
        )

    def touch_totals(
        self,
        for_contacts: DataFrame | None = None,
        channels: Collection[str] = tables.CHANNELS,
    ) -> DataFrame:
        return tables.touch_totals(self.touches(for_contacts, channels))

    def size_in_bytes(self) -> int:
        return estimate_source_bytes(self.touches()) + estimate_source_bytes(
            self.call_edges()
        )

    def per_lead(
        self,
        report_fn: Callable[[Graph], DataFrame],
        month_filter: Column | None = None,
    ) -> DataFrame:
        subgraphs = [
            IndexedLeads(self, part)
            for part in self.index.parts(self._commits(), month_filter)
        ]
        return reduce(DataFrame.unionByName, map(report_fn, subgraphs or [self]))

    def build_index(self, num_buckets: int | None = None) -> None:
        """Refresh the lead index. Any later load makes it stale, and reports then bypass it."""
        dfs = (self.contacts(), self.touches(), self.call_edges())
        self.index.build(dict(zip(index.SCHEMAS, dfs)), self._commits(), num_buckets)

    def without_erased(self, leads: DataFrame) -> DataFrame:
        """Filter erased leads out of a DataFrame with one row per lead."""
        if not self.erased_table.exists():
            return leads
        return leads.join(self.erased_table.read(), "dealid", "left_anti")

    def add_contacts(self, leads: DataFrame) -> None:
        """Insert new leads from a lead export and run `note_changes`. Rejects duplicate dealids."""
        merge.require_unique_keys(leads, "dealid")
        self.note_changes(leads)
        load_number = F.lit(self.contact_table.head().number + 1)
        contacts = tables.build_contacts(leads.withColumn("first_load", load_number))
        merge.insert_if_absent(
            self.contact_table, self.without_erased(contacts), ["dealid"]
        )

    def note_changes(self, leads: DataFrame) -> None:
        """Write a lead export's updates to existing contacts to the separate change table."""
        if not self.contact_table.exists():
            return
        columns = self.change_table.schema.names
        existing = self.contacts()
        incoming = tables.build_contacts(leads).select(*columns)
        new_or_changed = merge.unseen(existing, incoming, columns)
        changed = materialize(
            new_or_changed.join(self.contact_table.read(), "dealid", "left_semi")
        )
        merge.replace_groups(self.change_table, changed.select("dealid"), changed)

    def add_outcome_types(self, calls: DataFrame) -> None:
        """Insert new outcome types from parsed calls."""
        merge.insert_if_absent(
            self.outcome_type_table, tables.build_outcome_types(calls), ["outcome"]
        )

    def add_campaigns(self, entries: DataFrame) -> None:
        """Insert new campaigns from catalogue and manifest entries."""
        merge.insert_if_absent(
            self.campaign_table, tables.build_campaigns(entries), ["campaign_key"]
        )

    def add_call_edges(self, edges: DataFrame) -> None:
        """Insert new call edges, leaving existing ones unchanged."""
        merge.insert_if_absent(self.call_edge_table, edges, tables.CALL_EDGE_KEY)

    def upsert_call_edges(self, edges: DataFrame) -> None:
        """Insert new call edges and update existing ones with their latest date and agent."""
        merge.upsert_latest(self.call_edge_table, edges, tables.CALL_EDGE_KEY)

    def add_list_touches(self, touches: DataFrame) -> None:
        """Insert new text and postal touches."""
        merge.insert_if_absent(
            self.touch_table, touches, tables.LIST_TOUCH_KEY, tables.LIST_CHANNELS
        )

    def link_email_touches(self, touches: DataFrame) -> None:
        """Insert new email touches with null send time and engagement columns."""
        links = touches.select(*tables.EMAIL_TOUCH_KEY, "channel")
        padded = pad_to_schema(links, tables.TOUCH_SCHEMA)
        merge.insert_if_absent(
            self.touch_table, padded, tables.EMAIL_TOUCH_KEY, [tables.EMAIL]
        )

    def update_email_touches(self, touches: DataFrame) -> None:
        """Update existing email touches with their latest send time and engagement; never insert."""
        merge.update_latest(self.touch_table, touches, tables.EMAIL_TOUCH_KEY)

    def upsert_email_touches(self, touches: DataFrame) -> None:
        """Upsert email touches: `link_email_touches` and `update_email_touches` in one pass."""
        merge.upsert_latest(self.touch_table, touches, tables.EMAIL_TOUCH_KEY)

    def delete_campaign(self, name: str, drop_campaign: bool = True) -> None:
        """Delete the touches of all campaigns called `name`, then optionally the campaigns.

        Touches are deleted first so that an interruption never leaves orphaned touches.
        """
        campaign_ids = (
            self.campaigns().where(F.col("campaign_name") == name).select("campaign_id")
        )
        merge.delete_groups(self.touch_table, campaign_ids)
        if drop_campaign:
            merge.delete_groups(self.campaign_table, campaign_ids)

    def _commits(self) -> list[int]:
        indexed_tables = (
            self.contact_table,
            self.change_table,
            self.touch_table,
            self.call_edge_table,
        )
        return [table.head().number for table in indexed_tables]


class IndexedLeads(Graph):
    """The subgraph for one part of the lead index. Operations keyed by lead need no shuffle."""

    def __init__(self, parent: Graph, part: index.IndexPart) -> None:
        self._whole, self._is_hot = parent, part.is_hot
        self.layout = SCATTERED if part.is_hot else BUCKETED
        self._tables = {
            name: df.drop(*index.MONTH_COLUMNS) for name, df in part.tables.items()
        }

    def contacts(self, with_origin: bool = False) -> DataFrame:
        return self._tables[index.CONTACTS]

    def contacts_where(self, condition: Column) -> DataFrame:
        return self.contacts().where(condition)

    def contacts_in(self, df: DataFrame) -> DataFrame:
        return self.contacts().join(
            df.select("dealid").distinct(), "dealid", "left_semi"
        )

    def outcome_types(self) -> DataFrame:
        return self._whole.outcome_types()

    def campaigns(self) -> DataFrame:
        return self._whole.campaigns()

    def call_edges(
        self, for_contacts: DataFrame | None = None, outcomes: Column | None = None
    ) -> DataFrame:
        return self._of(
            _filter_by_outcome(self._tables[index.CALL_EDGES], outcomes), for_contacts
        )

    def touches(
        self,
        for_contacts: DataFrame | None = None,
        channels: Collection[str] = tables.CHANNELS,
    ) -> DataFrame:
        return self._of(
            self._tables[index.TOUCHES].where(F.col("channel").isin(*channels)),
            for_contacts,
        )

    def touch_totals(
        self,
        for_contacts: DataFrame | None = None,
        channels: Collection[str] = tables.CHANNELS,
    ) -> DataFrame:
        return tables.touch_totals(self.touches(for_contacts, channels))

    def size_in_bytes(self) -> int:
        return self._whole.size_in_bytes()

    def _of(self, edges: DataFrame, contacts: DataFrame | None) -> DataFrame:
        if contacts is None:
            return edges
        # There are few hot leads and few leads per bucket, so a hash join avoids sorting the edges.
        lead_ids = contacts.select("dealid").hint(
            "broadcast" if self._is_hot else "shuffle_hash"
        )
        return edges.join(lead_ids, "dealid", "left_semi")


def open_graph(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> Graph:
    """Open the graph stored in `graph_dir` if given; otherwise derive it from the dumps."""
    if graph_dir is None:
        return DumpGraph(spark, input_dir, rules)
    graph = StoredGraph(spark, graph_dir)
    if not graph.contact_table.exists():
        raise FileNotFoundError(f"{graph_dir} holds no loaded graph")
    return graph


def _filter_to_contacts(edges: DataFrame, contacts: DataFrame | None) -> DataFrame:
    if contacts is None:
        return edges
    return lookup_join(edges, contacts.select("dealid"), "dealid", "left_semi")


def _filter_by_outcome(calls: DataFrame, condition: Column | None) -> DataFrame:
    return calls if condition is None else calls.where(condition)
