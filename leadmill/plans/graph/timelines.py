"""Chronological event timelines for each lead, stored for lookup by lead or date range."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.parsing import days_between, is_strictly_between
from leadmill.operators.merge import FEW_KEYS
from leadmill.operators.skew import lookup_join
from leadmill.plans.graph.access import Graph, open_graph
from leadmill.plans.graph.layout import SCATTERED, ShuffledLayout
from leadmill.session import run_concurrently
from leadmill.sources import files
from leadmill.sources.bucketed import (
    BucketedTable,
    estimate_bucket_count,
    to_month_key,
    month_overlaps_range,
)
from leadmill.sources.outputs import Outputs
from leadmill.sources.schemas import pad_to_schema
from leadmill.sources.scrubbing import scrub

# Sort order for events on the same day.
EVENT_TYPES = ("created", "touch", "call", "sold")

EVENTS, ADDRESSES = "events", "addresses"

TIMELINE_SCHEMA = """
    dealid bigint, seq bigint, event_date date, event_type string, campaign_id bigint,
    dispid bigint, outcome string, last_campaign_id bigint, days_since_touch bigint"""


def lead_timelines(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each lead's creation, touch, call and sale events in order, and return the stored rows.

    Undated events are dropped. Each event includes the campaign of the lead's preceding touch and
    the days since that touch. An interrupted run leaves the previous version intact.
    """
    graph = open_graph(spark, input_dir, graph_dir)
    store = TimelineStore.under(spark, output_dir)
    timelines = graph.per_lead(
        lambda leads: assign_event_sequence(build_lead_events(leads), leads.layout)
    )
    store.replace(
        timelines, graph.contacts(), estimate_bucket_count(graph.size_in_bytes())
    )
    return store.find()


def look_up_timelines(
    spark: SparkSession,
    timelines_dir: str,
    dealid: int | None = None,
    email: str | None = None,
    after: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Look up stored events by lead, email address or date range (bounds exclusive).

    `timelines_dir` is the output directory of `lead_timelines`. Filters can be combined.
    """
    store = TimelineStore.under(spark, timelines_dir)
    return store.find(dealid, email, after, before).orderBy("dealid", "seq")


def build_lead_events(graph: Graph) -> DataFrame:
    """Return the dated events of all leads, with `kind` as the index into `EVENT_TYPES`."""
    created, touch, call, sold = (
        F.lit(kind).alias("kind") for kind in range(len(EVENT_TYPES))
    )
    milestones = F.array(
        F.struct(created, F.col("datecr").alias("event_date")),
        F.struct(sold, F.col("salesdate").alias("event_date")),
    )
    touches = graph.touches().select(
        "dealid",
        touch,
        F.to_date("sent_at").alias("event_date"),
        "sent_at",
        "campaign_id",
    )
    calls = graph.call_edges().select(
        "dealid", call, F.col("call_date").alias("event_date"), "dispid", "outcome"
    )
    contacts = graph.contacts().select("dealid", F.inline(milestones))
    return graph.layout.stack(contacts, touches, calls).where(
        F.col("event_date").isNotNull()
    )


def assign_event_sequence(
    events: DataFrame, layout: ShuffledLayout = SCATTERED
) -> DataFrame:
    """Number the output of `build_lead_events` per lead and convert it to `TIMELINE_SCHEMA`.

    Leads with very many events are numbered in chunks.
    """
    sort_cols = ("event_date", "kind", "sent_at", "campaign_id", "dispid", "outcome")
    touch = F.when(F.col("sent_at").isNotNull(), F.struct("sent_at", "campaign_id"))
    sequenced = (
        layout.timeline(events, *sort_cols)
        .with_position("seq")
        .with_running("last", touch, F.max, F.greatest, end=-1)
        .rows()
    )
    derived_cols = {
        "event_type": F.lit(list(EVENT_TYPES))[F.col("kind")],
        "last_campaign_id": F.col("last.campaign_id"),
        "days_since_touch": days_between(F.to_date("last.sent_at"), "event_date"),
    }
    return pad_to_schema(sequenced.withColumns(derived_cols), TIMELINE_SCHEMA)


@dataclass(frozen=True)
class TimelineStore:
    """Events partitioned by month and bucketed by lead, plus a lead index bucketed by email."""

    spark: SparkSession
    location: str

    @classmethod
    def under(cls, spark: SparkSession, output_dir: str | None) -> TimelineStore:
        """Return the store in `output_dir`, or in a temporary directory if none is given."""
        return cls(spark, Outputs(spark, output_dir).path("lead_timelines"))

    def latest(self) -> dict:
        """Return the latest commit record. Raises `FileNotFoundError` if there is none."""
        if not (
            record := files.read_latest_record(self.spark, f"{self.location}/commits")
        ):
            raise FileNotFoundError(f"{self.location} holds no timelines")
        return record

    def replace(self, timelines: DataFrame, contacts: DataFrame, buckets: int) -> None:
        """Write a new version and commit it once both tables are fully written."""
        record = {"version": uuid4().hex, "buckets": buckets}
        events, addresses = self._tables(record)
        with_month = timelines.withColumn("month", to_month_key("event_date"))
        emails = contacts.select("email", "dealid").dropna()
        run_concurrently(
            self.spark,
            lambda: events.gather(with_month),
            lambda: addresses.gather(emails),
        )
        files.append_record(self.spark, f"{self.location}/commits", record)

    def find(
        self,
        dealid: int | None = None,
        email: str | None = None,
        after: date | None = None,
        before: date | None = None,
    ) -> DataFrame:
        """Return the events matching all given filters, using partition and bucket pruning."""
        events, addresses = self._tables(self.latest())
        if email is None:
            matches = events.read() if dealid is None else events.look_up([dealid])
        else:
            leads = addresses.look_up([email.lower()]).select("dealid")
            if dealid is not None:
                leads = leads.where(F.col("dealid") == dealid)
            matches = _filter_to_leads(events, leads)
        if after or before:
            matches = matches.where(month_overlaps_range("month", after, before))
            matches = matches.where(is_strictly_between("event_date", after, before))
        return matches.drop("month")

    def erase(self, leads: DataFrame) -> None:
        """Delete the emails and events of the given distinct dealids from every version."""
        for table_name in (ADDRESSES, EVENTS):
            scrub(f"{self.location}/{table_name}", leads)

    def _tables(self, record: dict) -> tuple[BucketedTable, BucketedTable]:
        version = record["version"]
        buckets = record["buckets"]
        events_path, addresses_path = (
            f"{self.location}/{name}/{version}" for name in (EVENTS, ADDRESSES)
        )
        events_schema = f"{TIMELINE_SCHEMA}, month int"
        addresses_schema = "email string, dealid bigint"
        return (
            BucketedTable(
                self.spark, events_path, events_schema, "dealid", buckets, ("month",)
            ),
            BucketedTable(
                self.spark, addresses_path, addresses_schema, "email", buckets
            ),
        )


def _filter_to_leads(events: BucketedTable, leads: DataFrame) -> DataFrame:
    """Filter events to `leads`: by key lookup for a few, or by semi join for many.

    The join handles cases such as a placeholder email shared by many leads.
    """
    lead_ids = [row.dealid for row in leads.take(FEW_KEYS + 1)]
    if len(lead_ids) <= FEW_KEYS:
        return events.look_up(lead_ids)
    return lookup_join(events.read(), leads, "dealid", "left_semi")
