"""The graph's lead index: contacts and edges bucketed by lead for shuffle-free joins.

The stored edge tables are ordered by ids that increase over time, which keeps loads cheap but makes
every report shuffle them by lead. The index does that shuffle once. Its three tables are bucketed
identically on dealid, and each row carries the months in which its lead was created and sold.
They are partitioned by sale month, and also by creation month when that is later, as it is for all
unsold leads. With about two partitions per month, a report on a period's sales prunes all other
months, and a report on its new leads prunes the leads both created and sold before the period.

Hot leads, which have too many edges for one bucket, are stored separately in unbucketed files that
many tasks can read in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.sizing import is_small_input, estimate_source_bytes
from leadmill.operators.skew import find_hot_keys
from leadmill.plans.graph.tables import CALL_EDGE_SCHEMA, CONTACT_SCHEMA, TOUCH_SCHEMA
from leadmill.session import run_concurrently
from leadmill.sources import files
from leadmill.sources.bucketed import (
    NULL_MONTH,
    BucketedTable,
    estimate_bucket_count,
    to_month_key,
    month_overlaps_range,
)

CONTACTS = "contacts"
TOUCHES = "touches"
CALL_EDGES = "call_edges"
SCHEMAS = {
    CONTACTS: CONTACT_SCHEMA,
    TOUCHES: TOUCH_SCHEMA,
    CALL_EDGES: CALL_EDGE_SCHEMA,
}
PARTITION_COLUMNS = ("sold_month", "later_created_month")
MONTH_COLUMNS = ("created_month", *PARTITION_COLUMNS)


def sold_between(after: date | None, before: date | None) -> Column:
    """Return the index partition filter for leads sold in a period."""
    return month_overlaps_range("sold_month", after, before)


def created_between(after: date, before: date) -> Column:
    """Return the index filter for leads created in a period.

    Such leads are partitioned under their creation month, or under the same or a later sale month.
    """
    in_created_partition = month_overlaps_range("later_created_month", after, before)
    in_sold_partition = sold_between(after, None) & (
        F.col("later_created_month") == NULL_MONTH
    )
    return (in_created_partition | in_sold_partition) & month_overlaps_range(
        "created_month", after, before
    )


@dataclass(frozen=True)
class IndexPart:
    """The three index `tables` for either the hot leads (at most `MAX_HOT_KEYS`) or all others."""

    tables: Mapping[str, DataFrame]
    is_hot: bool


@dataclass(frozen=True)
class LeadIndex:
    """The index at `location`. A version is visible once fully written; older versions are kept."""

    spark: SparkSession
    location: str

    def build(
        self,
        tables: Mapping[str, DataFrame],
        commits: Sequence[int],
        buckets: int | None = None,
    ) -> None:
        """Index the three tables as of `commits`, unless a matching index already exists."""
        if (record := self._record(commits)) and buckets in (None, record["buckets"]):
            return
        version = uuid4().hex
        buckets = buckets or max(
            estimate_bucket_count(estimate_source_bytes(t), t.count())
            for t in tables.values()
        )
        edge_keys = (
            tables[TOUCHES].select("dealid").union(tables[CALL_EDGES].select("dealid"))
        )
        hot_keys = (
            None if is_small_input(edge_keys) else find_hot_keys(edge_keys, "dealid")
        )
        contact_table = self._table(CONTACTS, version, buckets)

        def write_table(name: str) -> None:
            table = self._table(name, version, buckets)
            df = tables[name]
            if hot_keys:
                hot_df = df.join(F.broadcast(hot_keys), "dealid", "left_semi")
                contacts = (
                    None
                    if name == CONTACTS
                    else F.broadcast(_read_hot_leads(contact_table))
                )
                _with_month_columns(hot_df, contacts).write.parquet(
                    _hot_leads_path(table), partitionBy=PARTITION_COLUMNS
                )
                df = df.join(F.broadcast(hot_keys), "dealid", "left_anti")
            contacts = None if name == CONTACTS else contact_table.read()
            table.write(
                _with_month_columns(df.repartition(buckets, "dealid"), contacts)
            )

        write_table(CONTACTS)
        run_concurrently(
            self.spark, partial(write_table, TOUCHES), partial(write_table, CALL_EDGES)
        )
        record = {
            "version": version,
            "commits": commits,
            "buckets": buckets,
            "has_hot": bool(hot_keys),
        }
        files.append_record(
            self.spark, f"{self.location}/commits", record | {"months": MONTH_COLUMNS}
        )

    def parts(
        self, commits: Sequence[int], month_filter: Column | None = None
    ) -> list[IndexPart]:
        """Return the index parts, optionally filtered by month; empty unless built at `commits`."""
        if not (record := self._record(commits)):
            return []
        tables = {
            name: self._table(name, record["version"], record["buckets"])
            for name in SCHEMAS
        }
        predicate = F.lit(True) if month_filter is None else month_filter
        return [
            IndexPart(
                {name: read(tables[name]).where(predicate) for name in tables}, is_hot
            )
            for read, is_hot in ((BucketedTable.read, False), (_read_hot_leads, True))
            if record["has_hot"] or not is_hot
        ]

    def _record(self, commits: Sequence[int]) -> dict | None:
        record = files.read_latest_record(self.spark, f"{self.location}/commits") or {}
        is_current = (record.get("commits"), record.get("months")) == (
            [*commits],
            [*MONTH_COLUMNS],
        )
        return record if is_current else None

    def _table(self, name: str, version: str, buckets: int) -> BucketedTable:
        schema = SCHEMAS[name] + "".join(f", {month} int" for month in MONTH_COLUMNS)
        folder = f"{self.location}/{name}/{version}"
        return BucketedTable(
            self.spark, folder, schema, "dealid", buckets, PARTITION_COLUMNS
        )


def _with_month_columns(df: DataFrame, indexed_contacts: DataFrame | None) -> DataFrame:
    """Add the month columns: derived from dates for contacts, joined from contacts for edges."""
    if indexed_contacts is None:
        created = to_month_key("datecr")
        sold = to_month_key("salesdate")
        later_created = F.when(created > sold, created).otherwise(NULL_MONTH)
        return df.withColumns(dict(zip(MONTH_COLUMNS, (created, sold, later_created))))
    months = indexed_contacts.select("dealid", *MONTH_COLUMNS)
    return df.join(months, "dealid", "left").fillna(NULL_MONTH, list(MONTH_COLUMNS))


def _hot_leads_path(table: BucketedTable) -> str:
    return f"{table.folder}-hot"


def _read_hot_leads(table: BucketedTable) -> DataFrame:
    return table.spark.read.schema(table.schema).parquet(_hot_leads_path(table))
