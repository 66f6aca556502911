"""Schemas and keys of the graph tables, and the transformations that build them from the dumps."""

from __future__ import annotations

from collections.abc import Callable, Collection
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.parsing import compact_date, whole_number
from leadmill.functions.text import prevent_pushdown
from leadmill.operators.sizing import is_small_input
from leadmill.operators.skew import find_hot_keys, lookup_join, skew_join
from leadmill.operators.versions import earliest_per_key, latest_per_key
from leadmill.sources.files import materialize
from leadmill.sources.schemas import pad_to_schema

EMAIL, SMS, MAIL = "email", "sms", "mail"
CHANNELS = (EMAIL, SMS, MAIL)
LIST_CHANNELS = (SMS, MAIL)

CONTACT_SCHEMA = """
    dealid bigint, salesdate date, datecr date, date_asap date, days bigint, status string,
    email string, brand string, source string, sold int, cancel string, first_load int"""
CONTACT_CHANGE_SCHEMA = """
    dealid bigint, salesdate date, date_asap date, days bigint, status string, sold int,
    cancel string"""
OUTCOME_TYPE_SCHEMA = "outcome string, first_loaded_at timestamp_ntz"
CAMPAIGN_SCHEMA = """
    campaign_id bigint, channel string, campaign_name string, campaign_date date,
    sms_version string, email_id bigint, subject string, category_id bigint, read_count bigint,
    sent_count bigint, sms_image string, sms_text string, campaign_key string"""
CALL_EDGE_SCHEMA = """
    dealid bigint, outcome string, dispid bigint, call_date date, userid bigint,
    loaded_at timestamp_ntz"""
TOUCH_SCHEMA = """
    dealid bigint, campaign_id bigint, channel string, sent_at timestamp_ntz, send_id bigint,
    list_group string, is_read string, date_read timestamp_ntz, open_source string,
    open_count bigint, last_opened timestamp_ntz, copy_id string, loaded_at timestamp_ntz"""

# Upserted tables are sorted by key, so their keys start with the ID that increases over time.
CALL_EDGE_KEY = ("dispid", "dealid", "outcome")
EMAIL_TOUCH_KEY = ("send_id", "campaign_id", "dealid")
LIST_TOUCH_KEY = ("dealid", "campaign_id", "sent_at", "list_group")

TOUCH_COLUMNS = ("dealid", "campaign_id", "channel", "sent_at", "send_id", "list_group")
ENGAGEMENT_COLUMNS = (
    "sent_at",
    "is_read",
    "date_read",
    "open_source",
    "open_count",
    "last_opened",
    "copy_id",
)

# Recipient rows compress to a few bytes each and Spark sizes tasks by bytes, so one task could get
# millions of rows. Scale up their size estimate, and repartition large inputs by row count.
LINE_BYTE_WEIGHT = 16
LINES_PER_TASK = 250_000


def build_contacts(leads: DataFrame) -> DataFrame:
    """Convert cleansed leads to the contact schema, filling missing columns with nulls."""
    renamed = leads.withColumnsRenamed({"was_sold": "sold", "cancelsale": "cancel"})
    return pad_to_schema(renamed, CONTACT_SCHEMA)


def build_outcome_types(calls: DataFrame) -> DataFrame:
    """Return the distinct outcomes of parsed calls, each with its earliest load timestamp."""
    calls_with_outcome = calls.where(F.col("outcome").isNotNull())
    return calls_with_outcome.groupBy("outcome").agg(
        F.min("loaded_at").alias("first_loaded_at")
    )


def build_campaigns(entries: DataFrame) -> DataFrame:
    """Deduplicate catalogue and manifest entries, keeping the first entry for each campaign.

    Email campaigns are keyed by ID, postal campaigns by name, and SMS campaigns by name, date,
    version, image and text. Entries missing the required ID or name are dropped.
    """
    channel = F.col("channel")
    is_email = channel == EMAIL
    is_sms = channel == SMS
    sms_key_cols = ("send_date", "sms_version", "sms_image", "sms_text")
    integer_cols = ("category_id", "read_count", "sent_count")
    list_name = F.when(~is_email, F.col("campaign_name")).alias("name")
    natural_key = F.struct("channel", "email_id", list_name, *sms_key_cols)
    valid_entries = entries.where(
        (is_email & F.col("email_id").isNotNull())
        | (channel.isin(*LIST_CHANNELS) & F.col("campaign_name").isNotNull())
    )
    normalized = valid_entries.withColumns(
        {
            **{name: F.when(is_sms, F.col(name)) for name in sms_key_cols},
            **{name: F.when(is_email, F.col(name)) for name in ("email_id", "subject")},
            **{name: F.when(is_email, whole_number(name)) for name in integer_cols},
        }
    ).withColumns(
        {
            "campaign_id": F.col("entry_id"),
            "campaign_date": compact_date("send_date"),
            "campaign_key": F.to_json(natural_key, {"ignoreNullFields": "true"}),
        }
    )
    candidates = pad_to_schema(normalized, CAMPAIGN_SCHEMA)
    return earliest_per_key(candidates, "campaign_key", by="campaign_id")


def build_call_edges(
    calls: DataFrame,
    contacts: DataFrame,
    deduplicate: Callable[..., DataFrame] = latest_per_key,
) -> DataFrame:
    """Build one edge per contact, outcome and call, keeping the version `deduplicate` selects.

    A call that is reloaded with a different lead or outcome produces a second edge.
    """
    valid_calls = calls.where(
        F.col("outcome").isNotNull() & F.col("dealid").isNotNull()
    )
    edge_versions = pad_to_schema(valid_calls, CALL_EDGE_SCHEMA)
    matched_edges = lookup_join(
        edge_versions, contacts.select("dealid"), "dealid", "left_semi"
    )
    return deduplicate(matched_edges, *CALL_EDGE_KEY)


def build_manifest(entries: DataFrame, channels: Collection[str]) -> DataFrame:
    """Return the campaign name, file name and send time of each list sent on the given channels."""
    list_entries = entries.where(
        F.col("channel").isin(*channels) & F.col("campaign_name").isNotNull()
    )
    return list_entries.select(
        "channel",
        "campaign_name",
        "filename",
        compact_date("send_date").cast("timestamp_ntz").alias("sent_at"),
        F.when(F.col("channel") == MAIL, F.col("list_group")).alias("list_group"),
    )


def build_list_touches(
    manifest: DataFrame,
    recipients: DataFrame,
    campaigns: DataFrame,
    contacts: DataFrame,
) -> DataFrame:
    """Build the distinct SMS and postal touches for recipients that match a contact.

    Lists join to campaigns on channel and name, so versions with the same name share recipients.
    """
    join_keys = ["channel", "campaign_name"]
    mailings = manifest.join(
        campaigns.select(*join_keys, "campaign_id"), join_keys
    ).drop("campaign_name")
    valid_recipients = recipients.where(F.col("dealid").isNotNull())
    touches = _distinct_touches(valid_recipients, mailings)
    # After deduplication a lead has at most one row per mailing, so this join cannot be skewed.
    return pad_to_schema(touches.join(contacts, "dealid", "left_semi"), TOUCH_SCHEMA)


def build_email_touches(
    sends: DataFrame, campaigns: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Build one touch per send and contact, matched on exact address, with the latest engagement.

    The fan-out join to leads runs last, so the expanded rows are never sorted or aggregated.
    """
    contact_emails = contacts.select(
        "dealid", prevent_pushdown(F.col("email")).alias("email")
    )
    touches = skew_join(_get_latest_sends(sends, campaigns), contact_emails, "email")
    return pad_to_schema(touches, TOUCH_SCHEMA)


def filter_sends_to_contacts(sends: DataFrame, contacts: DataFrame) -> DataFrame:
    """Filter the send log to rows whose email address matches a contact."""
    addresses = contacts.select(
        prevent_pushdown(F.col("email")).alias("email_address")
    ).distinct()
    return lookup_join(sends, addresses, "email_address", "left_semi")


def touch_totals(touches: DataFrame, recipient_col: str = "dealid") -> DataFrame:
    """Aggregate touches, dated_touches, and the oldest and newest touch per recipient and channel.

    `oldest` and `newest` are structs of sent_at and campaign_id. Touches with a null sent_at rank
    lowest for `newest` and are excluded from `oldest`.
    """
    touch = F.struct("sent_at", "campaign_id")
    return touches.groupBy(recipient_col, "channel").agg(
        F.count("*").alias("touches"),
        F.count("sent_at").alias("dated_touches"),
        F.min(F.when(F.col("sent_at").isNotNull(), touch)).alias("oldest"),
        F.max(touch).alias("newest"),
    )


def aggregate_email_touch_totals(
    sends: DataFrame, campaigns: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Compute the `touch_totals` of `build_email_touches`, aggregating by address before the join.

    This keeps the cost of an address with many sends and leads at sends + leads, not sends * leads.
    """
    address_totals = touch_totals(_get_latest_sends(sends, campaigns), "email")
    return lookup_join(
        contacts.select("dealid", "email"), address_totals, "email"
    ).drop("email")


def _distinct_touches(recipients: DataFrame, mailings: DataFrame) -> DataFrame:
    """Return the recipients' distinct touches, split by lead into bounded partitions if large."""
    if is_small_input(recipients, LINE_BYTE_WEIGHT):
        return lookup_join(recipients, mailings, "filename").drop("filename").distinct()
    # Materialize mailings so the planner sees how small it is. Otherwise it broadcasts the
    # recipients and runs the join in a single task.
    touches = lookup_join(recipients, materialize(mailings), "filename").drop(
        "filename"
    )
    parallelism = recipients.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(recipients.count() / LINES_PER_TASK), parallelism)
    if find_hot_keys(recipients, "dealid") is None:
        return touches.repartition(num_partitions, "dealid").distinct()
    return (
        touches.repartition(num_partitions, *LIST_TOUCH_KEY)
        .distinct()
        .repartition(num_partitions, "dealid")
    )


def _get_latest_sends(sends: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the latest version of each send that has an address and matches a campaign."""
    valid_sends = sends.dropna(subset=["email_id", "email_address"])
    latest_sends = latest_per_key(valid_sends, "send_id", "email_id", "email_address")
    return (
        lookup_join(
            latest_sends, campaigns.select("email_id", "campaign_id"), "email_id"
        )
        .withColumnsRenamed({"email_address": "email", "date_sent": "sent_at"})
        .withColumns(
            {"open_count": whole_number("open_count"), "channel": F.lit(EMAIL)}
        )
    )
