"""Streaming aggregation of sign-ups from ad lead forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.contacts import valid_email
from leadmill.operators.merge import stored_matches
from leadmill.plans.leads.feeds import clean_sign_ups
from leadmill.sources.dumps import read_dump
from leadmill.sources.files import materialize
from leadmill.streaming.batch_folder import BatchPartitionedTable, cluster_by_key
from leadmill.streaming.runner import Landing

SIGN_UP_SCHEMA = """
    email string, record_id bigint, full_name string, phone string, submissions bigint,
    known_dealid bigint"""


def stream_form_leads(
    spark: SparkSession, landing: Landing, input_dir: str, output_dir: str
) -> DataFrame:
    """Deduplicate sign-ups by email, keeping the first record and the submission count.

    `known_dealid` is the lowest existing CRM deal ID for that email. Each batch appends rows for
    the emails it updated. Counts are cumulative, so the latest row holds the current state.
    """
    min_deal_ids_df = (
        read_dump(spark, input_dir, "deals")
        .groupBy(valid_email("email_address").alias("email"))
        .agg(F.min("dealid").alias("known_dealid"))
    )
    lookup_df = materialize(cluster_by_key(min_deal_ids_df, "email"))
    records_df = landing.read(spark, "inbound_records").where(
        F.col("feed") == "form_lead"
    )
    sign_ups_df = (
        clean_sign_ups(records_df)
        .groupBy("email")
        .agg(
            F.min(F.struct("record_id", "full_name", "phone")).alias("first"),
            F.count("*").alias("submissions"),
        )
        .select("email", "first.*", "submissions")
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        emails_df = updates_df.select("email")
        enriched_df = updates_df.join(
            stored_matches(lookup_df, emails_df, ["email"]), "email", "left"
        )
        _get_sign_up_log(spark, output_dir).write(enriched_df, batch_id)

    landing.run_updates(
        sign_ups_df, process_batch, f"{output_dir}/live_form_leads/checkpoint"
    )
    return live_form_leads(spark, output_dir)


def live_form_leads(spark: SparkSession, stream_dir: str) -> DataFrame:
    """Return the latest row written by `stream_form_leads` for each email."""
    state = F.struct("record_id", "full_name", "phone", "submissions", "known_dealid")
    by_email = _get_sign_up_log(spark, stream_dir).read().groupBy("email")
    return by_email.agg(F.max_by(state, "batch").alias("state")).select(
        "email", "state.*"
    )


def _get_sign_up_log(spark: SparkSession, stream_dir: str) -> BatchPartitionedTable:
    return BatchPartitionedTable(
        spark, f"{stream_dir}/live_form_leads/changes", SIGN_UP_SCHEMA
    )
