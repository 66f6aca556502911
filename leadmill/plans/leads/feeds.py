"""Jobs for the small inbound feeds: ad calls and forms, web applications and incident lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.channels import tracking_tag
from leadmill.functions.contacts import valid_email, valid_phone, with_greeting_names
from leadmill.functions.parsing import compact_date, parse_compact_dates, lowest_amount
from leadmill.functions.text import empty_to_null, is_present
from leadmill.operators.skew import lookup_join
from leadmill.sources.dumps import read_dump, read_feed
from leadmill.sources.outputs import Outputs


def match_callers(deals: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return leads whose valid home phone is in the call log.

    is_first flags the lowest dealid for each phone number.
    """
    callers = call_log.select(valid_phone("phone").alias("home_phone")).distinct()
    leads = deals.withColumn("home_phone", valid_phone("home_phone"))
    first_leads = (
        leads.groupBy("home_phone")
        .agg(F.min("dealid").alias("first_dealid"))
        .join(callers, "home_phone", "left_semi")
    )
    return lookup_join(leads, first_leads, "home_phone").select(
        *deals.columns, (F.col("dealid") == F.col("first_dealid")).alias("is_first")
    )


def clean_sign_ups(records: DataFrame) -> DataFrame:
    """Clean form sign-ups, dropping rows without a valid email and nulling invalid phones."""
    cleaned = with_greeting_names(records, "full_name").select(
        "record_id",
        "full_name",
        valid_phone("phone").alias("phone"),
        valid_email("email").alias("email"),
        "first_name",
        "last_name",
    )
    return cleaned.where(F.col("email").isNotNull())


def tv_call_leads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export leads whose home phone called a TV ad number, in full and deduplicated by phone.

    Both exports include every lead column; the returned DataFrame has only the main ones.
    """
    outputs = Outputs(spark, output_dir)
    call_log = read_feed(spark, input_dir, "tv_call")
    matches = match_callers(read_dump(spark, input_dir, "deals"), call_log)
    exported = outputs.export("tv_call_leads", matches)
    outputs.export(
        "tv_call_leads_by_phone", exported.where("is_first").drop("is_first")
    )
    return exported.withColumn("datecr", compact_date("datecr")).select(
        "dealid",
        "home_phone",
        "client_name",
        "status",
        "lead_source",
        "datecr",
        "is_first",
    )


def incident_contacts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export owner contact details for cases whose email exactly matches one on the incident list.

    Reports the number of distinct matched emails.
    """
    emails = (
        read_feed(spark, input_dir, "incident")
        .where(is_present("email"))
        .select("email")
    )
    cases = read_dump(spark, input_dir, "property_cases").select(
        "propertyid", "email", "phone1", "client", "phone2", "status", "lastdispo"
    )
    affected = lookup_join(cases, emails.distinct(), "email", "left_semi").select(
        *cases.columns
    )
    outputs = Outputs(spark, output_dir)
    exported = outputs.export("incident_contacts", affected)
    matched_email_count = exported.select("email").distinct().count()
    outputs.report("incident_contacts", {"matched_emails": matched_email_count})
    return exported


def form_lead_intake(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export cleaned ad form sign-ups, excluding those without a valid email."""
    sign_ups = clean_sign_ups(read_feed(spark, input_dir, "form_lead"))
    return Outputs(spark, output_dir).export("form_lead_intake", sign_ups)


def form_fee_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each questionnaire's annual fee parsed as a number; ranges use the lower bound."""
    forms = read_feed(spark, input_dir, "form")
    fees = forms.select(
        "record_id", "dealid", "mfee", lowest_amount("mfee").alias("fee")
    )
    return Outputs(spark, output_dir).export("form_fee_export", fees)


def ad_group_list(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the distinct ad groups in tracked web applications; null means untagged."""
    # In a single-column file, null is written as a blank line, which readers skip; `""` is kept.
    ad_group = F.coalesce("utm_ad_group", F.lit("")).alias("utm_ad_group")
    ad_groups = read_feed(spark, input_dir, "webhook").select(ad_group).distinct()
    exported = Outputs(spark, output_dir).export("ad_group_list", ad_groups)
    return exported.select(empty_to_null("utm_ad_group").alias("utm_ad_group"))


def reapplied_lead_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each reapplied lead to a web application, if one matches.

    Uses the latest application submitted after the creation date and on or before the
    reapplication date.
    """
    reapplied = (
        read_dump(spark, input_dir, "deals")
        .select(
            "dealid",
            *parse_compact_dates("datecr", "date_asap"),
            tracking_tag("utm_source").alias("old_utm_source"),
        )
        .where(F.col("date_asap") > F.col("datecr"))
    )
    # Only a day's latest application can be selected, so pre-aggregate to limit the join fan-out
    # to one row per lead per day.
    application = F.struct("submitted_at", "record_id", "utm_source", "utm_ad_group")
    daily_latest = (
        read_feed(spark, input_dir, "webhook")
        .groupBy(
            F.col("dealid").alias("applicant"), F.to_date("submitted_at").alias("day")
        )
        .agg(F.max(application).alias("application"))
    )
    in_period = (F.col("day") > F.col("datecr")) & (F.col("day") <= F.col("date_asap"))
    new_source = F.when(F.col("last").isNotNull(), tracking_tag("last.utm_source"))
    return (
        reapplied.join(
            daily_latest, (F.col("applicant") == F.col("dealid")) & in_period, "left"
        )
        .groupBy(*reapplied.columns)
        .agg(F.max("application").alias("last"))
        .select(
            "dealid",
            "datecr",
            "date_asap",
            "last.record_id",
            "last.submitted_at",
            "old_utm_source",
            new_source.alias("new_utm_source"),
            "last.utm_ad_group",
        )
    )
