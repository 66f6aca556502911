"""Cleanse the raw lead dump into the lead mart and smaller tables with one row per lead."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions import channels, contacts
from leadmill.functions.outcomes import outcome_code
from leadmill.functions.parsing import compact_date, days_between
from leadmill.operators.recode import map_aliases
from leadmill.operators.skew import lookup_join
from leadmill.plans.calls.log import deduplicate_calls
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.dumps import CRM_DIALECT, CsvDialect, read_csv_dump, read_dump
from leadmill.sources.outputs import Outputs
from leadmill.sources.schemas import parse_schema

LEAD_EXPORT = "lead_mart"
LEAD_EXPORT_SCHEMA = """
    dealid bigint, status string, email string, home_phone string, secondary_phone string,
    brand string, source string, sub_source string, datecr date, date_asap date, salesdate date,
    cancelsale string, utm_term string, utm_campaign string, utm_source string,
    utm_medium string, utm_content string, hearduson string, total_sold bigint, days bigint,
    was_sold int, hasform string, hasapp string, state string"""

INGESTED_COLUMNS = """
    dealid bigint, status string, client_name string, email_address string, home_phone string,
    street_address string, city string, zip_code string, utm_content string, datecr string,
    salesdate string, sold_tr bigint, sold_mt bigint"""

TRACKING_TAGS = ("utm_campaign", "utm_source", "utm_medium")


def with_contact_points(deals: DataFrame) -> DataFrame:
    """Add the validated email and normalize both phones to digits. Invalid values become null."""
    return deals.withColumns(
        {
            "email": contacts.valid_email("email_address"),
            "home_phone": contacts.valid_phone("home_phone"),
            "secondary_phone": contacts.valid_phone("secondary_phone"),
        }
    )


def with_sale_metrics(deals: DataFrame) -> DataFrame:
    """Parse the three date columns and add total_sold, revenue, days (to sale) and was_sold.

    A lead counts as sold if it has a valid sale date, regardless of its status.
    """
    parsed_dates = {
        name: compact_date(name) for name in ("datecr", "date_asap", "salesdate")
    }
    return deals.withColumns(parsed_dates).withColumns(
        {
            "total_sold": F.col("sold_tr") + F.col("sold_mt"),
            "revenue": F.zeroifnull("sold_tr_rev") + F.zeroifnull("sold_mt_rev"),
            "days": F.abs(days_between("date_asap", "salesdate")),
            "was_sold": F.col("salesdate").isNotNull().cast("int"),
        }
    )


def with_source(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean the tracking tags, and add the medium and the acquisition source."""
    normalized = deals.withColumns(
        {
            **{tag: channels.tracking_tag(tag) for tag in TRACKING_TAGS},
            "sub_source": F.coalesce(F.lower("sub_source"), F.lit("")),
            "hearduson": F.coalesce("hearduson", F.lit("")),
            "medium": channels.medium("lead_source", rules),
        }
    )
    source_cols = ("hearduson", "utm_campaign", "utm_source", "sub_source")
    source = channels.resolve_acquisition_source(
        *source_cols, fallback="medium", rules=rules
    )
    return normalized.withColumn("source", source)


def with_source_and_brand(
    deals: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply `with_source` and map the lead source to a brand using the alias table."""
    return map_aliases(
        with_source(deals, rules), aliases, "brand", "lead_source", "brand"
    )


def read_cleansed_leads(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read the lead dump and add sale metrics, acquisition source and brand."""
    deals = with_sale_metrics(read_dump(spark, input_dir, "deals"))
    return with_source_and_brand(
        deals, read_dump(spark, input_dir, "label_aliases"), rules
    )


def build_lead_mart(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all cleansed leads with the columns of `LEAD_EXPORT_SCHEMA`."""
    leads = with_contact_points(read_cleansed_leads(spark, input_dir, rules))
    return leads.select(*parse_schema(LEAD_EXPORT_SCHEMA).names)


def lead_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    shared_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the cleansed lead table that feeds the marketing reports and the graph.

    A copy for other teams is written to `shared_dir`, which defaults to `<output_dir>/shared`.
    """
    outputs = Outputs(spark, output_dir)
    mart = outputs.export(
        LEAD_EXPORT, build_lead_mart(spark, input_dir, rules), LEAD_EXPORT_SCHEMA
    )
    Outputs(spark, shared_dir or outputs.path("shared")).export(LEAD_EXPORT, mart)
    return mart


def ingest_lead_dump(
    spark: SparkSession,
    location: str,
    output_dir: str | None = None,
    encoding: str = CRM_DIALECT.encoding,
    missing: Sequence[str] = CRM_DIALECT.missing,
    strict: bool = False,
) -> DataFrame:
    """Convert a CSV lead dump into a typed Parquet table of contact and sale columns.

    Empty fields and values in `missing` become null; all other text is unchanged. Records with too
    few or too many fields are written to leads_rejected, or fail the job in `strict` mode.
    """
    outputs = Outputs(spark, output_dir)
    dialect = CsvDialect(encoding, missing)
    records = read_csv_dump(spark, location, parse_schema(INGESTED_COLUMNS), dialect)
    if strict:
        records.require_intact()
    outputs.store("leads_rejected", records.rejected)
    parsed_dates = {name: compact_date(name) for name in ("datecr", "salesdate")}
    return outputs.store("leads", records.accepted.withColumns(parsed_dates))


def clean_contact_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each lead's validated email and phone numbers, and its latest outcome code."""
    return with_contact_points(read_dump(spark, input_dir, "deals")).select(
        "dealid",
        "email",
        "home_phone",
        "secondary_phone",
        outcome_code("lastdispo").alias("outcome_code"),
    )


def lead_channels(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each lead's brand, medium, acquisition source and cleaned tracking tags."""
    aliases = read_dump(spark, input_dir, "label_aliases")
    return with_source_and_brand(
        read_dump(spark, input_dir, "deals"), aliases, rules
    ).select(
        "dealid", "brand", "medium", "source", "sub_source", "hearduson", *TRACKING_TAGS
    )


def lead_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each lead's reapplication gap and flag, CRM link key and call count.

    The gap is negative if the lead reapplied after it was created. The call count is null for
    leads with no calls.
    """
    calls = deduplicate_calls(read_dump(spark, input_dir, "activity"), "dealid")
    reapply_gap = days_between("date_asap", "datecr")
    leads = with_sale_metrics(read_dump(spark, input_dir, "deals")).select(
        "dealid",
        reapply_gap.alias("reapply_gap"),
        F.coalesce(reapply_gap < 0, F.lit(False)).alias("reapplied"),
        F.base64(F.col("dealid").cast("string").cast("binary")).alias("link_key"),
    )
    return leads.join(
        calls.groupBy("dealid").agg(F.count("*").alias("calls")), "dealid", "left"
    )


def lead_counties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each lead's five-digit ZIP code and the first county listed for that ZIP code."""
    counties = (
        read_dump(spark, input_dir, "zip_county")
        .groupBy(F.col("zip").alias("zip5"))
        .agg(F.min_by("county", "row_no").alias("county"))
    )
    deals = read_dump(spark, input_dir, "deals")
    leads = deals.select("dealid", contacts.zip5("zip_code").alias("zip5"))
    return lookup_join(leads, counties, "zip5", "left").select(
        "dealid", "zip5", "county"
    )


def client_name_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each lead's full, first and last name for use in message greetings."""
    leads = contacts.with_greeting_names(
        read_dump(spark, input_dir, "deals"), "client_name"
    )
    names = leads.select("dealid", "full_name", "first_name", "last_name")
    return Outputs(spark, output_dir).export("client_name_export", names)


def agent_display_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the signature name of each lead's assigned agent, derived from the agent's login."""
    return read_dump(spark, input_dir, "deals").select(
        "dealid",
        "reserveuser",
        contacts.signature_name("reserveuser").alias("display_name"),
    )
