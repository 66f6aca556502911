"""Reconcile CRM sales with property cases; the two sources have no common join key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.contacts import valid_email, valid_phone
from leadmill.functions.parsing import parse_compact_dates, days_between
from leadmill.operators.skew import lookup_join, materialize_for_size_stats
from leadmill.plans.leads.identity import MAX_LEADS_PER_CONTACT
from leadmill.sources.dumps import read_dump
from leadmill.sources.files import materialize


def reconcile_sales_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Link each case to its originating lead, and list the sales that have no case.

    Cases match leads on email or phone, ignoring placeholder values. Sold leads are preferred,
    then the sale closest to the case start, then the lowest dealid. link_state is 'linked',
    'unsold_lead' or 'no_lead' for a case, and 'no_case' for an unmatched sold lead. gap_days is
    the number of days from the sale to the case start.
    """
    deals, cases = (
        read_dump(spark, input_dir, name) for name in ("deals", "property_cases")
    )
    links = materialize(match_cases_to_leads(deals, cases))
    state = (
        F.when(F.col("sold"), "linked")
        .when(~F.col("sold"), "unsold_lead")
        .otherwise("no_lead")
    )
    case_links = cases.select("propertyid").join(links, "propertyid", "left")
    unmatched_sales = (
        deals.select("dealid", *parse_compact_dates("salesdate"))
        .dropna()
        .join(links.select("dealid").distinct(), "dealid", "left_anti")
        .select("dealid", F.lit("no_case").alias("link_state"))
    )
    case_results = case_links.select(
        "propertyid", "dealid", state.alias("link_state"), "gap_days"
    )
    return case_results.unionByName(unmatched_sales, allowMissingColumns=True)


def match_cases_to_leads(deals: DataFrame, cases: DataFrame) -> DataFrame:
    """Return (propertyid, dealid, sold, gap_days) for each case's best-matching lead, if any."""
    contact_cols = ("email_address", "home_phone", "secondary_phone")
    lead_contacts = materialize_for_size_stats(
        _extract_contact_points(deals, "dealid", "salesdate", *contact_cols)
    )
    # Remove placeholder contacts before the join to bound the number of leads per case.
    placeholders = (
        lead_contacts.groupBy("contact")
        .count()
        .where(F.col("count") > MAX_LEADS_PER_CONTACT)
    )
    candidates = lookup_join(
        lead_contacts, materialize_for_size_stats(placeholders), "contact", "left_anti"
    )
    case_contacts = _extract_contact_points(
        cases, "propertyid", "startdate", "email", "phone1", "phone2"
    )
    is_sold = F.col("salesdate").isNotNull()
    gap = days_between("salesdate", "startdate")
    link = F.struct("dealid", is_sold.alias("sold"), gap.alias("gap_days"))
    return (
        lookup_join(case_contacts, candidates, "contact")
        .groupBy("propertyid")
        .agg(
            F.min_by(
                link, F.struct(~is_sold, gap.isNull(), F.abs(gap), "dealid")
            ).alias("link")
        )
        .select("propertyid", "link.*")
    )


def _extract_contact_points(
    df: DataFrame, key: str, date_col: str, email_col: str, *phone_cols: str
) -> DataFrame:
    contact_points = F.array_distinct(
        F.array(valid_email(email_col), *map(valid_phone, phone_cols))
    )
    contacts = df.select(
        key, *parse_compact_dates(date_col), F.explode(contact_points).alias("contact")
    )
    return contacts.where(F.col("contact").isNotNull())
