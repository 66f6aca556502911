"""Postal mailing lists: vendor-supplied addresses, and CRM addresses for the remaining leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.contacts import valid_phone, with_greeting_names
from leadmill.functions.text import contains_any, empty_to_null, is_present, title_case
from leadmill.operators.funnel import funnel_table, count_checks_passed
from leadmill.operators.skew import lookup_join
from leadmill.plans.leads.identity import assign_households
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.session import run_concurrently
from leadmill.sources.dumps import read_dump
from leadmill.sources.files import materialize
from leadmill.sources.outputs import Outputs

# Rules that exclude an eligible lead from the CRM list, in evaluation order.
SUPPRESSION_RULES = (
    "vendor_id",
    "no_street",
    "placeholder_street",
    "region",
    "home_phone",
    "secondary_phone",
    "email",
    "street",
)
FUNNEL_STEPS = ("eligible", *SUPPRESSION_RULES)

ADDRESS_COLUMNS = ("street_address", "city", "state", "zip_code")
NAME_COLUMNS = ("full_name", "first_name", "last_name")


def read_postal_inputs(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Read the leads with a mailable status and the vendor rows with a street and an email."""
    deals_df = read_dump(spark, input_dir, "deals")
    vendor_df = read_dump(spark, input_dir, "vendor_addresses")
    return (
        deals_df.where(contains_any("status", rules.postal_statuses)),
        vendor_df.where(is_present("returned_address") & is_present("email_address")),
    )


def build_vendor_letters(leads_df: DataFrame, vendor_df: DataFrame) -> DataFrame:
    """Build one letter per vendor row that matches a lead; a lead may have several."""
    matched_df = lookup_join(
        vendor_df, leads_df.select("dealid", "status", "client_name"), "dealid"
    )
    return with_greeting_names(matched_df, "client_name").select(
        "dealid",
        "status",
        *NAME_COLUMNS,
        title_case("returned_address").alias("address"),
        title_case("returned_city").alias("city"),
        F.col("returned_state").alias("state"),
        F.col("returned_zip").alias("zip"),
        title_case("returned_first_name").alias("vendor_first_name"),
        title_case("returned_last_name").alias("vendor_last_name"),
        "client_name",
    )


def with_suppression_checks_passed(
    leads_df: DataFrame, vendor_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `survived`: the number of `SUPPRESSION_RULES` a lead passes before one excludes it."""
    region_checks = [
        is_present(name) & ~contains_any(name, rules.excluded_regions)
        for name in ("city", "state")
    ]
    suppression_conditions = {
        "vendor_id": F.col("shares_id"),
        "no_street": ~is_present("street_address"),
        "placeholder_street": contains_any(
            F.lower("street_address"), rules.placeholder_streets
        ),
        "region": ~(region_checks[0] & region_checks[1]),
        "home_phone": F.col("shares_home_phone"),
        "secondary_phone": F.col("shares_secondary_phone"),
        "email": F.col("shares_email"),
        "street": F.col("shares_street"),
    }
    checks_passed = count_checks_passed(
        ~suppression_conditions[name].eqNullSafe(True) for name in SUPPRESSION_RULES
    )
    matches_df = _flag_vendor_matches(leads_df, vendor_df)
    return leads_df.join(matches_df, "dealid", "left").select(
        *leads_df.columns, checks_passed.alias("survived")
    )


def build_crm_letters(screened_df: DataFrame) -> DataFrame:
    """Build one letter per unsuppressed lead, without deduplicating by address."""
    mailable_df = screened_df.where(F.col("survived") == len(SUPPRESSION_RULES))
    return (
        with_greeting_names(mailable_df, "client_name")
        .withColumn("street_address", title_case("street_address"))
        .select("dealid", "status", "client_name", *NAME_COLUMNS, *ADDRESS_COLUMNS)
    )


def vendor_mail_list(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the mailing list of vendor-supplied addresses for eligible leads."""
    letters_df = build_vendor_letters(*read_postal_inputs(spark, input_dir, rules))
    return Outputs(spark, output_dir).export("vendor_mail_list", letters_df)


def crm_mail_list(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the mailing list of usable CRM addresses, excluding leads that match the vendor list.

    Reports the number of leads remaining after each suppression rule.
    """
    store = Outputs(spark, output_dir)
    observation = Observation()
    screened_df = with_suppression_checks_passed(
        *read_postal_inputs(spark, input_dir, rules), rules=rules
    )
    step_counts = [
        F.count_if(F.col("survived") >= step).alias(name)
        for step, name in enumerate(FUNNEL_STEPS)
    ]
    exported_df = store.export(
        "crm_mail_list",
        build_crm_letters(screened_df.observe(observation, *step_counts)),
    )
    store.report("crm_mail_list", observation.get)
    return exported_df


def postal_lists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export both mailing lists from the same dumps, so that no lead is on both.

    Returns the CRM list.
    """
    location = Outputs(spark, output_dir).location
    _, crm_df = run_concurrently(
        spark,
        lambda: vendor_mail_list(spark, input_dir, location, rules),
        lambda: crm_mail_list(spark, input_dir, location, rules),
    )
    return crm_df


def household_mail_list(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the CRM mailing list deduplicated by household, keeping the oldest mailable lead.

    A household is a group of leads connected by near-duplicate names and streets within a ZIP code.
    """
    screened_df = _screen_leads(spark, input_dir, rules)
    households_df = assign_households(
        screened_df.where(F.col("survived") == len(SUPPRESSION_RULES)), rules
    )
    primary_leads_df = households_df.where(
        F.col("dealid") == F.col("household_id")
    ).drop("household_id")
    letters_df = build_crm_letters(screened_df).join(primary_leads_df, "dealid")
    return Outputs(spark, output_dir).export("household_mail_list", letters_df)


def mail_list_funnel(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the leads and distinct streets, phones and emails left after each suppression rule.

    Missing values count as one distinct value. Each value takes the maximum `survived` of its
    leads, so a single aggregation covers all nine steps.
    """
    contact_fields = {
        "streets": F.lower(empty_to_null("street_address")),
        "phones": valid_phone("home_phone"),
        "emails": F.lower(empty_to_null("email_address")),
    }
    is_lead = F.col("field") == "leads"
    field_values_df = (
        with_suppression_checks_passed(
            *read_postal_inputs(spark, input_dir, rules), rules=rules
        )
        .withColumns({"leads": F.col("survived").cast("string"), **contact_fields})
        .unpivot("survived", ["leads", *contact_fields], "field", "value")
        .groupBy("field", "value")
        .agg(
            F.max("survived").alias("survived"),
            F.when(is_lead, F.count("*")).otherwise(1).alias("weight"),
        )
    )

    def count_remaining(step: int, field: str) -> Column:
        is_remaining = (F.col("field") == field) & (F.col("survived") >= step)
        return F.sum(F.when(is_remaining, F.col("weight")))

    histogram_df = field_values_df.groupBy("field", "survived").agg(
        F.sum("weight").alias("weight")
    )
    steps = [
        (
            name,
            {
                field: count_remaining(step, field)
                for field in ("leads", *contact_fields)
            },
        )
        for step, name in enumerate(FUNNEL_STEPS)
    ]
    return funnel_table(histogram_df, steps, first_step=0)


def _screen_leads(spark: SparkSession, input_dir: str, rules: Rules) -> DataFrame:
    screened_df = with_suppression_checks_passed(
        *read_postal_inputs(spark, input_dir, rules), rules=rules
    )
    required_columns = ("dealid", "status", "client_name", *ADDRESS_COLUMNS, "survived")
    return materialize(screened_df.select(*required_columns))


def _flag_vendor_matches(leads_df: DataFrame, vendor_df: DataFrame) -> DataFrame:
    """Return per-key flags (shares_id, shares_home_phone, ...) for leads matching the vendor list.

    The five join keys are unpivoted into one narrow join to avoid five joins on the wide lead rows.
    """
    lead_keys = {
        "id": ("id", F.col("dealid").cast("string")),
        "home_phone": ("phone", valid_phone("home_phone")),
        "secondary_phone": ("phone", valid_phone("secondary_phone")),
        "email": ("email", F.lower("email_address")),
        "street": ("street", F.lower("street_address")),
    }
    key_structs = [
        F.struct(
            F.lit(name).alias("name"),
            F.lit(key_type).alias("kind"),
            value.alias("value"),
        )
        for name, (key_type, value) in lead_keys.items()
    ]
    lead_keys_df = leads_df.select("dealid", F.inline(F.array(*key_structs))).where(
        F.col("value").isNotNull()
    )
    vendor_keys_df = vendor_df.select(
        "dealid",
        valid_phone("phone").alias("phone"),
        F.lower("email_address").alias("email"),
        F.lower("returned_address").alias("street"),
    )
    suppression_keys_df = (
        lookup_join(vendor_keys_df, leads_df.select("dealid"), "dealid", "left_semi")
        .withColumn("id", F.col("dealid").cast("string"))
        .unpivot([], ["id", "phone", "email", "street"], "kind", "value")
        .distinct()
    )
    flags = [
        F.bool_or(F.col("name") == name).alias(f"shares_{name}") for name in lead_keys
    ]
    return (
        lookup_join(lead_keys_df, suppression_keys_df, ["kind", "value"], "left_semi")
        .groupBy("dealid")
        .agg(*flags)
    )
