"""Email and SMS audiences, with one row per contactable email address or phone number.

Lead-level checks run first. Leads that pass are grouped by contact (email or phone), and each group
is then checked as a whole, so an opt-out on any lead in the group suppresses the contact.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions.contacts import with_greeting_names
from leadmill.functions.outcomes import outcome_code
from leadmill.functions.parsing import compact_date, is_flag_set
from leadmill.functions.text import contains_any, empty_to_null
from leadmill.operators.collapse import merge_duplicates
from leadmill.operators.funnel import (
    Steps,
    funnel_table,
    materialize_with_metrics,
    count_checks_passed,
)
from leadmill.operators.skew import lookup_join
from leadmill.plans.calls import log
from leadmill.plans.leads.cleansing import with_contact_points
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.session import run_concurrently
from leadmill.sources.dumps import read_dump
from leadmill.sources.files import materialize
from leadmill.sources.outputs import US_DATE_CSV, Outputs


@dataclass(frozen=True)
class AudienceChannel:
    """A channel's contact key column, ordered eligibility checks and output columns."""

    name: str
    contact: str
    lead_tests: tuple[str, ...]
    contact_tests: tuple[str, ...]
    columns: tuple[str, ...]


EMAIL = AudienceChannel(
    name="email",
    contact="email",
    lead_tests=("valid_email", "unsold", "not_terminated", "in_group"),
    contact_tests=("not_opted_out", "eligible_status", "has_agent"),
    columns=(
        "dealid",
        "email",
        "home_phone",
        "datecr",
        "date_asap",
        "agent_full",
        "agent_first",
        "agent_last",
        "first_name",
        "statuses",
        "lead_groups",
    ),
)
SMS = AudienceChannel(
    name="sms",
    contact="home_phone",
    lead_tests=("valid_phone", "not_terminated"),
    contact_tests=("not_opted_out", "eligible_status", "in_group", "has_agent"),
    columns=(
        "dealid",
        "home_phone",
        "datecr",
        "date_asap",
        "agent_first",
        "agent_last",
        "first_name",
        "statuses",
    ),
)
CHANNELS = {channel.name: channel for channel in (EMAIL, SMS)}


def with_audience_checks(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean the contact points, and add outcome_code and a boolean column for each check."""
    leads = with_contact_points(deals).withColumn(
        "outcome_code", outcome_code("lastdispo")
    )
    # Use a single regex: with one predicate per code, a filter would re-extract the code each time.
    pattern = "|".join(map(re.escape, rules.terminal_outcome_codes)) or "(?!)"
    is_terminal = F.col("outcome_code").rlike(pattern)
    return leads.withColumns(
        {
            "valid_email": F.col("email").isNotNull(),
            "valid_phone": F.col("home_phone").isNotNull(),
            "unsold": compact_date("salesdate").isNull(),
            "not_terminated": is_terminal.eqNullSafe(False),
            "in_group": contains_any("lead_group", rules.message_groups),
            "not_opted_out": ~is_flag_set("dnc"),
            "eligible_status": contains_any("status", rules.message_statuses),
        }
    )


def screen_contacts(
    leads: DataFrame, last_agents: DataFrame, channel: AudienceChannel
) -> DataFrame:
    """Group eligible leads by contact, returning the lowest dealid, its agent and `accepted`.

    Leads that fail a lead-level check are only counted, in a few rows with a null contact.
    """
    lead_checks_passed = count_checks_passed(
        F.col(check) for check in channel.lead_tests
    )
    is_eligible = F.col("lead_steps") == len(channel.lead_tests)
    contact_checks_passed = count_checks_passed(
        F.col(check) for check in channel.contact_tests
    )
    agents = last_agents.drop("call_date", "userid").withColumn(
        "has_agent", F.lit(True)
    )
    return (
        leads.withColumn("lead_steps", lead_checks_passed)
        .groupBy(
            F.when(is_eligible, F.col(channel.contact)).alias("contact"), "lead_steps"
        )
        .agg(
            F.count("*").alias("leads"),
            F.min("dealid").alias("dealid"),
            F.bool_and("not_opted_out").alias("not_opted_out"),
            F.bool_or("eligible_status").alias("eligible_status"),
            F.bool_or("in_group").alias("in_group"),
        )
        .join(agents, "dealid", "left")
        .withColumn("contact_steps", F.when(is_eligible, contact_checks_passed))
        .withColumn(
            "accepted", F.col("contact_steps").eqNullSafe(len(channel.contact_tests))
        )
    )


def funnel_steps(channel: AudienceChannel) -> Steps:
    """Build aggregates that count the rows remaining after each `screen_contacts` check.

    Steps before 'merged' count leads; steps from 'merged' onwards count contacts.
    """
    lead_steps = [
        (
            name,
            {
                "rows_left": F.sum(
                    F.when(F.col("lead_steps") >= num_passed, F.col("leads"))
                )
            },
        )
        for num_passed, name in enumerate(("initial", *channel.lead_tests))
    ]
    contact_steps = [
        (name, {"rows_left": F.count_if(F.col("contact_steps") >= num_passed)})
        for num_passed, name in enumerate(("merged", *channel.contact_tests))
    ]
    return lead_steps + contact_steps


def build_audience_funnel(screened: DataFrame, channel: AudienceChannel) -> DataFrame:
    """Evaluate `funnel_steps` over the screened contacts and return the result as a table."""
    funnel = funnel_table(screened, funnel_steps(channel), first_step=1)
    return funnel.select(F.lit(channel.name).alias("channel"), "*")


def build_audience_rows(
    leads: DataFrame, accepted: DataFrame, channel: AudienceChannel
) -> DataFrame:
    """Merge the eligible leads of each accepted contact into a single send list row.

    Status lists are aggregated after screening, so none is built for a suppressed placeholder.
    """
    eligible_leads = leads.where(_passes_all_checks(*channel.lead_tests)).select(
        "dealid",
        "email",
        "home_phone",
        "datecr",
        "date_asap",
        "client_name",
        "status",
        "lead_group",
    )
    agents = accepted.select(
        F.col("contact").alias(channel.contact), "agent_first", "agent_last"
    )
    accepted_leads = lookup_join(eligible_leads, agents, channel.contact)
    enriched = with_greeting_names(accepted_leads, "client_name").withColumns(
        {
            "datecr": compact_date("datecr"),
            "date_asap": compact_date("date_asap"),
            "statuses": empty_to_null("status"),
            "lead_groups": empty_to_null("lead_group"),
            "agent_full": F.concat_ws(" ", "agent_first", "agent_last"),
        }
    )
    concat_cols = [
        name for name in channel.columns if name in ("statuses", "lead_groups")
    ]
    first_value_cols = [
        name
        for name in channel.columns
        if name not in ("dealid", channel.contact, *concat_cols)
    ]
    merged = merge_duplicates(
        enriched, channel.contact, "dealid", first_value_cols, concat_cols
    )
    return merged.select(*channel.columns)


def export_audience(
    spark: SparkSession,
    input_dir: str,
    channel: str,
    output_dir: str | None = None,
    exports_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the send list for a channel ('email' or 'sms', case-insensitive) and report its funnel.

    Reads the last-agent export from `exports_dir`, or generates it first if no directory is given.
    """
    if channel.lower() not in CHANNELS:
        raise ValueError(
            f"Unknown channel {channel!r}; choose one of {', '.join(CHANNELS)}"
        )
    channel_config = CHANNELS[channel.lower()]
    export_name = f"{channel_config.name}_audience"
    outputs = Outputs(spark, output_dir)
    leads = with_audience_checks(read_dump(spark, input_dir, "deals"), rules)
    last_agents = _load_last_agents(outputs, input_dir, exports_dir, rules)
    screened = screen_contacts(leads, last_agents, channel_config)
    screened, funnel = materialize_with_metrics(
        screened, funnel_steps(channel_config), "rows_left"
    )
    audience = build_audience_rows(leads, screened.where("accepted"), channel_config)
    exported = outputs.export(export_name, audience, layout=US_DATE_CSV)
    outputs.report(export_name, funnel)
    return exported


def email_audience(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    exports_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export one row per valid, unsold, contactable address, with the lead's last agent."""
    return export_audience(spark, input_dir, EMAIL.name, output_dir, exports_dir, rules)


def sms_audience(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    exports_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export one row per valid, contactable home phone, sold or not, with the lead's last agent."""
    return export_audience(spark, input_dir, SMS.name, output_dir, exports_dir, rules)


def audience_funnels(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows remaining after each filter of the email and SMS audiences."""
    leads = with_audience_checks(read_dump(spark, input_dir, "deals"), rules)
    agents = read_dump(spark, input_dir, "agents")
    last_agents = log.find_last_agents(
        read_dump(spark, input_dir, "activity"), agents, rules
    )
    email_funnel, sms_funnel = (
        build_audience_funnel(screen_contacts(leads, last_agents, channel), channel)
        for channel in (EMAIL, SMS)
    )
    return email_funnel.unionByName(sms_funnel)


def segment_leads(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return leads that individually pass the audience rules, even with no valid email or phone."""
    return (
        with_audience_checks(read_dump(spark, input_dir, "deals"), rules)
        .where(
            _passes_all_checks(
                "not_opted_out",
                "eligible_status",
                "in_group",
                "unsold",
                "not_terminated",
            )
        )
        .select("dealid", "status", "lead_group", "outcome_code", "email", "home_phone")
    )


def opt_out_leaks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    exports_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find audience contacts shared with an opted-out lead, and export both lists without them.

    Standard screening only considers opt-outs on leads that pass the lead-level checks, so it
    misses those on leads filtered out earlier. Here any lead suppresses its contact if its DNC flag
    is set or its last outcome contains DNC.
    """
    outputs = Outputs(spark, output_dir)
    leads = with_audience_checks(read_dump(spark, input_dir, "deals"), rules)
    last_agents = _load_last_agents(outputs, input_dir, exports_dir, rules)
    has_opt_out_outcome = contains_any(F.lower("lastdispo"), [terms.OPT_OUT_PREFIX])
    opted_out = leads.where(~F.col("not_opted_out") | has_opt_out_outcome)

    def suppress_leaks(channel: AudienceChannel) -> DataFrame:
        opt_outs = opted_out.groupBy(F.col(channel.contact).alias("contact")).agg(
            F.count("*").alias("opted_out_leads"),
            F.min("dealid").alias("first_opted_out"),
        )
        accepted = screen_contacts(leads, last_agents, channel).where("accepted")
        flagged = materialize(accepted.join(opt_outs, "contact", "left"))
        is_leak = F.col("opted_out_leads").isNotNull()
        strict_audience = build_audience_rows(leads, flagged.where(~is_leak), channel)
        outputs.export(
            f"{channel.name}_audience_strict", strict_audience, layout=US_DATE_CSV
        )
        return flagged.where(is_leak).select(
            F.lit(channel.name).alias("channel"),
            "contact",
            "dealid",
            *opt_outs.columns[1:],
        )

    email_leaks, sms_leaks = run_concurrently(
        spark, partial(suppress_leaks, EMAIL), partial(suppress_leaks, SMS)
    )
    return email_leaks.unionByName(sms_leaks)


def _passes_all_checks(*checks: str) -> Column:
    return reduce(and_, map(F.col, checks))


def _load_last_agents(
    outputs: Outputs, input_dir: str, exports_dir: str | None, rules: Rules
) -> DataFrame:
    if exports_dir is None:
        log.last_agent(outputs.spark, input_dir, outputs.location, rules)
    exports = Outputs(outputs.spark, exports_dir or outputs.location)
    return exports.read(log.LAST_AGENT_EXPORT, log.LAST_AGENT_SCHEMA)
