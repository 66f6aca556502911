"""Command-line interface with one subcommand per job and options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadmill.plans import ingestion, nightly, publishing, rule_impact
from leadmill.plans.attribution import changes, markov, positional, uplift
from leadmill.plans.audiences import messaging, postal
from leadmill.plans.calls import log, performance
from leadmill.plans.cases import durations, events, process
from leadmill.plans.graph import (
    campaigns,
    compliance,
    erasure,
    history,
    loads,
    pacing,
    sales,
    timelines,
)
from leadmill.plans.leads import cleansing, conversion, feeds, identity, overview
from leadmill.plans.models import (
    case_durations,
    note_types,
    open_scores,
    sale_scores,
    segments,
)
from leadmill.plans.quality import aliases, audits, call_loads, reconciliation
from leadmill.rules import read_rules
from leadmill.session import build_session
from leadmill.sources.datasets import Dataset
from leadmill.sources.outputs import Outputs
from leadmill.streaming import calls, emails, sign_ups
from leadmill.streaming.runner import Landing, damaged_arrivals

JobFunction = Callable[..., DataFrame]

# Jobs that write their own outputs to --output-dir.
EXPORT_JOBS: tuple[JobFunction, ...] = (
    nightly.nightly_refresh,
    publishing.publish_exports,
    ingestion.ingest_crm_dumps,
    ingestion.salvage_call_dump,
    cleansing.ingest_lead_dump,
    cleansing.lead_mart,
    cleansing.client_name_export,
    identity.merged_lead_records,
    feeds.tv_call_leads,
    feeds.incident_contacts,
    feeds.form_lead_intake,
    feeds.form_fee_export,
    feeds.ad_group_list,
    log.classified_activity,
    log.contact_type_counts,
    log.last_agent,
    call_loads.quarantine_activity,
    durations.stage_days_report,
    durations.transfer_stage_days_report,
    messaging.export_audience,
    messaging.email_audience,
    messaging.sms_audience,
    messaging.opt_out_leaks,
    postal.postal_lists,
    postal.vendor_mail_list,
    postal.crm_mail_list,
    postal.household_mail_list,
    timelines.lead_timelines,
    sale_scores.lead_sale_scores,
    open_scores.email_open_scores,
    case_durations.case_duration_forecast,
    note_types.contact_type_from_notes,
    segments.lead_behaviour_segments,
    calls.stream_last_agent,
    calls.stream_daily_outcomes,
    calls.stream_call_spells,
    emails.stream_email_engagement,
    emails.stream_send_conversions,
    sign_ups.stream_form_leads,
)

# Jobs that update the graph in --graph-dir.
GRAPH_UPDATE_JOBS: tuple[JobFunction, ...] = (
    loads.load_marketing_graph,
    loads.merge_contacts,
    history.lead_history,
    loads.merge_disposition_types,
    loads.merge_campaigns,
    loads.merge_activity_edges,
    loads.upsert_activity_edges,
    loads.load_calls,
    loads.load_touches,
    loads.load_sms_touches,
    loads.load_mail_touches,
    loads.link_email_touches,
    loads.update_email_engagement,
    loads.delete_campaign,
    loads.index_graph,
    erasure.erase_leads,
    positional.refresh_attribution,
    changes.attribution_changes,
    positional.attribute_last_touch,
    positional.attribute_first_touch,
    positional.attribute_linear,
    positional.attribute_decay,
    calls.stream_activity_edges,
)

# Read-only jobs. The CLI writes the result to --output-dir if given, or prints the first rows.
REPORT_JOBS: tuple[JobFunction, ...] = (
    cleansing.clean_contact_points,
    cleansing.lead_channels,
    cleansing.lead_metrics,
    cleansing.lead_counties,
    cleansing.agent_display_names,
    overview.lead_overview,
    feeds.reapplied_lead_sources,
    conversion.channel_funnel,
    conversion.lead_cohort_sales,
    conversion.speed_to_first_call,
    conversion.approx_days_to_sale,
    conversion.sales_by_fee_band,
    conversion.tv_advert_response,
    identity.lead_identity_clusters,
    identity.near_duplicate_leads,
    identity.approx_placeholder_contacts,
    calls.live_last_agents,
    calls.live_call_spells,
    sign_ups.live_form_leads,
    damaged_arrivals,
    performance.agent_scorecard,
    performance.best_call_times,
    performance.attempts_to_reach,
    performance.appointment_handoffs,
    events.case_stage_events,
    durations.stage_duration_summary,
    durations.case_closing_curve,
    process.stage_transitions,
    process.case_backlog_by_day,
    process.expected_days_to_close,
    messaging.segment_leads,
    messaging.audience_funnels,
    postal.mail_list_funnel,
    sales.buyer_email_touches,
    sales.won_lead_activity,
    sales.new_lead_activity,
    sales.campaign_closes,
    sales.last_message,
    sales.period_sale_campaigns,
    sales.buyer_journeys,
    timelines.look_up_timelines,
    campaigns.campaign_conversions,
    campaigns.email_campaign_engagement,
    campaigns.campaign_outcome_paths,
    campaigns.approx_campaign_reach,
    campaigns.approx_campaign_overlap,
    compliance.touches_after_opt_out,
    compliance.contact_pressure,
    pacing.response_lags,
    pacing.message_fatigue,
    positional.campaign_revenue_credit,
    markov.markov_attribution,
    uplift.campaign_uplift,
    rule_impact.rule_change_impact,
    audits.audit_unique_keys,
    audits.audit_missing_attribute,
    audits.unmapped_labels,
    aliases.alias_proposals,
    reconciliation.reconcile_sales_cases,
    audits.recipient_file_audit,
    call_loads.activity_load_changes,
    sale_scores.score_new_leads,
    open_scores.score_new_sends,
    case_durations.forecast_new_cases,
    note_types.classify_new_notes,
)

# argparse settings keyed by parameter type annotation. Other types are parsed as strings.
OPTION_TYPES: dict[str, dict[str, Any]] = {
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "*"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="leadmill", description="CRM analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in (*EXPORT_JOBS, *GRAPH_UPDATE_JOBS, *REPORT_JOBS, list_files, compact):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(
            subparser,
            job,
            required="graph_dir" if job in GRAPH_UPDATE_JOBS else "output_dir",
        )
        if job in REPORT_JOBS:
            subparser.add_argument(
                "--output-dir", help="store the result here as Parquet"
            )
    return parser


def list_files(spark: SparkSession, location: str, superseded: bool = False) -> None:
    """Print the data files in a table's current version, or its superseded files."""
    dataset = Dataset.open(spark, location)
    for path in dataset.superseded_files() if superseded else dataset.head().files:
        print(f"{dataset.location}/{path}")


def compact(spark: SparkSession, location: str, order_by: Sequence[str]) -> None:
    """Compact the small files that incremental batches have written to a table."""
    Dataset.open(spark, location).compact(order_by)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadmill").setLevel(logging.INFO)
    if "landing" in inspect.signature(job).parameters:
        landing_params = inspect.signature(Landing).parameters
        options["landing"] = Landing(
            **{name: options.pop(name) for name in landing_params}
        )

    spark = SparkSession.getActiveSession() or build_session()
    if rules_path := options.pop("rules", None):
        options["rules"] = read_rules(spark, rules_path)
    if job not in REPORT_JOBS:
        job(spark, **options)
    elif output_dir := options.pop("output_dir"):
        Outputs(spark, output_dir).store(job.__name__, job(spark, **options))
    else:
        job(spark, **options).show()


def _add_options(
    parser: argparse.ArgumentParser,
    target: Callable[..., Any],
    required: str | None = None,
) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if name == "landing":
            _add_options(parser, Landing)
        elif name == "rules":
            parser.add_argument(
                "--rules", metavar="FILE", help="JSON file of changed rules"
            )
        elif name != "spark":
            settings = dict(
                OPTION_TYPES.get(parameter.annotation.removesuffix(" | None"), {})
            )
            if name == required or parameter.default is parameter.empty:
                settings["required"] = True
            elif parameter.default is not None:
                settings.update(default=parameter.default, help="default: %(default)s")
            parser.add_argument(f"--{name.replace('_', '-')}", **settings)
