"""Check that each job with a SQL specification matches it on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from leadmill.plans.attribution import positional
from leadmill.plans.attribution import sql_spec as attribution_sql
from leadmill.plans.audiences import messaging, postal
from leadmill.plans.audiences import sql_spec as audience_sql
from leadmill.plans.calls import log as call_log
from leadmill.plans.calls import performance
from leadmill.plans.calls import sql_spec as call_sql
from leadmill.plans.cases import durations, events, process
from leadmill.plans.cases import sql_spec as case_sql
from leadmill.plans.graph import campaigns, compliance, loads, pacing, sales, timelines
from leadmill.plans.graph import sql_spec as graph_sql
from leadmill.plans.leads import cleansing, conversion, feeds, identity, overview
from leadmill.plans.leads import sql_spec as lead_sql
from leadmill.plans.quality import aliases, audits, call_loads, reconciliation
from leadmill.plans.quality import sql_spec as quality_sql
from tests.support.compare import assert_matches_sql
from tests.support.plans import capture_plans, find_slow_operators, watching_writes
from tests.support.settings import LARGE_SCALE_CONF, configured

SPECS = {
    cleansing.lead_mart: lead_sql.LEAD_MART_SQL,
    cleansing.client_name_export: lead_sql.CLIENT_NAMES_SQL,
    cleansing.clean_contact_points: lead_sql.CONTACT_POINTS_SQL,
    cleansing.lead_channels: lead_sql.LEAD_CHANNELS_SQL,
    cleansing.lead_metrics: lead_sql.LEAD_METRICS_SQL,
    cleansing.lead_counties: lead_sql.LEAD_COUNTIES_SQL,
    cleansing.agent_display_names: lead_sql.AGENT_DISPLAY_NAMES_SQL,
    feeds.tv_call_leads: lead_sql.TV_CALL_LEADS_SQL,
    feeds.incident_contacts: lead_sql.INCIDENT_CONTACTS_SQL,
    feeds.form_lead_intake: lead_sql.FORM_SIGN_UPS_SQL,
    feeds.ad_group_list: lead_sql.AD_GROUPS_SQL,
    feeds.form_fee_export: lead_sql.FORM_FEES_SQL,
    feeds.reapplied_lead_sources: lead_sql.REAPPLIED_SOURCES_SQL,
    conversion.channel_funnel: lead_sql.CHANNEL_FUNNEL_SQL,
    conversion.lead_cohort_sales: lead_sql.COHORT_SALES_SQL,
    conversion.speed_to_first_call: lead_sql.SPEED_TO_FIRST_CALL_SQL,
    conversion.sales_by_fee_band: lead_sql.SALES_BY_FEE_BAND_SQL,
    conversion.tv_advert_response: lead_sql.TV_ADVERT_RESPONSE_SQL,
    overview.lead_overview: lead_sql.LEAD_OVERVIEW_SQL,
    identity.lead_identity_clusters: lead_sql.IDENTITY_CLUSTERS_SQL,
    identity.merged_lead_records: lead_sql.MERGED_RECORDS_SQL,
    identity.near_duplicate_leads: lead_sql.NEAR_DUPLICATES_SQL,
    call_log.classified_activity: call_sql.CLASSIFIED_CALLS_SQL,
    call_log.contact_type_counts: call_sql.CONTACT_TYPE_COUNTS_SQL,
    call_log.last_agent: call_sql.LAST_AGENTS_SQL,
    performance.agent_scorecard: call_sql.AGENT_SCORECARD_SQL,
    performance.best_call_times: call_sql.BEST_CALL_TIMES_SQL,
    performance.attempts_to_reach: call_sql.ATTEMPTS_TO_REACH_SQL,
    performance.appointment_handoffs: call_sql.APPOINTMENT_HANDOFFS_SQL,
    events.case_stage_events: case_sql.CASE_EVENTS_SQL,
    durations.stage_days_report: case_sql.STAGE_DAYS_SQL,
    durations.transfer_stage_days_report: case_sql.TRANSFER_STAGE_DAYS_SQL,
    durations.stage_duration_summary: case_sql.STAGE_DURATION_SUMMARY_SQL,
    durations.case_closing_curve: case_sql.CLOSING_CURVE_SQL,
    process.stage_transitions: case_sql.STAGE_TRANSITIONS_SQL,
    process.case_backlog_by_day: case_sql.CASE_BACKLOG_SQL,
    messaging.email_audience: audience_sql.EMAIL_AUDIENCE_SQL,
    messaging.sms_audience: audience_sql.SMS_AUDIENCE_SQL,
    messaging.segment_leads: audience_sql.SEGMENT_LEADS_SQL,
    messaging.audience_funnels: audience_sql.AUDIENCE_FUNNELS_SQL,
    messaging.opt_out_leaks: audience_sql.OPT_OUT_LEAKS_SQL,
    postal.vendor_mail_list: audience_sql.VENDOR_LETTERS_SQL,
    postal.postal_lists: audience_sql.CRM_LETTERS_SQL,
    postal.mail_list_funnel: audience_sql.POSTAL_FUNNEL_SQL,
    postal.household_mail_list: audience_sql.HOUSEHOLD_LETTERS_SQL,
    loads.load_marketing_graph: graph_sql.TOUCHES_SQL,
    loads.merge_disposition_types: graph_sql.OUTCOME_TYPES_SQL,
    loads.merge_activity_edges: graph_sql.FIRST_CALL_EDGES_SQL,
    loads.upsert_activity_edges: graph_sql.CALL_EDGES_SQL,
    loads.merge_campaigns: graph_sql.CAMPAIGNS_SQL,
    loads.load_sms_touches: graph_sql.SMS_TOUCHES_SQL,
    loads.load_mail_touches: graph_sql.MAIL_TOUCHES_SQL,
    loads.link_email_touches: graph_sql.EMAIL_LINKS_SQL,
    loads.update_email_engagement: graph_sql.EMAIL_ENGAGEMENT_SQL,
    sales.buyer_email_touches: graph_sql.BUYER_EMAILS_SQL,
    sales.won_lead_activity: graph_sql.WON_LEAD_CALLS_SQL,
    sales.new_lead_activity: graph_sql.NEW_LEAD_CALLS_SQL,
    sales.campaign_closes: graph_sql.CAMPAIGN_CLOSES_SQL,
    sales.last_message: graph_sql.LAST_MESSAGES_SQL,
    sales.period_sale_campaigns: graph_sql.PERIOD_SALE_CAMPAIGNS_SQL,
    sales.buyer_journeys: graph_sql.BUYER_JOURNEYS_SQL,
    timelines.lead_timelines: graph_sql.LEAD_TIMELINES_SQL,
    campaigns.campaign_conversions: graph_sql.CAMPAIGN_CONVERSIONS_SQL,
    campaigns.campaign_outcome_paths: graph_sql.CAMPAIGN_OUTCOME_PATHS_SQL,
    campaigns.email_campaign_engagement: graph_sql.EMAIL_CAMPAIGN_ENGAGEMENT_SQL,
    compliance.touches_after_opt_out: graph_sql.OPT_OUT_BREACHES_SQL,
    compliance.contact_pressure: graph_sql.CONTACT_PRESSURE_SQL,
    pacing.response_lags: graph_sql.RESPONSE_LAGS_SQL,
    pacing.message_fatigue: graph_sql.MESSAGE_FATIGUE_SQL,
    positional.attribute_last_touch: attribution_sql.LAST_TOUCH_SQL,
    positional.attribute_first_touch: attribution_sql.FIRST_TOUCH_SQL,
    positional.attribute_linear: attribution_sql.LINEAR_CREDIT_SQL,
    positional.attribute_decay: attribution_sql.DECAYING_CREDIT_SQL,
    positional.campaign_revenue_credit: attribution_sql.REVENUE_CREDIT_SQL,
    audits.audit_unique_keys: quality_sql.DUPLICATE_KEYS_SQL,
    audits.audit_missing_attribute: quality_sql.NODES_WITHOUT_EMAIL_SQL,
    audits.unmapped_labels: quality_sql.UNMAPPED_LABELS_SQL,
    aliases.alias_proposals: quality_sql.ALIAS_PROPOSALS_SQL,
    reconciliation.reconcile_sales_cases: quality_sql.SALES_AND_CASES_SQL,
    audits.recipient_file_audit: quality_sql.RECIPIENT_FILE_AUDIT_SQL,
    call_loads.quarantine_activity: quality_sql.QUARANTINED_CALLS_SQL,
    call_loads.activity_load_changes: quality_sql.LOAD_CHANGES_SQL,
}


def name_of(job):
    return job.__name__


@pytest.fixture(
    scope="module", params=["odd_dumps", "sample_dumps", "odd_dumps as_at_scale"]
)
def comparisons(request, spark):
    """Run and compare the selected jobs concurrently, since a single job leaves cores idle."""
    fixture_name, *is_large_scale = request.param.split()
    input_dir = request.getfixturevalue(fixture_name)
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def run_and_compare(job):
        result_df, plans = capture_plans(job, spark, input_dir)
        return assert_matches_sql(result_df, input_dir, SPECS[job]), plans

    with configured(
        spark, LARGE_SCALE_CONF if is_large_scale else {}
    ), watching_writes():
        with ThreadPoolExecutor(max_workers=5) as pool:
            return {
                job: pool.submit(run_and_compare, job)
                for job in SPECS
                if job in selected_jobs
            }


@pytest.mark.parametrize("job", SPECS, ids=name_of)
def test_job_matches_sql_and_avoids_slow_operators(comparisons, job):
    rows, plans = comparisons[job].result()
    assert rows, "the dumps should give every job something to return"
    assert not find_slow_operators(plans)


@pytest.mark.parametrize(
    "job",
    [conversion.channel_funnel, messaging.audience_funnels, postal.mail_list_funnel],
    ids=name_of,
)
def test_funnels_return_zero_counts_for_empty_dumps(spark, empty_dumps, job):
    assert assert_matches_sql(job(spark, empty_dumps), empty_dumps, SPECS[job])
