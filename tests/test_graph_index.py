"""Test that the graph's lead index preserves results, avoids edge shuffles and prunes month partitions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from leadmill.operators.sizing import HOT_KEY_ROWS, SMALL_INPUT_BYTES
from leadmill.plans.attribution import markov, positional
from leadmill.plans.attribution.sql_spec import LINEAR_CREDIT_SQL, REVENUE_CREDIT_SQL
from leadmill.plans.graph import (
    campaigns,
    compliance,
    loads,
    pacing,
    sales,
    sql_spec,
    tables,
    timelines,
)
from leadmill.plans.graph.access import StoredGraph
from leadmill.plans.graph.layout import BUCKETED, SCATTERED
from leadmill.sources.schemas import pad_to_schema
from tests.support.compare import (
    assert_matches_sql,
    sort_rows,
    get_physical_plan,
    rows_of,
)
from tests.support.failures import Stopped, fail_at_commit
from tests.support.metrics import collect_plan_nodes, rows_shuffled, sum_metric
from tests.support.plans import watching_writes
from tests.support.settings import LARGE_SCALE_CONF, configured

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
REPORTS = {
    sales.buyer_email_touches: sql_spec.BUYER_EMAILS_SQL,
    sales.won_lead_activity: sql_spec.WON_LEAD_CALLS_SQL,
    sales.new_lead_activity: sql_spec.NEW_LEAD_CALLS_SQL,
    sales.campaign_closes: sql_spec.CAMPAIGN_CLOSES_SQL,
    sales.last_message: sql_spec.LAST_MESSAGES_SQL,
    sales.period_sale_campaigns: sql_spec.PERIOD_SALE_CAMPAIGNS_SQL,
    sales.buyer_journeys: sql_spec.BUYER_JOURNEYS_SQL,
    campaigns.campaign_outcome_paths: sql_spec.CAMPAIGN_OUTCOME_PATHS_SQL,
    campaigns.campaign_conversions: sql_spec.CAMPAIGN_CONVERSIONS_SQL,
    campaigns.email_campaign_engagement: sql_spec.EMAIL_CAMPAIGN_ENGAGEMENT_SQL,
    compliance.touches_after_opt_out: sql_spec.OPT_OUT_BREACHES_SQL,
    compliance.contact_pressure: sql_spec.CONTACT_PRESSURE_SQL,
    pacing.response_lags: sql_spec.RESPONSE_LAGS_SQL,
    pacing.message_fatigue: sql_spec.MESSAGE_FATIGUE_SQL,
    positional.campaign_revenue_credit: REVENUE_CREDIT_SQL,
    positional.attribute_linear: LINEAR_CREDIT_SQL,
    timelines.lead_timelines: sql_spec.LEAD_TIMELINES_SQL,
}


def build_monthly_graph(spark, location, months, hot_calls=0):
    """Build an indexed graph with 50 buyers per month through January 2019.

    Each buyer has four calls; lead 0 gets `hot_calls` extra calls to simulate skew.
    """
    graph = StoredGraph(spark, location)
    contacts_df = spark.range(50 * months).selectExpr(
        "id AS dealid",
        "'6' AS status",
        "add_months(date'2019-01-10', -(id div 50)) AS salesdate",
    )
    calls_df = spark.range(200 * months + hot_calls).selectExpr(
        f"if(id < {200 * months}, id div 4, 0) AS dealid",
        "'lms-x' AS outcome",
        "id AS dispid",
    )
    graph.contact_table.replace(pad_to_schema(contacts_df, tables.CONTACT_SCHEMA))
    graph.call_edge_table.replace(pad_to_schema(calls_df, tables.CALL_EDGE_SCHEMA))
    graph.build_index()
    return graph


def test_indexed_reports_with_hot_keys_match_sql(spark, odd_dumps, graph, as_at_scale):
    summary_df = loads.index_graph(spark, graph.location, buckets=3)
    assert_matches_sql(summary_df, odd_dumps, sql_spec.GRAPH_BY_SALE_MONTH_SQL)
    assert {"-hot/" in path for path in summary_df.inputFiles()} == {True, False}

    def assert_report_matches_sql(report):
        # Only the revenue report reads from a dump.
        folder = odd_dumps if report is positional.campaign_revenue_credit else ""
        assert assert_matches_sql(
            report(spark, folder, graph.location), odd_dumps, REPORTS[report]
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(assert_report_matches_sql, REPORTS))


def test_index_avoids_shuffle_in_joins_by_lead(spark, graph):
    def count_lead_shuffles(report):
        return get_physical_plan(report(spark, "", graph.location)).count(
            "hashpartitioning(dealid"
        )

    reports = (
        campaigns.campaign_outcome_paths,
        sales.last_message,
        sales.period_sale_campaigns,
        sales.won_lead_activity,
        sales.campaign_closes,
        sales.buyer_journeys,
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert all(map(count_lead_shuffles, reports))
        graph.build_index()
        assert not any(map(count_lead_shuffles, reports))
        with watching_writes() as write_plans:
            positional.attribute_linear(spark, "", graph.location)
        assert "Window" in write_plans[-1] and "Exchange" not in write_plans[-1]


def test_large_inputs_avoid_lead_shuffles_and_intermediate_writes(spark, graph):
    graph.build_index()
    reports = (
        campaigns.campaign_conversions,
        campaigns.email_campaign_engagement,
        compliance.touches_after_opt_out,
        compliance.contact_pressure,
        pacing.response_lags,
        pacing.message_fatigue,
    )
    with configured(
        spark, NO_BROADCAST_CONF | {SMALL_INPUT_BYTES: "0"}
    ), watching_writes() as write_plans:
        plans = [
            get_physical_plan(report(spark, "", graph.location)) for report in reports
        ]
        assert not write_plans
        markov.markov_attribution(spark, "", graph.location)
    assert "Window" in write_plans[0]
    assert not any("hashpartitioning(dealid" in plan for plan in (*plans, *write_plans))


def test_union_of_touches_and_calls_preserves_bucketing_with_broadcast_joins(
    spark, odd_dumps, graph
):
    def build_sequenced_events(leads):
        return timelines.assign_event_sequence(
            timelines.build_lead_events(leads), leads.layout
        )

    graph.build_index()
    assert "Exchange" not in get_physical_plan(graph.per_lead(build_sequenced_events))
    for report in (
        timelines.lead_timelines,
        pacing.response_lags,
        pacing.message_fatigue,
    ):
        assert assert_matches_sql(
            report(spark, "", graph.location), odd_dumps, REPORTS[report]
        )


def test_removal_effects_match_with_and_without_index(spark, graph):
    def collect_effects():
        effects_df = markov.markov_attribution(spark, "", graph.location)
        return [value for row in rows_of(effects_df) for value in row]

    expected = collect_effects()
    with configured(spark, LARGE_SCALE_CONF):
        graph.build_index()
    assert expected and collect_effects() == pytest.approx(expected)


@pytest.mark.parametrize("layout", [SCATTERED, BUCKETED], ids=["scattered", "bucketed"])
def test_response_counts_match_across_layouts_at_window_boundaries(spark, layout):
    call_dates = [date(2019, 1, day) for day in (1, 2, 2, 8, 9, 9, 9, 10)]
    send_times = [
        datetime(2019, 1, day, hour) for day in (1, 2, 3, 10) for hour in (0, 23)
    ]
    call_times = [datetime.combine(day, time()) for day in call_dates]
    expected = [
        (1, ts, sum(ts < call_ts < ts + timedelta(7) for call_ts in call_times))
        for ts in send_times
    ]
    expected += [expected[1], (1, None, 0), (2, send_times[0], 0)]
    touches_df = spark.createDataFrame(
        expected, "dealid long, sent_at timestamp_ntz, n int"
    ).drop("n")
    calls_df = spark.createDataFrame(
        [(1, day) for day in (*call_dates, None)], "dealid long, call_date date"
    )
    assert rows_of(layout.with_responses(touches_df, calls_df, 7)) == sort_rows(
        expected
    )


def test_hot_key_is_split_across_tasks_and_aggregated_before_shuffle(spark, out):
    with configured(spark, LARGE_SCALE_CONF | {HOT_KEY_ROWS: "1000"}):
        graph = build_monthly_graph(spark, out, months=2, hot_calls=40_000)
        by_partition = graph.per_lead(lambda leads: leads.call_edges()).groupBy(
            F.spark_partition_id()
        )
        assert by_partition.count().agg(F.max("count")).first()[0] < 12_000
        report_df = sales.won_lead_activity(spark, "", out)
        assert rows_shuffled(report_df) < 50
    assert rows_of(report_df, "calls") == [(4,)] * 49 + [(40_004,)]


def test_bucket_row_counts_are_bounded_regardless_of_compression(spark, out):
    graph = StoredGraph(spark, out)
    contacts_df = spark.range(50_000).toDF("dealid")
    calls_df = spark.range(4_800_000).selectExpr("id div 96 AS dealid")
    graph.contact_table.replace(pad_to_schema(contacts_df, tables.CONTACT_SCHEMA))
    graph.call_edge_table.replace(pad_to_schema(calls_df, tables.CALL_EDGE_SCHEMA))
    graph.build_index()
    file_names_df = graph.per_lead(lambda leads: leads.call_edges()).select(
        F.input_file_name()
    )
    row_counts = [
        count
        for _, count in file_names_df.toDF("file").groupBy("file").count().collect()
    ]
    assert sum(row_counts) == 4_800_000 and max(row_counts) <= 1_000_000


def test_won_lead_scan_cost_is_independent_of_history_size(spark, tmp_path):
    def measure_scan(months):
        graph = build_monthly_graph(spark, str(tmp_path / f"{months}"), months)
        report_df = sales.won_lead_activity(spark, "", graph.location)
        assert (
            get_physical_plan(report_df).count(
                "PartitionFilters: [isnotnull(sold_month"
            )
            >= 2
        )
        plan_nodes = collect_plan_nodes(report_df)
        return (
            rows_of(report_df),
            sum_metric(plan_nodes, "numFiles"),
            sum_metric(plan_nodes, "numOutputRows", "Scan"),
        )

    assert measure_scan(months=2) == measure_scan(months=20)


def test_new_lead_scan_cost_is_independent_of_history_size(spark, tmp_path):
    # Of every five new leads, two never convert; the others convert -1, 0 and +1 months from creation.
    def measure_scan(months):
        graph = StoredGraph(spark, str(tmp_path / f"{months}"))
        leads_df = spark.range(5 * months).selectExpr(
            "id AS dealid",
            "id AS dispid",
            "'lms-x' AS outcome",
            "add_months(date'2019-01-10', -(id div 5)) AS datecr",
            "if(id % 5 < 3, add_months(datecr, id % 5 - 1), null) AS salesdate",
        )
        graph.contact_table.replace(pad_to_schema(leads_df, tables.CONTACT_SCHEMA))
        graph.call_edge_table.replace(pad_to_schema(leads_df, tables.CALL_EDGE_SCHEMA))
        graph.build_index()
        report_df = sales.new_lead_activity(spark, "", graph.location)
        plan_nodes = collect_plan_nodes(report_df)
        assert rows_of(report_df, "dealid") == [(dealid,) for dealid in range(5)]
        return sum_metric(plan_nodes, "numFiles"), sum_metric(
            plan_nodes, "numOutputRows", "Scan"
        )

    assert measure_scan(months=2) == measure_scan(months=20)


def test_stale_or_uncommitted_index_is_ignored(spark, out):
    def get_count_and_index_usage():
        report_df = sales.won_lead_activity(spark, "", out)
        return report_df.count(), any(
            "by_lead" in path for path in report_df.inputFiles()
        )

    graph = build_monthly_graph(spark, out, months=1)
    assert get_count_and_index_usage() == (50, True)
    graph.call_edge_table.replace(graph.call_edges().where("dealid < 7"))
    with fail_at_commit("by_lead/commits"), pytest.raises(Stopped):
        graph.build_index()
    assert get_count_and_index_usage() == (7, False)
    graph.build_index()
    for table in spark.catalog.listTables(pattern="leadmill_*"):
        spark.sql(f"DROP TABLE {table.name}")
    with fail_at_commit("by_lead/commits"):
        graph.build_index()
    assert get_count_and_index_usage() == (7, True)
