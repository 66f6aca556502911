"""Test reruns, failure recovery, deletions and attribution refreshes on the stored graph."""

from datetime import date

import pytest

from leadmill.operators.merge import DuplicateKeyError
from leadmill.plans.attribution import positional
from leadmill.plans.attribution.sql_spec import ATTRIBUTIONS_SQL
from leadmill.plans.graph import campaigns, history, loads, sales, sql_spec, tables
from leadmill.plans.graph.access import StoredGraph
from leadmill.plans.leads.cleansing import lead_mart
from leadmill.plans.quality.audits import audit_missing_attribute
from leadmill.sources.datasets import Dataset
from tests.support.compare import assert_matches_sql, rows_of
from tests.support.dumps import make_call
from tests.support.failures import Stopped, fail_at_commit


def collect_graph_rows(graph):
    node_dfs = (graph.contacts(), graph.outcome_types(), graph.campaigns())
    return [rows_of(df) for df in (*node_dfs, graph.call_edges(), graph.touches())]


def test_graph_load_is_idempotent(spark, odd_dumps, graph):
    before = collect_graph_rows(graph)
    loads.load_marketing_graph(spark, odd_dumps, graph.location)
    loads.link_email_touches(spark, odd_dumps, graph.location)
    assert collect_graph_rows(graph) == before


def test_rerun_completes_interrupted_load(spark, odd_dumps, loaded, out):
    with fail_at_commit("touches/commits/00000002"), pytest.raises(Stopped):
        loads.load_marketing_graph(spark, odd_dumps, out)
    loads.load_marketing_graph(spark, odd_dumps, out)
    assert collect_graph_rows(StoredGraph(spark, out)) == collect_graph_rows(
        StoredGraph(spark, loaded)
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (loads.merge_activity_edges, sql_spec.FIRST_CALL_EDGES_SQL),
        (loads.upsert_activity_edges, sql_spec.CALL_EDGES_SQL),
    ],
    ids=["merge", "upsert"],
)
def test_edge_loads_resume_with_different_batch_count(spark, odd_dumps, out, job, sql):
    with fail_at_commit("call_edges/commits/00000003"), pytest.raises(Stopped):
        job(spark, odd_dumps, out, batches=4)
    assert_matches_sql(job(spark, odd_dumps, out, batches=1), odd_dumps, sql)
    assert not StoredGraph(spark, out).contact_table.exists()


def test_merge_contacts_preserves_existing_rows_and_rejects_duplicate_keys(
    spark, dumps, out
):
    loads.merge_contacts(spark, dumps(deals=[{"dealid": 1}]), out)
    incoming_deals = [{"dealid": 1, "status": "6"}, {"dealid": 2, "status": "6"}]
    with pytest.raises(DuplicateKeyError):
        loads.merge_contacts(spark, dumps(deals=incoming_deals * 2), out)
    contacts_df = loads.merge_contacts(spark, dumps(deals=incoming_deals), out)
    assert rows_of(contacts_df, "dealid", "status", "first_load") == [
        (1, None, 1),
        (2, "6", 2),
    ]


def test_reports_reflect_sale_after_initial_contact_load(spark, dumps, out):
    def load_and_count_won_leads(**lead_fields):
        folder = dumps(deals=[{"dealid": 1, **lead_fields}], activity=[make_call(1, 1)])
        loads.load_marketing_graph(spark, folder, out)
        expected = rows_of(sales.won_lead_activity(spark, folder))
        assert rows_of(sales.won_lead_activity(spark, folder, out)) == expected
        return len(expected)

    assert load_and_count_won_leads(status="2") == 0
    assert load_and_count_won_leads(status="6", salesdate="20190110") == 1
    assert load_and_count_won_leads(status="2") == 0


def test_lead_history_retains_every_version(spark, dumps, out, tmp_path):
    exports_dir = str(tmp_path / "exports")

    def load_snapshot(month, *statuses):
        deals = [
            {"dealid": n, "status": s, "state": f"{month}"}
            for n, s in enumerate(statuses)
        ]
        lead_mart(spark, dumps(deals=deals), exports_dir)
        rows = rows_of(
            history.lead_history(spark, exports_dir, date(2019, month, 1), out)
        )
        return [
            (n, start.month, end and end.month, status)
            for n, start, end, status, _, _ in rows
        ]

    loads.merge_contacts(spark, dumps(deals=[{"dealid": 0, "status": "2"}]), out)
    initial_history = load_snapshot(1, "2", None)
    with fail_at_commit("lead_history/commits"), pytest.raises(Stopped):
        load_snapshot(2, "6", None, "1")
    assert (
        load_snapshot(1, "2", None)
        == initial_history
        == [(0, 1, None, "2"), (1, 1, None, None)]
    )
    expected_history = [
        (0, 1, 2, "2"),
        (0, 2, None, "6"),
        (1, 1, None, None),
        (2, 2, None, "1"),
    ]
    assert load_snapshot(2, "6", None, "1") == expected_history
    with pytest.raises(ValueError, match="later export"):
        load_snapshot(1, "2", None)
    graph = StoredGraph(spark, out)
    assert graph.contacts().first().status == "6"
    assert graph.contact_table.read().first().status == "2"


def test_engagement_update_inserts_no_touches_and_preserves_other_channels(
    spark, odd_dumps, out
):
    sms_touches = rows_of(loads.load_sms_touches(spark, odd_dumps, out))
    loads.merge_campaigns(spark, odd_dumps, out)
    assert loads.update_email_engagement(spark, odd_dumps, out, batches=1).isEmpty()
    assert (
        rows_of(StoredGraph(spark, out).touches(), "dealid", "campaign_id", "sent_at")
        == sms_touches
    )


def test_delete_campaign_removes_touches_first(spark, graph):
    name = "Nov Certificate"
    ids_to_delete = {
        row.campaign_id
        for row in graph.campaigns().collect()
        if row.campaign_name == name
    }
    touches = rows_of(graph.touches(), *tables.TOUCH_COLUMNS)
    contacts = rows_of(graph.contacts())
    expected_touches = [touch for touch in touches if touch[1] not in ids_to_delete]
    assert len(expected_touches) < len(touches)

    with fail_at_commit("campaigns/commits"), pytest.raises(Stopped):
        loads.delete_campaign(spark, graph.location, name)
    assert rows_of(graph.touches(), *tables.TOUCH_COLUMNS) == expected_touches
    all_campaigns_df = loads.delete_campaign(
        spark, graph.location, name, drop_campaign=False
    )
    assert {
        row.touches
        for row in all_campaigns_df.collect()
        if row.campaign_id in ids_to_delete
    } == {0}

    remaining_df = loads.delete_campaign(spark, graph.location, name)
    assert remaining_df.count() == all_campaigns_df.count() - len(ids_to_delete)
    assert rows_of(graph.touches(), *tables.TOUCH_COLUMNS) == expected_touches
    assert rows_of(graph.contacts()) == contacts


def test_attribution_refresh_overwrites_only_selected_models(spark, odd_dumps, graph):
    def read_attributions():
        return Dataset.open(spark, f"{graph.location}/attributions").read()

    positional.refresh_attribution(spark, graph.location, sent_before=date(2019, 1, 3))
    initial_df = read_attributions()
    with fail_at_commit("attributions/commits"), pytest.raises(Stopped):
        positional.refresh_attribution(spark, graph.location)
    assert rows_of(read_attributions()) == rows_of(initial_df)

    positional.refresh_attribution(spark, graph.location, ["linearTouch", "expDecay"])
    is_other_model = "model IN ('lastTouch', 'firstTouch')"
    assert rows_of(read_attributions().where(is_other_model)) == rows_of(
        initial_df.where(is_other_model)
    )
    positional.refresh_attribution(spark, graph.location, ["lastTouch", "firstTouch"])
    assert_matches_sql(read_attributions(), odd_dumps, ATTRIBUTIONS_SQL)
    with pytest.raises(ValueError, match="uShaped"):
        positional.refresh_attribution(spark, graph.location, ["uShaped"])


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (sales.buyer_email_touches, sql_spec.BUYER_EMAILS_SQL),
        (sales.campaign_closes, sql_spec.CAMPAIGN_CLOSES_SQL),
        (campaigns.email_campaign_engagement, sql_spec.EMAIL_CAMPAIGN_ENGAGEMENT_SQL),
    ],
    ids=["buyers", "closes", "engagement"],
)
def test_reports_read_stored_graph_without_dumps(spark, odd_dumps, loaded, report, sql):
    assert_matches_sql(report(spark, "no dumps here", loaded), odd_dumps, sql)


def test_missing_attribute_audit_accepts_custom_attribute(spark, odd_dumps, loaded):
    dump_audit_df = audit_missing_attribute(spark, odd_dumps, attribute="brand")
    stored_audit_df = audit_missing_attribute(spark, odd_dumps, loaded, "brand")
    assert rows_of(dump_audit_df) == rows_of(stored_audit_df)
    null_brand_df = StoredGraph(spark, loaded).contacts().where("brand IS NULL")
    assert (
        dump_audit_df.where("node_label = 'contact'").count()
        == null_brand_df.count()
        > 0
    )
